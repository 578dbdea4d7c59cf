"""Single-pass approximate quantiles using KLL sketches (Karnin, Lang and Liberty, 2016)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    explode_records,
    text,
)

# A sketch of this size takes about 400 KiB and has a rank error below 0.018% with 99% confidence.
# A rank error of 0.1% would be more than ten standard errors.
_SKETCH_SIZE = 16_384
# Merge the per-task sketches in two stages, using a salt so that each task receives only a small fraction.
_MERGE_SALT_BUCKETS = 512


def sketch_columns(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Build partial sketches of each column per group, returning the keys, ``column_name`` and ``sketch``."""
    unpivot_expr = explode_records(
        {"column_name": text(name), "sketch": name} for name in columns
    )
    return (
        df.selectExpr(
            *keys, *columns, f"spark_partition_id() % {_MERGE_SALT_BUCKETS} AS lane"
        )
        .groupBy(*keys, "lane")
        .agg(
            *aliased_columns(
                **{
                    name: f"kll_sketch_agg_double(double({name}), {_SKETCH_SIZE})"
                    for name in columns
                }
            )
        )
        .selectExpr(*keys, unpivot_expr)
    )


def quantiles_from_sketches(
    sketches_df: DataFrame, probabilities: Sequence[float], *keys: str
) -> DataFrame:
    """Return the exact ``value_count`` and a ``quantiles`` array per group and ``column_name``, skipping empty ones."""
    return (
        sketches_df.groupBy(*keys, "column_name")
        .agg(*aliased_columns(sketch=f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"))
        .filter("kll_sketch_get_n_double(sketch) > 0")
        .selectExpr(
            *keys,
            "column_name",
            "kll_sketch_get_n_double(sketch) AS value_count",
            f"kll_sketch_get_quantile_double(sketch, array({', '.join(map(double, probabilities))})) AS quantiles",
        )
    )
