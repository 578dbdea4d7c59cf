"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It cannot
help when one side is an aggregate or a cached table, nor with windows, so hot keys are handled here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from botsieve.functions.expressions import double, aliased_columns, with_columns

# Keys with fewer rows than this threshold are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = "spark.botsieve.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SkewAwareGrouping:
    """Grouping columns and their hot keys, the values with more than one partition's share of rows.

    Hot keys affect only how work is partitioned. Results are the same whichever keys are listed.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *keys: str,
        pairwise: bool = False,
        at_most: float = math.inf,
    ) -> SkewAwareGrouping:
        """Sample ``df`` to detect hot keys. The input should be cheap to scan, such as a materialized table.

        A key's load is its row count, squared for a ``pairwise`` join. A hot key has more than
        ``1 / shuffle partitions`` of the total load, so there are fewer hot keys than shuffle
        partitions and they are safe to broadcast at any table size. ``at_most`` is a known upper bound
        on rows per key; sampling is skipped if it does not exceed the hot key threshold.
        """
        spark = df.sparkSession
        exponent = 2 if pairwise else 1
        min_rows = int(spark.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS))) ** (
            1 / exponent
        )
        if at_most <= min_rows:
            return cls(keys)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        key_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        # Accumulate the total load under a null key. Keys above the threshold also get their own row.
        key_struct = f"struct({', '.join(f'{key} AS _hot_{key}' for key in keys)})"
        rollup_keys = f"IF(count > {double(min_rows * fraction)}, array(NULL, {key_struct}), array(NULL))"
        num_partitions = get_shuffle_partitions(spark)
        top_keys = (
            key_counts_df.selectExpr("count", f"explode({rollup_keys}) AS key")
            .groupBy("key")
            .agg(*aliased_columns(load=f"sum(pow(count, {exponent}))"))
            .orderBy(col("key").isNotNull(), desc("load"))
            .limit(num_partitions)
            .select("key.*", "load")
            .toArrow()
        )
        loads = top_keys["load"].to_pylist()
        salt_counts = [
            math.ceil(4 * num_partitions * load / loads[0])
            for load in loads[1:]
            if load * num_partitions > loads[0]
        ]
        if not salt_counts:
            return cls(keys)
        hot_keys = (
            top_keys.slice(1, len(salt_counts))
            .drop_columns("load")
            .append_column("_lanes", pa.array(salt_counts))
        )
        return cls(keys, spark.createDataFrame(hot_keys))

    @property
    def lane_keys(self) -> list[str]:
        """Join keys for the outputs of :meth:`spread` and :meth:`replicate`, including any salt column."""
        return [*self.keys] if self.hot_keys is None else [*self.keys, "_lane"]

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._match(df, "left_semi")

    def cold(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._match(df, "left_anti")

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt hot key rows by hashing their contents, so that task retries are deterministic."""
        return self._with_lane(df, "pmod(xxhash64(*), coalesce(_lanes, 1))")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        return self._with_lane(df, "explode(sequence(0L, coalesce(_lanes, 1) - 1))")

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the keys, salting the hot keys of ``skewed_df``."""
        return (
            self.spread(skewed_df)
            .join(self.replicate(lookup_df), self.lane_keys, how)
            .drop("_lane")
        )

    def pair_up(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Perform a salted many-to-many join at full parallelism, since small inputs can produce large output."""
        salted_df = self.spread(left_df).repartition(
            get_shuffle_partitions(left_df.sparkSession), *self.lane_keys
        )
        return salted_df.join(self.replicate(right_df), self.lane_keys).drop("_lane")

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot_keys is None:
            return df
        return with_columns(self._match(df, "left"), _lane=salt_expr).drop(
            *self.hot_keys.columns
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(f"{key} <=> _hot_{key}" for key in self.keys)
        return df.join(broadcast(self.hot_keys), expr(join_condition), how)
