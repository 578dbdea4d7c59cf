"""Window calculations that stay parallel under heavy key skew.

Non-skewed keys use a standard window. Rows with hot keys are range-partitioned into slices; the window
is evaluated per slice, and the results are then adjusted using aggregates from the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import SkewAwareGrouping, get_shuffle_partitions
from botsieve.sources.scratch import materialize


@dataclass(frozen=True)
class WindowCalculation:
    """A window function over ``value`` that can be computed per slice and merged.

    ``window`` is applied both to the rows of a slice and to the slices' ``summary`` values;
    ``combine`` merges the two results.
    """

    value: str
    window: str
    summary: str
    combine: str


def running_sum(value: str) -> WindowCalculation:
    """Build a cumulative sum that includes the current row. ``running_sum("1")`` gives row numbers."""
    window = "sum({value}) OVER ({over} ROWS UNBOUNDED PRECEDING)"
    return WindowCalculation(
        value, window, "sum({value})", "{within} + {across} - {own}"
    )


def group_sum(value: str) -> WindowCalculation:
    """Build a sum over the current row's entire group."""
    window = "sum({value}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return WindowCalculation(value, window, "sum({value})", "{across}")


def running_max(value: str) -> WindowCalculation:
    """Build a running maximum that excludes the current row."""
    window = (
        "max({value}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return WindowCalculation(
        value, window, "max({value})", "greatest({within}, {across})"
    )


def previous_non_null(value: str) -> WindowCalculation:
    """Build a ``lag`` that returns the nearest non-null value before each row."""
    return _nearest_non_null(value, "lag", "max_by")


def next_non_null(value: str) -> WindowCalculation:
    """Build a ``lead`` that returns the nearest non-null value after each row."""
    return _nearest_non_null(value, "lead", "min_by")


def _nearest_non_null(value: str, offset_fn: str, summary_fn: str) -> WindowCalculation:
    window = offset_fn + "({value}) IGNORE NULLS OVER ({over})"
    summary = summary_fn + "({value}, IF({value} IS NULL, NULL, struct({order})))"
    return WindowCalculation(value, window, summary, "coalesce({within}, {across})")


def with_window_columns(
    df: DataFrame,
    grouping: SkewAwareGrouping,
    order: Sequence[str],
    /,
    **columns: WindowCalculation,
) -> DataFrame:
    """Append window columns, partitioned by the grouping keys and sorted in ascending ``order``.

    The order expressions must uniquely identify rows within a group, and summed values must not be null.
    """
    window_spec = f"PARTITION BY {', '.join(grouping.keys)} ORDER BY {', '.join(order)}"
    window_exprs = {
        name: column.window.format(value=column.value, over=window_spec)
        for name, column in columns.items()
    }
    if grouping.hot_keys is None:
        return with_columns(df, **window_exprs)
    hot_df = _apply_sliced_window(grouping.hot(df), grouping.keys, order, columns)
    return with_columns(grouping.cold(df), **window_exprs).unionByName(hot_df)


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global, one-based row number in ascending ``order`` without shuffling to a single partition."""
    single_group_df = with_columns(df, _all="0")
    return _apply_sliced_window(
        single_group_df, ["_all"], order, {name: running_sum("1")}
    ).drop("_all")


def with_trailing_count(
    df: DataFrame,
    grouping: SkewAwareGrouping,
    order: Sequence[str],
    window_micros: int,
    name: str,
    /,
    counted: str = "true",
    **columns: WindowCalculation,
) -> DataFrame:
    """Add a per-group count of rows matching ``counted`` in a trailing window with an exclusive lower bound.

    ``order`` must start with the timestamp. Each matching row emits +1 at its timestamp and -1 after
    ``window_micros``. This turns the sliding window into a running sum, whose cost is independent of
    the number of rows per window. Additional ``columns`` are computed in the same pass, where
    non-matching rows sort before matching rows with the same timestamp.
    """
    timestamp, *tiebreakers = order
    deltas_df = with_columns(
        df, _step=f"explode(IF({counted}, array(1, -1), array(0)))"
    )
    timeline_df = with_columns(
        deltas_df, _at=f"unix_micros({timestamp}) + IF(_step < 0, {window_micros}, 0)"
    )
    counts_df = with_window_columns(
        timeline_df,
        grouping,
        ["_at", "_step", *tiebreakers],
        **{name: running_sum("_step")},
        **columns,
    )
    return counts_df.filter("_step >= 0").drop("_at", "_step")


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, WindowCalculation],
) -> DataFrame:
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order)
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *map(expr, [*keys, *order])
    )
    # Range boundaries are sampled, so materialize to ensure both reads below see the same slices.
    sliced_df = materialize(with_columns(partitioned_df, _slice="spark_partition_id()"))

    summary_exprs = {}
    cross_slice_exprs = {}
    result_exprs = {}
    for name, column in columns.items():
        summary_col = f"_own_{name}"
        cross_slice_col = f"_across_{name}"
        local_expr = column.window.format(
            value=column.value,
            over=f"PARTITION BY {keys_sql}, _slice ORDER BY {order_sql}",
        )
        summary_exprs[summary_col] = column.summary.format(
            value=column.value, order=order_sql
        )
        cross_slice_exprs[cross_slice_col] = column.window.format(
            value=summary_col, over=f"PARTITION BY {keys_sql} ORDER BY _slice"
        )
        result_exprs[name] = column.combine.format(
            within=local_expr, across=cross_slice_col, own=summary_col
        )

    # Safe to broadcast: one row per (hot key, slice) pair, fewer than twice the number of shuffle partitions.
    join_key = f"struct({keys_sql}, _slice)"
    corrections_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*aliased_columns(**summary_exprs))
        .select(*summary_exprs, *aliased_columns(_part=join_key, **cross_slice_exprs))
    )
    return sliced_df.join(
        broadcast(corrections_df), expr(f"{join_key} = _part")
    ).select(*df.columns, *aliased_columns(**result_exprs))
