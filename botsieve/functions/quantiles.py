"""Exact quantiles of a few very large series, without sorting or collecting their values.

Spark's ``percentile`` holds every distinct value of a group in one task. Instead, each pass here builds
a histogram using map-side aggregation and finds the bucket containing each target rank. The search
ends if that bucket has one distinct value, so counts and rounded rates need only one pass. Otherwise,
the next pass subdivides that bucket into finer ones. Four passes are enough to distinguish any two
doubles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from botsieve.functions.expressions import double, aliased_columns, explode_records

# The initial buckets are logarithmic to cover any range. Every finite double has a logarithm between
# -745 and 710; zero and the infinities get their own buckets.
_INITIAL_BUCKET_EXPR = "coalesce(CAST(signum(value) * (least(ln(abs(value)), 711) + 746) * 2048 AS BIGINT), 0)"
_REFINEMENT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at zero-based ``rank`` among the ``size`` values of a series in ``[low, high]``."""

    series: int
    low: float
    high: float
    size: int
    rank: int

    @classmethod
    def within(cls, bucket: Row, series: int, rank: int) -> _RankSearch:
        return cls(series, bucket.low, bucket.high, bucket.size, rank - bucket.below)

    @property
    def answer(self) -> float | None:
        if self.low == self.high or self.rank == 0:
            return self.low
        return self.high if self.rank == self.size - 1 else None


def exact_quantiles(
    values_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Compute the quantiles of each series, interpolating linearly at position ``p * (n - 1)``.

    ``values_df`` must have a low-cardinality integer ``series`` column and a double ``value`` column.
    Nulls and NaN are ignored, and series with no values are omitted from the result.
    """
    values_df = values_df.filter("value IS NOT NULL AND NOT isnan(value)")
    rank_exprs = [
        f"{round_fn}({double(p)} * (total - 1))"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    buckets = _find_rank_buckets(
        values_df.selectExpr(
            "series AS search", f"{_INITIAL_BUCKET_EXPR} AS cell", "value"
        ),
        rank_exprs,
    )
    positions_by_series = {
        bucket.search: [p * (bucket.total - 1) for p in probabilities]
        for bucket in buckets
    }
    searches = {
        (bucket.search, rank): _RankSearch.within(bucket, bucket.search, rank)
        for bucket in buckets
        for position in positions_by_series[bucket.search]
        for rank in (math.floor(position), math.ceil(position))
        if bucket.below <= rank < bucket.below + bucket.size
    }
    while pending_keys := [
        key for key, search in searches.items() if search.answer is None
    ]:
        searches.update(
            zip(
                pending_keys,
                _narrow_searches(values_df, [searches[key] for key in pending_keys]),
                strict=True,
            )
        )

    def interpolate(series: int, position: float) -> float:
        lower, upper = (
            searches[series, round_fn(position)].answer
            for round_fn in (math.floor, math.ceil)
        )
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        series: [interpolate(series, position) for position in positions]
        for series, positions in positions_by_series.items()
    }


def _narrow_searches(
    values_df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Narrow every search to one equal-width bucket of its current range, in a single pass."""
    range_filters = [
        f"series = {s.series} AND value BETWEEN {double(s.low)} AND {double(s.high)}"
        for s in searches
    ]
    offsets = [
        f"(value - {double(s.low)}) / {double(s.high - s.low)}" for s in searches
    ]
    bucket_expr = explode_records(
        {
            "search": search_id,
            "cell": f"IF({range_filter}, floor({offset} * {_REFINEMENT_BUCKETS}), NULL)",
        }
        for search_id, (range_filter, offset) in enumerate(
            zip(range_filters, offsets, strict=True)
        )
    )
    buckets = _find_rank_buckets(
        values_df.filter(" OR ".join(range_filters))
        .selectExpr(bucket_expr, "value")
        .filter("cell IS NOT NULL"),
        [f"array({', '.join(f'{search.rank}L' for search in searches)})[search]"],
    )
    bucket_by_search = {bucket.search: bucket for bucket in buckets}
    return [
        _RankSearch.within(bucket_by_search[search_id], s.series, s.rank)
        for search_id, s in enumerate(searches)
    ]


def _find_rank_buckets(bucketed_df: DataFrame, rank_exprs: Sequence[str]) -> list[Row]:
    """Collect the buckets containing the given ranks, with at most one row per search and rank."""
    histogram_df = bucketed_df.groupBy("search", "cell").agg(
        *aliased_columns(size="count(*)", low="min(value)", high="max(value)")
    )
    window_prefix = (
        "PARTITION BY search ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        histogram_df.selectExpr(
            "*",
            f"sum(size) OVER ({window_prefix} CURRENT ROW) - size AS below",
            f"sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
        .filter(
            " OR ".join(
                f"({rank} >= below AND {rank} < below + size)" for rank in rank_exprs
            )
        )
        .collect()
    )


def median_of_ranked(value: str, running_count: str, total_count: str) -> str:
    """Return a SQL aggregate for the median, given each row's running count in value order and the total count."""
    lower = f"min(IF({running_count} > 0 AND 2 * {running_count} >= {total_count}, {value}, NULL))"
    upper = f"min(IF(2 * {running_count} > {total_count}, {value}, NULL))"
    return f"({lower} / 2 + {upper} / 2)"
