"""Build edge tables with ``src`` and ``dst`` columns and partition them for iterative jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns, explode_records
from botsieve.functions.skew import SkewAwareGrouping, get_shuffle_partitions

_MIN_EDGES_PER_TASK = 25_000


def follow_edges(follows: DataFrame) -> DataFrame:
    """Return deduplicated follower-to-followee edges, excluding self-loops."""
    return (
        follows.filter("follower_id <> followee_id")
        .selectExpr("follower_id AS src", "followee_id AS dst")
        .distinct()
    )


def mutual_follow_edges(follows: DataFrame) -> DataFrame:
    """Return an edge in each direction for every mutual follow, using one aggregation instead of a self-join."""
    mutual_edges = (
        follows.filter("follower_id <> followee_id")
        .groupBy(
            *aliased_columns(
                src="least(follower_id, followee_id)",
                dst="greatest(follower_id, followee_id)",
            )
        )
        .agg(
            *aliased_columns(
                is_mutual="any(follower_id < followee_id) AND any(follower_id > followee_id)"
            )
        )
        .filter("is_mutual")
    )
    return add_reverse_edges(mutual_edges.drop("is_mutual"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    endpoints_expr = explode_records(
        [{"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"}]
    )
    return edges.selectExpr(
        endpoints_expr, *(name for name in edges.columns if name not in ("src", "dst"))
    )


class Adjacency:
    """Edges partitioned and sorted by source once, so iterations shuffle only the vertex state.

    Edges of high-degree accounts are spread across several tasks to limit skew. The partitioned edges are
    cached inside the ``with`` block. Lost partitions are recomputed from ``edges``, which should be materialized.
    """

    def __init__(self, edges: DataFrame):
        self.edges = edges
        edge_count = edges.count()
        self._sources = SkewAwareGrouping.of(edges, "src", at_most=edge_count)
        target_partitions = max(2, math.ceil(edge_count / _MIN_EDGES_PER_TASK))
        self._laid_out = (
            self._sources.spread(self.edges)
            .repartition(
                min(target_partitions, get_shuffle_partitions(edges.sparkSession)),
                *self._sources.lane_keys,
            )
            .sortWithinPartitions(*self._sources.lane_keys)
        )

    def __enter__(self) -> Adjacency:
        self._laid_out.persist()
        return self

    def __exit__(self, *_) -> None:
        self._laid_out.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each ``state`` row along the out-edges of its ``user_id``. The output ``user_id`` is the receiver."""
        senders = self._sources.replicate(state.withColumnRenamed("user_id", "src"))
        join_keys = self._sources.lane_keys
        return (
            self._laid_out.join(senders, join_keys)
            .drop(*join_keys)
            .withColumnRenamed("dst", "user_id")
        )

    def receive(self, messages: DataFrame, state: DataFrame) -> DataFrame:
        """Join messages to their receiver's state. Assumes every edge is present in both directions."""
        keyed_by_src = (
            df.withColumnRenamed("user_id", "src") for df in (messages, state)
        )
        return self._sources.join(*keyed_by_src).withColumnRenamed("src", "user_id")
