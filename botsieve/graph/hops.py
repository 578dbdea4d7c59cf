"""Shortest-path distance from confirmed bots in the mutual-follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns
from botsieve.graph.edges import Adjacency, mutual_follow_edges
from botsieve.sources.scratch import ScratchTable, materialize, read_scratch_tables


def hops_to_nearest_bot(follows: DataFrame, bots: DataFrame) -> DataFrame:
    """Return ``hops`` and ``nearest_bot_id`` for each account with a mutual follow, breaking ties by lowest bot id.

    Runs a multi-source breadth-first search from ``bots``. The graph is undirected, so a neighbour of the
    frontier is unvisited unless it is in the current or previous level; older levels need not be checked.
    """
    with Adjacency(materialize(mutual_follow_edges(follows))) as graph:
        seeds = bots.selectExpr("user_id", "0 AS hops", "user_id AS nearest_bot_id")
        levels = [ScratchTable(seeds, size="count(*)")]
        while levels[-1].figures["size"]:
            messages = graph.send(
                levels[-1].rows.selectExpr(
                    "user_id", "hops + 1 AS hops", "nearest_bot_id"
                )
            )
            next_frontier = (
                messages.selectExpr("*", "true AS is_new")
                .unionByName(
                    read_scratch_tables(levels[-2:]).selectExpr("*", "false AS is_new")
                )
                .groupBy("user_id")
                .agg(
                    *aliased_columns(
                        hops="min(hops)",
                        nearest_bot_id="min(nearest_bot_id)",
                        is_new="every(is_new)",
                    )
                )
                .filter("is_new")
            )
            levels.append(ScratchTable(next_frontier.drop("is_new"), size="count(*)"))
    return (
        graph.edges.selectExpr("src AS user_id")
        .distinct()
        .join(read_scratch_tables(levels), "user_id", "left")
    )
