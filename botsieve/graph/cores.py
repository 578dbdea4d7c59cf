"""Detect dense follow-for-follow groups with a k-core decomposition of the mutual-follow graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from botsieve.functions.concurrency import run_concurrently
from botsieve.functions.expressions import (
    aliased_columns,
    explode_records,
    with_columns,
)
from botsieve.graph.edges import Adjacency, mutual_follow_edges
from botsieve.sources.scratch import ScratchTable, materialize, read_scratch_tables

_CORE_DECREASED = "is_first AND core < former_core"


def core_numbers(follows: DataFrame) -> DataFrame:
    """Compute each account's ``friend_count`` and exact ``core_number``.

    Each estimate starts at the account's degree and is lowered to the largest k for which k neighbours have
    an estimate of at least k, until convergence (Montresor, De Pellegrini and Miorandi, 2013). Each account
    keeps a histogram of its neighbours' estimates, so only accounts whose estimate decreased send messages.
    A histogram has one row per distinct estimate, bounded by roughly the square root of the edge count.

    A decrease can only affect estimates between its old and new value. Accounts outside the affected range
    have converged and are removed from the state, so the long tail of late iterations processes fewer rows.
    """
    with Adjacency(materialize(mutual_follow_edges(follows))) as graph:
        degrees = materialize(
            graph.edges.groupBy(*aliased_columns(user_id="src")).agg(
                *aliased_columns(friend_count="count(*)")
            )
        )
        state = _update_estimates(
            degrees.selectExpr(
                "user_id",
                "friend_count AS level",
                "0L AS friends",
                "friend_count AS core",
            ),
            graph.send(degrees).selectExpr(
                "user_id", "friend_count AS level", "1L AS friends"
            ),
        )
        deltas_expr = explode_records(
            [
                {"level": "former_core", "friends": "-1L"},
                {"level": "core", "friends": "1L"},
            ]
        )
        converged_tables = []
        while state.figures["lowest"] is not None:
            is_active = "core > {lowest} AND core <= {highest}".format(**state.figures)
            messages = graph.send(
                state.rows.filter(_CORE_DECREASED).select(
                    "user_id", "former_core", "core"
                )
            )
            # Levels above an account's own estimate are equivalent, so cap them to merge their histogram bins.
            active_histograms = state.rows.filter(is_active).selectExpr(
                "user_id", "least(level, core) AS level", "friends", "core"
            )
            converged, next_state = run_concurrently(
                follows.sparkSession,
                partial(_extract_estimates, state.rows.filter(f"NOT ({is_active})")),
                partial(
                    _update_estimates,
                    active_histograms,
                    messages.selectExpr("user_id", deltas_expr),
                ),
            )
            converged_tables.append(converged)
            state.discard()
            state = next_state
    return degrees.join(
        read_scratch_tables([*converged_tables, _extract_estimates(state.rows)]),
        "user_id",
    )


def _extract_estimates(tallies: DataFrame) -> ScratchTable:
    return ScratchTable(
        tallies.filter("is_first").selectExpr("user_id", "int(core) AS core_number")
    )


def _update_estimates(tallies: DataFrame, news: DataFrame) -> ScratchTable:
    """Apply the count deltas in ``news`` to the histograms in ``tallies`` and recompute each core estimate."""
    merged_counts = (
        tallies.unionByName(news, allowMissingColumns=True)
        .groupBy("user_id", "level")
        .agg(*aliased_columns(friends="sum(friends)", core="max(core)"))
    )
    level_desc_window = "PARTITION BY user_id ORDER BY level DESC"
    account_window = (
        f"{level_desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    cumulative_counts = with_columns(
        merged_counts,
        at_least=f"sum(friends) OVER ({level_desc_window} ROWS UNBOUNDED PRECEDING)",
        is_first=f"row_number() OVER ({level_desc_window}) = 1",
        former_core=f"max(core) OVER ({account_window})",
    )
    updated = with_columns(
        cumulative_counts, core=f"max(least(level, at_least)) OVER ({account_window})"
    )
    return ScratchTable(
        updated.filter("former_core IS NOT NULL AND (is_first OR friends <> 0)").drop(
            "at_least"
        ),
        lowest=f"min(IF({_CORE_DECREASED}, core, NULL))",
        highest=f"max(IF({_CORE_DECREASED}, former_core, NULL))",
    )
