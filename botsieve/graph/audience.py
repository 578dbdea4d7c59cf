"""Follower and reciprocity metrics per account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns, explode_records
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.edges import follow_edges
from botsieve.operators.scoring import get_high_risk_ids


def follow_back_rates(follows_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Compute each account's follower, following and mutual counts, follow-back rate and High-risk follower share.

    Both directions of an edge are aggregated under one key, so mutual follows need no self-join.
    """
    follower_grouping = SkewAwareGrouping.of(
        follows_df.selectExpr("follower_id AS src"), "src"
    )
    pairs_df = (
        follower_grouping.join(
            follow_edges(follows_df), get_high_risk_ids(scored_df, "src"), "left"
        )
        .groupBy(*aliased_columns(a="least(src, dst)", b="greatest(src, dst)"))
        .agg(
            *aliased_columns(
                a_follows="any(src < dst)",
                b_follows="any(src > dst)",
                high_a_follows="any(src < dst AND is_high)",
                high_b_follows="any(src > dst AND is_high)",
            )
        )
    )
    endpoints_expr = explode_records(
        [
            {
                "user_id": "a",
                "follows": "a_follows",
                "followed": "b_follows",
                "by_high": "high_b_follows",
            },
            {
                "user_id": "b",
                "follows": "b_follows",
                "followed": "a_follows",
                "by_high": "high_a_follows",
            },
        ]
    )
    return (
        pairs_df.selectExpr(endpoints_expr)
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                follower_count="count_if(followed)",
                following_count="count_if(follows)",
                mutual_count="count_if(follows AND followed)",
                follow_back_rate="try_divide(count_if(follows AND followed), count_if(follows))",
                high_risk_followers="count_if(by_high)",
                high_risk_follower_share="try_divide(count_if(by_high), count_if(followed))",
            )
        )
    )
