"""Derive the review backlog and per-tier confirmation rates from investigator verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.clock import utc_week
from botsieve.functions.expressions import aliased_columns
from botsieve.functions.ordered import (
    with_window_columns,
    with_row_number,
    previous_non_null,
)
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import IS_HIGH
from botsieve.sources.scratch import materialize

NORMALIZED_VERDICT = "lower(trim(verdict))"
IS_DECISIVE = "finding IN ('bot', 'human')"


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each account's ``review_count``, ``last_reviewed_at`` and latest ``finding`` (lowercased)."""
    return verdicts.groupBy("user_id").agg(
        *aliased_columns(
            review_count="count(*)",
            last_reviewed_at="max(decided_at)",
            finding=f"max_by({NORMALIZED_VERDICT}, struct(decided_at, verdict_id))",
        )
    )


def get_confirmed_bots(verdicts: DataFrame) -> DataFrame:
    """Return the IDs of accounts whose latest verdict is ``bot``."""
    return get_latest_verdicts(verdicts).filter("finding = 'bot'").select("user_id")


def review_backlog(scored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return High-risk accounts whose latest verdict is missing or inconclusive, ranked by descending risk score."""
    high_risk_accounts = (
        scored.filter(IS_HIGH)
        .groupBy("user_id")
        .agg(*aliased_columns(risk_score="max(risk_score)"))
    )
    unresolved = (
        high_risk_accounts.join(get_latest_verdicts(verdicts), "user_id", "left")
        .filter(f"({IS_DECISIVE}) IS NOT TRUE")
        .selectExpr(
            "user_id",
            "risk_score",
            "coalesce(review_count, 0) AS review_count",
            "last_reviewed_at",
        )
    )
    return with_row_number(
        unresolved, ["-risk_score", "user_id"], "queue_position"
    ).select("queue_position", *unresolved.columns)


def review_outcomes(observations: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate verdicts by week and by the account's risk tier at the time of the verdict.

    ``observations`` contains ``user_id``, ``measured_at`` and ``state``, with one row per account and timestamp.
    The as-of join unions both sides into one timeline, so each verdict only needs the preceding observation.
    """
    timeline = materialize(
        observations.selectExpr("user_id", "measured_at AS at", "state").unionByName(
            verdicts.selectExpr(
                "user_id",
                "decided_at AS at",
                "verdict_id",
                f"{NORMALIZED_VERDICT} AS finding",
            ),
            allowMissingColumns=True,
        )
    )
    # Nulls sort first, so the snapshot precedes all timestamped rows and observations precede verdicts on ties.
    forward_filled = with_window_columns(
        timeline,
        SkewAwareGrouping.of(timeline, "user_id"),
        ["at", "verdict_id"],
        held=previous_non_null("state"),
    )
    return (
        forward_filled.filter("verdict_id IS NOT NULL")
        .groupBy(
            *aliased_columns(
                week_start=utc_week("at"), risk_tier="coalesce(held, 'Unscored')"
            )
        )
        .agg(
            *aliased_columns(
                verdict_count="count(*)",
                bot_count="count_if(finding = 'bot')",
                human_count="count_if(finding = 'human')",
                confirmation_rate=f"try_divide(count_if(finding = 'bot'), count_if({IS_DECISIVE}))",
            )
        )
    )
