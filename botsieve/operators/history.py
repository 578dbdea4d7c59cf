"""Build each account's risk tier history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
    running_sum,
)
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.changes import get_latest_updates
from botsieve.operators.scoring import aggregate_account_risk
from botsieve.rules import STANDARD_RULES, RuleSet


def build_snapshot_observations(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each account's snapshot state, with a null timestamp so that it sorts before every update."""
    return aggregate_account_risk(scored, rules).selectExpr(
        "user_id",
        "timestamp(NULL) AS measured_at",
        "bigint(NULL) AS update_id",
        "risk_tier AS state",
        "risk_score",
    )


def build_update_observations(scored_updates: DataFrame) -> DataFrame:
    """Return each account's state at each update timestamp: its tier, or ``Deleted`` with a null score."""
    observations = scored_updates.selectExpr(
        "user_id",
        "measured_at",
        "update_id",
        "IF(is_deleted, 'Deleted', risk_tier) AS state",
        "IF(is_deleted, NULL, risk_score) AS risk_score",
    )
    return get_latest_updates(observations, "measured_at")


def build_initial_periods(snapshot: DataFrame) -> DataFrame:
    """Build the initial history, with one open-ended period per snapshot observation."""
    return _to_periods(
        snapshot.selectExpr("*", "1 AS period_no", "timestamp(NULL) AS valid_to")
    )


def build_tier_periods(observations: DataFrame) -> DataFrame:
    """Merge consecutive observations with the same state into numbered periods without gaps or overlaps.

    Observations with the same account and timestamp are deduplicated, keeping the highest ``update_id``.
    """
    account_grouping = SkewAwareGrouping.of(observations, "user_id")
    timeline = get_latest_updates(observations, "measured_at")
    state_changes = with_window_columns(
        timeline, account_grouping, ["measured_at"], before=previous_non_null("state")
    ).filter("NOT before <=> state")
    return _to_periods(
        with_window_columns(
            state_changes,
            account_grouping,
            ["measured_at"],
            period_no=running_sum("1"),
            valid_to=next_non_null("measured_at"),
        )
    )


def _to_periods(state_changes: DataFrame) -> DataFrame:
    return state_changes.selectExpr(
        "user_id",
        "int(period_no) AS period_no",
        "state",
        "measured_at AS valid_from",
        "valid_to",
        "risk_score AS opening_risk_score",
    )
