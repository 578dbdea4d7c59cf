"""Queries that track accounts over time: the change feed, tier history and review verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import activity, changes, history, verdicts
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path
from botsieve.streaming.accounts import CurrentAccounts, CurrentScores, TierHistory


def merge_account_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored raw table after incrementally merging the change feed into it."""
    return PlatformTables(spark, folder).after_updates(
        CurrentAccounts(spark, new_scratch_path(spark, "accounts"))
    )


def incremental_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored scored table after incrementally rescoring the changed accounts."""
    return PlatformTables(spark, folder).after_updates(
        CurrentScores(spark, new_scratch_path(spark, "scores"))
    )


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's stored tier intervals after processing the full change feed."""
    return PlatformTables(spark, folder).after_updates(
        TierHistory(spark, new_scratch_path(spark, "history"))
    )


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account transitions between tiers since the snapshot."""
    tables = PlatformTables(spark, folder)
    return changes.tier_migration(tables.scored, tables.scored_updates)


def weekly_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return tier counts and signal frequencies as of the end of each week."""
    tables = PlatformTables(spark, folder)
    return changes.weekly_risk_trend(tables.scored, tables.scored_updates)


def measure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's distribution drift since the snapshot."""
    tables = PlatformTables(spark, folder)
    return changes.measure_drift(tables.scored, tables.scored_updates)


def signup_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sign-ups, their current High-risk share, and surges relative to the previous four weeks."""
    tables = PlatformTables(spark, folder)
    risk_df = changes.compare_risk_scores(tables.scored, tables.scored_updates)
    return activity.signup_time_series(
        tables["user_profiles"],
        risk_df.selectExpr("user_id", "new_score AS risk_score"),
    )


def review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the High-tier accounts without a decisive verdict, ranked by review priority."""
    tables = PlatformTables(spark, folder)
    return verdicts.review_backlog(tables.scored, tables["review_verdicts"])


def review_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return verdicts grouped by week and by the account's tier at the time of the verdict."""
    tables = PlatformTables(spark, folder)
    observations_df = history.build_snapshot_observations(tables.scored).unionByName(
        history.build_update_observations(tables.scored_updates)
    )
    return verdicts.review_outcomes(observations_df, tables["review_verdicts"])
