"""Intermediate results of each cleaning and scoring step.

These queries trace an unexpected score back to the step that caused it, without writing any job output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import cleaning, generator, scoring
from botsieve.queries.inputs import PlatformTables
from botsieve.rules import STANDARD_RULES
from botsieve.sources.scratch import new_scratch_path
from botsieve.sources.tables import CSV, write_table


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the snapshot through CSV, keeping duplicates and writing missing values as empty fields."""
    return write_table(
        cleaning.normalize_missing_values(PlatformTables(spark, folder)["raw_users"]),
        new_scratch_path(spark, "export"),
        CSV,
    )


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Set a further 3% of the values in commonly missing metrics to null, to test the rules' null handling."""
    return generator.inject_missing_values(
        cleaning.normalize_missing_values(PlatformTables(spark, folder)["raw_users"])
    )


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the snapshot's missing values to null and drop exact duplicate rows."""
    return cleaning.deduplicate_accounts(PlatformTables(spark, folder)["raw_users"])


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each missing metric in the deduplicated rows with its exact median."""
    tables = PlatformTables(spark, folder)
    return cleaning.fill_missing(tables.distinct, tables.medians)


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cap outliers in the imputed rows at their upper bounds."""
    return cleaning.cap_outliers(impute_median(spark, folder))


def clamp_range(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp profile completeness in the capped rows to [0, 1]."""
    return cleaning.clamp_completeness(cap_outliers(spark, folder))


def coerce_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate ages and counts in the clamped rows to integers."""
    return cleaning.truncate_counts(clamp_range(spark, folder))


def follower_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned row's follower ratio with its follower and following counts."""
    return PlatformTables(spark, folder).clean.select(
        "user_id", "followers", "following", "ff_ratio"
    )


def high_login_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's login rate, flagged if above 10 per day."""
    return _select_signal_with_evidence(spark, folder, "high_login_freq")


def new_high_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's age and posting rate, flagged if under 60 days old with over 20 posts per day."""
    return _select_signal_with_evidence(spark, folder, "new_high_activity")


def extreme_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's posting rate, flagged if above 100 per day."""
    return _select_signal_with_evidence(spark, folder, "extreme_posts")


def low_ff_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's follower ratio, flagged if below 0.1."""
    return _select_signal_with_evidence(spark, folder, "low_ff_ratio")


def location_hopping(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's location change count, flagged if above 5."""
    return _select_signal_with_evidence(spark, folder, "location_hopping")


def failed_login_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's failed login count, flagged if above 5."""
    return _select_signal_with_evidence(spark, folder, "failed_login_flag")


def community_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's community report count, flagged if 3 or more."""
    return _select_signal_with_evidence(spark, folder, "community_reported")


def incomplete_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's profile completeness, flagged if below 0.4."""
    return _select_signal_with_evidence(spark, folder, "incomplete_profile")


def apply_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows with all eight signal flags, before weighting."""
    return scoring.add_signals(PlatformTables(spark, folder).clean)


def raw_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's signal flags and their weighted sum."""
    return PlatformTables(spark, folder).scored.select(
        "user_id", *STANDARD_RULES.signals, "raw_score"
    )


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's raw score and the corresponding 0-100 risk score."""
    return PlatformTables(spark, folder).scored.select(
        "user_id", "raw_score", "risk_score"
    )


def signals_triggered(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's signal flags and the number of signals triggered."""
    return PlatformTables(spark, folder).scored.select(
        "user_id", *STANDARD_RULES.signals, "signals_triggered"
    )


def risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's risk score and tier."""
    return PlatformTables(spark, folder).scored.select(
        "user_id", "risk_score", "risk_tier"
    )


def _select_signal_with_evidence(
    spark: SparkSession, folder: str, signal: str
) -> DataFrame:
    evidence_columns = [
        column
        for condition in STANDARD_RULES[signal].conditions
        for column in condition.reads
    ]
    return apply_signals(spark, folder).select("user_id", *evidence_columns, signal)
