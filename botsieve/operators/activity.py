"""Account tables and trends built from profiles and activity logs rather than from a snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.clock import DAY, timestamp_literal, micros_between, utc_date
from botsieve.functions.expressions import (
    aliased_columns,
    explode_records,
    with_columns,
)
from botsieve.graph.edges import follow_edges
from botsieve.operators.logins import compute_login_measures
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import PROFILE_FIELDS
from botsieve.sources.tables import read_platform_table


@dataclass(frozen=True)
class ActivityLogs:
    """The platform's source tables for account profiles and activity."""

    profiles: DataFrame
    logins: DataFrame
    posts: DataFrame
    follows: DataFrame
    reports: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_path: str) -> ActivityLogs:
        """Read the activity logs from the platform tables under ``base_path``."""
        table_names = (
            "user_profiles",
            "login_events",
            "post_events",
            "follow_edges",
            "abuse_reports",
        )
        return cls(
            *(read_platform_table(spark, base_path, name) for name in table_names)
        )


def compute_account_measures(logs: ActivityLogs, as_of: datetime) -> DataFrame:
    """Compute raw, unlabelled account metrics at ``as_of``, with one row per profile that existed at that time.

    Each log is pre-aggregated to one row per account, so the joins have no hot keys.
    """
    cutoff = timestamp_literal(as_of)
    populated_count_expr = " + ".join(
        rf"IF({field} RLIKE '[^ \\t\\r\\n]', 1, 0)" for field in PROFILE_FIELDS
    )
    accounts_df = logs.profiles.filter(
        f"created_at IS NULL OR created_at < {cutoff}"
    ).selectExpr(
        "user_id",
        f"{micros_between('created_at', cutoff)} DIV {DAY} AS account_age_days",
        f"({populated_count_expr}) / {len(PROFILE_FIELDS)} AS profile_completeness",
    )
    post_rates_df = (
        logs.posts.filter(f"posted_at < {cutoff}")
        .selectExpr("post_id", "user_id", f"{utc_date('posted_at')} AS day")
        .distinct()
        .groupBy("user_id")
        .agg(*aliased_columns(posts_per_day="count(*) / count(DISTINCT day)"))
    )
    endpoints_expr = explode_records(
        [
            {"user_id": "dst", "is_followed": "true"},
            {"user_id": "src", "is_followed": "false"},
        ]
    )
    follow_counts_df = (
        follow_edges(
            logs.follows.filter(f"followed_at IS NULL OR followed_at < {cutoff}")
        )
        .selectExpr(endpoints_expr)
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                followers="count_if(is_followed)", following="count_if(NOT is_followed)"
            )
        )
    )
    report_counts_df = (
        logs.reports.filter(f"reported_at < {cutoff}")
        .groupBy("user_id")
        .agg(*aliased_columns(reports="count(DISTINCT report_id)"))
    )
    for metrics_df in (
        compute_login_measures(logs.logins, as_of),
        post_rates_df,
        follow_counts_df,
        report_counts_df,
    ):
        accounts_df = accounts_df.join(metrics_df, "user_id", "left")
    return accounts_df.selectExpr(
        "user_id",
        "account_age_days",
        "coalesce(posts_per_day, 0) AS posts_per_day",
        "coalesce(logins_per_day, 0) AS logins_per_day",
        "ip_address",
        "coalesce(location_changes, 0) AS location_changes",
        "double(coalesce(failed_logins, 0)) AS failed_logins",
        "coalesce(followers, 0) AS followers",
        "coalesce(following, 0) AS following",
        "coalesce(reports, 0) AS reports",
        "profile_completeness",
    )


def signup_time_series(
    profiles: DataFrame,
    risk_scores: DataFrame,
    baseline_days: int = 28,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Compute sign-ups per UTC day, their High-risk share, and their ratio to the trailing daily mean.

    ``risk_scores`` must have one ``risk_score`` per ``user_id``; a null score counts as unscored.
    """
    daily_df = (
        profiles.filter("created_at IS NOT NULL")
        .join(risk_scores, "user_id", "left")
        .groupBy(*aliased_columns(day=utc_date("created_at")))
        .agg(
            *aliased_columns(
                created="count(*)",
                scored="count(risk_score)",
                high=f"count_if({rules.is_high('risk_score')})",
            )
        )
    )
    # Explode each day so it also contributes to the trailing baseline of the following days.
    series_df = (
        with_columns(daily_df, days_later=f"explode(sequence(0, {baseline_days}))")
        .groupBy(*aliased_columns(signup_date="date_add(day, days_later)"))
        .agg(
            *aliased_columns(
                signups="sum(created) FILTER (WHERE days_later = 0)",
                scored_accounts="sum(scored) FILTER (WHERE days_later = 0)",
                high_risk_accounts="sum(high) FILTER (WHERE days_later = 0)",
                prior_daily_mean=f"sum(IF(days_later > 0, created, 0)) / {baseline_days}",
            )
        )
    )
    return series_df.filter("signups > 0").selectExpr(
        "signup_date",
        "signups",
        "scored_accounts",
        "high_risk_accounts",
        "try_divide(high_risk_accounts, scored_accounts) AS high_risk_share",
        "prior_daily_mean",
        "try_divide(signups, prior_daily_mean) AS surge_ratio",
    )
