"""Analyze community abuse reports by reporter and reported post."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.clock import DAY, SECOND, micros_between
from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import get_high_risk_ids
from botsieve.rules import FREQUENTLY_REPORTED

# A post is shown to moderators if it is reported within this window after posting.
PROMPT_REPORT_WINDOW = DAY


def report_sources(reports: DataFrame, scored: DataFrame) -> DataFrame:
    """Check whether frequently reported accounts have enough distinct reporters, excluding self and High-risk ones."""
    reporter_counts_df = (
        reports.select("report_id", "user_id", "reporter_id")
        .distinct()
        .groupBy("user_id", "reporter_id")
        .count()
    )
    accounts_df = (
        SkewAwareGrouping.of(reports, "reporter_id")
        .join(reporter_counts_df, get_high_risk_ids(scored, "reporter_id"), "left")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                report_count="sum(count)",
                anonymous_reports="sum(IF(reporter_id IS NULL, count, 0))",
                reporter_count="count_if(reporter_id <> user_id)",
                high_risk_reporters="count_if(reporter_id <> user_id AND is_high)",
            )
        )
        .filter(f"report_count >= {FREQUENTLY_REPORTED.threshold}")
    )
    return with_columns(
        accounts_df,
        signal_holds=f"reporter_count - high_risk_reporters >= {FREQUENTLY_REPORTED.threshold}",
    )


def join_reports_to_posts(reports: DataFrame, posts: DataFrame) -> DataFrame:
    """Join reports filed within ``PROMPT_REPORT_WINDOW`` to their posts. Both inputs must be deduplicated."""
    delay_expr = micros_between("posted_at", "reported_at")
    post_reports_df = reports.select(
        "report_id", "post_id", "reported_at", "reason"
    ).filter("post_id IS NOT NULL")
    return (
        SkewAwareGrouping.of(post_reports_df, "post_id")
        .join(post_reports_df, posts.select("post_id", "user_id", "posted_at", "body"))
        .filter(f"{delay_expr} BETWEEN 0 AND {PROMPT_REPORT_WINDOW}")
        .selectExpr(
            "report_id",
            "post_id",
            "user_id",
            "posted_at",
            "reported_at",
            f"{delay_expr} / {SECOND} AS seconds_to_report",
            "reason",
            "body",
        )
    )
