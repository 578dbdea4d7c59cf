"""Queries that replay stored feeds through the streaming jobs and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import run_concurrently
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path
from botsieve.streaming.accounts import LiveReviewQueue, ScoredLog
from botsieve.streaming.content import PostBursts, ReportAlerts, ReportedPosts
from botsieve.streaming.job import StreamJob
from botsieve.streaming.logins import (
    FailedLoginWindows,
    LocationHops,
    LoginsByTier,
    SharedAddresses,
)

_CLIENT_COLUMNS = ("device_id", "user_agent")


def stream_score_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of all account updates, each scored on arrival."""
    tables = PlatformTables(spark, folder)
    return tables.after_updates(_create_stream_job(ScoredLog, tables, "user_updates"))


def stream_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live review queue after the last update."""
    tables = PlatformTables(spark, folder)
    return tables.after_updates(
        _create_stream_job(LiveReviewQueue, tables, "user_updates")
    )


def stream_failed_login_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven-day sliding windows in which an account had more than five failed logins."""
    tables = PlatformTables(spark, folder)
    return (
        _create_stream_job(FailedLoginWindows, tables, "login_events")
        .catch_up(tables.replayed("login_events"))
        .result()
    )


def stream_shared_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (IP address, day) pairs with logins from three or more accounts."""
    tables = PlatformTables(spark, folder)
    logins = tables.replayed("login_events", without=_CLIENT_COLUMNS)
    return (
        _create_stream_job(SharedAddresses, tables, "login_events")
        .catch_up(logins)
        .result()
    )


def stream_location_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each location change after an account's fifth in 30 days."""
    tables = PlatformTables(spark, folder)
    logins = tables.replayed("login_events", without=_CLIENT_COLUMNS)
    return (
        _create_stream_job(LocationHops, tables, "login_events")
        .catch_up(logins)
        .result()
    )


def stream_logins_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of login attempts, successes and failures by account tier."""
    tables = PlatformTables(spark, folder)
    scored_df, logins = run_concurrently(
        spark,
        lambda: tables.stored_scores.rows,
        lambda: tables.replayed("login_events", without=_CLIENT_COLUMNS),
    )
    return (
        _create_stream_job(LoginsByTier, tables, "login_events", scored=scored_df)
        .catch_up(logins)
        .result()
    )


def stream_post_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions with more than 20 posts, where a gap of over ten minutes ends a session."""
    tables = PlatformTables(spark, folder)
    posts = tables.replayed("post_events", without=("body",))
    return (
        _create_stream_job(PostBursts, tables, "post_events").catch_up(posts).result()
    )


def stream_report_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each account's third community report, enriched with its known risk."""
    tables = PlatformTables(spark, folder)
    scored_df, reports = run_concurrently(
        spark,
        lambda: tables.stored_scores.rows,
        lambda: tables.replayed("abuse_reports", without=("details",)),
    )
    return (
        _create_stream_job(ReportAlerts, tables, "abuse_reports", scored=scored_df)
        .catch_up(reports)
        .result()
    )


def stream_reported_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report filed within a day of its post, joined with the post's text."""
    tables = PlatformTables(spark, folder)
    posts, reports = run_concurrently(
        spark,
        lambda: tables.replayed("post_events"),
        lambda: tables.replayed("abuse_reports", without=("details",)),
    )
    return (
        _create_stream_job(ReportedPosts, tables, "post_events")
        .catch_up(posts, reports)
        .result()
    )


def _create_stream_job(
    kind: type[StreamJob], tables: PlatformTables, feed_name: str, **inputs: DataFrame
) -> StreamJob:
    folder = new_scratch_path(tables.spark, "stream")
    return kind(
        tables.spark,
        folder,
        state_partitions=tables.state_partitions(feed_name),
        **inputs,
    )
