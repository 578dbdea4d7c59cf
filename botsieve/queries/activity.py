"""Queries that compute metrics and detect abuse patterns directly from the activity logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import abuse, addresses, deliveries, logins, posts, takeovers
from botsieve.operators.activity import ActivityLogs
from botsieve.plans.accounts import run_activity_scoring
from botsieve.plans.addresses import run_address_sketching
from botsieve.plans.cases import ActivityReview
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path

# Default reference timestamp for point-in-time metrics.
DEFAULT_AS_OF = datetime(2025, 4, 7, tzinfo=UTC)


def login_measures(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's login rate, recent failures and location changes, and latest IP address."""
    return logins.compute_login_measures(
        PlatformTables(spark, folder)["login_events"], as_of
    )


def accounts_from_activity(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a scored account table built from profiles and logs, without a snapshot."""
    return run_activity_scoring(
        ActivityLogs.read(spark, folder), as_of, new_scratch_path(spark, "activity")
    )


def failed_login_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with over five failed logins in any seven-day window, and their next successful login time."""
    return logins.failed_login_peaks(PlatformTables(spark, folder)["login_events"])


def credential_stuffing_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP addresses with failed logins against many accounts within an hour."""
    return logins.detect_credential_stuffing(
        PlatformTables(spark, folder)["login_events"]
    )


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logins that imply an impossible travel speed since the previous login."""
    tables = PlatformTables(spark, folder)
    return logins.impossible_travel(tables["login_events"], tables["places"])


def login_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regularity of the intervals between login attempts for each high-activity account-day."""
    return logins.compute_login_regularity(
        PlatformTables(spark, folder)["login_events"]
    )


def approx_accounts_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct account count per IP address, using only stored daily sketches."""
    sketches = run_address_sketching(
        PlatformTables(spark, folder)["login_events"],
        new_scratch_path(spark, "sketches"),
    )
    return addresses.estimate_accounts_per_ip(sketches)


def first_month_post_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with more than 20 posts on any one of their first 30 days."""
    tables = PlatformTables(spark, folder)
    return posts.first_month_bursts(tables["post_events"], tables["user_profiles"])


def coordinated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the texts posted by three or more accounts within one hour."""
    tables = PlatformTables(spark, folder)
    return posts.coordinated_posts(tables["post_events"], tables.scored)


def link_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the web hosts linked to by three or more accounts, with the risk of those accounts."""
    tables = PlatformTables(spark, folder)
    return posts.link_campaigns(tables["post_events"], tables.scored)


def bulk_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP addresses with five or more sign-ups within 24 hours, flagging account farms."""
    tables = PlatformTables(spark, folder)
    return addresses.bulk_signups(tables["user_profiles"], tables.scored)


def report_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return a summary of the reporters for each frequently reported account."""
    tables = PlatformTables(spark, folder)
    return abuse.report_sources(tables["abuse_reports"], tables.scored)


def account_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new-device logins from attacking IP addresses, with the posting activity until the owner returned."""
    tables = PlatformTables(spark, folder)
    return takeovers.detect_account_takeovers(
        tables["login_events"], tables["post_events"]
    )


def feed_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate, late and out-of-order deliveries per feed and day."""
    tables = PlatformTables(spark, folder)
    return deliveries.delivery_audit({feed: tables[feed] for feed in deliveries.FEEDS})


def activity_review_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the case file for each account flagged by a log check, as written by the activity review."""
    return ActivityReview(spark, folder, new_scratch_path(spark, "cases")).run()
