"""Detect abuse patterns in the post log. Redelivered posts are counted only once in every check.

Jobs that run several checks on the same log can pass in precomputed inputs: ``hot_posters`` (the log's
:class:`SkewAwareGrouping` by ``user_id``) and the materialized outputs of :func:`aggregate_authors_by_text`
and :func:`aggregate_authors_by_host`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.clock import DAY, MINUTE, micros_between, period_start, utc_hour
from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.sieve import apply_bloom_filter
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.reports import FIRST_MONTH
from botsieve.operators.scoring import get_high_risk_ids
from botsieve.rules import FREQUENT_POSTING, EXTREME_POSTING
from botsieve.sources.scratch import materialize

# A posting session ends after an inactivity gap longer than this.
SESSION_GAP = 10 * MINUTE

_NORMALIZED_TEXT = r"trim(regexp_replace(lower(body), '[ \\t\\r\\n]+', ' '))"
# Captures the URL host, skipping any userinfo prefix used to spoof another site.
_LINK_HOST_PATTERN = r"https?://(?:[^ \t\r\n/?#]*@)?([\p{L}\p{N}.-]*[\p{L}\p{N}])"


def first_month_bursts(
    posts: DataFrame,
    profiles: DataFrame,
    *,
    hot_posters: SkewAwareGrouping | None = None,
) -> DataFrame:
    """Find accounts with a high-volume posting day in their first month. Days are measured from sign-up."""
    post_events = posts.select("post_id", "user_id", "posted_at")
    user_grouping = hot_posters or SkewAwareGrouping.of(post_events, "user_id")
    posts_with_signup = user_grouping.join(
        post_events.distinct(), profiles.select("user_id", "created_at")
    )
    daily_counts = (
        with_columns(
            posts_with_signup,
            account_age_days=f"{micros_between('created_at', 'posted_at')} DIV {DAY}",
        )
        .filter(f"posted_at >= created_at AND {FIRST_MONTH.sql}")
        .groupBy("user_id", "account_age_days")
        .agg(*aliased_columns(posts_per_day="count(*)"))
    )
    return (
        daily_counts.groupBy("user_id")
        .agg(
            *aliased_columns(
                first_burst_day=f"int(min(IF({FREQUENT_POSTING.sql}, account_age_days, NULL)))",
                burst_days=f"count_if({FREQUENT_POSTING.sql})",
                peak_posts="max(posts_per_day)",
                first_month_posts="sum(posts_per_day)",
            )
        )
        .filter("burst_days > 0")
    )


def coordinated_posts(
    posts: DataFrame,
    scored: DataFrame,
    min_accounts: int = 3,
    *,
    text_authors: DataFrame | None = None,
    hot_posters: SkewAwareGrouping | None = None,
) -> DataFrame:
    """Find texts posted by multiple accounts in the same clock hour, after normalizing case and whitespace.

    The aggregations shuffle a SHA-256 digest instead of the full text. The text is joined back from a
    representative post only for groups that meet the threshold.
    """
    authors = aggregate_authors_by_text(posts) if text_authors is None else text_authors
    user_grouping = hot_posters or SkewAwareGrouping.of(posts, "user_id")
    campaigns = materialize(
        user_grouping.join(authors, get_high_risk_ids(scored), "left")
        .groupBy("digest", "hour_start")
        .agg(
            *aliased_columns(
                account_count="count(*)",
                post_count="sum(posts)",
                high_risk_accounts="count(is_high)",
                post_id="min(post_id)",
            )
        )
        .filter(f"account_count >= {min_accounts}")
    )
    bodies = apply_bloom_filter(
        posts.select("post_id", "body"), campaigns, "post_id"
    ).distinct()
    return campaigns.join(bodies, "post_id").selectExpr(
        f"{_NORMALIZED_TEXT} AS normalized_text",
        "hour_start",
        "account_count",
        "post_count",
        "high_risk_accounts",
    )


def aggregate_authors_by_text(posts: DataFrame) -> DataFrame:
    """Return the post count and a representative post ID per text digest, clock hour and account."""
    return (
        _hash_posts(posts)
        .distinct()
        .groupBy("digest", "hour_start", "user_id")
        .agg(*aliased_columns(posts="count(*)", post_id="min(post_id)"))
    )


def find_coordinated_authors(
    text_authors: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return user IDs from :func:`aggregate_authors_by_text` matching the stored :func:`coordinated_posts` output."""
    campaign_keys = campaigns.selectExpr(
        "hour_start", f"{_sha256_sql('normalized_text')} AS digest"
    )
    return text_authors.join(
        campaign_keys, ["digest", "hour_start"], "left_semi"
    ).select("user_id")


def _hash_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(r"body RLIKE '[^ \\t\\r\\n]'").selectExpr(
        "post_id",
        "user_id",
        f"{utc_hour('posted_at')} AS hour_start",
        f"{_sha256_sql(_NORMALIZED_TEXT)} AS digest",
    )


def _sha256_sql(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256))"


def link_campaigns(
    posts: DataFrame,
    scored: DataFrame,
    min_accounts: int = 3,
    *,
    link_authors: DataFrame | None = None,
    hot_posters: SkewAwareGrouping | None = None,
) -> DataFrame:
    """Find hosts linked by multiple accounts and count the High-risk accounts for each host.

    A bot farm can vary its text and spread posts over several days, but it still links to the same site.
    """
    authors = aggregate_authors_by_host(posts) if link_authors is None else link_authors
    user_grouping = hot_posters or SkewAwareGrouping.of(posts, "user_id")
    return (
        user_grouping.join(authors, get_high_risk_ids(scored), "left")
        .groupBy("host")
        .agg(
            *aliased_columns(
                account_count="count(*)",
                post_count="sum(posts)",
                high_risk_accounts="count(is_high)",
                first_posted_at="min(first)",
                last_posted_at="max(last)",
            )
        )
        .filter(f"account_count >= {min_accounts}")
    )


def aggregate_authors_by_host(posts: DataFrame) -> DataFrame:
    """Return the post count and the first and last post timestamps per linked host and account."""
    return (
        _extract_link_hosts(posts)
        .distinct()
        .groupBy("host", "user_id")
        .agg(
            *aliased_columns(
                posts="count(*)", first="min(posted_at)", last="max(posted_at)"
            )
        )
    )


def find_link_campaign_authors(
    link_authors: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return user IDs from :func:`aggregate_authors_by_host` matching the stored :func:`link_campaigns` output."""
    return link_authors.join(campaigns, "host", "left_semi").select("user_id")


def _extract_link_hosts(posts: DataFrame) -> DataFrame:
    hosts_expr = (
        f"array_distinct(regexp_extract_all(lower(body), r'{_LINK_HOST_PATTERN}', 1))"
    )
    posts_with_links = posts.filter("contains(body, '://')")
    return posts_with_links.selectExpr(
        "post_id", "user_id", "posted_at", f"explode({hosts_expr}) AS host"
    )


def aggregate_posting_spans(posts: DataFrame) -> DataFrame:
    """Aggregate already deduplicated posts by account and tumbling window of length ``SESSION_GAP``.

    Posts in the same window always belong to the same session. Each account has at most 144 spans per day
    regardless of post volume, which bounds the window partition size in :func:`merge_sessions`.
    """
    return (
        posts.groupBy(
            "user_id", *aliased_columns(interval=period_start("posted_at", SESSION_GAP))
        )
        .agg(
            *aliased_columns(
                burst_start="min(posted_at)",
                burst_end="max(posted_at)",
                post_count="count(*)",
            )
        )
        .drop("interval")
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each account's spans or existing sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window_prefix = "PARTITION BY user_id ORDER BY burst_start, burst_end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_expr = micros_between(
        f"max(burst_end) OVER ({window_prefix} 1 PRECEDING)", "burst_start"
    )
    flagged_spans = with_columns(spans, starts_session=f"{gap_expr} > {SESSION_GAP}")
    return (
        with_columns(
            flagged_spans,
            session_no=f"count_if(starts_session) OVER ({window_prefix} CURRENT ROW)",
        )
        .groupBy("user_id", "session_no")
        .agg(
            *aliased_columns(
                burst_start="min(burst_start)",
                burst_end="max(burst_end)",
                post_count="sum(post_count)",
            )
        )
        .drop("session_no")
    )


def filter_burst_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions whose post count exceeds the daily posting threshold."""
    burst_sessions = sessions.filter(f"post_count > {FREQUENT_POSTING.threshold}")
    return with_columns(
        burst_sessions, is_extreme=f"post_count > {EXTREME_POSTING.threshold}"
    )
