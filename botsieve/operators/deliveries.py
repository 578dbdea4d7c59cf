"""Audit the delivery latency and ordering of the event feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from botsieve.functions.clock import HOUR, SECOND, micros_between, utc_date
from botsieve.functions.expressions import aliased_columns, union_all, text
from botsieve.functions.ordered import (
    group_sum,
    with_window_columns,
    running_max,
    running_sum,
)
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.sources.scratch import materialize

# Jobs that alert on recent behaviour ignore events whose delivery delay exceeds this limit.
LATENESS_LIMIT = 72 * HOUR

# Feed name -> (event ID column, event time column).
FEEDS = {
    "user_updates": ("update_id", "measured_at"),
    "login_events": ("login_id", "attempted_at"),
    "post_events": ("post_id", "posted_at"),
    "abuse_reports": ("report_id", "reported_at"),
}

_EVENT_COLUMNS = ("feed_name", "event_id", "happened_at", "user_id", "received_at")


def delivery_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize duplicate, early, late and out-of-order events per feed and UTC arrival date.

    Also computes exact delay percentiles, which show how long a stream must wait before a day's results are final.
    An event is out of order if an event of the same account with a later event time arrived before it.
    """
    events = materialize(
        union_all(_normalize_feed(name, feed) for name, feed in feeds.items())
        .groupBy(*_EVENT_COLUMNS)
        .count()
    )
    arrivals = with_window_columns(
        events,
        SkewAwareGrouping.of(events, "feed_name", "user_id"),
        ["received_at", "happened_at", "event_id"],
        latest_before=running_max("happened_at"),
    )
    delay_expr = micros_between("happened_at", "received_at")
    delay_counts = materialize(
        arrivals.groupBy(
            "feed_name",
            *aliased_columns(received_date=utc_date("received_at"), delay=delay_expr),
        ).agg(
            *aliased_columns(
                deliveries="sum(count)",
                events="count(*)",
                overtaken="count_if(user_id IS NOT NULL AND latest_before > happened_at)",
            )
        )
    )
    daily_grouping = SkewAwareGrouping.of(delay_counts, "feed_name", "received_date")
    return (
        with_window_columns(
            delay_counts,
            daily_grouping,
            ["delay"],
            up_to=running_sum("events"),
            total=group_sum("events"),
        )
        .groupBy(*daily_grouping.keys)
        .agg(
            *aliased_columns(
                delivered_rows="sum(deliveries)",
                event_count="sum(events)",
                early_events="sum(IF(delay < 0, events, 0))",
                too_late_events=f"sum(IF(delay > {LATENESS_LIMIT}, events, 0))",
                out_of_order_events="sum(overtaken)",
                p50_delay_seconds=f"min(IF(100 * up_to >= 50 * total, delay, NULL)) / {SECOND}",
                p99_delay_seconds=f"min(IF(100 * up_to >= 99 * total, delay, NULL)) / {SECOND}",
                max_delay_seconds=f"max(delay) / {SECOND}",
            )
        )
    )


def _normalize_feed(name: str, feed: DataFrame) -> DataFrame:
    return feed.selectExpr(text(name), *FEEDS[name], "user_id", "received_at").toDF(
        *_EVENT_COLUMNS
    )
