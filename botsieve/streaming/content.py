"""Streaming jobs that monitor posts and abuse reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.clock import add_micros
from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.operators.abuse import PROMPT_REPORT_WINDOW, join_reports_to_posts
from botsieve.operators.posts import (
    SESSION_GAP,
    filter_burst_sessions,
    merge_sessions,
    aggregate_posting_spans,
)
from botsieve.operators.scoring import aggregate_account_risk
from botsieve.rules import FREQUENTLY_REPORTED
from botsieve.sources.incremental import BatchKeys
from botsieve.sources.scratch import materialize
from botsieve.streaming.job import StreamJob, is_within_lateness_limit

_ALERT_THRESHOLD = int(FREQUENTLY_REPORTED.threshold)

_SESSION_SCHEMA = {
    "user_id": "string",
    "burst_start": "timestamp",
    "burst_end": "timestamp",
    "post_count": "bigint",
}
_REPORT_COUNT_SCHEMA = {
    "user_id": "string",
    "report_count": "bigint",
    "earliest": "array<struct<reported_at: timestamp, report_id: bigint>>",
}
_ALERT_SCHEMA = {
    "user_id": "string",
    "alert_report_id": "bigint",
    "alert_at": "timestamp",
    "report_count": "bigint",
    "risk_score": "double",
}
# Store epoch microseconds to allow file skipping, since Parquet keeps no statistics for Spark's default timestamps.
_POST_OR_REPORT_SCHEMA = {
    "report_id": "bigint",
    "post_id": "bigint",
    "user_id": "string",
    "micros": "bigint",
    "reason": "string",
    "body": "string",
}
_MATCH_SCHEMA = {
    "report_id": "bigint",
    "post_id": "bigint",
    "user_id": "string",
    "posted_at": "timestamp",
    "reported_at": "timestamp",
    "seconds_to_report": "double",
    "reason": "string",
    "body": "string",
}


class PostBursts(StreamJob):
    """Detect bursts of continuous posting for each account.

    Spark's session windows are finalized once the watermark passes. This job stores sessions in a table instead,
    so a post of any age can extend a session or merge two. Superseded bursts are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._sessions = self._table(
            "sessions", _SESSION_SCHEMA, "user_id", "burst_start", timed_by="burst_end"
        )
        self._bursts = self._table(
            "bursts",
            {**_SESSION_SCHEMA, "is_extreme": "boolean"},
            "user_id",
            "burst_start",
        )

    def writers(self, posts_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        deduped_df = self._first_deliveries(
            posts_df.select("post_id", "user_id", "posted_at"), "posted_at", "post_id"
        )
        return {"bursts": self._each_batch(deduped_df, self._apply)}

    def result(self) -> DataFrame:
        return self._bursts.read()

    def _apply(self, posts_df: DataFrame, batch_no: int) -> None:
        cutoffs_df = posts_df.groupBy("user_id").agg(
            *aliased_columns(reach=add_micros("min(posted_at)", -SESSION_GAP))
        )
        min_cutoff_micros = posts_df.selectExpr(
            f"unix_micros(min(posted_at)) - {SESSION_GAP}"
        ).first()[0]
        recent_sessions_df = self._sessions.read(
            batch_no, BatchKeys(posts_df, "user_id"), since=min_cutoff_micros
        )
        affected_df = (
            recent_sessions_df.join(cutoffs_df, "user_id")
            .filter("burst_end >= reach")
            .drop("reach")
        )
        self._sessions.replace(
            affected_df,
            merge_sessions(affected_df.unionByName(aggregate_posting_spans(posts_df))),
            batch_no,
        )
        # Sessions only grow, so filtering the session changes by burst size captures every change to the bursts.
        self._bursts.upsert(
            filter_burst_sessions(self._sessions.changes(batch_no)),
            batch_no,
            remove_if="is_removal",
        )


class ReportAlerts(StreamJob):
    """Maintain an alert for each account with at least three reports, enriched with its stored risk score.

    Per-account state is bounded: only the report count and the three earliest reports are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, scored: DataFrame, **options):
        super().__init__(spark, folder, **options)
        self._risk = aggregate_account_risk(scored).select("user_id", "risk_score")
        self._tallies = self._table("tallies", _REPORT_COUNT_SCHEMA, "user_id")
        self._alerts = self._table("alerts", _ALERT_SCHEMA, "user_id")

    def writers(self, reports_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        self._risk = materialize(self._risk)
        events_df = reports_df.select("report_id", "user_id", "reported_at")
        return {
            "alerts": self._each_batch(
                self._first_deliveries(events_df, "reported_at", "report_id"),
                self._apply,
            )
        }

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, reports_df: DataFrame, batch_no: int) -> None:
        # Spark pushes the row_number limit down to each map task, so few rows per account are shuffled.
        earliest_reports_df = (
            with_columns(
                reports_df,
                place="row_number() OVER (PARTITION BY user_id ORDER BY reported_at, report_id)",
            )
            .filter(f"place <= {_ALERT_THRESHOLD}")
            .groupBy("user_id")
            .agg(
                *aliased_columns(firsts="collect_list(struct(reported_at, report_id))")
            )
        )
        report_counts_df = with_columns(
            reports_df.groupBy("user_id")
            .agg(*aliased_columns(added="count(*)"))
            .join(earliest_reports_df, "user_id")
            .join(
                self._tallies.read(batch_no, BatchKeys(reports_df, "user_id")),
                "user_id",
                "left",
            ),
            report_count="coalesce(report_count, 0) + added",
            earliest=f"slice(sort_array(concat(firsts, coalesce(earliest, array()))), 1, {_ALERT_THRESHOLD})",
        )
        self._tallies.upsert(report_counts_df, batch_no)

        trigger_report_expr = f"earliest[{_ALERT_THRESHOLD - 1}]"
        flagged_df = self._tallies.changes(batch_no).filter(
            f"report_count >= {_ALERT_THRESHOLD}"
        )
        alerts_df = with_columns(
            flagged_df,
            alert_report_id=f"{trigger_report_expr}.report_id",
            alert_at=f"{trigger_report_expr}.reported_at",
        )
        self._alerts.upsert(alerts_df.join(self._risk, "user_id", "left"), batch_no)


class ReportedPosts(StreamJob):
    """Match posts to reports filed within a day of posting, regardless of arrival order.

    Both streams are appended to one log, and each batch is joined with the log entries in the surrounding
    time range. Unlike a stream-stream join, this keeps post bodies out of the state store and can
    distribute the reports for a single post across many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._events = self._log("events", _POST_OR_REPORT_SCHEMA)
        self._matches = self._log("matches", _MATCH_SCHEMA)

    def writers(
        self, posts_df: DataFrame, reports_df: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        posts_df = posts_df.filter(is_within_lateness_limit("posted_at"))
        reports_df = reports_df.filter(
            f"{is_within_lateness_limit('reported_at')} AND post_id IS NOT NULL"
        )
        events_df = posts_df.selectExpr(
            "post_id", "user_id", "body", "posted_at AS at"
        ).unionByName(
            reports_df.selectExpr(
                "report_id", "post_id", "reason", "reported_at AS at"
            ),
            allowMissingColumns=True,
        )
        return {
            "matches": self._each_batch(
                self._first_deliveries(events_df, "at", "report_id", "post_id"),
                self._apply,
            )
        }

    def result(self) -> DataFrame:
        return self._matches.read()

    def _apply(self, events_df: DataFrame, batch_no: int) -> None:
        events_df = with_columns(events_df, micros="unix_micros(at)")
        self._events.append(events_df, batch_no)
        min_micros, max_micros = events_df.selectExpr(
            "min(micros)", "max(micros)"
        ).first()
        candidates_df = self._events.read_numbered(self._events.batches()).filter(
            f"micros BETWEEN {min_micros - PROMPT_REPORT_WINDOW} AND {max_micros + PROMPT_REPORT_WINDOW}"
        )
        posts_df = with_columns(
            candidates_df.filter("report_id IS NULL"),
            posted_at="timestamp_micros(micros)",
        )
        reports_df = with_columns(
            candidates_df.filter("report_id IS NOT NULL"),
            reported_at="timestamp_micros(micros)",
        )
        in_current_batch = f"batch_no = {batch_no}"
        new_report_matches_df = join_reports_to_posts(
            reports_df.filter(in_current_batch), posts_df
        )
        new_post_matches_df = join_reports_to_posts(
            reports_df.filter(f"NOT {in_current_batch}"),
            posts_df.filter(in_current_batch),
        )
        self._matches.append(new_report_matches_df.union(new_post_matches_df), batch_no)
