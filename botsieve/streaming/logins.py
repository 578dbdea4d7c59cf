"""Streaming jobs that monitor login events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.clock import period_start, add_micros, utc_date, utc_hour
from botsieve.functions.concurrency import run_concurrently
from botsieve.functions.expressions import aliased_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.addresses import HAS_ADDRESS, MIN_ACCOUNTS_PER_SHARED_IP
from botsieve.operators.logins import (
    FAILURE_WINDOW,
    LOCATED_LOGIN_COLUMNS,
    LOCATION_CHANGE_WINDOW,
    filter_located_logins,
    detect_location_hops,
)
from botsieve.operators.scoring import aggregate_account_risk
from botsieve.rules import FREQUENT_FAILED_LOGINS
from botsieve.sources.files import join_path
from botsieve.sources.incremental import BatchKeys
from botsieve.sources.schemas import LOGIN_EVENTS, to_ddl
from botsieve.sources.scratch import materialize
from botsieve.streaming.job import StreamJob, is_within_lateness_limit

_TRAFFIC_AGGREGATES = {
    "attempts": "count(*)",
    "successes": "count_if(succeeded)",
    "failures": "count_if(NOT succeeded)",
}

_HOURLY_TRAFFIC_SCHEMA = {
    "hour_start": "timestamp",
    "risk_tier": "string",
    **dict.fromkeys(_TRAFFIC_AGGREGATES, "bigint"),
}
_ADDRESS_DAY_SCHEMA = {
    "ip_address": "string",
    "login_date": "date",
    "account_count": "bigint",
    "login_count": "bigint",
}
_FAILED_LOGIN_WINDOW_SCHEMA = {
    "user_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "failed_logins": "bigint",
    "last_failed_at": "timestamp",
}
_LOCATED_LOGIN_SCHEMA = {name: LOGIN_EVENTS[name] for name in LOCATED_LOGIN_COLUMNS}
_PERIOD_START_EXPR = (
    f"unix_micros({period_start('attempted_at', LOCATION_CHANGE_WINDOW)})"
)
_LOCATION_HOP_SCHEMA = {
    "login_id": "bigint",
    "user_id": "string",
    "attempted_at": "timestamp",
    "from_place_id": "bigint",
    "to_place_id": "bigint",
    "location_changes": "bigint",
}


class FailedLoginWindows(StreamJob):
    """Evaluate the failed-login rule over seven-day sliding windows starting at each UTC midnight.

    A window is upserted as soon as it triggers the rule, and updated as more failures arrive. Attempts
    that exceed the lateness limit are routed to a side table instead.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._windows = self._table(
            "flagged_windows", _FAILED_LOGIN_WINDOW_SCHEMA, "user_id", "window_start"
        )
        self._late_path = join_path(folder, "too_late")

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        is_on_time = is_within_lateness_limit("attempted_at")
        failures = logins.filter(
            f"{is_on_time} AND NOT succeeded AND user_id IS NOT NULL"
        )
        flagged_windows = (
            self._first_deliveries(
                failures.select("login_id", "user_id", "attempted_at"),
                "attempted_at",
                "login_id",
            )
            .groupBy(
                "user_id",
                window("attempted_at", f"{FAILURE_WINDOW} microseconds", "1 day"),
            )
            .agg(
                *aliased_columns(
                    failed_logins="count(*)", last_failed_at="max(attempted_at)"
                )
            )
            .filter(FREQUENT_FAILED_LOGINS.sql)
            .selectExpr(
                "user_id",
                "window.start AS window_start",
                "window.end AS window_end",
                "failed_logins",
                "last_failed_at",
            )
        )
        late_logins = self._first_deliveries(
            logins.filter(f"NOT {is_on_time}"), "received_at", "login_id"
        )
        return {
            "windows": self._each_batch(flagged_windows, self._windows.upsert),
            "too_late": late_logins.writeStream.format("parquet").option(
                "path", self._late_path
            ),
        }

    def result(self) -> DataFrame:
        return self._windows.read()

    def too_late(self) -> DataFrame:
        """Return the deduplicated login attempts that exceeded the lateness limit."""
        return self.spark.read.schema(to_ddl(LOGIN_EVENTS)).parquet(self._late_path)


class SharedAddresses(StreamJob):
    """Detect IP addresses from which multiple accounts logged in on the same UTC day.

    State is keyed by address, day and account, and only an account's first login of the day increments the
    account count. This gives an exact distinct count without storing a busy gateway's accounts under one key.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._days = self._table(
            "address_days", _ADDRESS_DAY_SCHEMA, "ip_address", "login_date"
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        successes = logins.filter(
            f"succeeded AND user_id IS NOT NULL AND {HAS_ADDRESS}"
        )
        # Expand each event into a login row and an account row, so one deduplication serves both distinct counts.
        distinct_keys = (
            self._within_horizon(successes, "attempted_at")
            .select(
                "ip_address", "login_id", "user_id", window("attempted_at", "1 day")
            )
            .selectExpr(
                "ip_address",
                "window",
                "stack(2, login_id, NULL, NULL, user_id) AS (login, account)",
            )
            .dropDuplicates()
        )
        shared_ips = (
            distinct_keys.groupBy("ip_address", "window")
            .agg(
                *aliased_columns(
                    account_count="count(account)", login_count="count(login)"
                )
            )
            .filter(f"account_count >= {MIN_ACCOUNTS_PER_SHARED_IP}")
            .selectExpr(
                "ip_address",
                f"{utc_date('window.start')} AS login_date",
                "account_count",
                "login_count",
            )
        )
        return {"address_days": self._each_batch(shared_ips, self._days.upsert)}

    def result(self) -> DataFrame:
        return self._days.read()


class LocationHops(StreamJob):
    """Emit an alert for each location change that triggers the location rule for an account.

    A late login can create or invalidate subsequent hops. Each batch therefore recomputes its accounts from
    their earliest new login onward, with a 30-day lookback, and updates the stored alerts.
    Older logins are never rescanned: a small table holds each account's latest login per 30-day period.
    """

    remembers_ids = False

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._trail = self._table(
            "trail",
            _LOCATED_LOGIN_SCHEMA,
            "user_id",
            "login_id",
            timed_by="attempted_at",
        )
        self._period_ends = self._table(
            "period_ends",
            {**_LOCATED_LOGIN_SCHEMA, "slot": "bigint"},
            "user_id",
            "slot",
        )
        self._alerts = self._table(
            "alerts",
            _LOCATION_HOP_SCHEMA,
            "user_id",
            "login_id",
            timed_by="attempted_at",
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "alerts": self._each_batch(
                filter_located_logins(
                    logins.filter(is_within_lateness_limit("attempted_at"))
                ),
                self._apply,
            )
        }

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, logins: DataFrame, batch_no: int) -> None:
        # Only the trail table needs every login. The other steps use one aggregated row per account and period.
        periods = materialize(
            _get_latest_login_per_group(
                logins, _PERIOD_START_EXPR, changed_from="min(attempted_at)"
            )
        )
        batch_keys, since = run_concurrently(
            self.spark,
            lambda: BatchKeys(periods, "user_id"),
            lambda: periods.selectExpr(f"min(slot) - {LOCATION_CHANGE_WINDOW}").first()[
                0
            ],
        )
        history = materialize(
            self._record(logins, periods, batch_no, batch_keys, since)
        )
        account_grouping = SkewAwareGrouping.of(history, "user_id")
        earliest_changes = periods.groupBy("user_id").agg(
            *aliased_columns(changed_from="min(changed_from)")
        )

        # History is complete for the 30 days before an account's changed_from, so its hops are correct from then on.
        old_alerts, new_alerts = (
            account_grouping.join(alerts, earliest_changes).filter(
                "attempted_at >= changed_from"
            )
            for alerts in (
                self._alerts.read(batch_no, batch_keys, since),
                detect_location_hops(history, account_grouping),
            )
        )
        self._alerts.replace(old_alerts, new_alerts, batch_no)

    def _record(
        self,
        logins: DataFrame,
        periods: DataFrame,
        batch_no: int,
        batch_keys: BatchKeys,
        since: int,
    ) -> DataFrame:
        """Upsert a batch and return its accounts' logins from ``since`` onward, plus their latest per earlier period."""
        stored_period_ends = self._period_ends.read(batch_no, batch_keys)
        candidates = periods.unionByName(
            stored_period_ends.filter(f"slot > {since}"), allowMissingColumns=True
        )
        updated_period_ends = _get_latest_login_per_group(
            candidates, "slot", is_reached="any(changed_from IS NOT NULL)"
        ).filter("is_reached")
        run_concurrently(
            self.spark,
            lambda: self._trail.upsert(
                _get_latest_login_per_group(logins, "login_id").drop("slot"), batch_no
            ),
            lambda: self._period_ends.upsert(updated_period_ends, batch_no),
        )
        return self._trail.read(touched=batch_keys, since=since).unionByName(
            stored_period_ends.filter(f"slot < {since}").drop("slot")
        )


class LoginsByTier(StreamJob):
    """Aggregate hourly login traffic by account risk tier, looked up from a static scored table."""

    def __init__(self, spark: SparkSession, folder: str, scored: DataFrame, **options):
        super().__init__(spark, folder, **options)
        self._tiers = aggregate_account_risk(scored, self.rules).select(
            "user_id", "risk_tier"
        )
        self._hours = self._table(
            "hours", _HOURLY_TRAFFIC_SCHEMA, "hour_start", "risk_tier"
        )

    def writers(self, logins: DataFrame) -> Mapping[str, DataStreamWriter]:
        self._tiers = materialize(self._tiers)
        attempts = logins.select("login_id", "user_id", "attempted_at", "succeeded")
        return {
            "hours": self._each_batch(
                self._first_deliveries(attempts, "attempted_at", "login_id"),
                self._apply,
            )
        }

    def result(self) -> DataFrame:
        return self._hours.read()

    def _apply(self, attempts: DataFrame, batch_no: int) -> None:
        # Pre-aggregate by account and hour to avoid hot keys in the risk tier join.
        batch_counts = (
            attempts.groupBy(
                "user_id", *aliased_columns(hour_start=utc_hour("attempted_at"))
            )
            .agg(*aliased_columns(**_TRAFFIC_AGGREGATES))
            .join(self._tiers, "user_id", "left")
            .selectExpr(
                "hour_start",
                "coalesce(risk_tier, 'Unscored') AS risk_tier",
                *_TRAFFIC_AGGREGATES,
                "true AS is_new",
            )
        )
        totals = (
            batch_counts.unionByName(
                self._hours.read(before=batch_no), allowMissingColumns=True
            )
            .groupBy(*self._hours.keys)
            .agg(
                *aliased_columns(
                    **{name: f"sum({name})" for name in _TRAFFIC_AGGREGATES},
                    is_new="any(is_new)",
                )
            )
        )
        self._hours.upsert(totals.filter("is_new"), batch_no)


def _get_latest_login_per_group(
    logins: DataFrame, group_expr: str, **aggregates: str
) -> DataFrame:
    """Return the latest login per account and ``group_expr`` value, with any extra aggregates over each group."""
    return (
        logins.groupBy("user_id", *aliased_columns(slot=group_expr))
        .agg(
            *aliased_columns(
                login="max(struct(attempted_at, login_id, place_id))", **aggregates
            )
        )
        .select("user_id", "slot", "login.*", *aggregates)
    )
