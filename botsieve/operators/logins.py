"""Compute metrics and detect abuse patterns from login events. Redelivered attempts are always deduplicated.

Jobs that run several checks on the same events can reuse one :class:`SkewAwareGrouping` by ``user_id``
by passing it as ``hot_accounts``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from botsieve.functions.clock import (
    DAY,
    SECOND,
    timestamp_literal,
    micros_between,
    add_micros,
    utc_date,
    utc_hour,
)
from botsieve.functions.expressions import double, aliased_columns, with_columns
from botsieve.functions.ordered import (
    next_non_null,
    group_sum,
    with_window_columns,
    previous_non_null,
    running_sum,
    with_trailing_count,
)
from botsieve.functions.quantiles import median_of_ranked
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.addresses import HAS_ADDRESS
from botsieve.rules import (
    FREQUENT_LOGINS,
    FREQUENT_FAILED_LOGINS,
    FREQUENT_LOCATION_CHANGES,
)

# Lookback windows for the failed-login and location-change rules.
FAILURE_WINDOW = 7 * DAY
LOCATION_CHANGE_WINDOW = 30 * DAY

LOCATED_LOGIN_COLUMNS = ("login_id", "user_id", "attempted_at", "place_id")

_LOGIN_ORDER = ("attempted_at", "login_id")
_EARTH_RADIUS_KM = 6371


def compute_login_measures(logins: DataFrame, as_of: datetime) -> DataFrame:
    """Compute per-account login metrics from the attempts before ``as_of``.

    Returns logins per active day, recent failed logins and location changes, and the latest IP address
    seen on a successful login.
    """
    cutoff = timestamp_literal(as_of)
    prior_logins = logins.filter(f"user_id IS NOT NULL AND attempted_at < {cutoff}")
    address_expr = f"IF(succeeded AND {HAS_ADDRESS}, ip_address, NULL) AS address"
    attempts = prior_logins.selectExpr(
        "login_id", "user_id", "attempted_at", "succeeded", address_expr
    ).distinct()
    daily_stats = attempts.groupBy(
        "user_id", *aliased_columns(day=utc_date("attempted_at"))
    ).agg(
        *aliased_columns(
            successes="count_if(succeeded)",
            failures=f"count_if(NOT succeeded AND attempted_at >= {add_micros(cutoff, -FAILURE_WINDOW)})",
            last_seen="max(IF(address IS NULL, NULL, struct(attempted_at, login_id, address)))",
        )
    )
    account_stats = daily_stats.groupBy("user_id").agg(
        *aliased_columns(
            logins_per_day="coalesce(try_divide(sum(successes), count_if(successes > 0)), 0)",
            failed_logins="sum(failures)",
            ip_address="max(last_seen).address",
        )
    )
    recent_logins = filter_located_logins(
        prior_logins.filter(
            f"attempted_at >= {add_micros(cutoff, -LOCATION_CHANGE_WINDOW)}"
        )
    )
    location_change_counts = (
        _find_location_changes(
            recent_logins.distinct(), SkewAwareGrouping.of(recent_logins, "user_id")
        )
        .groupBy("user_id")
        .count()
    )
    return account_stats.join(location_change_counts, "user_id", "left").selectExpr(
        "user_id",
        "logins_per_day",
        "failed_logins",
        "coalesce(count, 0) AS location_changes",
        "ip_address",
    )


def failed_login_peaks(
    logins: DataFrame, *, hot_accounts: SkewAwareGrouping | None = None
) -> DataFrame:
    """Find accounts that ever triggered the failed-login rule, with their peak failures and next successful login."""
    attempts = logins.filter("user_id IS NOT NULL AND succeeded IS NOT NULL").select(
        "login_id", "user_id", "attempted_at", "succeeded"
    )
    timeline = with_trailing_count(
        attempts.distinct(),
        hot_accounts or SkewAwareGrouping.of(attempts, "user_id"),
        _LOGIN_ORDER,
        FAILURE_WINDOW,
        "failed_logins",
        counted="NOT succeeded",
        next_success=next_non_null("IF(succeeded, attempted_at, NULL)"),
    )
    return (
        timeline.filter(f"NOT succeeded AND {FREQUENT_FAILED_LOGINS.sql}")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                peak_failures="max(failed_logins)",
                peak_at="min_by(attempted_at, struct(-failed_logins, attempted_at))",
                first_crossed_at="min(attempted_at)",
                next_success_at="min(next_success)",
            )
        )
    )


def detect_credential_stuffing(
    logins: DataFrame, failed_accounts_threshold: int = 5
) -> DataFrame:
    """Find (IP address, hour) pairs with failed logins on more than ``failed_accounts_threshold`` accounts.

    Failures must also outnumber successes, to avoid flagging shared gateways.
    """
    attempts = (
        logins.filter(HAS_ADDRESS)
        .selectExpr(
            "login_id",
            "ip_address",
            f"{utc_hour('attempted_at')} AS hour_start",
            "user_id",
            "succeeded",
        )
        .distinct()
    )
    return (
        attempts.groupBy("ip_address", "hour_start", "user_id")
        .agg(
            *aliased_columns(
                failed="count_if(NOT succeeded)", entered="count_if(succeeded)"
            )
        )
        .groupBy("ip_address", "hour_start")
        .agg(
            *aliased_columns(
                failures="sum(failed)",
                successes="sum(entered)",
                accounts_failed="count_if(failed > 0 AND user_id IS NOT NULL)",
                accounts_entered="count_if(entered > 0 AND user_id IS NOT NULL)",
                unknown_name_failures="sum(IF(user_id IS NULL, failed, 0))",
            )
        )
        .filter(
            f"accounts_failed > {failed_accounts_threshold} AND failures > successes"
        )
    )


def impossible_travel(
    logins: DataFrame,
    places: DataFrame,
    further_than_km: float = 500,
    faster_than_kmh: float = 1000,
    *,
    hot_accounts: SkewAwareGrouping | None = None,
) -> DataFrame:
    """Find successful logins whose distance and implied speed from the account's previous one exceed the thresholds."""
    coordinates = places.filter(
        "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
    ).selectExpr("place_id", "radians(latitude) AS lat", "radians(longitude) AS lon")
    located_logins = filter_located_logins(logins)
    login_pairs = with_window_columns(
        SkewAwareGrouping.of(located_logins, "place_id").join(
            located_logins.distinct(), coordinates
        ),
        hot_accounts or SkewAwareGrouping.of(located_logins, "user_id"),
        _LOGIN_ORDER,
        origin=previous_non_null("struct(login_id, attempted_at, lat, lon)"),
    )
    haversine = "pow(sin((lat - origin.lat) / 2), 2) + cos(lat) * cos(origin.lat) * pow(sin((lon - origin.lon) / 2), 2)"
    return (
        login_pairs.filter("origin IS NOT NULL")
        .selectExpr(
            "login_id",
            "user_id",
            "attempted_at",
            "origin.login_id AS previous_login_id",
            f"{2 * _EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine})))) AS distance_km",
            f"{micros_between('origin.attempted_at', 'attempted_at')} / {SECOND} AS elapsed_seconds",
        )
        .filter(f"distance_km > {double(further_than_km)}")
        .filter(f"distance_km * 3600 > {double(faster_than_kmh)} * elapsed_seconds")
    )


def compute_login_regularity(logins: DataFrame) -> DataFrame:
    """Compute statistics on the time between attempts for each account and day above the frequent-login threshold.

    A low coefficient of variation suggests a script running on a timer.
    """
    attempts = logins.filter("user_id IS NOT NULL").selectExpr(
        "login_id",
        "user_id",
        f"{utc_date('attempted_at')} AS login_date",
        "attempted_at",
    )
    daily_grouping = SkewAwareGrouping.of(attempts, "user_id", "login_date")
    lagged_attempts = with_window_columns(
        attempts.distinct(),
        daily_grouping,
        _LOGIN_ORDER,
        before=previous_non_null("attempted_at"),
        attempts=group_sum("1"),
    )
    gaps = with_columns(
        lagged_attempts.filter(
            f"attempts > {FREQUENT_LOGINS.threshold} AND before IS NOT NULL"
        ),
        gap=micros_between("before", "attempted_at"),
    )
    return (
        with_window_columns(
            gaps, daily_grouping, ["gap", "login_id"], gap_no=running_sum("1")
        )
        .groupBy("user_id", "login_date", "attempts")
        .agg(
            *aliased_columns(
                mean_gap_seconds=f"avg(gap) / {SECOND}",
                median_gap_seconds=f"{median_of_ranked('gap', 'gap_no', 'attempts - 1')} / {SECOND}",
                gap_variation="try_divide(stddev_pop(gap), avg(gap))",
            )
        )
    )


def detect_location_hops(
    located_logins: DataFrame, account_grouping: SkewAwareGrouping
) -> DataFrame:
    """Return every location change that triggers the location-change rule.

    Expects the deduplicated output of :func:`filter_located_logins`.
    """
    location_changes = _find_location_changes(located_logins, account_grouping)
    return (
        with_trailing_count(
            location_changes,
            account_grouping,
            _LOGIN_ORDER,
            LOCATION_CHANGE_WINDOW,
            "location_changes",
        )
        .filter(FREQUENT_LOCATION_CHANGES.sql)
        .withColumnRenamed("place_id", "to_place_id")
    )


def filter_located_logins(logins: DataFrame) -> DataFrame:
    """Return successful logins with a non-null ``user_id`` and ``place_id``."""
    return logins.filter(
        "succeeded AND user_id IS NOT NULL AND place_id IS NOT NULL"
    ).select(*LOCATED_LOGIN_COLUMNS)


def _find_location_changes(
    located_logins: DataFrame, account_grouping: SkewAwareGrouping
) -> DataFrame:
    """Return logins whose ``place_id`` differs from that of the account's previous login."""
    lagged_logins = with_window_columns(
        located_logins,
        account_grouping,
        _LOGIN_ORDER,
        from_place_id=previous_non_null("place_id"),
    )
    return lagged_logins.filter("from_place_id <> place_id")
