"""Detect account takeovers (new-device logins from an attacking IP address) and measure subsequent activity.

Lookups of earlier or later events are expressed as running sums over a timeline, so the cost stays
near-linear even when the log is heavily skewed towards one account or IP address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.clock import HOUR
from botsieve.functions.expressions import (
    aliased_columns,
    explode_records,
    with_columns,
)
from botsieve.functions.ordered import group_sum, with_window_columns, running_sum
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.addresses import HAS_ADDRESS
from botsieve.sources.scratch import materialize

_LOGIN_COLUMNS = ("login_id", "user_id", "attempted_at", "ip_address", "device_id")
_MAX_TIME_SENTINEL = f"{2**63 - 1}L"


def detect_account_takeovers(
    logins: DataFrame, posts: DataFrame, failure_threshold: int = 5
) -> DataFrame:
    """Find successful new-device logins to previously used accounts from IP addresses with recent failures.

    The IP's failure count in the preceding hour must exceed both ``failure_threshold`` and its success count.
    ``owner_back_at`` is the account's next successful login from a previously used device. ``exposed_posts``
    counts the account's posts from the takeover until then, with no upper bound if the owner never returns.
    Redelivered events are deduplicated.
    """
    attempts = materialize(
        logins.filter("succeeded IS NOT NULL")
        .select(*_LOGIN_COLUMNS, "succeeded")
        .distinct()
    )
    successes = attempts.filter("succeeded AND user_id IS NOT NULL")
    user_grouping = SkewAwareGrouping.of(successes, "user_id")
    devices = materialize(
        successes.groupBy("user_id", "device_id").agg(
            *aliased_columns(known_since="min(attempted_at)")
        )
    )
    device_logins = materialize(
        SkewAwareGrouping.of(successes, "user_id", "device_id").join(successes, devices)
    )

    account_first_seen = devices.groupBy("user_id").agg(
        *aliased_columns(in_use_since="min(known_since)")
    )
    new_device_logins = user_grouping.join(
        device_logins.filter(f"attempted_at = known_since AND {HAS_ADDRESS}"),
        account_first_seen,
    )
    takeovers = materialize(
        _with_prior_hour_counts(
            new_device_logins.filter("attempted_at > in_use_since"),
            attempts.filter(HAS_ADDRESS),
        )
        .filter(
            f"failures_before > {failure_threshold} AND failures_before > successes_before"
        )
        .select(*_LOGIN_COLUMNS, "failures_before")
    )
    takeover_intervals = materialize(
        takeovers.join(
            _find_next_owner_logins(takeovers, device_logins, user_grouping),
            "login_id",
            "left",
        )
    )
    return takeover_intervals.join(
        _count_posts_during_takeover(takeover_intervals, posts), "login_id"
    )


def _with_prior_hour_counts(candidates: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the IP's failure and success counts for the hour before each candidate login, excluding its timestamp."""
    # Each attempt enters the sliding window one microsecond after it occurs and expires one hour later.
    deltas_expr = explode_records(
        [{"wait": "1L", "step": 1}, {"wait": f"{HOUR + 1}L", "step": -1}]
    )
    count_deltas = attempts.selectExpr("*", deltas_expr).selectExpr(
        "ip_address",
        "login_id",
        "unix_micros(attempted_at) + wait AS at",
        "false AS asks",
        "IF(succeeded, 0, step) AS failed",
        "IF(succeeded, step, 0) AS entered",
    )
    lookups = candidates.select(
        *_LOGIN_COLUMNS,
        *aliased_columns(
            at="unix_micros(attempted_at)", asks="true", failed="0", entered="0"
        ),
    )
    return with_window_columns(
        lookups.unionByName(count_deltas, allowMissingColumns=True),
        SkewAwareGrouping.of(attempts, "ip_address"),
        ["at", "asks", "login_id"],
        failures_before=running_sum("failed"),
        successes_before=running_sum("entered"),
    ).filter("asks")


def _find_next_owner_logins(
    takeovers: DataFrame, device_logins: DataFrame, user_grouping: SkewAwareGrouping
) -> DataFrame:
    """Find the next successful login, if any, from a device first seen before each takeover.

    Takeovers are numbered chronologically per account. A successful login ends the range of takeovers between
    its device's first use and the login itself. As in a segment tree, each range is covered by a few aligned
    blocks of size 1, 2, 4, ..., and each takeover joins to the one block per level that contains it. This
    avoids a per-account cross join of logins and takeovers.
    """
    victim_logins = user_grouping.join(
        device_logins, takeovers.select("user_id").distinct(), "left_semi"
    )
    # `turn` breaks timestamp ties: successful logins (0), then takeovers (1), then device first-seen events (2).
    login_events = with_columns(
        victim_logins,
        turn="explode(IF(attempted_at = known_since, array(0, 2), array(0)))",
    )
    timeline = login_events.select(*_LOGIN_COLUMNS, "turn").unionByName(
        takeovers.selectExpr(*_LOGIN_COLUMNS, "1 AS turn")
    )
    takeover_counts = {
        "passed": running_sum("int(turn = 1)"),
        "total": group_sum("int(turn = 1)"),
    }
    numbered_events = materialize(
        with_window_columns(
            timeline,
            user_grouping,
            ["attempted_at", "turn", "login_id"],
            **takeover_counts,
        )
    )

    range_starts = (
        numbered_events.filter("turn = 2")
        .groupBy("user_id", "device_id")
        .agg(*aliased_columns(start="min(passed)"))
    )
    range_ends = (
        numbered_events.filter("turn = 0")
        .groupBy("user_id", "device_id", "passed")
        .agg(*aliased_columns(at="min(attempted_at)"))
    )
    ranges = (
        SkewAwareGrouping.of(numbered_events, "user_id", "device_id")
        .join(range_ends, range_starts)
        .filter("start < passed")
    )
    blocks = (
        with_columns(ranges, level=_explode_levels_sql("passed - start"))
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS first",
            "shiftright(passed, level) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr("user_id", "level", "at", "explode(array(first, last)) AS block")
        .groupBy("user_id", "level", "block")
        .agg(*aliased_columns(at="min(at)"))
    )
    lookups = with_columns(
        numbered_events.filter("turn = 1"), level=_explode_levels_sql("total")
    ).selectExpr(
        "login_id", "user_id", "level", "shiftright(passed - 1, level) AS block"
    )
    matches = SkewAwareGrouping.of(lookups, "user_id", "level", "block").join(
        lookups, blocks
    )
    return matches.groupBy("login_id").agg(*aliased_columns(owner_back_at="min(at)"))


def _explode_levels_sql(count_expr: str) -> str:
    return f"explode(sequence(0, length(bin({count_expr})) - 1))"


def _count_posts_during_takeover(takeovers: DataFrame, posts: DataFrame) -> DataFrame:
    """Count posts per takeover as the running post count at the owner's return minus the count at the takeover."""
    post_events = posts.selectExpr(
        "user_id", "post_id AS id", "unix_micros(posted_at) AS at", "0 AS sign"
    )
    user_grouping = SkewAwareGrouping.of(post_events, "user_id")
    boundaries_expr = explode_records(
        [
            {"at": "unix_micros(attempted_at)", "sign": -1},
            {
                "at": f"coalesce(unix_micros(owner_back_at), {_MAX_TIME_SENTINEL})",
                "sign": 1,
            },
        ]
    )
    timeline = (
        user_grouping.join(
            post_events, takeovers.select("user_id").distinct(), "left_semi"
        )
        .distinct()
        .unionByName(takeovers.selectExpr("user_id", "login_id AS id", boundaries_expr))
    )
    running_counts = with_window_columns(
        timeline,
        user_grouping,
        ["at", "sign = 0", "id"],
        before=running_sum("int(sign = 0)"),
    )
    return (
        running_counts.filter("sign <> 0")
        .groupBy(*aliased_columns(login_id="id"))
        .agg(*aliased_columns(exposed_posts="sum(sign * before)"))
    )
