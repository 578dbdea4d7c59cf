"""Risk analytics by IP address: shared IPs, subnet rollups and bot farm detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from botsieve.functions.clock import DAY, micros_between, utc_date
from botsieve.functions.expressions import double, aliased_columns, with_columns
from botsieve.functions.ordered import (
    group_sum,
    with_window_columns,
    running_sum,
    with_trailing_count,
)
from botsieve.functions.rounding import to_tenths
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import IS_HIGH, get_high_risk_ids
from botsieve.rules import STANDARD_RULES, RuleSet

HAS_ADDRESS = "ip_address <> ''"

# Households and offices sometimes share an IP, so only flag IPs with at least this many accounts.
MIN_ACCOUNTS_PER_SHARED_IP = 3

# Number of days on each side of an IP's peak used to compute its baseline sign-up rate.
_BASELINE_DAYS = 14

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def shared_ip_accounts(
    scored: DataFrame,
    min_accounts: int = MIN_ACCOUNTS_PER_SHARED_IP,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Rank the accounts on each shared IP by risk score and compare each with its peers on that IP."""
    with_ip_df = scored.filter("ip_address IS NOT NULL")
    ip_accounts_df = with_ip_df.groupBy("ip_address", "user_id").agg(
        *aliased_columns(risk_score="max(risk_score)")
    )
    ranked_df = with_window_columns(
        with_columns(
            ip_accounts_df,
            points=to_tenths("risk_score"),
            high=f"int({rules.is_high('risk_score')})",
        ),
        SkewAwareGrouping.of(with_ip_df, "ip_address"),
        ["-points", "user_id"],
        rank_on_ip=running_sum("1"),
        accounts_on_ip=group_sum("1"),
        all_points=group_sum("points"),
        all_high=group_sum("high"),
    )
    return ranked_df.filter(f"accounts_on_ip >= {min_accounts}").selectExpr(
        "ip_address",
        "user_id",
        "risk_score",
        "accounts_on_ip",
        "rank_on_ip",
        "try_divide(all_points - points, 10 * (accounts_on_ip - 1)) AS peer_avg_risk_score",
        "all_high - high AS high_risk_peers",
    )


def subnet_rollup(scored: DataFrame) -> DataFrame:
    """Aggregate accounts, IPs and risk by /8, /16 and /24 subnet. Non-IPv4 values are grouped under ``other``."""
    ip_stats_df = scored.groupBy(*aliased_columns(address="trim(ip_address)")).agg(
        *aliased_columns(
            accounts="count(*)",
            high=f"count_if({IS_HIGH})",
            points=f"sum({to_tenths('risk_score')})",
        )
    )
    octets_expr = (
        f"explode_outer(IF(address RLIKE r'{_IPV4_PATTERN}', array(1, 2, 3), NULL))"
    )
    network_expr = "concat(substring_index(address, '.', octets), repeat('.0', 4 - octets), '/', string(8 * octets))"
    return (
        with_columns(ip_stats_df, octets=octets_expr)
        .groupBy(
            *aliased_columns(
                network=f"coalesce({network_expr}, 'other')", prefix_length="8 * octets"
            )
        )
        .agg(
            *aliased_columns(
                account_count="sum(accounts)",
                address_count="count(address)",
                high_risk_count="sum(high)",
                avg_risk_score="sum(points) / (10 * sum(accounts))",
            )
        )
    )


def bulk_signups(
    profiles: DataFrame,
    scored: DataFrame,
    min_accounts: int = 5,
    farm_ratio: float = 20,
) -> DataFrame:
    """Find IPs with at least ``min_accounts`` sign-ups in a 24-hour window and flag likely bot farms.

    A farm registers accounts in a burst, while a shared gateway has a steady daily rate. ``usual_signups`` is
    the IP's baseline daily rate over the two weeks on each side of its peak. ``peak_ratio`` is the peak divided
    by that baseline, or null if the baseline is 0. ``is_farm`` is true if the ratio is null or at least
    ``farm_ratio``. A sliding window is used, so bursts that span midnight are counted in full.
    """
    signups_df = profiles.filter("signup_ip <> '' AND created_at IS NOT NULL").select(
        "signup_ip", "created_at", "user_id"
    )
    ip_grouping = SkewAwareGrouping.of(signups_df, "signup_ip")
    flagged_df = signups_df.join(get_high_risk_ids(scored), "user_id", "left")
    peaks_df = (
        with_trailing_count(
            flagged_df, ip_grouping, ["created_at", "user_id"], DAY, "recent"
        )
        .groupBy("signup_ip")
        .agg(
            *aliased_columns(
                signups="count(*)",
                peak_signups="max(recent)",
                peak_at="min_by(created_at, struct(-recent, created_at))",
                high_risk_accounts="count(is_high)",
            )
        )
        .filter(f"peak_signups >= {min_accounts}")
    )
    since_peak_expr = micros_between("peak_at", "created_at")
    window_count_expr = f"count_if({since_peak_expr} > {-(_BASELINE_DAYS + 1) * DAY} AND {since_peak_expr} <= {_BASELINE_DAYS * DAY})"
    baseline_df = (
        ip_grouping.join(signups_df.drop("user_id"), peaks_df)
        .groupBy(*peaks_df.columns)
        .agg(
            *aliased_columns(
                usual_signups=f"({window_count_expr} - peak_signups) / {2 * _BASELINE_DAYS}"
            )
        )
    )
    return with_columns(
        baseline_df,
        peak_ratio="try_divide(peak_signups, usual_signups)",
        is_farm=f"peak_signups >= {double(farm_ratio)} * usual_signups",
    )


def build_daily_ip_sketches(logins: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs for each IP address and UTC day.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        logins.filter(f"user_id IS NOT NULL AND {HAS_ADDRESS}")
        .groupBy("ip_address", *aliased_columns(login_date=utc_date("attempted_at")))
        .agg(
            *aliased_columns(
                accounts=f"hll_sketch_agg(xxhash64(user_id), {_HLL_PRECISION})"
            )
        )
    )


def estimate_accounts_per_ip(
    sketches: DataFrame, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Estimate the number of distinct accounts per IP address over an inclusive date range."""
    return (
        sketches.filter(f"login_date BETWEEN DATE '{since}' AND DATE '{until}'")
        .groupBy("ip_address")
        .agg(
            *aliased_columns(
                active_days="count(*)",
                first_date="min(login_date)",
                last_date="max(login_date)",
                approx_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
            )
        )
    )
