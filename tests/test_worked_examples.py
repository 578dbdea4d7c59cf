"""Test queries against hand-computed results on small tables, covering ties, nulls and boundary values.

A human scores 0 and a bot 100. Frequent logins and reports weigh 20 each, and a sparse profile 10, out of 140.
"""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from botsieve.queries.catalog import all_queries
from tests.support import timestamp_at, bot, human, collect_tuples, write_platform

LOGINS = {"logins_per_day": 11.0}
REPORTS = {"reports": 3}
SPARSE = {"profile_completeness": 0.1}
# Weights sum to 25 + 20 + 20 + 15 = 80, exactly the High tier threshold.
HIGH_TIER_BOUNDARY_FIELDS = {
    "posts_per_day": 101.0,
    "location_changes": 6,
    **LOGINS,
    **REPORTS,
}
UNLABELLED = {"is_bot_label": None}
FIRST_MONDAY = date(2025, 3, 3)
SECOND_MONDAY = date(2025, 3, 10)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, **tables) -> list[tuple]:
        rows = collect_tuples(
            all_queries()[query_name](spark, write_platform(tmp_path, **tables))
        )
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def update(update_id: int, day: float, account: dict | str) -> dict:
    """Build a user update: an upsert for an account record, or a delete for an account ID."""
    values = (
        {"user_id": account, "is_deleted": True}
        if isinstance(account, str)
        else {**account, "is_deleted": False}
    )
    return {
        **values,
        "update_id": update_id,
        "measured_at": timestamp_at(days=day),
        "received_at": timestamp_at(days=30),
    }


def verdict(verdict_id: int, user_id: str, day: float, decision: str | None) -> dict:
    return {
        "verdict_id": verdict_id,
        "user_id": user_id,
        "decided_at": timestamp_at(days=day),
        "verdict": decision,
    }


def test_imputed_median_stays_fractional_until_integer_coercion(ask):
    accounts = [
        human("a", followers=1),
        human("b", followers=2),
        human("c", followers=None),
    ]
    steps = (
        "impute_median",
        "cap_outliers",
        "clamp_range",
        "coerce_integers",
        "clean_accounts",
    )
    assert [ask(step, raw_users=accounts)[2][7] for step in steps] == [
        1.5,
        1.5,
        1.5,
        1,
        1,
    ]


def test_score_cut_sweep_threshold_is_inclusive(ask):
    accounts = [
        human("a"),
        human("b", **LOGINS),
        human("c", **HIGH_TIER_BOUNDARY_FIELDS, is_bot_label=1),
        bot("d", **UNLABELLED),
    ]
    metrics_by_threshold = {
        row[0]: row[1:] for row in ask("score_cut_sweep", raw_users=accounts)
    }
    assert list(metrics_by_threshold) == list(range(0, 145, 5))
    assert metrics_by_threshold[0] == (0, 4, 1, 2, 1, 1, 1 / 3)
    assert metrics_by_threshold[20] == (14.3, 3, 1, 1, 1, 0.5, 0.5)
    assert metrics_by_threshold[80] == (57.1, 2, 1, 0, 1, 0, 1)
    assert metrics_by_threshold[85] == (60.7, 1, 0, 0, 0, 0, None)


def test_signal_effectiveness_counts_only_rows_that_would_leave_review_queue(ask):
    accounts = [
        bot("a"),
        human("b", **HIGH_TIER_BOUNDARY_FIELDS),
        human("c", **HIGH_TIER_BOUNDARY_FIELDS, **UNLABELLED),
        human("d", is_bot_label=1),
    ]
    metrics_by_signal = {
        row[0]: row[1:] for row in ask("signal_effectiveness", raw_users=accounts)
    }
    assert metrics_by_signal["location_hopping"] == (1, 1, 0.5, 0.5, 2, 0, 1)
    assert metrics_by_signal["incomplete_profile"] == (1, 0, 1, 0.5, 0, 0, 0)


def test_signal_combinations(ask):
    both_signals = {**LOGINS, **REPORTS}
    accounts = [
        human("a", **both_signals),
        human("b", **both_signals, is_bot_label=1),
        human("c", **LOGINS),
    ]
    assert ask(
        "signal_combinations", raw_users=[*accounts, human("d", **SPARSE, **UNLABELLED)]
    ) == [
        ("community_reported", 1, 2, 0, 1, 0.5),
        ("high_login_freq", 1, 3, 1, 1, 1 / 3),
        (
            "high_login_freq,community_reported",
            2,
            2,
            2,
            approx(0.5 / (0.75 * 0.5)),
            0.5,
        ),
        ("incomplete_profile", 1, 1, 1, 1, None),
    ]


def test_measure_threshold_tuning_breaks_ties_by_smallest_threshold(ask):
    accounts = [
        human(
            user_id,
            is_bot_label=label,
            reports=reports,
            followers=followers,
            account_age_days=None,
        )
        for user_id, label, reports, followers in [
            ("a", 0, 1, 9),
            ("b", 1, 2, 5),
            ("c", 0, 3, 5),
            ("d", 1, 4, 1),
        ]
    ]
    metrics_by_measure = {
        row[0]: row[1:] for row in ask("measure_threshold_tuning", raw_users=accounts)
    }
    assert metrics_by_measure["reports"] == (3 / 4, ">=", 2, 1, 0.5)
    assert metrics_by_measure["followers"] == (0.5 / 4, "<=", 1, 0.5, 0)
    assert metrics_by_measure["following"] == (0.5, ">=", 99, 1, 1)
    assert metrics_by_measure["account_age_days"] == (None,) * 5


def test_score_calibration_pools_scores_with_decreasing_bot_rates(ask):
    accounts = [
        human("a"),
        human("b", **SPARSE, is_bot_label=1),
        *(human(user_id, **LOGINS) for user_id in "cde"),
        bot("f"),
    ]
    assert ask(
        "score_calibration",
        raw_users=[*accounts, human("g", **HIGH_TIER_BOUNDARY_FIELDS, **UNLABELLED)],
    ) == [
        (0, 0, 1, 0, 0, 0),
        (10, 7.1, 1, 1, 1, 0.25),
        (20, 14.3, 3, 0, 0, 0.25),
        (140, 100, 1, 1, 1, 1),
    ]


def test_tier_migration_breaks_timestamp_ties_by_update_id(ask):
    snapshot = [
        human("stays"),
        human("rises"),
        human("falls"),
        bot("falls"),
        human("goes"),
    ]
    updates = [
        update(2, 1, bot("rises")),
        update(1, 1, "rises"),
        update(3, 2, human("falls", **SPARSE)),
        update(4, 2, "goes"),
        update(5, 2, human("joins")),
        update(6, 2, "never seen"),
    ]
    assert ask("tier_migration", raw_users=snapshot, user_updates=updates) == [
        ("High", "Low", 1, 1, -92.9),
        ("Low", "Deleted", 1, 1, None),
        ("Low", "High", 1, 1, 100),
        ("Low", "Low", 1, 0, 0),
        ("New", "Deleted", 1, 1, None),
        ("New", "Low", 1, 1, None),
    ]


def test_update_nulls_are_imputed_with_median_when_snapshot_has_no_nulls(ask):
    updates = [update(1, 1, human("new", reports=None, logins_per_day=None))]
    assert ask("tier_migration", raw_users=[bot("a")], user_updates=updates)[1] == (
        "New",
        "Medium",
        1,
        1,
        None,
    )


def test_weekly_risk_trend_starts_a_week_at_monday_midnight(ask):
    snapshot = [human("a"), human("b"), human("b", **REPORTS, **LOGINS)]
    weekly_rows = ask(
        "weekly_risk_trend",
        raw_users=snapshot,
        user_updates=[update(1, 6.999, bot("a")), update(2, 7, "b")],
    )
    assert weekly_rows == [
        (FIRST_MONDAY, 3, 1, 1, 1, approx(128.6 / 3), 2, 1, 1, 1, 1, 1, 2, 1),
        (SECOND_MONDAY, 1, 1, 0, 0, 100, 1, 1, 1, 1, 1, 1, 1, 1),
    ]


def test_measure_drift(ask):
    snapshot = [human(str(i), reports=i, account_age_days=None) for i in range(4)]
    updates = [update(1, 1, "0"), update(2, 1, human("1", reports=9))]
    drift_by_measure = {
        row[0]: row[1:]
        for row in ask("measure_drift", raw_users=snapshot, user_updates=updates)
    }
    # Reports change from [0, 1, 2, 3] to [2, 3, 9], so the empirical CDF at 1 drops from 0.5 to 0.
    assert drift_by_measure["reports"] == (4, 3, 1.5, 3, 0.5)
    assert drift_by_measure["followers"] == (4, 3, 500, 500, 0)
    assert drift_by_measure["account_age_days"] == (0, 1, None, 900, None)


def test_signup_time_series_looks_back_exactly_28_days(ask):
    signup_days = {"a": 0, "b": 0.999, "unscored": 28, "c": 29}
    profiles = [
        {"user_id": "undated"},
        *(
            {"user_id": user_id, "created_at": timestamp_at(days=day)}
            for user_id, day in signup_days.items()
        ),
    ]
    assert ask(
        "signup_time_series",
        user_profiles=profiles,
        raw_users=[bot("a"), *map(human, "abc")],
    ) == [
        (FIRST_MONDAY, 2, 2, 1, 0.5, 0, None),
        (date(2025, 3, 31), 1, 0, 0, None, approx(2 / 28), approx(14)),
        (date(2025, 4, 1), 1, 1, 0, 0, approx(1 / 28), approx(28)),
    ]


def test_review_backlog_reopens_on_later_null_verdict_and_sorts_ids_lexicographically(
    ask,
):
    accounts = [
        bot("U9"),
        bot("U10"),
        bot("settled"),
        human("U1", **HIGH_TIER_BOUNDARY_FIELDS),
        human("harmless"),
    ]
    verdicts = [
        verdict(1, "U9", 2, "bot"),
        verdict(2, "U9", 2, None),
        verdict(3, "settled", 2, " HUMAN "),
    ]
    assert ask(
        "review_backlog",
        raw_users=accounts,
        review_verdicts=[*verdicts, verdict(4, "settled", 1, "")],
    ) == [
        (1, "U10", 100, 0, None),
        (2, "U9", 100, 2, timestamp_at(days=2)),
        (3, "U1", 57.1, 0, None),
    ]


def test_review_outcomes_use_latest_update_at_or_before_verdict(ask):
    reviews = [
        ("a", 1, "Human"),
        ("a", 2, " bot"),
        ("a", 3, "human"),
        ("a", 8, "unsure"),
        ("stranger", 8, "bot"),
    ]
    assert ask(
        "review_outcomes",
        raw_users=[human("a")],
        user_updates=[update(1, 2, bot("a")), update(2, 7, "a")],
        review_verdicts=[
            verdict(verdict_id, *row) for verdict_id, row in enumerate(reviews)
        ],
    ) == [
        (FIRST_MONDAY, "High", 2, 1, 1, 0.5),
        (FIRST_MONDAY, "Low", 1, 0, 1, 0),
        (SECOND_MONDAY, "Deleted", 1, 0, 0, None),
        (SECOND_MONDAY, "Unscored", 1, 1, 0, 1),
    ]


def test_subnet_risk_rollup_trims_ips_and_groups_invalid_ips_separately(ask):
    addresses = [" 10.4.7.1 ", "10.4.255.0", "10.4.256.0", "10.04.7.1", None]
    accounts = [
        bot("a", ip_address="10.4.7.1"),
        *(human("b", ip_address=address) for address in addresses),
    ]
    assert ask("subnet_risk_rollup", raw_users=accounts) == [
        ("10.0.0.0/8", 8, 3, 2, 1, approx(100 / 3)),
        ("10.4.0.0/16", 16, 3, 2, 1, approx(100 / 3)),
        ("10.4.255.0/24", 24, 1, 1, 0, 0),
        ("10.4.7.0/24", 24, 2, 1, 1, 50),
        ("other", None, 3, 2, 0, 0),
    ]


def test_shared_ip_accounts_deduplicate_accounts_by_highest_score(ask):
    two_account_ip_rows = [
        human("x", ip_address="two"),
        bot("x", ip_address="two"),
        human("y", ip_address="two"),
    ]
    accounts = [
        *(
            make_account(user_id, ip_address="ip")
            for make_account, user_id in [(bot, "U9"), (human, "U9"), (bot, "U10")]
        ),
        *two_account_ip_rows,
    ]
    assert ask(
        "shared_ip_accounts", raw_users=[*accounts, human("U1", ip_address="ip")]
    ) == [
        ("ip", "U1", 0, 3, 3, 100, 2),
        ("ip", "U10", 100, 3, 1, 50, 1),
        ("ip", "U9", 100, 3, 2, 50, 1),
    ]


def test_conflicting_account_rows_distinguish_null_from_values_but_not_from_nan(ask):
    equivalent_rows = [
        human("same", posts_per_day=missing_value, ip_address=blank_ip)
        for missing_value, blank_ip in [(None, ""), (float("nan"), None)]
    ]
    capped_rows = [
        human("capped", reports=60),
        human("capped", reports=70, ip_address=None),
    ]
    tier_conflict_rows = [human("tiers"), human("tiers", **LOGINS, **REPORTS)]
    assert ask(
        "conflicting_account_rows",
        raw_users=[
            *equivalent_rows,
            *capped_rows,
            *tier_conflict_rows,
            *tier_conflict_rows,
        ],
    ) == [
        ("capped", 2, "ip_address,reports", 14.3, 14.3, False),
        ("tiers", 2, "logins_per_day,reports", 0, 28.6, True),
    ]


def test_imputation_blind_spots_require_potential_weight_of_80(ask):
    flagged_fields = {**LOGINS, **REPORTS, "posts_per_day": None}
    accounts = [
        human("80", **flagged_fields, following=None),
        human("75", **flagged_fields, profile_completeness=None),
    ]
    assert ask("imputation_blind_spots", raw_users=[*accounts, human("typical")]) == [
        ("80", 28.6, "Medium", 57.1, "posts_per_day,following")
    ]


def test_credential_stuffing_requires_six_accounts_and_more_failures_than_successes(
    ask,
):
    def make_attempts(
        address: str, user_ids, succeeded: bool | None, minute: int = 0
    ) -> list[dict]:
        common_fields = {
            "ip_address": address,
            "succeeded": succeeded,
            "attempted_at": timestamp_at(minutes=minute),
        }
        return [{"user_id": user_id, **common_fields} for user_id in user_ids]

    attempts = [
        *make_attempts("attacker", [*"abcdefa", None], False, 59),
        *make_attempts("attacker", "gg", True),
        *make_attempts("attacker", "h", None),
        *make_attempts("slow", "abcde", False),
        *make_attempts("slow", "f", False, 60),
        *make_attempts("gateway", "abcdef", False),
        *make_attempts("gateway", "abcdef", True),
        *make_attempts("", "abcdef", False),
    ]
    logins = [
        {"login_id": login_id, **attempt} for login_id, attempt in enumerate(attempts)
    ]
    assert ask("credential_stuffing_ips", login_events=logins * 2) == [
        ("attacker", timestamp_at(), 8, 2, 6, 1, 1)
    ]


def test_first_month_post_bursts_count_days_from_signup_timestamp(ask):
    post_counts_by_hour = {
        11: 30,
        12: 20,
        36: 11,
        59.99: 10,
        12 + 29 * 24: 22,
        12 + 30 * 24: 40,
    }
    timestamps = [
        timestamp_at(hours=hour)
        for hour, count in post_counts_by_hour.items()
        for _ in range(count)
    ]
    posts = [
        {"post_id": post_id, "user_id": "a", "posted_at": posted_at}
        for post_id, posted_at in enumerate(timestamps)
    ]
    profiles = [{"user_id": "a", "created_at": timestamp_at(hours=12)}]
    assert ask(
        "first_month_post_bursts", post_events=posts * 2, user_profiles=profiles
    ) == [("a", 1, 2, 22, 63)]


def test_ff_ratio_outliers_are_strictly_outside_iqr_bounds(ask):
    # Q1 = 10 and Q3 = 12, so the 1.5 * IQR bounds are 7 and 15.
    ratios = [6, 7, 10, 10, 11, 11, 11, 11, 12, 12, 15, 16, 16]
    accounts = [human(str(i), followers=100 * ratio) for i, ratio in enumerate(ratios)]
    assert ask("ff_ratio_outliers", raw_users=[*accounts, bot("alone")]) == [
        ("Low", 6, 1),
        ("Low", 16, 2),
    ]


def test_feed_delivery_audit(ask):
    events = [
        ("a", 10, 11),
        ("a", 9, 11),
        ("a", 10, 12),
        ("a", -60, 12),
        ("b", -61, 12),
        (None, 14, 13),
        (None, 1, 14),
    ]
    logins = [
        {
            "login_id": login_id,
            "user_id": user_id,
            "attempted_at": timestamp_at(hours=event_hour),
            "received_at": timestamp_at(hours=received_hour),
        }
        for login_id, (user_id, event_hour, received_hour) in enumerate(
            [*events, ("a", 9.5, 24)]
        )
    ]
    # The first day's delays are -1, 1, 2, 2, 13, 72 and 73 hours.
    assert ask("feed_delivery_audit", login_events=logins + logins[:2]) == [
        ("login_events", FIRST_MONDAY, 9, 7, 1, 1, 1, 2 * 3600, 73 * 3600, 73 * 3600),
        ("login_events", date(2025, 3, 4), 1, 1, 0, 0, 1, *[14.5 * 3600] * 3),
    ]
