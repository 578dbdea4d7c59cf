"""Tests for log analytics, using events whose expected results can be verified by hand. All text is synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest

from botsieve.operators import abuse, addresses, logins, posts
from botsieve.plans.addresses import run_address_sketching
from botsieve.sources.tables import read_platform_table
from tests.support import (
    timestamp_at,
    bot,
    human,
    get_physical_plan,
    scored,
    create_platform_df,
    collect_tuples,
)


def create_login_events_df(spark, *attempts: dict):
    rows = [
        {"login_id": i, "user_id": "a", "succeeded": True, **attempt}
        for i, attempt in enumerate(attempts)
    ]
    return create_platform_df(spark, "login_events", rows + rows[:2])


def create_post_events_df(spark, *user_posts: tuple[str, str]):
    rows = [
        {"post_id": i, "user_id": user, "posted_at": timestamp_at(), "body": body}
        for i, (user, body) in enumerate(user_posts)
    ]
    return create_platform_df(spark, "post_events", rows + rows[:1])


def test_login_measure_windows_include_start_and_exclude_end(spark):
    logins_df = create_login_events_df(
        spark,
        {
            "attempted_at": timestamp_at(days=-30, microseconds=-1),
            "place_id": 1,
            "ip_address": "first",
        },
        {"attempted_at": timestamp_at(days=-30), "place_id": 2, "ip_address": " last "},
        {"attempted_at": timestamp_at(days=-30), "place_id": 3, "ip_address": ""},
        {"attempted_at": timestamp_at(days=-7, microseconds=-1), "succeeded": False},
        {
            "attempted_at": timestamp_at(days=-7),
            "succeeded": False,
            "place_id": 4,
            "ip_address": "refused",
        },
        {"attempted_at": timestamp_at(days=-1), "succeeded": None},
        {"attempted_at": timestamp_at(), "place_id": 5, "ip_address": "too new"},
    )
    assert collect_tuples(logins.compute_login_measures(logins_df, timestamp_at())) == [
        ("a", 1.5, 1, 1, " last ")
    ]


def test_failed_login_peak_excludes_week_old_failures_and_finds_next_success(
    spark, either_layout
):
    failures = [
        {"attempted_at": timestamp_at(days=day), "succeeded": False}
        for day in (0, 1, 1, 2, 3, 7, 7.5, 7.9)
    ]
    successes = [{"attempted_at": timestamp_at(days=day)} for day in (7.5, 9, 10)]
    peaks_df = logins.failed_login_peaks(
        create_login_events_df(spark, *failures, *successes)
    )
    assert collect_tuples(peaks_df) == [
        ("a", 7, timestamp_at(days=7.9), timestamp_at(days=7.5), timestamp_at(days=9))
    ]


def test_impossible_travel_handles_date_line_and_skips_places_without_coordinates(
    spark,
):
    longitudes = {1: 179.0, 2: -179.0, 3: None, 4: -89.0}
    places_df = create_platform_df(
        spark,
        "places",
        [
            {"place_id": place_id, "latitude": 0, "longitude": lon}
            for place_id, lon in longitudes.items()
        ],
    )
    visits = [(1, 0), (2, 0), (3, 5), (4, 10), (2, 21)]
    logins_df = create_login_events_df(
        spark,
        *(
            {"place_id": place_id, "attempted_at": timestamp_at(hours=hour)}
            for place_id, hour in visits
        ),
    )

    actual = collect_tuples(
        logins.impossible_travel(logins_df, places_df),
        "login_id",
        "previous_login_id",
        "distance_km",
    )
    assert actual == [(3, 1, pytest.approx(10_007.54, abs=0.01))]


def test_fixed_interval_logins_have_zero_variation(spark):
    periodic = [{"attempted_at": timestamp_at(minutes=5 * i)} for i in range(11)]
    simultaneous = [{"user_id": "b", "attempted_at": timestamp_at()}] * 11
    below_threshold = [
        {"user_id": "c", "attempted_at": timestamp_at(minutes=i)} for i in range(10)
    ]
    result_df = logins.compute_login_regularity(
        create_login_events_df(spark, *below_threshold, *periodic, *simultaneous)
    ).drop("login_date")
    assert sorted(collect_tuples(result_df)) == [
        ("a", 11, 300, 300, 0),
        ("b", 11, 0, 0, None),
    ]


def test_coordinated_posts_ignores_case_and_whitespace_and_compares_full_text(spark):
    shared_prefix_posts = [(user, "word " * 5_000 + user) for user in "abc"]
    posts_df = create_post_events_df(
        spark,
        ("a", "ÉCLAIR\tnow "),
        ("b", " éclair \r\nNOW"),
        ("c", "éclair now"),
        *shared_prefix_posts,
    )
    result_df = posts.coordinated_posts(
        posts_df, scored(spark, [bot("a"), bot("a", reports=9), human("b")])
    )
    assert collect_tuples(result_df) == [("éclair now", timestamp_at(), 3, 3, 1)]


def test_links_are_counted_by_normalised_host_once_per_post(spark):
    posts_df = create_post_events_df(
        spark,
        ("a", "HTTPS://Deal.Example/x and http://deal.example."),
        ("b", "https://bank.example@deal.example:8080"),
        ("c", "(https://deal.example?to=me@bank.example)"),
        ("d", "deal.example"),
    )
    result_df = posts.link_campaigns(
        posts_df, scored(spark, [bot("b")]), min_accounts=1
    )
    assert collect_tuples(
        result_df, "host", "account_count", "post_count", "high_risk_accounts"
    ) == [("deal.example", 3, 3, 1)]


def test_bulk_signups_span_midnight_and_distinguish_bot_farms_from_gateways(
    spark, either_layout
):
    signup_hours_by_ip = {
        "farm": (22, 23, 24, 25, 45.9, 500),
        "office": range(0, 600, 6),
        "gateway": [
            24 * day + minute / 60 for day in range(40) for minute in range(50)
        ],
        "abused office": [*range(0, 24 * 41, 24), *[24 * 20] * 19],
        "": (0,) * 9,
    }
    profiles = [
        {
            "user_id": f"{ip} {i}",
            "signup_ip": ip,
            "created_at": timestamp_at(hours=hour),
        }
        for ip, hours in signup_hours_by_ip.items()
        for i, hour in enumerate(hours)
    ]
    result_df = addresses.bulk_signups(
        create_platform_df(spark, "user_profiles", profiles),
        scored(spark, [bot("farm 1")]),
    )
    assert sorted(collect_tuples(result_df)) == [
        ("abused office", 60, 20, timestamp_at(days=20), 0, 1, 20, True),
        ("farm", 6, 5, timestamp_at(hours=45.9), 1, 0, None, True),
        ("gateway", 2000, 50, timestamp_at(minutes=49), 0, 25, 2, False),
    ]


def test_top_signup_ip_in_sample_is_not_flagged_as_bot_farm(spark, data_dir):
    result_df = addresses.bulk_signups(
        read_platform_table(spark, str(data_dir / "sf0.1"), "user_profiles"),
        scored(spark, []),
    )
    gateway, *others = collect_tuples(
        result_df.orderBy("signups", ascending=False), "is_farm"
    )
    assert gateway == (False,) and set(others) == {(True,)}


def test_post_bodies_are_filtered_before_shuffle(spark, data_dir):
    posts_df = read_platform_table(spark, str(data_dir / "sf0.001"), "post_events")
    plan = get_physical_plan(posts.coordinated_posts(posts_df, scored(spark, [])))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[post_id#\w+,body#", plan).start()
    ]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_abuse_signal_excludes_duplicate_anonymous_self_and_high_risk_reports(spark):
    reporters = ["friend", "friend", None, "victim", "farm", "stranger"]
    reports = [
        {"report_id": i, "user_id": "victim", "reporter_id": reporter_id}
        for i, reporter_id in enumerate(reporters)
    ]
    result_df = abuse.report_sources(
        create_platform_df(spark, "abuse_reports", reports * 2),
        scored(spark, [bot("farm"), bot("victim")]),
    )
    assert collect_tuples(result_df) == [("victim", 6, 1, 3, 1, False)]


def test_address_sketches_estimate_distinct_accounts_over_any_date_range(
    spark, tmp_path
):
    logins_df = spark.range(1, 2**17).selectExpr(
        "string(floor(log2(id + 0.5))) AS ip_address",
        "IF(id = 1, '', string(id)) AS user_id",
        "explode(array(timestamp_seconds(0), timestamp_seconds(86400 * (1 + id % 2)))) AS attempted_at",
    )
    run_address_sketching(
        logins_df.filter("unix_seconds(attempted_at) <= 86400"), str(tmp_path)
    )
    sketches_df = run_address_sketching(
        logins_df.filter("unix_seconds(attempted_at) >= 86400"), str(tmp_path)
    )

    for ip, active_days, estimate in collect_tuples(
        addresses.estimate_accounts_per_ip(sketches_df).drop("first_date", "last_date")
    ):
        assert (active_days, estimate) == (
            2 if ip == "0" else 3,
            pytest.approx(2 ** int(ip), rel=0.03),
        )
    last_day = (
        addresses.estimate_accounts_per_ip(sketches_df, since=date(1970, 1, 3))
        .filter("ip_address = '10'")
        .first()
    )
    assert (last_day.active_days, last_day.approx_accounts) == (
        1,
        pytest.approx(512, rel=0.03),
    )
