"""Test takeover detection and labelling against reference implementations, and the activity review job. All events are synthetic."""

from __future__ import annotations

from math import prod
from random import Random

import pytest

from botsieve.operators.takeovers import detect_account_takeovers
from botsieve.plans import cases
from botsieve.plans.models import run_labelling
from tests.support import (
    timestamp_at,
    bot,
    collect_by_key,
    human,
    create_platform_df,
    collect_tuples,
    write_platform,
)


def reference_takeover(
    login: dict, logins: list[dict], posts: list[dict]
) -> tuple | None:
    """Return (prior failure count, owner's next login time, exposed post count), or None if the login is not a takeover."""
    login_time = login["attempted_at"]
    successful_logins = [
        other
        for other in logins
        if other["succeeded"] and other["user_id"] == login["user_id"]
    ]
    known_devices = {
        other["device_id"]
        for other in successful_logins
        if other["attempted_at"] < login_time
    }
    last_hour_outcomes = [
        other["succeeded"]
        for other in logins
        if other["ip_address"] == login["ip_address"]
        and 0 < (login_time - other["attempted_at"]).total_seconds() <= 3600
    ]
    is_eligible = all(
        login[field] for field in ("succeeded", "user_id", "device_id", "ip_address")
    )
    is_attacking_ip = last_hour_outcomes.count(False) > max(
        5, last_hour_outcomes.count(True)
    )
    if not (
        is_eligible
        and is_attacking_ip
        and known_devices
        and login["device_id"] not in known_devices
    ):
        return None
    owner_login_times = (
        other["attempted_at"]
        for other in successful_logins
        if other["device_id"] in known_devices - {None}
    )
    recovered_at = min(
        (ts for ts in owner_login_times if ts > login_time), default=None
    )
    post_times = [
        post["posted_at"] for post in posts if post["user_id"] == login["user_id"]
    ]
    return (
        last_hour_outcomes.count(False),
        recovered_at,
        sum(
            login_time <= ts and (not recovered_at or ts < recovered_at)
            for ts in post_times
        ),
    )


def test_takeovers_match_brute_force_reference(spark, either_layout):
    rng = Random(0)
    logins = [
        {
            "login_id": i,
            "user_id": rng.choice([None, *"aaabcd"]),
            "attempted_at": timestamp_at(minutes=15 * (time_slot := rng.randrange(60))),
            "succeeded": rng.choice([True, True, False, False, False, None]),
            "ip_address": rng.choice(["", "x", "x", "y"]),
            "device_id": rng.choice(
                [None, *range(1 + 9 * time_slot, 30 + 9 * time_slot)]
            ),
        }
        for i in range(2_500)
    ]
    posts = [
        {
            "post_id": i,
            "user_id": rng.choice("abe"),
            "posted_at": timestamp_at(minutes=15 * rng.randrange(70)),
        }
        for i in range(200)
    ]
    expected = {
        login["login_id"]: takeover
        for login in logins
        if (takeover := reference_takeover(login, logins, posts))
    }

    takeover = detect_account_takeovers(
        create_platform_df(spark, "login_events", logins * 2),
        create_platform_df(spark, "post_events", posts * 2),
    )
    assert {
        login_id: tuple(row.values())[5:]
        for login_id, row in collect_by_key(takeover, "login_id").items()
    } == expected
    assert len({recovered_at for _, recovered_at, _ in expected.values()}) > 10


def test_labels_match_reference_expectation_maximisation_and_identify_unreliable_reviewer(
    spark, tmp_path
):
    rng = Random(1)
    error_rates = {"careful": 0.03, None: 0.15, "careless": 0.5, "snapshot": 0.1}
    votes = {
        str(user_id): {
            source: (user_id % 3 == 0) != (rng.random() < error_rates[source])
            for source in rng.sample(list(error_rates), rng.randint(2, 4))
        }
        for user_id in range(300)
    }
    posterior = {
        user_id: sum(user_votes.values()) / len(user_votes)
        for user_id, user_votes in votes.items()
    }
    for _ in range(20):
        prior, likelihood = (sum(posterior.values()) + 1) / (len(votes) + 2), {}
        for source, is_bot in (
            (source, is_bot) for source in error_rates for is_bot in (True, False)
        ):
            weighted_votes = [
                (p if is_bot else 1 - p, votes[user_id][source])
                for user_id, p in posterior.items()
                if source in votes[user_id]
            ]
            likelihood[source, is_bot, True] = (
                sum(p * vote for p, vote in weighted_votes) + 1
            ) / (sum(p for p, _ in weighted_votes) + 2)
            likelihood[source, is_bot, False] = 1 - likelihood[source, is_bot, True]
        for user_id, user_votes in votes.items():
            bot_likelihood, human_likelihood = (
                prod(
                    likelihood[voter, is_bot, user_votes[voter]] for voter in user_votes
                )
                for is_bot in (True, False)
            )
            posterior[user_id] = (
                prior
                * bot_likelihood
                / (prior * bot_likelihood + (1 - prior) * human_likelihood)
            )

    vote_rows = [
        (user_id, voter, vote)
        for user_id, user_votes in votes.items()
        for voter, vote in user_votes.items()
    ]
    raw_users = [
        bot("unjudged"),
        *(
            human(user_id, is_bot_label=int(vote))
            for user_id, voter, vote in vote_rows
            if voter == "snapshot"
        ),
    ]
    verdicts = [
        {
            "user_id": user_id,
            "reviewer": voter,
            "decided_at": timestamp_at(),
            "verdict": verdict,
        }
        for user_id, voter, vote in vote_rows
        if voter != "snapshot"
        for verdict in ("bot", " BOT " if vote else "Human", "unsure")
    ]
    verdicts = create_platform_df(
        spark,
        "review_verdicts",
        ({"verdict_id": i, **row} for i, row in enumerate(verdicts)),
    )
    labelled_df = run_labelling(
        verdicts, create_platform_df(spark, "raw_users", raw_users * 2), str(tmp_path)
    )

    assert dict(
        collect_tuples(labelled_df, "user_id", "bot_probability")
    ) == pytest.approx(posterior, rel=1e-9)
    assert dict(collect_tuples(labelled_df, "user_id", "vote_count")) == {
        user_id: len(user_votes) for user_id, user_votes in votes.items()
    }
    assert dict(collect_tuples(spark.read.parquet(str(tmp_path / "labels")))) == {
        user_id: p > 0.5 for user_id, p in posterior.items()
    }
    reviewer_stats = collect_by_key(
        spark.read.parquet(str(tmp_path / "sources")).filter("kind = 'desk'"),
        "reviewer",
    )
    assert (
        reviewer_stats["careful"]["bot_vote_on_human"] < 0.1
        and reviewer_stats["careless"]["bot_vote_on_human"] > 0.4
    )


def write_bot_farm(tmp_path, *user_ids: str) -> str:
    """Write tables for accounts that share a device and post the same link simultaneously, producing three findings."""
    events = [
        {"user_id": user_id, "login_id": i, "post_id": i}
        for i, user_id in enumerate(user_ids)
    ]
    return write_platform(
        tmp_path / "tables",
        raw_users=[bot("risky"), bot("gone"), bot("judged"), human("quiet")],
        user_updates=[
            {
                "update_id": 1,
                "user_id": "gone",
                "measured_at": timestamp_at(),
                "is_deleted": True,
            }
        ],
        review_verdicts=[
            {
                "verdict_id": 1,
                "user_id": "judged",
                "decided_at": timestamp_at(),
                "verdict": "Human",
            }
        ],
        login_events=[
            {**event, "attempted_at": timestamp_at(), "succeeded": True, "device_id": 1}
            for event in events[1:]
        ],
        post_events=[
            {**event, "posted_at": timestamp_at(), "body": "See http://shop.example/"}
            for event in events
        ],
    )


def test_activity_review_computes_shared_intermediate_results_once(
    spark, tmp_path, scans
):
    cases.ActivityReview(
        spark, write_bot_farm(tmp_path, "mild", "risky", "quiet"), str(tmp_path / "out")
    ).run()

    def count_scans(name: str) -> int:
        return sum(f"/{name}]" in scan for scan in scans)

    assert [
        count_scans(name)
        for name in ("scored_snapshot", "post_events.parquet", "login_events.parquet")
    ] == [2, 5, 5]


def test_case_files_handle_duplicate_posts_and_missing_author_timestamp_or_body(
    spark, tmp_path
):
    posts = [
        *(
            {
                "user_id": user_id,
                "posted_at": timestamp_at(),
                "body": "See http://shop.example/",
            }
            for user_id in ("a", "b", None)
        ),
        *({"user_id": user_id, "body": "undated"} for user_id in "cde"),
        *(
            {"user_id": user_id, "posted_at": timestamp_at(), "body": body}
            for user_id in "fgh"
            for body in (None, "", " ")
        ),
        *(
            {
                "user_id": user_id,
                "posted_at": timestamp_at(),
                "body": "http://pair.example/",
            }
            for user_id in "iij"
        ),
    ]
    post_events = [{"post_id": i, **post} for i, post in enumerate(posts)]
    platform_dir = write_platform(
        tmp_path / "tables",
        post_events=post_events * 2,
        raw_users=[bot("a"), bot("a", reports=9)],
    )
    job = cases.ActivityReview(spark, platform_dir, str(tmp_path / "out"))

    findings = {
        user_id: case["findings"] for user_id, case in collect_by_key(job.run()).items()
    }
    assert findings == dict.fromkeys(
        ("a", "b", None), "coordinated_posts,link_campaigns"
    )
    assert sorted(
        collect_tuples(spark.read.parquet(job.path_of("coordinated_posts")))
    ) == [
        ("see http://shop.example/", timestamp_at(), 3, 3, 1),
        ("undated", None, 3, 3, 0),
    ]
