"""Tests for streaming jobs under restarts, crashes, redeliveries and out-of-order arrival."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from botsieve import STANDARD_RULES
from botsieve.operators.logins import filter_located_logins
from botsieve.queries.catalog import expected_sql
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.schemas import PLATFORM_TABLES
from botsieve.sources.tables import write_table
from botsieve.streaming.accounts import (
    CurrentAccounts,
    CurrentScores,
    LiveReviewQueue,
    ScoredLog,
    TierHistory,
)
from botsieve.streaming.content import PostBursts, ReportAlerts, ReportedPosts
from botsieve.streaming.feeds import read_parquet_stream, replay_feed
from botsieve.streaming.logins import (
    FailedLoginWindows,
    LocationHops,
    LoginsByTier,
    SharedAddresses,
)
from tests.awkward_platform import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    bot,
    query_expected_table,
    human,
    get_physical_plan,
    create_platform_df,
    collect_tuples,
    write_platform,
)

JOBS = {
    "merge_account_updates": (CurrentAccounts, ["user_updates"]),
    "incremental_rescore": (CurrentScores, ["user_updates"]),
    "tier_history": (TierHistory, ["user_updates"]),
    "stream_score_updates": (ScoredLog, ["user_updates"]),
    "stream_review_queue": (LiveReviewQueue, ["user_updates"]),
    "stream_failed_login_windows": (FailedLoginWindows, ["login_events"]),
    "stream_shared_ips": (SharedAddresses, ["login_events"]),
    "stream_location_hops": (LocationHops, ["login_events"]),
    "stream_logins_by_tier": (LoginsByTier, ["login_events"]),
    "stream_post_bursts": (PostBursts, ["post_events"]),
    "stream_report_alerts": (ReportAlerts, ["abuse_reports"]),
    "stream_reported_posts": (ReportedPosts, ["post_events", "abuse_reports"]),
}


class LandingZone:
    """A streaming source directory that tests write a single feed's Parquet files to."""

    def __init__(self, spark, base_dir: Path, feed: str):
        self.folder, self.feed = base_dir / feed, feed
        self.folder.mkdir(parents=True)
        self.stream = read_parquet_stream(
            spark, str(self.folder), PLATFORM_TABLES[feed]
        )

    def deliver(self, *rows: dict):
        pq.write_table(
            create_arrow_table(self.feed, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self.stream


def simulate_crash_in_last_batch(job_dir: Path, batch_no: int) -> None:
    """Delete the batch's checkpoint commits and latest _SUCCESS marker to simulate a crash during its last table write."""
    for commit in job_dir.glob(f"_checkpoints/*/commits/*{batch_no - 1}*"):
        commit.unlink()
    if markers := list(job_dir.glob(f"**/batch_no={batch_no}/_SUCCESS")):
        max(markers, key=lambda marker: marker.stat().st_mtime_ns).unlink()


@pytest.fixture(scope="module")
def disturbed(spark, tmp_path_factory):
    """Run each job on three out-of-order batches, crashing the second, and return the job futures and platform directory."""
    tables = generate_edge_case_tables(seed=11)
    root = tmp_path_factory.mktemp("disturbed")
    platform = PlatformTables(spark, write_platform(root / "platform", **tables))
    scored_df = platform.stored_scores.rows

    def run_job(name: str):
        job_cls, feeds = JOBS[name]
        landing_zones = [LandingZone(spark, root / name, feed) for feed in feeds]
        shuffled_feeds = {
            feed: Random(3).sample(tables[feed], len(tables[feed])) for feed in feeds
        }
        job_kwargs = (
            {"scored": scored_df} if job_cls in (LoginsByTier, ReportAlerts) else {}
        )
        for run_index in range(3):
            job = job_cls(
                spark, str(root / name / "job"), state_partitions=2, **job_kwargs
            )
            if feeds == ["user_updates"]:
                job.start_from(platform["raw_users"])
            job.catch_up(
                *(
                    landing_zone.deliver(
                        *shuffled_feeds[landing_zone.feed][run_index::3]
                    )
                    for landing_zone in landing_zones
                )
            )
            if run_index == 1:
                simulate_crash_in_last_batch(root / name / "job", batch_no=2)
        return job

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}, platform.folder


def test_persisted_queue_matches_high_risk_rows(disturbed):
    job = disturbed[0]["incremental_rescore"].result()
    assert_same_rows(
        job.queue().toArrow(), job.result().filter("risk_tier = 'High'").toArrow()
    )


def test_attempts_over_72_hours_late_are_quarantined_exactly_once(disturbed):
    job_futures, platform_dir = disturbed
    late_events_sql = "SELECT DISTINCT * FROM login_events WHERE received_at - attempted_at > INTERVAL 72 HOUR"
    assert_same_rows(
        job_futures["stream_failed_login_windows"].result().too_late().toArrow(),
        query_expected_table(platform_dir, late_events_sql),
    )


def update(update_id: int, day: float, account: dict | None = None) -> dict:
    """Build an update record from ``account``, or a tombstone for account ``a`` if none is given."""
    values = account or {"user_id": "a"}
    return {
        **values,
        "update_id": update_id,
        "measured_at": timestamp_at(days=day),
        "is_deleted": account is None,
    }


def test_late_update_does_not_restore_deleted_account(spark, tmp_path):
    job = CurrentAccounts(spark, str(tmp_path)).start_from(
        create_platform_df(spark, "raw_users", [human("a")]).drop("is_bot_label")
    )
    job.apply(create_platform_df(spark, "user_updates", [update(1, day=5)]), 1)
    job.apply(create_platform_df(spark, "user_updates", [update(2, 4, bot("a"))]), 2)
    assert job.result().isEmpty()

    job.apply(create_platform_df(spark, "user_updates", [update(3, 5, bot("a"))]), 3)
    assert collect_tuples(job.result(), "update_id", "reports") == [(3, 6)]


def test_rescoring_scans_prior_updates_once_and_skips_snapshot(spark, tmp_path, scans):
    job = CurrentScores(spark, str(tmp_path)).start_from(
        create_platform_df(spark, "raw_users", [human("a")])
    )
    for batch_no in (1, 2, 3):
        scans.clear()
        job.apply(
            create_platform_df(
                spark, "user_updates", [update(batch_no, batch_no, bot("a"))]
            ),
            batch_no,
        )

    assert not any("/scored/full/" in scan for scan in scans)
    (lookup_scan,) = (scan for scan in scans if "/scored/changes/batch_no=1" in scan)
    assert "risk_score" not in lookup_scan and collect_tuples(
        job.queue(), "update_id"
    ) == [(3,)]


def test_rescoring_clusters_only_rows_used_for_lookups(spark, tmp_path, monkeypatch):
    rebalanced_paths = []

    def write_table_spy(df, path):
        if "REBALANCE" in get_physical_plan(df):
            rebalanced_paths.append(path)
        return write_table(df, path)

    monkeypatch.setattr("botsieve.sources.incremental.write_table", write_table_spy)
    job = CurrentScores(spark, str(tmp_path)).start_from(
        create_platform_df(spark, "raw_users", [bot("a")])
    )
    job.apply(create_platform_df(spark, "user_updates", [update(1, 1, human("a"))]), 1)
    assert rebalanced_paths == [str(tmp_path / "scored" / "changes" / "batch_no=1")]


def test_rescoring_handles_null_ids_duplicate_ids_and_empty_batch(spark, tmp_path):
    snapshot = [
        bot(None),
        bot("a"),
        bot("a", reports=9),
        bot("b"),
        bot("b"),
        human("b"),
        bot("c"),
    ]
    job = CurrentScores(spark, str(tmp_path / "job")).start_from(
        create_platform_df(spark, "raw_users", snapshot)
    )
    landing_zone = LandingZone(spark, tmp_path, "user_updates")
    initial_updates = [
        update(1, 5, human("a")),
        update(2, 5, human(None)),
        {**update(3, 5), "user_id": "c"},
    ]
    for batch in (
        initial_updates * 2,
        [],
        [
            initial_updates[0],
            update(4, 4, bot("a")),
            update(5, 4, bot("c")),
            update(6, 4, bot("")),
        ],
    ):
        job.catch_up(landing_zone.deliver(*batch))

    expected_high = [(None, None, "High"), ("b", None, "High"), ("", 6, "High")]
    expected_low = [("a", 1, "Low"), (None, 2, "Low"), ("b", None, "Low")]
    assert Counter(
        collect_tuples(job.result(), "user_id", "update_id", "risk_tier")
    ) == Counter(expected_high + expected_low)
    assert Counter(
        collect_tuples(job.queue(), "user_id", "update_id", "risk_tier")
    ) == Counter(expected_high)


def test_resumed_job_reuses_medians_and_rejects_changed_rules_or_caps(spark, tmp_path):
    ScoredLog(spark, str(tmp_path)).start_from(
        create_platform_df(spark, "raw_users", [human("a", reports=2)])
    )
    other_snapshot_df = create_platform_df(spark, "raw_users", [bot("a")])

    assert (
        ScoredLog(spark, str(tmp_path)).start_from(other_snapshot_df).medians["reports"]
        == 2
    )
    for overrides in (
        {"rules": STANDARD_RULES.with_weights({"low_ff_ratio": 1})},
        {"caps": {"reports": 2}},
    ):
        with pytest.raises(ValueError, match="other rules or caps"):
            ScoredLog(spark, str(tmp_path), **overrides).start_from(other_snapshot_df)


def test_late_update_splits_or_merges_validity_periods(spark, tmp_path):
    job = TierHistory(spark, str(tmp_path)).start_from(
        create_platform_df(spark, "raw_users", [human("a")])
    )

    def apply_and_collect_periods(batch_no: int, change: dict) -> list[tuple]:
        job.apply(create_platform_df(spark, "user_updates", [change]), batch_no)
        return sorted(
            collect_tuples(job.result(), "period_no", "state", "valid_from", "valid_to")
        )

    single_period = [(1, "Low", None, None)]
    split_periods = [
        (1, "Low", None, timestamp_at(days=3)),
        (2, "High", timestamp_at(days=3), timestamp_at(days=9)),
        (3, "Low", timestamp_at(days=9), None),
    ]
    assert apply_and_collect_periods(1, update(1, 9, human("a"))) == single_period
    assert apply_and_collect_periods(2, update(2, 3, bot("a"))) == split_periods
    assert apply_and_collect_periods(3, update(3, 3, human("a"))) == single_period


def test_late_post_merges_two_bursts_into_one(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path, "post_events")
    job = PostBursts(spark, str(tmp_path / "job"), state_partitions=1)

    def ingest_and_collect_bursts(minutes) -> list[tuple]:
        posts = [
            {
                "post_id": minute,
                "user_id": "a",
                "posted_at": timestamp_at(minutes=minute),
            }
            for minute in minutes
        ]
        return sorted(
            collect_tuples(
                job.catch_up(landing_zone.deliver(*posts)).result(),
                "burst_start",
                "post_count",
                "is_extreme",
            )
        )

    assert ingest_and_collect_bursts([*range(50), *range(69, 119)]) == [
        (timestamp_at(), 50, False),
        (timestamp_at(minutes=69), 50, False),
    ]
    assert ingest_and_collect_bursts([59, 0]) == [(timestamp_at(), 101, True)]


def make_login_event(login_id: int, day: float, **overrides) -> dict:
    timestamps = {
        "attempted_at": timestamp_at(days=day),
        "received_at": timestamp_at(days=day),
    }
    return {
        "login_id": login_id,
        "user_id": "a",
        "succeeded": True,
        "ip_address": "192.0.2.1",
        **timestamps,
        **overrides,
    }


def test_location_hop_alert_is_reassigned_to_late_arriving_login(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path, "login_events")
    job = LocationHops(spark, str(tmp_path / "job"))
    logins = [
        make_login_event(0, day=-400, place_id=0),
        *(make_login_event(day, day, place_id=day) for day in range(1, 7)),
    ]

    assert collect_tuples(
        job.catch_up(landing_zone.deliver(*logins)).result(),
        "login_id",
        "location_changes",
    ) == [(6, 6)]
    job.catch_up(landing_zone.deliver(make_login_event(7, 5.5, place_id=6)))
    assert collect_tuples(
        job.result(), "login_id", "from_place_id", "location_changes"
    ) == [(7, 5, 6)]


def test_login_batch_is_scanned_only_for_summary_and_history(spark, tmp_path, scans):
    logins_df = create_platform_df(
        spark,
        "login_events",
        [make_login_event(day, day, place_id=day) for day in range(8)],
    )
    batch_df = write_table(filter_located_logins(logins_df), str(tmp_path / "batch"))
    job = LocationHops(spark, str(tmp_path / "job"))
    job._apply(batch_df, 1)
    scans.clear()
    job._apply(batch_df, 2)

    assert sum("/batch]" in scan for scan in scans) == 2
    assert sorted(collect_tuples(job.result(), "login_id", "location_changes")) == [
        (6, 6),
        (7, 7),
    ]


def test_location_hops_across_months_with_late_duplicate_and_incomplete_logins(
    spark, tmp_path, either_layout
):
    rng = Random(5)
    days = sorted(
        rng.choice([0, 130, 160, 300]) + rng.randrange(40) for _ in range(400)
    )
    # Synthetic logins in active periods separated by months of inactivity.
    logins = [
        make_login_event(
            login_id,
            day,
            user_id=rng.choice([None, *"aaabc"]),
            place_id=rng.choice([None, 1, 2, 3]),
        )
        for login_id, day in enumerate(days)
    ]
    logins += [
        make_login_event(400, 0, place_id=1, attempted_at=None),
        make_login_event(401, 0, place_id=1, succeeded=None),
    ]
    landing_zone = LandingZone(spark, tmp_path, "login_events")
    job = LocationHops(spark, str(tmp_path / "job"))
    last_period_offset = sum(day < 300 for day in days)
    for batch in (
        logins[:200] * 2 + logins[220:last_period_offset],
        logins[400:],
        logins[last_period_offset:],
        logins[190:220],
    ):
        job.catch_up(landing_zone.deliver(*batch))

    platform_dir = write_platform(tmp_path / "platform", login_events=logins)
    expected = query_expected_table(platform_dir, expected_sql("stream_location_hops"))
    assert expected.num_rows > 20
    assert_same_rows(job.result().toArrow(), expected)


def test_deduplication_keeps_latest_row_per_login_id(spark, tmp_path):
    logins = [
        make_login_event(6, 9, place_id=9),
        *(make_login_event(day, day, place_id=day) for day in range(7)),
    ]
    job = LocationHops(spark, str(tmp_path / "job")).catch_up(
        LandingZone(spark, tmp_path, "login_events").deliver(*logins)
    )
    assert collect_tuples(
        job.result(), "login_id", "from_place_id", "to_place_id", "location_changes"
    ) == [(6, 5, 9, 6)]


@pytest.mark.parametrize("kind", [SharedAddresses, FailedLoginWindows])
def test_watermark_horizon_bounds_state_without_changing_results(spark, tmp_path, kind):
    def make_attempts(day: int) -> list[dict]:
        return [
            make_login_event(100 * day + n, day, user_id=f"U{n % 3}", succeeded=n < 3)
            for n in range(21)
        ]

    def run_with_horizon(horizon: str | None):
        landing_zone = LandingZone(spark, tmp_path / str(horizon), "login_events")
        job = kind(
            spark,
            str(tmp_path / str(horizon) / "job"),
            horizon=horizon,
            state_partitions=1,
        )
        queries = job.start(
            landing_zone.deliver(
                *(row for day in range(0, 200, 20) for row in make_attempts(day))
            )
        )
        for query in queries:
            query.awaitTermination()
        return sum(
            state.numRowsTotal for state in queries[0].lastProgress.stateOperators
        ), sorted(collect_tuples(job.result()))

    (bounded_state_size, actual), (unbounded_state_size, expected) = run_with_horizon(
        "10 days"
    ), run_with_horizon(None)
    assert bounded_state_size == unbounded_state_size / 10 and actual == expected != []


def test_watermark_horizon_bounds_deduplication_state_for_late_attempts(
    spark, tmp_path
):
    late_logins = [
        make_login_event(day, day, received_at=timestamp_at(days=day + 4))
        for day in range(0, 70, 2)
    ]
    job = FailedLoginWindows(
        spark, str(tmp_path / "job"), horizon="1 day", state_partitions=1
    )
    queries = job.start(
        LandingZone(spark, tmp_path, "login_events").deliver(*late_logins, *late_logins)
    )
    for query in queries:
        query.awaitTermination()
    assert [state.numRowsTotal for state in queries[1].lastProgress.stateOperators] == [
        1
    ]
    assert job.too_late().count() == len(late_logins)


@pytest.mark.parametrize(
    "kind", [CurrentAccounts, CurrentScores, TierHistory, LiveReviewQueue, LocationHops]
)
def test_watermark_horizon_is_rejected_when_it_would_have_no_effect(
    spark, tmp_path, kind
):
    with pytest.raises(ValueError, match="horizon"):
        kind(spark, str(tmp_path), horizon="10 days")


def test_job_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    landing_zone = LandingZone(spark, tmp_path, "login_events")
    job = SharedAddresses(spark, str(tmp_path / "job"), state_partitions=1)
    (query,) = job.start(
        landing_zone.deliver(
            *(make_login_event(n, 0, user_id=f"U{n}") for n in range(3))
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and collect_tuples(job.result(), "account_count") == [
            (3,)
        ]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_replay_batches_all_rows_in_arrival_order(spark, data_dir):
    feed_df = PlatformTables(spark, str(data_dir / "sf0.001"))["user_updates"]
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(collect_tuples(batch_df, "received_at", "update_id")))

    replay_feed(feed_df, batches=4).writeStream.foreachBatch(collect_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 4
    assert [row for batch in batches for row in batch] == sorted(
        collect_tuples(feed_df, "received_at", "update_id")
    )
