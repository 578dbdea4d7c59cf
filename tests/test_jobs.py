"""Tests for the batch jobs, their output files, and the CLI."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from botsieve import STANDARD_RULES
from botsieve.cli import main
from botsieve.operators.activity import ActivityLogs
from botsieve.plans import accounts, review
from botsieve.plans.accounts import publish_queue, run_activity_scoring, run_cleaning
from botsieve.plans.reporting import run_sql_reports
from botsieve.plans.review import STAGES, ReviewError, RiskReview
from botsieve.session import session_settings
from botsieve.sources.tables import CSV, SchemaError, read_table, write_table
from tests.support import (
    BOUNDARY_ACCOUNTS,
    create_arrow_table,
    timestamp_at,
    bot,
    human,
    scored,
    create_platform_df,
    collect_tuples,
    write_platform,
)


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for file in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.glob("*/part-*"))


def test_review_queue_is_sorted_across_part_files(spark, tmp_path):
    bots = [
        bot(f"U{n}", reports=n % 5, failed_logins=float(n % 11)) for n in range(300)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        publish_queue(scored(spark, bots), str(tmp_path))

    sort_keys = [
        (-float(row["risk_score"]), row["user_id"]) for row in read_csv_rows(tmp_path)
    ]
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert len(sort_keys) == 300 and sort_keys == sorted(sort_keys)


def test_job_rejects_output_path_that_would_overwrite_input(spark, tmp_path):
    input_dir = write_platform(tmp_path, raw_users=[human("a")])
    with pytest.raises(ValueError, match="would replace"):
        run_cleaning(spark, f"{input_dir}/raw_users.parquet", input_dir)


def test_approximate_cleaning_imputes_reported_fill_values(spark, tmp_path):
    raw_rows = [
        human(str(posts), posts_per_day=posts) for posts in (1.0, 2.0, 4.0, 8.0, None)
    ]
    input_dir = write_platform(tmp_path / "in", raw_users=raw_rows)
    result = run_cleaning(
        spark,
        f"{input_dir}/raw_users.parquet",
        str(tmp_path / "clean"),
        approximate=True,
    )

    imputed_value = dict(collect_tuples(result.accounts, "user_id", "posts_per_day"))[
        "None"
    ]
    assert imputed_value in (2, 4) and (
        "posts_per_day",
        4,
        1,
        imputed_value,
    ) in collect_tuples(result.fills)


def test_failed_sql_statement_does_not_stop_other_reports(spark, tmp_path):
    paths = str(tmp_path / "scored"), str(tmp_path / "reports")
    write_table(scored(spark, BOUNDARY_ACCOUNTS), paths[0], CSV)
    extra_statements = {
        "misspelt": "SELECT nothing FROM scored_users",
        "fails_late": "SELECT string(raise_error('no luck')) AS x FROM scored_users",
        "everyone": "SELECT user_id FROM scored_users",
    }
    status_df = run_sql_reports(
        spark,
        *paths,
        only=["age_buckets_sql", *extra_statements],
        further_statements=extra_statements,
    )

    assert collect_tuples(status_df.drop("error_message")) == [
        (8, "age_buckets_sql", True, 5),
        (9, "misspelt", False, None),
        (10, "fails_late", False, None),
        (11, "everyone", True, 8),
    ]
    errors = dict(collect_tuples(status_df, "report", "error_message"))
    assert (
        "nothing" in errors["misspelt"]
        and "no luck" in errors["fails_late"]
        and errors["everyone"] is None
    )
    with pytest.raises(ValueError, match="unusable"):
        run_sql_reports(spark, *paths, further_statements={"a/b": "SELECT 1"})


def test_activity_scoring_writes_one_snapshot_per_timestamp(spark, tmp_path):
    profiles = [
        {"user_id": "early", "created_at": timestamp_at(days=-9)},
        {"user_id": "late", "created_at": timestamp_at(days=1)},
    ]
    logs = ActivityLogs.read(
        spark, write_platform(tmp_path / "in", user_profiles=profiles)
    )
    row_counts = [
        run_activity_scoring(
            logs, timestamp_at(days=day), str(tmp_path / "out")
        ).count()
        for day in (1, 2, 2)
    ]

    first_snapshot, second_snapshot = sorted((tmp_path / "out").iterdir())
    assert row_counts == [1, 2, 2]
    assert {path.name for path in first_snapshot.iterdir()} == {
        "raw_accounts",
        "scored_accounts",
        "review_queue",
    }
    cleaned_df = run_cleaning(
        spark, str(second_snapshot / "raw_accounts"), str(tmp_path / "clean")
    ).accounts
    assert sorted(collect_tuples(cleaned_df, "user_id", "account_age_days")) == [
        ("early", 11),
        ("late", 1),
    ]


class TestRiskReview:
    @pytest.fixture
    def job(self, spark, tmp_path):
        write_platform(tmp_path / "in", raw_users=BOUNDARY_ACCOUNTS)
        return RiskReview(
            spark, str(tmp_path / "in" / "raw_users.parquet"), str(tmp_path / "out")
        )

    def test_input_or_rule_changes_invalidate_affected_stages(self, spark, job):
        job.run(["clean", "score"])
        reweighted_rules = STANDARD_RULES.with_weights({"extreme_posts": 90})
        assert RiskReview(
            spark, job.raw_path, job.folder, reweighted_rules
        ).finished_stages() == ["clean"]

        pq.write_table(create_arrow_table("raw_users", [bot("a")]), job.raw_path)
        assert job.finished_stages() == []
        assert [
            row_count for *_, row_count in collect_tuples(job.run(["clean", "score"]))
        ] == [1, 1, 1]

    def test_stage_requires_completed_upstream_stage(self, job):
        with pytest.raises(ReviewError, match="needs stage score"):
            job.run(["charts"])

    def test_stage_fails_when_queue_count_differs_from_high_tier_count(
        self, job, monkeypatch
    ):
        monkeypatch.setattr(accounts, "review_queue", lambda df: df.limit(1))
        with pytest.raises(ReviewError, match="queue holds 1 rows, but 2"):
            job.run()
        assert job.finished_stages() == ["clean"]

    def test_invalid_schema_is_rejected_before_writing_output(self, spark, tmp_path):
        raw_df = create_platform_df(spark, "raw_users", [human("a")])
        write_table(raw_df.drop("reports"), str(tmp_path / "short"))
        write_table(
            raw_df.withColumn("reports", raw_df.user_id), str(tmp_path / "wordy"), CSV
        )

        for table_name in ("short", "wordy"):
            with pytest.raises(SchemaError, match="reports"):
                RiskReview(
                    spark, str(tmp_path / table_name), str(tmp_path / "out")
                ).run()
        assert not (tmp_path / "out").exists()


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, tmp_path):
        return lambda command: main(command.replace("@", f"{tmp_path}/").split())

    def test_pipeline_runs_end_to_end_with_csv(self, run, tmp_path, capsys):
        (tmp_path / "rules.json").write_text(json.dumps({"high_from": 25}))
        (tmp_path / "broken.sql").write_text("SELECT FROM")

        assert run("generate @raw --count 500") == 0
        assert run("clean @raw @clean --cap posts_per_day=120") == 0
        assert run("score @clean @scored @queue --rules @rules.json") == 0
        assert run("analyse @scored @reports") == 0
        assert run("charts @scored @reports") == 0
        assert run("sql @scored @reports --statement @broken.sql") == 1

        (kpi_file,) = (tmp_path / "reports" / "kpi_summary").glob("*.csv")
        assert kpi_file.read_text().splitlines()[:2] == [
            "metric,value",
            "total_users,500",
        ]
        assert (
            f"high_risk_count,{len(read_csv_rows(tmp_path / 'queue'))}\nmedium_risk_count,0\n"
            in kpi_file.read_text()
        )
        assert (
            max(
                float(row["posts_per_day"])
                for row in read_csv_rows(tmp_path / "scored")
            )
            == 120
        )
        assert len(list((tmp_path / "reports").iterdir())) == 21
        assert "duplicates_dropped" in capsys.readouterr().out

    def test_csv_files_can_be_ingested_and_reviewed(self, run, tmp_path):
        assert run("generate @delivered --count 40") == 0
        assert run("ingest @delivered @store --export @raw") == 0
        assert run("review @raw @review --stages clean --format csv") == 0
        assert len(read_csv_rows(tmp_path / "review" / "clean_accounts")) == 40

    def test_stream_applies_updates_from_landing_directory(self, run, tmp_path):
        write_platform(tmp_path, raw_users=[bot("calms down")])
        update_metadata = {
            "measured_at": timestamp_at(),
            "received_at": timestamp_at(),
            "is_deleted": False,
        }
        (tmp_path / "landing").mkdir()
        updates = [
            human("calms down", update_id=1, **update_metadata),
            bot("newcomer", update_id=2, **update_metadata),
        ]
        pq.write_table(
            create_arrow_table("user_updates", updates),
            tmp_path / "landing" / "1.parquet",
        )

        assert run("stream review-queue @live @landing") == 2
        assert (
            run(
                "stream review-queue @live @landing --raw @raw_users.parquet --export @queue --format csv"
            )
            == 0
        )
        assert [row["user_id"] for row in read_csv_rows(tmp_path / "queue")] == [
            "newcomer"
        ]

    def test_queries_are_listed_and_run_by_name(self, run, tmp_path, capsys):
        write_platform(tmp_path / "in", raw_users=[human("a", reports=None)])

        assert run("list") == 0 and "null_audit" in capsys.readouterr().out
        assert run("query null_audit @in --output @audit --format csv") == 0
        assert read_csv_rows(tmp_path / "audit") == [
            {"column_name": "reports", "null_count": "1"}
        ]
        assert run("query nonsense @in") == 2
