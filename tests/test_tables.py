"""Tests for table storage: CSV round trips, schema validation, scratch tables and incremental updates."""

from __future__ import annotations

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from botsieve.functions.expressions import create_local_df
from botsieve.session import session_settings
from botsieve.sources import scratch
from botsieve.sources.incremental import KeyedTable, BatchKeys
from botsieve.sources.schemas import RAW_ACCOUNTS_SCHEMA
from botsieve.sources.tables import (
    CSV,
    PARQUET,
    SchemaError,
    read_raw_accounts,
    read_table,
    write_table,
)
from tests.support import collect_by_key, human, create_platform_df, collect_tuples

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_TEXTS = [
    None,
    " a ",
    "a,b",
    'say "hi"',
    '"',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\t",
    "#1",
    "null",
    "😀",
]
CSV_HEADER = ",".join(RAW_ACCOUNTS_SCHEMA)
CSV_RECORD = "U1,10,1.5,2.0,192.0.2.1,1,2.0,3,4,0,0.5,1"


@pytest.mark.parametrize("file_format", [CSV, PARQUET])
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    accounts = [
        human(f"{text}{n}", ip_address=text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    accounts += [
        human("", followers=2**63 - 1, posts_per_day=1e-320, logins_per_day=-math.inf),
        {"user_id": "gaps"},
    ]
    df = create_platform_df(spark, "raw_users", accounts)
    path = str(tmp_path / "table")

    assert collect_by_key(write_table(df, path, file_format)) == collect_by_key(df)
    assert collect_by_key(
        read_table(spark, path, RAW_ACCOUNTS_SCHEMA)
    ) == collect_by_key(df)


def test_csv_writes_nulls_as_empty_fields_and_header_for_empty_table(spark, tmp_path):
    def write_and_read_csv_text(accounts):
        write_table(
            create_platform_df(spark, "raw_users", accounts).coalesce(1),
            str(tmp_path / "table"),
            CSV,
        )
        return "".join(file.read_text() for file in (tmp_path / "table").glob("*.csv"))

    assert (
        write_and_read_csv_text([{"user_id": "U1"}]) == f"{CSV_HEADER}\nU1,,,,,,,,,,,\n"
    )
    assert write_and_read_csv_text([]) == f"{CSV_HEADER}\n"


def test_write_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="will not be replaced"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_partially_written_table_is_unreadable_but_can_be_overwritten(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    (tmp_path / "_temporary").mkdir()

    with pytest.raises(ValueError, match="stopped halfway"):
        read_table(spark, str(tmp_path), {})
    assert write_table(spark.range(3), str(tmp_path)).count() == 3


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    header = ",".join([*reversed(list(RAW_ACCOUNTS_SCHEMA)[:-1]), "remark"])
    (tmp_path / "raw.csv").write_bytes(
        f'{header}\r\n"",2.5,4.0,3,NaN,1,,2,1.5,10,U1,"a, b"\r\n'.encode("utf-8-sig")
    )
    raw_df = read_raw_accounts(spark, str(tmp_path / "raw.csv"))

    assert raw_df.columns == [*list(RAW_ACCOUNTS_SCHEMA)[:-1], "remark"]
    assert collect_tuples(
        raw_df,
        "user_id",
        "reports",
        "following",
        "ip_address",
        "profile_completeness",
        "remark",
    ) == [("U1", 2.5, 4, None, None, "a, b")]


def test_quoted_newline_parsing_depends_only_on_multiline_option(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(
        f'{CSV_HEADER},remark\n{CSV_RECORD},"two\nlines"\n'
    )
    (tmp_path / "plain.csv").write_text(CSV_HEADER + f"\n{CSV_RECORD}" * 100)
    multiline_path = str(tmp_path / "broken.csv")
    plain_path = str(tmp_path / "plain.csv")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_tuples(read_raw_accounts(spark, multiline_path), "remark") == [
            ("two\nlines",)
        ]
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_raw_accounts(spark, multiline_path, multiline=False).collect()
        unsplit_df, split_df = (
            read_raw_accounts(spark, plain_path, multiline)
            for multiline in (True, False)
        )
        assert (
            collect_tuples(unsplit_df) == collect_tuples(split_df)
            and unsplit_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()
        )


def test_schema_errors_identify_missing_and_mistyped_columns(spark, tmp_path):
    accounts_df = create_platform_df(spark, "raw_users", [human("a")])
    write_table(accounts_df.drop("followers", "reports"), str(tmp_path / "short"), CSV)
    write_table(
        accounts_df.withColumn("reports", accounts_df.user_id),
        str(tmp_path / "mistyped"),
    )

    with pytest.raises(SchemaError, match="lacks required columns: followers, reports"):
        read_raw_accounts(spark, str(tmp_path / "short"))
    with pytest.raises(SchemaError, match="reports is string"):
        read_raw_accounts(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        read_raw_accounts(spark, str(tmp_path / "absent"))


# The second file is synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "second_file",
    [
        f"{CSV_HEADER}\n{CSV_RECORD.replace('1.5', 'many')}",
        f"{CSV_HEADER}\nU1,10",
        f"{','.join(reversed(RAW_ACCOUNTS_SCHEMA))}\n{CSV_RECORD}",
    ],
    ids=["word for a number", "short record", "other header"],
)
def test_malformed_csv_raises_instead_of_returning_nulls(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD}\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_raw_accounts(spark, str(tmp_path)).collect()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_table = scratch.ScratchTable(spark.range(3))
    with scratch.scratch_scope():
        scoped_table = scratch.ScratchTable(spark.range(3), total="sum(id)")
        assert scoped_table.figures == {"total": 3}

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_table.path.startswith(checkpoint_dir) and outer_table.rows.count() == 3
    assert not Path(urlparse(scoped_table.path).path).exists()


def test_compact_partitions_applies_only_to_overpartitioned_tables(spark):
    df = spark.range(1_000, numPartitions=40)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            len(scratch.materialize(scratch.compact_partitions(df, 1_000)).inputFiles())
            == 2
        )
        assert scratch.compact_partitions(df, 10**9) is df


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def count_scanned_rows(spark, df) -> int:
    """Collect ``df`` and return the number of input records its tasks read from files."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    df.collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


class TestKeyedTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        table = KeyedTable(
            spark,
            str(tmp_path),
            {"key": "string", "value": "int"},
            ["key"],
            compact_after=3,
        )
        table.start_with(
            self.rows(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 5))
        )
        return table

    @staticmethod
    def rows(spark, *pairs):
        return create_local_df(spark, pairs, "key string, value int")

    def test_upsert_replaces_or_deletes_all_rows_for_key(self, spark, stored):
        stored.upsert(
            self.rows(spark, ("a", 9), ("b", None), ("d", 6)),
            1,
            remove_if="value IS NULL",
        )
        stored.upsert(
            self.rows(spark, ("b", 7), ("d", None)), 2, remove_if="value IS NULL"
        )

        assert sorted(collect_tuples(stored.read())) == [
            ("a", 9),
            ("b", 7),
            ("c", 4),
            ("c", 5),
        ]
        assert sorted(collect_tuples(stored.read(before=2))) == [
            ("a", 9),
            ("c", 4),
            ("c", 5),
            ("d", 6),
        ]

    def test_upsert_skips_committed_batch_and_reapplies_incomplete_batch(
        self, spark, stored, tmp_path
    ):
        stored.upsert(self.rows(spark, ("b", 10)), 1)
        stored.upsert(self.rows(spark, ("b", 20)), 1)
        assert dict(collect_tuples(stored.read()))["b"] == 10

        (tmp_path / "changes" / "batch_no=1" / "_SUCCESS").unlink()
        assert dict(collect_tuples(stored.read()))["b"] == 3
        stored.upsert(self.rows(spark, ("b", 30)), 1)
        assert dict(collect_tuples(stored.read()))["b"] == 30

    def test_replace_writes_only_changed_rows(self, spark, stored):
        stored.replace(
            self.rows(spark, ("b", 3), ("a", 1)),
            self.rows(spark, ("b", 3), ("e", None)),
            1,
        )
        assert sorted(collect_tuples(stored.changes(1))) == [
            ("a", 1, True),
            ("e", None, False),
        ]

    def test_read_without_initial_snapshot_retains_changes_after_compaction(
        self, spark, stored
    ):
        for batch_no, key in enumerate("ade", 1):
            stored.upsert(self.rows(spark, (key, 9)), batch_no)

        assert sorted(
            collect_tuples(stored.read(before=3, values=[], with_start=False))
        ) == [("a",), ("d",)]
        assert sorted(collect_tuples(stored.read(with_start=False))) == sorted(
            collect_tuples(stored.read())
        )

    @pytest.mark.parametrize("count", [0, 1_024, 1_025, 3_000])
    def test_read_returns_all_batch_keys_regardless_of_key_count(
        self, spark, tmp_path, count
    ):
        df = spark.range(4_000).selectExpr("string(id) AS key", "int(id) AS value")
        table = KeyedTable(spark, str(tmp_path), dict(df.dtypes), ["key"])
        table.start_with(df)
        assert (
            table.read(touched=BatchKeys(df.filter(f"value < {count}"), "key")).count()
            == count
        )

    def test_compaction_preserves_rows_and_supersedes_old_directories(
        self, spark, stored
    ):
        for batch_no in (1, 2, 4, 5, 6, 9):
            stored.upsert(
                self.rows(spark, ("a", batch_no), ("c", None)),
                batch_no,
                remove_if="value IS NULL",
            )

        assert sorted(collect_tuples(stored.read())) == [("a", 9), ("b", 3)]
        assert all("full/batch_no=9/" in file for file in stored.read().inputFiles())
        required_files = " ".join(stored.read(before=9).inputFiles())
        superseded_dirs = stored.superseded_folders()
        assert superseded_dirs and not any(
            directory in required_files for directory in superseded_dirs
        )

    def test_small_batches_are_compacted_without_rewriting_large_table(
        self, spark, tmp_path
    ):
        table = KeyedTable(
            spark,
            str(tmp_path),
            {"key": "string", "value": "int"},
            ["key"],
            compact_after=3,
        )
        expected = {str(n): 0 for n in range(1_000)}
        table.start_with(self.rows(spark, *expected.items()))
        for batch_no in range(1, 23):
            changes = {
                str(batch_no % 7): batch_no,
                str((batch_no + 3) % 7): None,
                str(100 + batch_no): None,
            }
            table.upsert(
                self.rows(spark, *changes.items()), batch_no, remove_if="value IS NULL"
            )
            expected |= changes

        assert dict(collect_tuples(table.read())) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert [directory.name for directory in (tmp_path / "full").iterdir()] == [
            "batch_no=0"
        ]
        # Expect the full snapshot, two compacted runs of nine batches, one run of three, and the last batch.
        input_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
        assert len(input_dirs) == 5 and not any(
            f"file://{directory}" in input_dirs
            for directory in table.superseded_folders()
        )

    @pytest.mark.parametrize("timed_by", [None, "at"])
    def test_key_and_time_filters_avoid_full_scan(self, spark, tmp_path, timed_by):
        df = spark.range(400_000).selectExpr(
            "string(id) AS key", "timestamp_seconds(id) AS at"
        )
        table = KeyedTable(spark, str(tmp_path), dict(df.dtypes), ["key"], timed_by)
        with session_settings(
            spark, {"spark.sql.parquet.outputTimestampType": "INT96"}
        ):
            table.start_with(df)

        last_row_df = df.filter("key = '399999'")
        result_df = (
            table.read(since=399_999 * 10**6)
            if timed_by
            else table.read(touched=BatchKeys(last_row_df, "key"))
        )
        assert count_scanned_rows(spark, result_df) < 200_000 and collect_tuples(
            result_df
        ) == collect_tuples(last_row_df)
