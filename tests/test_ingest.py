"""Tests for CSV ingestion. All records are synthetic, and many are intentionally corrupted."""

from __future__ import annotations

import gzip

import pytest

from botsieve.plans.ingest import IngestStore
from botsieve.session import session_settings
from botsieve.sources.deliveries import (
    get_accepted_records,
    validate_records,
    read_lines,
)
from botsieve.sources.schemas import RAW_ACCOUNTS_SCHEMA
from tests.support import create_platform_df, collect_tuples

CSV_HEADER = ",".join(RAW_ACCOUNTS_SCHEMA)


def make_csv_record(**overrides: str) -> str:
    return ",".join({**dict.fromkeys(RAW_ACCOUNTS_SCHEMA, "1"), **overrides}.values())


def create_csv_lines_df(spark, **lines_by_file: list[str]):
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_platform_df(spark, "user_csv_lines", rows)


def test_validation_assigns_first_matching_rejection_reason(spark):
    expected_reasons = {
        make_csv_record(): None,
        make_csv_record(
            reports='"-2.50"', followers="NaN", following="", is_bot_label="1.0"
        ): None,
        make_csv_record(ip_address='"' + '"",' * 50_000 + '"'): None,
        make_csv_record(ip_address='"open'): "malformed",
        make_csv_record(ip_address='in"side'): "malformed",
        make_csv_record(user_id="") + ",": "malformed",
        make_csv_record(user_id='""', reports="x"): "missing_id",
        make_csv_record(reports="1e3", is_bot_label="2"): "bad_number",
        make_csv_record(reports=" 1"): "bad_number",
        CSV_HEADER: "bad_number",
        make_csv_record(is_bot_label="0.5"): "bad_label",
    }
    validated_df = validate_records(
        create_csv_lines_df(
            spark,
            good=[CSV_HEADER, "", *expected_reasons],
            bad=[CSV_HEADER.upper(), "x"],
        )
    )
    assert dict(collect_tuples(validated_df, "line_text", "reason")) == {
        **expected_reasons,
        "x": "bad_header",
    }


def test_columns_are_mapped_by_per_file_header(spark):
    reversed_column_lines = [
        ",".join(reversed(list(RAW_ACCOUNTS_SCHEMA)[:-1])),
        '0.5,"",3,NaN,2.0,1," a,""b"" ",1,1,1,U2',
    ]
    accepted_df = get_accepted_records(
        validate_records(
            create_csv_lines_df(
                spark,
                forward=[CSV_HEADER, make_csv_record(user_id="U1")],
                backward=reversed_column_lines,
            )
        )
    )
    actual = collect_tuples(
        accepted_df,
        "user_id",
        "ip_address",
        "reports",
        "followers",
        "failed_logins",
        "is_bot_label",
    )
    assert sorted(actual) == [
        ("U1", "1", 1, 1, 1, 1),
        ("U2", ' a,"b" ', None, None, 2, None),
    ]


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_read_lines_is_independent_of_split_size(spark, tmp_path, split_bytes):
    lines = [
        CSV_HEADER,
        *("" if n % 7 == 2 else make_csv_record(user_id=f"Ü{n}") for n in range(60)),
    ]
    (tmp_path / "a b+c%20.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes(
        ("\r\n".join(lines) + "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = sorted(collect_tuples(read_lines(spark, str(tmp_path))))
    assert actual == sorted(
        collect_tuples(
            create_csv_lines_df(
                spark, **{file.name: lines for file in tmp_path.iterdir()}
            )
        )
    )


def test_reloading_file_replaces_its_accepted_and_quarantined_rows(
    spark, tmp_path, either_layout
):
    store = IngestStore(spark, str(tmp_path))
    initial_df = create_csv_lines_df(
        spark,
        kept=[CSV_HEADER, make_csv_record(user_id="K"), "?"],
        mended=[CSV_HEADER, "broken"],
        emptied=[CSV_HEADER, make_csv_record()],
    )
    assert sorted(collect_tuples(store.load_lines(initial_df))) == [
        ("emptied", 1, 1, 0),
        ("kept", 2, 1, 1),
        ("mended", 1, 0, 1),
    ]

    reload_df = create_csv_lines_df(
        spark, mended=[CSV_HEADER, make_csv_record(user_id="M")], emptied=[CSV_HEADER]
    )
    assert sorted(collect_tuples(store.load_lines(reload_df))) == [
        ("emptied", 0, 0, 0),
        ("mended", 1, 1, 0),
    ]
    assert sorted(
        collect_tuples(store.accepted(), "file_name", "line_no", "user_id")
    ) == [("kept", 2, "K"), ("mended", 2, "M")]
    assert collect_tuples(store.quarantine()) == [("kept", 3, "malformed", "?")]


def test_uncommitted_batch_is_never_visible(spark, tmp_path):
    store = IngestStore(spark, str(tmp_path))
    store.load_lines(
        create_csv_lines_df(spark, a=[CSV_HEADER, make_csv_record(user_id="old")])
    )
    store.load_lines(
        create_csv_lines_df(
            spark, a=[CSV_HEADER, make_csv_record(user_id="unfinished")]
        )
    )
    (tmp_path / "loads" / "batch_no=2" / "_SUCCESS").unlink()
    assert collect_tuples(store.accepted(), "user_id") == [("old",)]

    store.load_lines(
        create_csv_lines_df(spark, b=[CSV_HEADER, make_csv_record(user_id="other")])
    )
    assert sorted(collect_tuples(store.accepted(), "user_id")) == [("old",), ("other",)]


def test_zero_byte_file_does_not_delete_previously_loaded_rows(spark, tmp_path):
    store = IngestStore(spark, str(tmp_path / "store"))
    csv_path = tmp_path / "a.csv"
    for content, expected_summary in (
        (f"{CSV_HEADER}\n{make_csv_record()}\n", [("a.csv", 1, 1, 0)]),
        ("", []),
    ):
        csv_path.write_text(content)
        assert collect_tuples(store.load_files(str(csv_path))) == expected_summary
    assert store.accepted().count() == 1
