"""Tests for WARC parsing, derived records and file I/O. All records are synthetic; some are deliberately malformed."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest

from botsieve.functions.expressions import create_local_df
from botsieve.llm.warc import (
    derive_records,
    digest,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from botsieve.session import session_settings
from tests.support import collect_dicts, collect_tuples

PAGE_HTML = """<html><head><title>Caf&eacute;</title><meta name="robots" content="all"><script>x = "<p>"</script></head>
<body><h1>Grüße</h1><p>See  <a href="/next?a=1&amp;b=2">this</a>.<p>Bye"""
EXPECTED_TEXT = "Grüße\nSee this.\nBye"


def make_response_record(
    payload: bytes,
    *http_headers: str,
    kind: str = "response",
    payload_digest: str | None = None,
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{digest(block)}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "warc-target-uri": "https://example.org/ü",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": payload_digest or digest(payload),
    }
    return format_record(headers.items(), block)


def create_warc_df(spark, *records: bytes | None):
    return create_local_df(spark, enumerate(records), "number long, record binary")


def test_digest_uses_prefixed_base32_sha1_format():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    raw_record = make_response_record(
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    )
    source = parse_record(raw_record)
    rows = collect_dicts(derive_records(create_warc_df(spark, raw_record)))
    metadata, conversion = (parse_record(row["record"]) for row in rows)

    for row, record, record_type in zip(
        rows, (metadata, conversion), ("metadata", "conversion"), strict=True
    ):
        assert record.header("WARC-Type") == row["record_type"] == record_type
        assert (
            record.header("WARC-Refers-To")
            == row["refers_to"]
            == source.header("WARC-Record-ID")
        )
        assert (
            record.header("WARC-Target-URI")
            == row["target_uri"]
            == "https://example.org/ü"
        )
        assert record.header("WARC-Date") == source.header("WARC-Date")
        assert (
            record.header("WARC-Block-Digest")
            == row["block_digest"]
            == digest(record.body)
        )
        assert record.header("WARC-Source-Payload-Digest") == digest(PAGE_HTML.encode())
        assert row["digests_match"] and not row["problem"]
    assert (
        metadata.header("WARC-Concurrent-To")
        == rows[1]["record_id"]
        != rows[0]["record_id"]
    )
    assert conversion.body.decode() == EXPECTED_TEXT

    metadata_json = json.loads(metadata.body)
    assert list(map(tuple, metadata_json["warc"]["headers"])) == source.headers
    assert metadata_json["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert metadata_json["payload"]["title"] == "Café"
    assert metadata_json["payload"]["links"] == [{"tag": "a", "url": "/next?a=1&b=2"}]


def test_decodes_transfer_content_and_character_encodings(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    expected = {
        make_response_record(
            chunked,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            "Content-Type: text/html",
        ): EXPECTED_TEXT,
        make_response_record(
            PAGE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ): EXPECTED_TEXT,
        make_response_record(
            b"<meta charset=cp1252>" + PAGE_HTML.encode("cp1252")
        ): EXPECTED_TEXT,
        make_response_record(
            PAGE_HTML.encode("utf-16"), "Content-Type: text/html"
        ): EXPECTED_TEXT,
        make_response_record(
            PAGE_HTML.encode(), "Content-Type: text/html; charset=nonsense"
        ): EXPECTED_TEXT,
        make_response_record(
            b"<p>as  it is", "Content-Type: text/plain"
        ): "<p>as  it is",
        make_response_record(b"", "Content-Type: text/html"): "",
        make_response_record(b"<p>line" * 400_000): "\n".join(["line"] * 400_000),
    }
    rows = collect_tuples(
        derive_records(create_warc_df(spark, *expected)).filter(
            "record_type = 'conversion'"
        ),
        "number",
        "record",
    )
    assert [parse_record(record).body.decode() for _, record in sorted(rows)] == list(
        expected.values()
    )


def test_reports_errors_and_skips_non_response_records(spark):
    records_df = create_warc_df(
        spark,
        None,
        b"noise",
        make_response_record(b"<p>whole")[:-9],
        make_response_record(b"<p>x", kind="request"),
        make_response_record(
            b"\x89PNG", "Content-Type: image/png", payload_digest=digest(b"other")
        ),
        make_response_record(b"?", "Content-Type: text/html", "Content-Encoding: br"),
        format_record([("WARC-Type", "response")], b"\x00"),
    )
    assert sorted(
        collect_tuples(
            derive_records(records_df),
            "number",
            "record_type",
            "digests_match",
            "problem",
        )
    ) == [
        (0, None, None, "not a WARC record"),
        (1, None, None, "not a WARC record"),
        (2, None, None, "the record is cut short"),
        (4, "metadata", False, None),
        (5, "metadata", True, "unsupported content encoding br"),
        (6, "metadata", None, None),
    ]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    duplicates_df = create_warc_df(
        spark, make_response_record(b"<p>x"), make_response_record(b"<p>x")
    ).selectExpr("record", "1 AS record_id", "2 AS derived")
    rows = collect_tuples(
        derive_records(duplicates_df), "derived", "record_id", "record"
    )
    assert len(rows) == 4 and len(set(rows)) == 2 and rows[0][0] == 2
    assert derive_records(duplicates_df.limit(0)).count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compressed):
    responses = [make_response_record(bytes(range(256)) * size) for size in range(20)]
    records = [
        make_response_record(b"".join(responses[:3]), "Content-Type: application/warc"),
        format_record([], b""),
        *responses,
    ]
    write_warc(
        create_warc_df(spark, *records, None).coalesce(2),
        str(tmp_path / "out"),
        compressed,
    )

    output_bytes = b"".join(
        file.read_bytes() for file in sorted((tmp_path / "out").glob("part-*"))
    )
    assert (gzip.decompress(output_bytes) if compressed else output_bytes) == b"".join(
        records
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert sorted(
            collect_tuples(
                read_warc(spark, str(tmp_path / "out"), compressed), "record"
            )
        ) == sorted(zip(records))


def test_record_without_terminator_round_trips_without_data_loss(spark, tmp_path):
    records = [make_response_record(b"<p>one"), make_response_record(b"<p>two")]
    write_warc(
        create_warc_df(spark, records[0][:-4], records[1]).coalesce(1),
        str(tmp_path / "out"),
    )
    assert collect_tuples(read_warc(spark, str(tmp_path / "out")), "record") == list(
        zip(records)
    )


def test_uncompressed_file_is_not_loaded_as_single_value(spark, tmp_path):
    records = [make_response_record(b"<p>page %d" % i) for i in range(50)]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert collect_tuples(
            read_warc(spark, str(tmp_path), compressed=False), "record"
        ) == list(zip(records))


def test_reads_file_with_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_response_record(b"<p>one"),
        make_response_record(b"<p>two"),
        make_response_record(b"<p>three")[:-7],
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert collect_tuples(read_warc(spark, str(tmp_path)), "record") == list(
        zip(records)
    )
