from __future__ import annotations

import gzip

from botsieve.llm.__main__ import main
from botsieve.llm.warc import format_record, parse_record, read_warc
from tests.llm.corpus import read_sample_rows
from tests.support import collect_tuples


def test_writes_report_to_output_path(spark, data_dir, tmp_path):
    main(["license_findings", str(data_dir / "sf0.001"), str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        read_sample_rows(data_dir / "sf0.001", "documents")
    )


def test_derive_writes_metadata_text_and_index_from_crawl(spark, tmp_path):
    # Synthetic WARC response record.
    record = format_record(
        [("WARC-Type", "response")], b"HTTP/1.1 200 OK\r\n\r\n<p>Hello</p>"
    )
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.warc.gz").write_bytes(gzip.compress(record))
    main(["derive", str(tmp_path / "crawl"), str(tmp_path / "out")])

    [(text_record,)] = collect_tuples(
        read_warc(spark, str(tmp_path / "out" / "conversion")), "record"
    )
    index = dict(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "out" / "index")),
            "record_type",
            "record_id",
        )
    )
    assert (
        parse_record(text_record).body == b"Hello"
        and parse_record(text_record).header("WARC-Record-ID") == index["conversion"]
    )
    assert read_warc(spark, str(tmp_path / "out" / "metadata")).count() == 1
