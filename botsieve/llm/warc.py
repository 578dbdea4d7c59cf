"""Read and write WARC files (ISO 28500), and derive metadata and plain-text records from responses.

A records DataFrame has a binary ``record`` column containing the raw bytes of one complete WARC record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct

from botsieve.llm.http_messages import HttpMessage, decode_response_text
from botsieve.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    decode_entities,
    normalize_whitespace,
    tokenize_html,
)
from botsieve.llm.tasks import (
    BLOCK_BYTES,
    map_batches,
    with_computed_columns,
    with_struct_fields,
)
from botsieve.session import session_settings
from botsieve.sources.scratch import materialize

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
# Record boundaries can only be found by reading from the start of a file, so files must not be split across tasks.
_ONE_TASK_PER_FILE_CONF = {
    f"spark.sql.files.{name}": str(1 << 40)
    for name in ("maxPartitionBytes", "openCostInBytes")
}
# Headers copied from a response to its derived records.
_INHERITED_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Truncated")
# Maps each HTML tag that links to another resource to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DERIVED_SCHEMA = """derived array<struct<
    record_type: string, record_id: string, refers_to: string, target_uri: string, block_digest: string,
    source_block_digest: string, source_payload_digest: string, digests_match: boolean, problem: string,
    record: binary>>"""


def read_warc(spark: SparkSession, path: str, compressed: bool = True) -> DataFrame:
    """Read the WARC files at ``path`` into one ``(file, record)`` row per record.

    Files are streamed, so each task holds only a few records in memory. Compressed files must be named ``*.gz``.
    Uncompressed files are read eagerly and materialized in the checkpoint directory, since a later query could
    split them. Records are framed by ``Content-Length``, so a WARC file nested in a response stays intact.
    Malformed or truncated records are also returned as rows, and :func:`derive_records` reports them.
    """
    separator = _BLANK_LINE + _VERSION_PREFIX
    chunks_df = spark.read.text(
        path, lineSep=separator.decode(), pathGlobFilter="*.gz" if compressed else "*"
    )

    def frame_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            (file.as_py(), chunk.as_py())
            for batch in batches
            for file, chunk in zip(*batch.columns, strict=True)
        )
        for file, file_rows in groupby(rows, itemgetter(0)):
            fragments = (
                fragment
                for _, chunk in file_rows
                for fragment in chunk.split(separator)
            )
            for records in _batch_records(_reassemble_records(fragments)):
                yield [[file] * len(records), records]

    records_df = map_batches(
        chunks_df.selectExpr("_metadata.file_path", "binary(value)"),
        frame_records,
        "file string, record binary",
    )
    if compressed:
        return records_df
    with session_settings(spark, _ONE_TASK_PER_FILE_CONF):
        return materialize(records_df)


def write_warc(records_df: DataFrame, path: str, compressed: bool = True) -> None:
    """Write one WARC file per partition to a new directory.

    Null records are skipped, and the trailing blank line is added to any record that lacks it.
    """
    # Spark's text writer passes bytes through unchanged, and its line separator restores the record terminator.
    length_expr = f"length(record) - IF(endswith(record, X'{_BLANK_LINE.hex()}'), {len(_BLANK_LINE)}, 0)"
    trimmed_df = records_df.filter("record IS NOT NULL").selectExpr(
        f"string(substring(record, 1, {length_expr}))"
    )
    trimmed_df.write.text(
        path, compression="gzip" if compressed else "none", lineSep=_BLANK_LINE.decode()
    )


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record from each response, plus a ``conversion`` record for HTML or text payloads.

    The metadata record is JSON with all the response's WARC and HTTP headers, digests, title and links. The
    conversion record holds its visible text. Both reference the response in ``WARC-Refers-To`` and copy its URI,
    date and digests, and the metadata references the conversion in ``WARC-Concurrent-To``. Record IDs are derived
    deterministically from the response ID, so task retries and duplicate rows produce identical bytes.

    Each output row has the new ``record``, its main headers as columns, and the remaining input columns.
    ``digests_match`` indicates whether the response's declared digests are correct. If none are declared, it is
    null and the digests are computed. Other record types are dropped. A null or malformed record yields a single
    row with only ``problem`` set. An undecodable payload yields a metadata record with ``problem`` set.
    """

    def derive_batch(source_records: pa.Array) -> list:
        return [list(map(_build_derived_records, source_records.to_pylist()))]

    derived_df = with_computed_columns(
        records_df.select("record", struct("*").alias("row")),
        derive_batch,
        _DERIVED_SCHEMA,
        col("record"),
    )
    return with_struct_fields(
        derived_df.select("row", explode("derived").alias("new")),
        col("new"),
        beside="row.*",
    )


def parse_record(record: bytes) -> HttpMessage:
    """Parse a record's version line, headers and block. Raise ``ValueError`` if it is malformed or truncated."""
    if not record.startswith(_VERSION_PREFIX):
        raise ValueError("not a WARC record")
    message = HttpMessage.parse(record)
    length = _parse_content_length(message)
    if length is None:
        raise ValueError("no valid Content-Length")
    if len(message.body) < length:
        raise ValueError("the record is cut short")
    return message._replace(body=message.body[:length])


def format_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding the ``Content-Length`` header."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: a Base32-encoded SHA-1 hash prefixed with the algorithm name."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_derived_records(record: bytes | None) -> list[dict]:
    try:
        source = parse_record(record or b"")
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.header("WARC-Type").lower() != "response":
        return []
    if source.body.startswith(b"HTTP/"):
        response = HttpMessage.parse(source.body)
    else:
        response = HttpMessage(
            "", [("Content-Type", source.header("Content-Type"))], source.body
        )

    declared_digests = [
        (source.header("WARC-Block-Digest"), source.body),
        (source.header("WARC-Payload-Digest"), response.body),
    ]
    checks = [
        is_valid
        for expected, content in declared_digests
        if (is_valid := _verify_digest(expected, content)) is not None
    ]
    block_digest, payload_digest = (
        expected or digest(content) for expected, content in declared_digests
    )
    refers_to = source.header("WARC-Record-ID") or _make_record_id(
        "response", digest(record)
    )
    text, html_metadata, decode_error = _extract_content(response)
    metadata = {
        "warc": {"version": source.first_line, "headers": source.headers},
        "http": {"status_line": response.first_line, "headers": response.headers},
        "digests": {
            "block": block_digest,
            "payload": payload_digest,
            "match": all(checks) if checks else None,
        },
        "payload": {"length": len(response.body), **html_metadata},
    }
    shared_headers = [
        ("WARC-Refers-To", refers_to),
        *(
            (name, value)
            for name in _INHERITED_HEADERS
            if (value := source.header(name))
        ),
        ("WARC-Source-Block-Digest", block_digest),
        ("WARC-Source-Payload-Digest", payload_digest),
    ]

    def build_record(
        record_type: str,
        content_type: str,
        block: bytes,
        *link_headers: tuple[str, str],
    ) -> dict:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, refers_to),
            "WARC-Block-Digest": digest(block),
        }
        return {
            "record_type": record_type,
            "record_id": headers["WARC-Record-ID"],
            "refers_to": refers_to,
            "target_uri": source.header("WARC-Target-URI") or None,
            "block_digest": headers["WARC-Block-Digest"],
            "source_block_digest": block_digest,
            "source_payload_digest": payload_digest,
            "digests_match": metadata["digests"]["match"],
            "problem": decode_error,
            "record": format_record(
                [
                    *headers.items(),
                    *shared_headers,
                    *link_headers,
                    ("Content-Type", content_type),
                ],
                block,
            ),
        }

    conversions = (
        []
        if text is None
        else [
            build_record("conversion", "text/plain; charset=utf-8", _encode_utf8(text))
        ]
    )
    link_headers = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    return [
        build_record(
            "metadata", "application/json", json.dumps(metadata).encode(), *link_headers
        ),
        *conversions,
    ]


def _extract_content(response: HttpMessage) -> tuple[str | None, dict, str | None]:
    """Return a response's visible text, HTML metadata and decoding error, if any."""
    try:
        page = decode_response_text(response)
    except ValueError as error:
        return None, {}, str(error)
    if page is None or not response.is_html:
        return page, {}, None

    lines = []
    line_buffer = []
    title = None
    meta = []
    links = []
    for text, tag, tag_data in tokenize_html(page):
        if text:
            line_buffer.append(text)
        if tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(tag_data).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url})
        elif tag == "meta":
            meta.append(parse_attributes(tag_data))
        elif tag == "title":
            title = title or normalize_whitespace(decode_entities(tag_data))
        elif line_buffer and tag.lstrip("/") in BLOCK_TAGS:
            lines.append(normalize_whitespace("".join(line_buffer)))
            line_buffer.clear()
    lines.append(normalize_whitespace("".join(line_buffer)))
    return (
        "\n".join(filter(None, lines)),
        {"title": title, "meta": meta, "links": links},
        None,
    )


def _verify_digest(expected: str, content: bytes) -> bool | None:
    """Verify a hex, Base32 or Base64 digest. Return ``None`` if it is missing or its algorithm is unsupported."""
    label, _, value = expected.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    value = value.rstrip("=")
    return (
        value.lower() == actual.hex()
        or value.upper() == base64.b32encode(actual).decode().rstrip("=")
        or value == base64.b64encode(actual).decode().rstrip("=")
    )


def _make_record_id(record_type: str, source_id: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="replace")


def _parse_content_length(message: HttpMessage) -> int | None:
    length = message.header("Content-Length")
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Reassemble a file's records from fragments that were split at candidate record boundaries."""
    record_fragments, remaining_bytes = [], 0
    for index, fragment in enumerate(fragments):
        fragment = _VERSION_PREFIX + fragment if index else fragment
        if record_fragments and remaining_bytes <= 0:
            yield _BLANK_LINE.join([*record_fragments, b""])
            record_fragments = []
        if record_fragments:
            remaining_bytes -= len(_BLANK_LINE) + len(fragment)
        else:
            message = HttpMessage.parse(fragment)
            remaining_bytes = (_parse_content_length(message) or 0) - len(message.body)
        record_fragments.append(fragment)
    if any(record_fragments):
        yield _BLANK_LINE.join(record_fragments)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
