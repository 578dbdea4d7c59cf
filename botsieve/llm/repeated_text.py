"""Exact substring deduplication: remove text that occurs earlier in the corpus, using a distributed suffix sort.

Documents are split into overlapping pieces around anchors, as described in :mod:`botsieve.llm.pieces`.

1. Count the anchors. A piece with a unique anchor contains no repeat, so its bytes are not shuffled. Neither are
   those of a periodic run such as a line of dashes, where every period is a piece that repeats the previous one.
2. Shuffle the remaining pieces by anchor. In each bucket, sort the suffixes that start at the anchor and the
   reversed prefixes that end there. Two windows are equal if they match far enough in both directions.
3. Salt frequent anchors into buckets of about ``bucket_rows`` pieces. A window that repeats within its bucket
   is resolved. The others are split again around longer anchors, eventually the whole window, and return to
   step 1. No task ever holds more than one batch of small buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.llm.arrays import (
    changes,
    find_segment_indices,
    concat_ranges,
    find_true_runs,
)
from botsieve.llm.hashed_suffixes import HASH_BASE, sort_suffixes
from botsieve.llm.pieces import TextBatch
from botsieve.llm.tasks import (
    map_batches,
    to_utf8_bytes,
    with_computed_columns,
    with_struct_fields,
)
from botsieve.session import session_settings
from botsieve.sources.scratch import (
    ScratchTable,
    compact_partitions,
    materialize,
    read_scratch_tables,
)

MIN_BYTES = 100
BUCKET_ROWS = 2048

# `version` is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "version"]
# A row with a null anchor is a confirmed duplicate range.
_LOCATION_SCHEMA = "doc_id long, version int, start int, stop int, anchor long"
_PIECE_SCHEMA = f"{_LOCATION_SCHEMA}, lead int, bytes binary"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
)
# Each step's output is materialized, so its shuffle files can be deleted as soon as it is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def mark_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Mark the UTF-8 bytes of ``text`` that fall in a substring of ``min_bytes`` which also starts earlier.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same document. Appends ``removed`` (the
    maximal duplicate byte ranges), ``kept`` (the remaining bytes) and ``n_bytes`` (the total length), replacing
    columns of the same names. Null text is treated as empty. Rows with a null id are excluded from matching and
    left intact. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by their hash.
    """
    repeats_df = _with_repeats(docs, min_bytes, bucket_rows)
    marked_df = with_computed_columns(
        repeats_df,
        _remove_byte_ranges,
        _RESULT_SCHEMA,
        to_utf8_bytes("row.text"),
        col("repeats"),
    )
    return with_struct_fields(
        marked_df, struct("n_bytes", "removed", "kept"), beside="row.*"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove the ranges found by :func:`mark_repeats` from ``text``, leaving other columns unchanged.

    A character split by a range boundary is also removed, so the text remains valid UTF-8. A document that
    loses all its text is dropped.
    """
    repeats_df = _with_repeats(docs, min_bytes, bucket_rows)
    affected_text = when(col("repeats").isNotNull(), to_utf8_bytes("row.text"))
    cleaned_df = with_computed_columns(
        repeats_df,
        _remove_ranges_and_decode,
        "rest string",
        affected_text,
        col("repeats"),
    )
    updated_row = col("row").withField("text", coalesce("rest", "row.text"))
    return (
        cleaned_df.filter("rest IS DISTINCT FROM ''")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_repeats(docs: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Return each input ``row`` with its duplicate byte ranges in ``repeats``, or null if there are none."""
    if window < 2 or bucket_rows < 2:
        raise ValueError("min_bytes and bucket_rows must be at least 2")
    key_columns = [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
    ]
    texts = docs.select(*key_columns, to_utf8_bytes("text").alias("bytes")).filter(
        "doc_id IS NOT NULL"
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        repeats = _find_repeated_ranges(texts, window, bucket_rows)
    repeats_by_doc = repeats.groupBy(*_DOCUMENT_KEY).agg(
        *aliased_columns(repeats="collect_list(struct(start, stop))")
    )
    return docs.select(*key_columns, struct("*").alias("row")).join(
        repeats_by_doc, _DOCUMENT_KEY, "left"
    )


def _find_repeated_ranges(texts: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Return byte ranges, possibly overlapping, that cover exactly the windows with an earlier occurrence."""
    initial_anchor_bytes = max(1, window // 3)
    anchor_table = ScratchTable(
        map_batches(
            texts,
            partial(_list_anchors, window, initial_anchor_bytes),
            _LOCATION_SCHEMA,
        ),
        size="count(*)",
    )
    anchors = anchor_table.rows.filter("anchor IS NOT NULL").select(
        *_DOCUMENT_KEY, "anchor"
    )
    row_count = anchor_table.figures["size"]
    anchors_by_doc = _with_salt_counts(anchors, row_count, bucket_rows).groupBy(
        *_DOCUMENT_KEY
    )
    requested_anchors = materialize(
        compact_partitions(
            anchors_by_doc.agg(
                *aliased_columns(wanted="collect_set(struct(anchor, lanes))")
            ),
            row_count,
        )
    )
    levels = [ScratchTable(anchor_table.rows.filter("anchor IS NULL"))]
    anchor_table.discard()
    pieces = map_batches(
        texts.dropDuplicates(_DOCUMENT_KEY).join(requested_anchors, _DOCUMENT_KEY),
        partial(_extract_requested_pieces, window, initial_anchor_bytes),
        f"{_PIECE_SCHEMA}, lanes long",
    )

    for next_anchor in chain([window * 4 // 5], repeat(window)):
        buckets = (
            with_columns(
                pieces,
                lane=f"pmod(xxhash64({len(levels)}, doc_id, version, start), lanes)",
            )
            .repartition("anchor", "lane")
            .sortWithinPartitions("anchor", "lane", *_DOCUMENT_KEY, "start")
        )
        # Use a different hash base at each level, so that anchors grouped by a hash collision get separated.
        find_repeats = partial(
            _find_repeats_in_buckets,
            window,
            next_anchor,
            pow(HASH_BASE, len(levels), 1 << 64),
        )
        level_table = ScratchTable(
            compact_partitions(
                map_batches(buckets, find_repeats, _PIECE_SCHEMA), row_count
            ),
            open="count(anchor)",
        )
        levels.append(level_table)
        if not (row_count := level_table.figures["open"]):
            break
        pieces = _with_salt_counts(
            level_table.rows.filter("anchor IS NOT NULL"), row_count, bucket_rows
        )
    return read_scratch_tables(levels).filter("anchor IS NULL")


def _with_salt_counts(df: DataFrame, row_count: int, bucket_rows: int) -> DataFrame:
    """Keep the rows whose anchor occurs more than once, and add the anchor's salt count as ``lanes``."""
    anchor_counts = df.groupBy("anchor").count().filter("count > 1")
    salt_counts = materialize(
        compact_partitions(
            anchor_counts.selectExpr("anchor", f"ceil(count / {bucket_rows}) AS lanes"),
            row_count,
        )
    )
    return SkewAwareGrouping.of(df, "anchor", at_most=row_count).join(df, salt_counts)


def _list_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for texts in map(TextBatch.of, batches):
        for spans in texts.cut(window, anchor_bytes):
            is_periodic = texts.echoes(spans)
            periodic = spans.only(is_periodic)
            aperiodic = spans.only(~is_periodic)
            yield [
                *texts.locate(aperiodic.starts, aperiodic.stops)[:2],
                *[pa.nulls(len(aperiodic.starts))] * 2,
                aperiodic.anchors,
            ]
            if is_periodic.any():
                gaps = periodic.starts[1:] != periodic.stops[:-1] - window + 1
                starts = periodic.starts[np.append(True, gaps)]
                stops = periodic.stops[np.append(gaps, True)]
                yield [*texts.locate(starts, stops), pa.nulls(len(starts))]


def _extract_requested_pieces(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        texts = TextBatch.of(batch)
        requested = batch["wanted"].flatten()
        anchors, first_indices = np.unique(
            requested.field("anchor").to_numpy(), return_index=True
        )
        salt_counts = requested.field("lanes").to_numpy()[first_indices]
        for spans in texts.cut(window, anchor_bytes):
            anchor_indices = find_segment_indices(anchors, spans.anchors)
            if (
                is_requested := (anchors[anchor_indices] == spans.anchors)
                & ~texts.echoes(spans)
            ).any():
                yield [
                    *texts.pieces(spans.only(is_requested)),
                    salt_counts[anchor_indices[is_requested]],
                ]


def _find_repeats_in_buckets(
    window: int, next_anchor: int, base: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the duplicate ranges in sorted buckets, and new pieces for windows that may repeat under another salt."""
    for batch in _align_batches_to_buckets(batches):
        texts = TextBatch.of(batch)
        is_duplicate = _find_duplicate_windows(
            texts,
            batch["lead"].to_numpy().astype(np.int64),
            _is_bucket_start(batch),
            window,
        )
        starts, stops = find_true_runs(is_duplicate)
        yield [*texts.locate(starts, stops + window - 1), *[pa.nulls(len(starts))] * 3]

        is_salted = batch["lanes"].to_numpy() > 1
        is_unresolved = np.zeros_like(is_duplicate)
        is_unresolved[
            concat_ranges(
                texts.offsets[:-1][is_salted], texts.offsets[1:][is_salted] - window + 1
            )
        ] = True
        starts, stops = find_true_runs(is_unresolved & ~is_duplicate)
        if len(starts):
            remaining = texts.excerpts(starts, stops + window - 1)
            yield from map(remaining.pieces, remaining.cut(window, next_anchor, base))


def _is_bucket_start(batch: pa.RecordBatch) -> np.ndarray:
    return changes(batch["anchor"].to_numpy(), batch["lane"].to_numpy())


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that every batch ends on a bucket boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = int(np.flatnonzero(_is_bucket_start(combined))[-1])
        if last_bucket_start:
            yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _find_duplicate_windows(
    pieces: TextBatch,
    prefix_lengths: np.ndarray,
    is_bucket_start: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the byte offsets whose window also occurs in an earlier piece of the same bucket."""
    data = pieces.data
    anchor_offsets = pieces.offsets[:-1] + prefix_lengths
    suffix_lengths = pieces.offsets[1:] - anchor_offsets
    forward = sort_suffixes(data, anchor_offsets, suffix_lengths, is_bucket_start)
    backward = sort_suffixes(
        data[::-1], len(data) - anchor_offsets, prefix_lengths, is_bucket_start
    )
    is_duplicate = np.zeros(len(data), bool)
    for prefix_length in range(prefix_lengths.max() + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= prefix_length)
            & (suffix_lengths >= window - prefix_length)
        )
        window_keys = forward.classes(
            candidates, window - prefix_length
        ) << 32 | backward.classes(candidates, prefix_length)
        duplicates = np.delete(candidates, np.unique(window_keys, return_index=True)[1])
        is_duplicate[anchor_offsets[duplicates] - prefix_length] = True
    return is_duplicate


def _remove_byte_ranges(texts: pa.Array, repeats: pa.ListArray) -> list:
    """Return each text's length in bytes, its merged duplicate ranges, and its remaining bytes."""
    contents = texts.to_pylist()
    removed = [
        _merge_ranges(ranges.values) if ranges.is_valid else [] for ranges in repeats
    ]
    return [
        list(map(len, contents)),
        removed,
        list(map(b"".join, map(_iter_retained_segments, contents, removed))),
    ]


def _remove_ranges_and_decode(texts: pa.Array, repeats: pa.ListArray) -> list:
    """Remove duplicate ranges, decoding each remaining segment separately so partial characters never combine."""

    def decode_retained(text: bytes, ranges: pa.StructArray) -> str:
        return "".join(
            segment.decode(errors="ignore")
            for segment in _iter_retained_segments(text, _merge_ranges(ranges))
        )

    return [
        [
            text and decode_retained(text, ranges.values)
            for text, ranges in zip(texts.to_pylist(), repeats, strict=True)
        ]
    ]


def _merge_ranges(ranges: pa.StructArray) -> list[tuple[int, int]]:
    starts, stops = (np.sort(values.to_numpy()) for values in ranges.flatten())
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
            strict=True,
        )
    )


def _iter_retained_segments(
    text: bytes, removed: list[tuple[int, int]]
) -> Iterator[bytes]:
    position = 0
    for start, stop in removed:
        yield text[position:start]
        position = stop
    yield text[position:]
