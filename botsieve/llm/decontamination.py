"""Detect benchmark contamination in training documents, using one suffix array per document shard.

Each task splits its documents into shards, builds a word-level suffix array for each, and binary-searches it for
every suffix of every benchmark item. Documents are never shuffled. The benchmark is broadcast in blocks of at most
``benchmark_block_bytes``; a larger benchmark requires one pass over the documents per block.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
A null text has no words. Item ids are reported as strings, and a null id as the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, sort_array, struct

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.llm.arrays import (
    TokenizedTexts,
    bounded_slices,
    find_segment_indices,
    find_positions,
    concat_ranges,
)
from botsieve.llm.suffix_array import NO_WORD, SuffixArray
from botsieve.llm.tasks import (
    BLOCK_BYTES,
    map_batches,
    iter_query_blocks,
    to_utf8_bytes,
    with_computed_columns,
)
from botsieve.sources.scratch import ScratchTable, read_scratch_tables

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

_MATCH_FIELDS = ("doc_start", "length", "item_id", "item_start")
_MATCHES_TYPE = (
    "array<struct<doc_start: long, length: long, item_id: string, item_start: long>>"
)
_COVERED_WORDS = """aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (seen, next) -> named_struct(
        'words', seen.words + greatest(0L, next.doc_start + next.length - greatest(seen.reach, next.doc_start)),
        'reach', greatest(seen.reach, next.doc_start + next.length)),
    seen -> seen.words)"""


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the ``text`` of benchmark items.

    ``matches`` lists the maximal exact matches that span at least ``window`` words or an entire shorter item.
    ``n_hit`` counts the words they cover, out of ``n_words``; ``item_ids`` holds the distinct, sorted ids of the
    matched items; and ``contaminated`` is true if there is any match. Existing columns with these names are
    replaced. Rows are evaluated independently, so duplicate rows and null ids are preserved.
    """
    marked_df = docs.withColumn("matches", array().cast(_MATCHES_TYPE))
    checkpoint = None
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, benchmark_block_bytes)
    ):
        if block_index:
            previous_checkpoint = checkpoint
            checkpoint = ScratchTable(marked_df)
            marked_df = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
        search = partial(_add_matches, block, window)
        schema = f"n_words long, matches {_MATCHES_TYPE}"
        marked_df = with_computed_columns(
            marked_df,
            search,
            schema,
            to_utf8_bytes("text"),
            col("matches"),
            block_bytes=shard_bytes,
        )
    return with_columns(
        marked_df.withColumn("matches", sort_array("matches")),
        n_hit=_COVERED_WORDS,
        item_ids="sort_array(array_distinct(matches.item_id))",
        contaminated="size(matches) > 0",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`mark_contamination`, leaving the input columns unchanged."""
    marked_df = mark_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return marked_df.filter("NOT contaminated").select("row.*")


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact match in any document, and one of its locations, for each suffix of each item.

    The columns are ``item_id, item_start, length, doc_id, doc_start``. There is no minimum length, so this also
    reveals overlap too short to count as leakage. Suffixes whose first word appears in no document are omitted.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    block_results = [
        ScratchTable(
            map_batches(
                texts_df,
                partial(_longest_matches_in_partition, block, shard_bytes),
                schema,
            )
        )
        for block in _broadcast_benchmark_blocks(benchmark, benchmark_block_bytes)
    ]
    agg_exprs = aliased_columns(best="max(struct(length, doc_id, doc_start))")
    return (
        read_scratch_tables(block_results)
        .groupBy("item_id", "item_start")
        .agg(*agg_exprs)
        .select("item_id", "item_start", "best.*")
    )


class _BenchmarkBlock:
    """A block of benchmark items, concatenated with a separator after each item."""

    def __init__(self, rows: Sequence[Row]):
        self.ids = pa.array([row["item_id"] for row in rows], pa.string())
        self.words = TokenizedTexts.of(
            pa.array([row["text"] for row in rows], pa.large_binary())
        )
        self._starts = self.words.bounds + np.arange(len(rows) + 1)
        self.size = int(self._starts[-1])

    def pattern(self, shard: TokenizedTexts) -> np.ndarray:
        """Encode the items as a search pattern using the shard's vocabulary."""
        codes = find_positions(shard.vocabulary, self.words.vocabulary)
        return np.insert(codes[self.words.codes], self.words.bounds[1:], NO_WORD)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each pattern position to an item index and a word offset within that item."""
        item_indices = find_segment_indices(self._starts, positions)
        return item_indices, positions - self._starts[item_indices]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[Broadcast]:
    items_df = benchmark.select(
        *aliased_columns(item_id="coalesce(string(item_id), '')"),
        to_utf8_bytes("text").alias("text"),
    )
    sized_df = with_columns(
        items_df.distinct(), size="octet_length(item_id) + octet_length(text) + 16"
    )
    for block in iter_query_blocks(sized_df, max_bytes):
        yield benchmark.sparkSession.sparkContext.broadcast(_BenchmarkBlock(block))


def _add_matches(
    block: Broadcast, window: int, texts: pa.Array, known: pa.ListArray
) -> list:
    """Return the word count of each document in a shard, and its ``known`` matches combined with this block's."""
    items = block.value
    words = TokenizedTexts.of(texts)
    index = SuffixArray(words)
    positions, lengths, starts = _find_maximal_matches(
        index, items, items.pattern(words), window
    )
    doc_indices, doc_starts = index.locate(positions)
    item_indices, item_starts = items.locate(starts)
    new_matches = pa.StructArray.from_arrays(
        [doc_starts, lengths, items.ids.take(item_indices), item_starts], _MATCH_FIELDS
    )

    row_indices = np.concatenate(
        [
            np.repeat(np.arange(len(texts)), known.value_lengths().to_numpy()),
            doc_indices,
        ]
    )
    sort_order = np.argsort(row_indices)
    matches = pa.concat_arrays(
        [known.flatten().cast(new_matches.type), new_matches]
    ).take(sort_order)
    return [
        words.counts,
        pa.LargeListArray.from_arrays(
            row_indices[sort_order].searchsorted(range(len(texts) + 1)), matches
        ),
    ]


def _find_maximal_matches(
    index: SuffixArray, items: _BenchmarkBlock, pattern: np.ndarray, window: int
) -> np.ndarray:
    """Return the shard position, length and pattern start of each maximal match that meets the minimum length."""
    min_lengths = np.minimum(window, items.words.counts)
    matches = [np.empty((3, 0), np.int64)]
    for length, starts, low, high in index.search(pattern):
        item_indices, _ = items.locate(starts)
        candidates = np.flatnonzero(length >= min_lengths[item_indices])
        if not len(candidates):
            continue
        # Deduplicate, or an item with repeated text would report the same positions once per repetition.
        dedup_keys = np.stack([item_indices, pattern[starts - 1], low, high])[
            :, candidates
        ]
        candidates = candidates[np.unique(dedup_keys, axis=1, return_index=True)[1]]
        positions = index.order[concat_ranges(low[candidates], high[candidates])]
        pattern_starts = np.repeat(starts[candidates], (high - low)[candidates])
        is_left_maximal = index.symbols[positions - 1] != pattern[pattern_starts - 1]
        matches.append(
            np.stack([positions, np.full_like(positions, length), pattern_starts])[
                :, is_left_maximal
            ]
        )
    return np.concatenate(matches, axis=1)


def _longest_matches_in_partition(
    block: Broadcast, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    items = block.value
    max_lengths, doc_starts = np.zeros((2, items.size), np.int64)
    doc_ids = np.full(items.size, None)
    for batch in batches:
        for shard in bounded_slices(batch["text"], shard_bytes):
            words = TokenizedTexts.of(batch["text"][shard])
            shard_doc_ids = np.array(batch["doc_id"][shard].to_pylist(), object)
            index = SuffixArray(words)
            for length, starts, low, _ in index.search(items.pattern(words)):
                is_longer = length > max_lengths[starts]
                improved_starts = starts[is_longer]
                doc_indices, doc_starts[improved_starts] = index.locate(
                    index.order[low[is_longer]]
                )
                max_lengths[improved_starts], doc_ids[improved_starts] = (
                    length,
                    shard_doc_ids[doc_indices],
                )
    matched = np.flatnonzero(max_lengths)
    item_indices, item_starts = items.locate(matched)
    yield [
        items.ids.take(item_indices),
        item_starts,
        max_lengths[matched],
        doc_ids[matched],
        doc_starts[matched],
    ]
