"""Near-duplicate document detection with SimHash and an exact search in vantage-point trees.

Fingerprints are deduplicated first, so a large group of copies costs only one point. The top levels of a
vantage-point tree partition the distinct fingerprints into shards. Each fingerprint is indexed in one shard, and
replicated as a query to other shards that its search radius overlaps. A task builds the rest of the tree for one
shard at a time. The top levels are built from a bounded sample, which affects only how balanced the shards are,
never which pairs are found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import SkewAwareGrouping, get_shuffle_partitions
from botsieve.graph.components import connected_components
from botsieve.llm.arrays import changes
from botsieve.llm.tasks import map_batches, to_utf8_bytes, with_computed_columns
from botsieve.llm.vantage_tree import VantageTree
from botsieve.sources.scratch import compact_partitions, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Sort key for the members of a group: id with nulls last, then a hash of the text to break ties.
_MEMBER_STRUCT = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS version)"
_SEED = 42
_WHITESPACE = re.compile(rb"\s")
_STRETCH_BYTES = 1 << 19
_MIN_SHARD_POINTS = 500
_MAX_SHARD_POINTS = 1_000_000
_SAMPLES_PER_SHARD = 48
_MAX_SAMPLE_SIZE = 2_000_000
_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 30_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the word shingles, counting repeats.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words gives 0.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for words in _iter_word_chunks(text, shingle_words):
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append or replace ``fingerprint``, the :func:`fingerprint` of ``text`` as a long. Null text gives 0."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            np.array(
                [fingerprint(text, shingle_words) for text in texts.to_pylist()],
                np.uint64,
            ).view(np.int64)
        ]

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint long", to_utf8_bytes("text")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once, as ``src, dst``."""
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    return _search_near_pairs(distinct_df, max_distance, lambda pairs: pairs)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. Texts without words, including null,
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null id are
    matched too but never supply the component id, so a group with only null ids has a null ``component_id``.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the :func:`near_duplicate_groups`, with all columns."""
    # A string key lets the join reuse the deduplication shuffle. A struct key would be cast first.
    join_key = aliased_columns(key=f"string({_MEMBER_STRUCT})")
    distinct_docs = docs.select(*join_key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    representatives = _assign_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("member = leader")
    return distinct_docs.join(
        representatives.select(*aliased_columns(key="string(member)")).distinct(), "key"
    ).select("row.*")


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield the text's words in chunks of bounded size, such that every shingle falls in exactly one chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITESPACE.search(text, start + _STRETCH_BYTES)
        stop = separator.start() if separator else len(text)
        words = words + text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, fingerprint and ``member`` sort key, with its group's smallest key as ``leader``."""
    keyed_docs = docs.select("doc_id", "text", *aliased_columns(member=_MEMBER_STRUCT))
    members = materialize(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    row_count = members.count()
    first_members = materialize(
        compact_partitions(
            members.groupBy("fingerprint").agg(*aliased_columns(first="min(member)")),
            row_count,
        )
    )
    components = connected_components(
        _search_near_pairs(first_members, max_distance, _build_spanning_edges)
    )
    joined_df = first_members.join(
        components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
    )
    labelled_df = materialize(
        compact_partitions(
            with_columns(joined_df, component="coalesce(component, fingerprint)"),
            row_count,
        )
    )
    representatives = labelled_df.groupBy("component").agg(
        *aliased_columns(leader="min(first)")
    )
    group_lookup = (
        SkewAwareGrouping.of(labelled_df, "component", at_most=row_count)
        .join(labelled_df.drop("first"), representatives)
        .drop("component")
    )
    return SkewAwareGrouping.of(members, "fingerprint", at_most=row_count).join(
        members, group_lookup
    )


def _search_near_pairs(
    distinct_df: DataFrame,
    max_distance: int,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Find near pairs in a materialized table of distinct fingerprints, applying ``reduce_pairs`` to each batch."""
    spark = distinct_df.sparkSession
    points = distinct_df.select("fingerprint")
    partition_tree = spark.sparkContext.broadcast(_build_partition_tree(points))
    assignments = map_batches(
        points,
        partial(_assign_shards, partition_tree, max_distance),
        "shard int, visits boolean, fingerprint long",
    )
    shards = assignments.repartition(
        get_shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", "visits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            reduce_pairs(pairs).view(np.int64)
            for pairs in _find_pairs_in_shards(max_distance, batches)
        )

    return map_batches(shards, find_edges, "src long, dst long")


def _build_partition_tree(points: DataFrame) -> VantageTree:
    """Build a tree with one leaf per shard. With at most ``_MAX_SAMPLE_SIZE`` points, it is safe to broadcast."""
    count = points.count()
    points_per_shard = min(
        max(count // get_shuffle_partitions(points.sparkSession), _MIN_SHARD_POINTS),
        _MAX_SHARD_POINTS,
    )
    sample_modulus = max(
        points_per_shard // _SAMPLES_PER_SHARD, count // _MAX_SAMPLE_SIZE + 1
    )
    sample = (
        materialize(points.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0"))
        .limit(_MAX_SAMPLE_SIZE)
        .toArrow()
    )
    return VantageTree(
        sample["fingerprint"].to_numpy().view(np.uint64), _SAMPLES_PER_SHARD
    )


def _assign_shards(
    top: Broadcast, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Assign each fingerprint to its primary shard, and replicate it to higher-numbered shards within range.

    Replicas are flagged in ``visits``. Pairs with lower-numbered shards are found through those shards' replicas.
    """
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        primary_shards = np.empty(len(points), np.int32)
        for shard, indices in top.value.reach(points, 0):
            primary_shards[indices] = shard
        indices_by_shard = dict(top.value.reach(points, max_distance))
        indices = np.concatenate(list(indices_by_shard.values()))
        shards = np.repeat(
            list(indices_by_shard), list(map(len, indices_by_shard.values()))
        )
        should_emit = shards >= primary_shards[indices]
        yield [
            shards[should_emit],
            (shards > primary_shards[indices])[should_emit],
            points[indices[should_emit]].view(np.int64),
        ]


def _find_pairs_in_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Build a tree from each shard's own points, then query it with those points and the streamed replicas."""
    tree = tree_shard = None
    for (shard, is_replica), chunks in groupby(
        _iter_shard_chunks(batches), itemgetter(0)
    ):
        point_arrays = map(itemgetter(1), chunks)
        if not is_replica:
            point_arrays = [np.concatenate(list(point_arrays))]
            tree = VantageTree(point_arrays[0], _LEAF_SIZE)
            tree_shard = shard
        if shard != tree_shard:
            continue
        for queries in _rebatch(point_arrays, _QUERY_BATCH_SIZE):
            for pairs in tree.neighbours(queries, max_distance):
                yield (
                    pairs if is_replica else pairs.compress(pairs[0] < pairs[1], axis=1)
                )


def _rebatch(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup the values into arrays of the given size. The last one may be shorter."""
    buffer = np.empty(0, np.uint64)
    for chunk in chunks:
        buffer = np.concatenate([buffer, chunk])
        *full_batches, buffer = np.split(buffer, range(size, len(buffer), size))
        yield from full_batches
    yield buffer


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shards, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for start, stop in pairwise(
            [*np.flatnonzero(changes(shards, is_replica)), len(batch)]
        ):
            yield (shards[start], is_replica[start]), points[start:stop].view(np.uint64)


def _build_spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce the pairs to a forest with the same components, to avoid shuffling every pair of a dense group."""
    points, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    roots = np.arange(len(points))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(points))
    return np.stack([points[has_parent], points[roots[has_parent]]])
