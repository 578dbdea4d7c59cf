"""Approximate nearest neighbour search with a permutation index (Amato and Savino's metric inverted file, 2008).

Each vector is represented by a ranking of its nearest pivots and added to each pivot's posting list with that
pivot's rank. Nearby vectors have similar rankings. A query reads the posting lists of its own nearest pivots,
ranks the vectors by Spearman's footrule distance, and reranks the top candidates by exact distance.

The index is a table of shards, each holding the posting lists for a bounded number of vectors. It is never shuffled
during build or search. Posting lists are bounded by shard size even under heavy skew, such as one vector
duplicated across a third of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, xxhash64

from botsieve.functions.expressions import (
    aliased_columns,
    create_local_df,
    with_columns,
)
from botsieve.llm.arrays import sizes_to_offsets, concat_ranges
from botsieve.llm.tasks import map_batches, iter_query_blocks
from botsieve.sources.files import join_path
from botsieve.sources.scratch import ScratchTable, materialize, read_scratch_tables

QUERY_BLOCK_BYTES = 16 << 20

_SHARD_SCHEMA = "ids array<long>, vectors array<double>, file_offsets array<int>, members array<short>, positions array<short>"
_MAX_SHARD_ROWS = 1 << 15
_IS_VALID_VECTOR = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0) AND vec_id IS NOT NULL"

Ranking = Callable[["_Shard", np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index that represents each vector by its ``prefix`` nearest ``pivots``.

    Inputs need ``vec_id`` and ``embedding`` columns. Query and candidate rows are skipped if the id or vector is
    null, or if the vector is all zeros, has a null or non-finite component, or does not match the index dimension.
    """

    pivots: np.ndarray
    prefix: int
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        prefix: int = 128,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Index all vectors of the most common dimension, using the distinct vectors with the smallest hashes as pivots."""
        if (
            not 0 < shard_rows <= _MAX_SHARD_ROWS
            or not 0 < prefix < _MAX_SHARD_ROWS
            or pivots < 1
        ):
            raise ValueError(
                f"An index needs pivots, and a prefix and shards of 1 to {_MAX_SHARD_ROWS - 1} entries"
            )
        valid_df = _filter_valid_vectors(vectors)
        mode_row = (
            valid_df.groupBy(*aliased_columns(width="size(vector)"))
            .count()
            .orderBy(desc("count"), "width")
            .first()
        )
        dimension = mode_row["width"] if mode_row else 1
        valid_df = valid_df.filter(f"size(vector) = {dimension}")
        pivot_hashes = (
            valid_df.selectExpr("xxhash64(vector) AS draw")
            .distinct()
            .orderBy("draw")
            .limit(pivots)
        )
        max_pivot_hash = pivot_hashes.agg(F.max("draw")).first()[0]
        pivot_rows = (
            valid_df.filter(xxhash64("vector") <= max_pivot_hash)
            .select("vector")
            .distinct()
            .collect()
        )
        pivot_vectors = np.array(sorted(row["vector"] for row in pivot_rows)).reshape(
            -1, dimension
        )

        prefix = min(prefix, (len(pivot_vectors) + 1) // 2)
        build_shards = partial(
            _build_posting_lists,
            vectors.sparkSession.sparkContext.broadcast(pivot_vectors),
            prefix,
            shard_rows,
        )
        return cls(
            pivot_vectors,
            prefix,
            materialize(map_batches(valid_df, build_shards, _SHARD_SCHEMA)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load an index written by :meth:`save`."""
        values, dimension, prefix = spark.read.parquet(
            join_path(path, "pivots")
        ).first()
        return cls(
            np.array(values).reshape(-1, dimension),
            prefix,
            spark.read.parquet(join_path(path, "shards")),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(join_path(path, "shards"))
        metadata = [(self.pivots.ravel(), self.pivots.shape[1], self.prefix)]
        schema = "pivots array<double>, dimension int, prefix int"
        create_local_df(self.shards.sparkSession, metadata, schema).write.parquet(
            join_path(path, "pivots")
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_share: float = 0.04,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

        Results are ranked by Euclidean distance, with ties broken by id. Each shard is reranked in footrule
        order, a ``rerank_share`` fraction at a time, until a batch leaves the top ``k`` unchanged. A query never
        matches its own id. Duplicate query or candidate ids are deduplicated by keeping the minimum distance.
        Queries are broadcast in blocks of at most ``block_bytes``.
        """
        return self._nearest(
            queries, k, block_bytes, partial(_rank_by_footrule, rerank_share, 4 * k)
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 10, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return the exact ``k`` nearest neighbours by brute force, in the same format as :meth:`search`."""
        return self._nearest(
            queries, k, block_bytes, lambda shard, _: iter([np.arange(len(shard.ids))])
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of :meth:`search` against exact search, or 1 if there are no true neighbours."""
        ground_truth = self.search_exactly(queries, k)
        missed = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)

    def _nearest(
        self, queries: DataFrame, k: int, block_bytes: int, ranking: Ranking
    ) -> DataFrame:
        sc = queries.sparkSession.sparkContext
        dimension = self.pivots.shape[1]
        query_bytes = lit(8 * dimension + 4 * self.prefix + 16 * k)
        valid_queries = (
            _filter_valid_vectors(queries)
            .filter(f"size(vector) = {dimension}")
            .withColumn("size", query_bytes)
        )
        block_results = []
        for rows in iter_query_blocks(valid_queries, block_bytes):
            ids = np.array([row["vec_id"] for row in rows], np.int64)
            query_vectors = np.array([row["vector"] for row in rows]).reshape(
                -1, dimension
            )
            block = sc.broadcast(
                (
                    ids,
                    query_vectors,
                    _nearest_pivots(query_vectors, self.pivots, self.prefix),
                )
            )
            search = partial(_search_shards, block, k, ranking)
            block_results.append(
                ScratchTable(
                    map_batches(
                        self.shards, search, "query_id long, vec_id long, score double"
                    )
                )
            )
            block.unpersist()
        candidates = (
            read_scratch_tables(block_results)
            .groupBy("query_id", "vec_id")
            .agg(*aliased_columns(score="min(score)"))
        )
        ranked = with_columns(
            candidates,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
        )
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )


@dataclass(frozen=True)
class _Shard:
    """Vectors sorted by id, with their postings. Pivot ``p``'s posting list is ``file_offsets[p]:file_offsets[p + 1]``."""

    ids: np.ndarray
    vectors: np.ndarray
    file_offsets: np.ndarray
    members: np.ndarray
    positions: np.ndarray

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to a query's pivot order. Pivots outside a prefix rank just after it."""
        prefix = len(order)
        starts = self.file_offsets[order]
        stops = self.file_offsets[order + 1]
        postings = concat_ranges(starts, stops)
        max_ranks = np.maximum(
            self.positions[postings],
            np.repeat(np.arange(prefix, dtype=np.int16), stops - starts),
        )
        return prefix * (prefix + 1) - 2 * np.bincount(
            self.members[postings], prefix - max_ranks, len(self.ids)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).filter(_IS_VALID_VECTOR)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    orders = np.empty((len(vectors), prefix), np.int32)
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    for start in range(0, len(vectors), 512):
        orders[start : start + 512] = np.argsort(
            half_sq_norms - vectors[start : start + 512] @ pivots.T
        )[:, :prefix]
    return orders


def _build_posting_lists(
    pivots: Broadcast, prefix: int, shard_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        for rows in np.array_split(
            np.argsort(ids, kind="stable"), -(-len(ids) // shard_rows)
        ):
            pivot_ids = _nearest_pivots(vectors[rows], pivots.value, prefix).ravel()
            members, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
            posting_offsets = sizes_to_offsets(
                np.bincount(pivot_ids, minlength=len(pivots.value))
            )
            columns = (
                ids[rows],
                vectors[rows].ravel(),
                posting_offsets,
                members,
                positions,
            )
            yield [
                pa.ListArray.from_arrays([0, len(values)], values) for values in columns
            ]


def _rank_by_footrule(
    share: float, least: int, shard: _Shard, order: np.ndarray
) -> Iterator[np.ndarray]:
    ranked = np.argsort(
        shard.footrule(order).astype(np.int64) * _MAX_SHARD_ROWS
        + np.arange(len(shard.ids))
    )
    batch_size = max(least, round(share * len(ranked)))
    return (
        ranked[start : start + batch_size]
        for start in range(0, len(ranked), batch_size)
    )


def _search_shards(
    block: Broadcast, k: int, ranking: Ranking, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each query's ``k`` nearest neighbours across all shards in one partition."""
    query_ids, query_vectors, orders = block.value
    nearest = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
    for shard_row in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        shard = _Shard(*(values.values.to_numpy() for values in shard_row))
        vectors = shard.vectors.reshape(len(shard.ids), -1)
        for i, (query_id, query_vector, order) in enumerate(
            zip(query_ids, query_vectors, orders, strict=True)
        ):
            for candidate_batch in ranking(shard, order):
                candidates = candidate_batch[shard.ids[candidate_batch] != query_id]
                previous = nearest[i]
                distances = np.sqrt(
                    np.square(vectors[candidates] - query_vector).sum(axis=1)
                )
                nearest[i] = _top_k(
                    np.append(previous[0], shard.ids[candidates]),
                    np.append(previous[1], distances),
                    k,
                )
                if len(previous[0]) == k and all(
                    map(np.array_equal, previous, nearest[i])
                ):
                    break
    if nearest:
        ids, scores = zip(*nearest, strict=True)
        yield [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]


def _top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.lexsort((ids, distances))
    top_indices = sort_order[
        np.sort(np.unique(ids[sort_order], return_index=True)[1])[:k]
    ]
    return ids[top_indices], distances[top_indices]
