from __future__ import annotations

import math

import numpy as np
import pytest

from botsieve.functions.expressions import create_local_df
from botsieve.llm.permutation_index import PermutationIndex, _Shard
from botsieve.llm.queries import nearest_neighbours
from tests.llm.corpus import read_sample_rows
from tests.support import collect_dicts, collect_tuples

VECTORS_DDL = "vec_id long, embedding array<double>"


def reference_nearest_neighbours(
    points: np.ndarray, query_ids: range
) -> dict[tuple[int, int], float]:
    neighbours = {}
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours |= {
            (query_id, int(vec_id)): distances[vec_id]
            for vec_id in np.argsort(distances, kind="stable")[:10]
        }
    return neighbours


def test_inverted_index_computes_footrule_distance_between_pivot_permutations(spark):
    points = np.random.default_rng(0).normal(size=(60, 5))
    index = PermutationIndex.build(
        create_local_df(spark, enumerate(points), VECTORS_DDL).coalesce(1),
        pivots=16,
        prefix=6,
    )
    [shard] = [_Shard(*map(np.array, row)) for row in collect_tuples(index.shards)]

    permutations = np.linalg.norm(points[:, None] - index.pivots, axis=2).argsort(
        axis=1
    )
    ranks = np.minimum(permutations.argsort(axis=1), 6)
    assert (
        shard.footrule(permutations[7, :6]).tolist()
        == np.abs(ranks - ranks[7]).sum(axis=1).tolist()
    )


def test_meets_recall_target_on_full_shards_of_random_vectors(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(12_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_local_df(spark, enumerate(points), VECTORS_DDL).coalesce(3)
    PermutationIndex.build(vectors_df).save(str(tmp_path / "index"))
    index = PermutationIndex.load(spark, str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 200 = 0")

    exact_neighbours = {
        row[:2]: row[2]
        for row in collect_tuples(
            index.search_exactly(queries_df, block_bytes=20_000).drop("rank")
        )
    }
    assert exact_neighbours == pytest.approx(
        reference_nearest_neighbours(points, range(0, len(points), 200)), rel=1e-12
    )
    assert index.recall(queries_df) >= 0.9


def test_breaks_ties_by_lowest_id_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(3000, 8))
    points[::3] = points[0]
    vectors_df = create_local_df(spark, enumerate(points), VECTORS_DDL).repartition(2)
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 6"), k=4
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (6, 1, 0, 0),
        (6, 2, 3, 0),
        (6, 3, 9, 0),
        (6, 4, 12, 0),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_local_df(
        spark,
        [*valid_rows, *valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 3)],
        VECTORS_DDL,
    )
    conflicting_columns_df = vectors_df.selectExpr(
        "*", "'x' AS vector", "1 AS rank", "2 AS size", "3 AS score"
    )
    neighbours_df = PermutationIndex.build(conflicting_columns_df).search(
        conflicting_columns_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert sorted(collect_tuples(neighbours_df)) == [(0, 1, 2, 2.0), (0, 2, 1, 5.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_df(spark, [], VECTORS_DDL)
    assert PermutationIndex.build(empty_df).search(empty_df).count() == 0


def test_nearest_neighbours_meets_recall_target_on_sample_data(spark, data_dir):
    rows = sorted(
        read_sample_rows(data_dir / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    points = np.array([row["embedding"] for row in rows])
    expected = reference_nearest_neighbours(points, range(0, len(points), 100))
    actual = collect_dicts(nearest_neighbours(spark, str(data_dir / "sf0.1")))

    assert len(actual) == len(expected)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in expected for row in actual]) >= 0.9
    )
    for row in actual:
        assert row["score"] == pytest.approx(
            math.dist(points[row["query_id"]], points[row["vec_id"]]), rel=1e-12
        )
