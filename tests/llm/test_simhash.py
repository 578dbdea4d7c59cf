from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from botsieve.functions.expressions import create_local_df
from botsieve.llm import simhash
from botsieve.llm.queries import simhash_groups
from botsieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from botsieve.llm.vantage_tree import VantageTree
from botsieve.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_tuples


def by_counting_bits(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_adjacency_matrix(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 2
) -> list[int]:
    adjacency = reference_adjacency_matrix(
        np.array(fingerprints, np.uint64), max_distance
    )
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def generate_clustered_points(count: int) -> np.ndarray:
    rng = random.Random(count)
    points = {0, 2**64 - 1, 2**63}
    while len(points) < count:
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 3, 30])):
            points.add(point := point ^ 1 << rng.randrange(64))
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("stretch_bytes", [1, 40, 1 << 19])
def test_fingerprint_matches_reference_across_chunk_sizes(monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        "one TWO three",
        generate_text(random.Random(0), 3000),
    ]:
        assert fingerprint((text or "").encode()) == by_counting_bits(text)


def test_vantage_tree_finds_all_neighbours_and_prunes_most_leaves():
    points = generate_clustered_points(4000)
    tree = VantageTree(points, leaf_size=8)
    expected = points[np.argwhere(reference_adjacency_matrix(points, 2))]
    assert (
        sorted(np.hstack(list(tree.neighbours(points, 2))).T.tolist())
        == expected.tolist()
    )
    queries_per_leaf = [len(queries) for _, queries in tree.reach(points, 2)]
    assert np.mean(queries_per_leaf) < 0.1 * len(points)


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_overlapping_shards_emit_each_pair_once(spark, max_distance):
    points = generate_clustered_points(4000)
    signed_points = points.view(np.int64)
    fingerprints_df = create_local_df(
        spark, [(None,), *zip(signed_points.tolist() * 2)], "fingerprint long"
    )
    expected = np.sort(
        signed_points[
            np.argwhere(np.triu(reference_adjacency_matrix(points, max_distance), 1))
        ]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        assert sorted(
            map(
                sorted,
                collect_tuples(
                    find_near_duplicate_pairs(fingerprints_df, max_distance)
                ),
            )
        ) == sorted(expected.tolist())


def test_groups_near_duplicates_transitively(spark, either_layout):
    rng = random.Random(1)
    words = generate_text(rng, 1500).split()
    texts = [*EDGE_CASE_TEXTS, *[generate_text(rng, 50)] * 40]
    for _ in range(60):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = reference_connected_components(list(map(by_counting_bits, texts)))

    docs_df = create_documents_df(spark, texts)
    assert sorted(
        collect_tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
    ) == list(enumerate(expected))
    assert sorted(collect_tuples(drop_near_duplicates(docs_df))) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(expected))
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (2, "a b c"),
        (2, "a b c"),
        (None, "d e f"),
        (None, "d e f"),
        (3, "a b c"),
        (3, "g h i"),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    groups = collect_tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert sorted(groups, key=str) == [
        (2, 2),
        (2, 2),
        (3, 2),
        (3, 3),
        (None, 2),
        (None, None),
        (None, None),
    ]
    assert sorted(collect_tuples(drop_near_duplicates(docs_df)), key=str) == [
        (2, "a b c"),
        (3, "g h i"),
        (None, "d e f"),
    ]


def test_simhash_groups_match_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ),
        strict=True,
    )
    fingerprints = list(map(by_counting_bits, texts))
    expected = [
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[root])
        for i, root in enumerate(reference_connected_components(fingerprints))
    ]
    assert sorted(collect_tuples(simhash_groups(spark, str(sample_dir)))) == expected
