"""Tests for graph algorithms, using brute-force references and graphs with known topology."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from botsieve.functions.expressions import create_local_df
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph import lockstep
from botsieve.graph.components import connected_components
from botsieve.graph.cores import core_numbers
from botsieve.graph.hops import hops_to_nearest_bot
from botsieve.graph.lockstep import find_lockstep_followers
from botsieve.graph.trust import trust_rank
from tests.support import (
    bot,
    collect_by_key,
    human,
    scored,
    create_platform_df,
    collect_tuples,
)


def follows(spark, edges, mutual: bool = False):
    edges = [*edges, *((dst, src) for src, dst in edges)] if mutual else edges
    return create_platform_df(
        spark,
        "follow_edges",
        ({"follower_id": str(src), "followee_id": str(dst)} for src, dst in edges),
    )


def neighbours(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[str(src)].add(str(dst))
    return adjacency


def test_connected_components_converges_quickly_on_long_chain(
    spark, either_layout, request
):
    chain_vertices = Random(0).sample(range(10_000), 2_000)
    edges = [
        *pairwise(chain_vertices),
        *(("hub", f"spoke {n}") for n in range(1_500)),
        ("x", "y"),
        ("alone", "alone"),
    ]
    edges_df = create_local_df(
        spark, [map(str, edge) for edge in edges], "src string, dst string"
    )
    spark.sparkContext.setJobGroup(job_group := request.node.name, "")
    labels = collect_by_key(connected_components(edges_df), "vertex")

    assert sorted(Counter(row["component"] for row in labels.values()).values()) == [
        2,
        1_501,
        2_000,
    ]
    assert len({labels[str(vertex)]["component"] for vertex in chain_vertices}) == 1
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) < 300


def test_core_numbers_match_peeling_algorithm(spark, either_layout):
    rng = Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(130)]
    edges += [
        *combinations(range(55, 64), 2),
        *pairwise(range(63, 70)),
        *(("hub", n) for n in range(20, 160)),
    ]
    adjacency = neighbours([*edges, *((dst, src) for src, dst in edges)])

    expected, remaining, core = {}, set(adjacency), 0
    while remaining:
        min_degree_vertex = min(
            remaining, key=lambda account: len(adjacency[account] & remaining)
        )
        core = max(core, len(adjacency[min_degree_vertex] & remaining))
        expected[min_degree_vertex] = (len(adjacency[min_degree_vertex]), core)
        remaining.remove(min_degree_vertex)

    edges_df = follows(spark, edges, mutual=True).union(
        follows(spark, [("fan", n) for n in range(9)])
    )
    assert {
        account: (degree, core)
        for account, degree, core in collect_tuples(core_numbers(edges_df))
    } == expected


def test_hops_to_nearest_bot_breaks_ties_by_bot_id(spark):
    chain = list(pairwise(["U9", "a", "b", "c", "U10", "d"]))
    edges_df = follows(spark, [*chain, ("x", "y")], mutual=True).union(
        follows(spark, [("x", "U9")])
    )
    bots_df = create_local_df(
        spark, [("U9",), ("U10",), ("friendless",)], "user_id string"
    )

    assert {
        account: (hops, nearest_bot)
        for account, hops, nearest_bot in collect_tuples(
            hops_to_nearest_bot(edges_df, bots_df)
        )
    } == {
        "U9": (0, "U9"),
        "a": (1, "U9"),
        "b": (2, "U10"),
        "c": (1, "U10"),
        "U10": (0, "U10"),
        "d": (1, "U10"),
        "x": (None, None),
        "y": (None, None),
    }


def test_trust_rank_is_zero_for_accounts_unreachable_from_seeds(spark):
    edges_df = follows(
        spark,
        [
            ("seed", "friend"),
            *((f"fake {n}", "idol") for n in range(9)),
            ("doubtful", "idol"),
        ],
    )
    accounts_df = create_platform_df(
        spark, "raw_users", [human("seed"), human("doubtful"), bot("doubtful")]
    )
    trust_scores = dict(
        collect_tuples(
            trust_rank(edges_df, accounts_df, iterations=2).filter("trust > 0"),
            "user_id",
            "trust",
        )
    )
    assert trust_scores == pytest.approx(
        {"seed": 1 - 0.85 * 0.15, "friend": 0.85 * 0.15}
    )


def test_trust_rank_seeds_all_accounts_when_graph_has_no_known_humans(spark):
    ranked_df = trust_rank(
        follows(spark, [("a", "b")]),
        create_platform_df(spark, "raw_users", [human("elsewhere")]),
        iterations=1,
    )
    assert sorted(collect_tuples(ranked_df)) == [
        ("a", True, pytest.approx(0.2875)),
        ("b", True, pytest.approx(0.7125)),
    ]


@pytest.mark.parametrize(("min_followees", "min_similarity"), [(10, 0.5), (1, 0.3)])
def test_lockstep_pairs_match_brute_force_jaccard(
    spark, either_layout, min_followees, min_similarity
):
    rng = Random(2)
    followee_groups = [rng.sample(range(120), size) for size in (2, 10, 11, 14, 20, 40)]
    edges = [
        (account, followee)
        for account in range(150)
        for followee in [
            "star",
            *rng.choice(followee_groups),
            *rng.choices(range(120), k=account % 5),
        ]
        if account % 5 == 0 or rng.random() < 0.85
    ]
    edges += [
        (f"first {size}", f"shop {n}") for size in (6, 10, 20) for n in range(size)
    ]
    followee_sets = {
        account: followees
        for account, followees in neighbours(edges).items()
        if len(followees) >= min_followees
    }
    overlaps = (
        (
            a,
            b,
            len(followee_sets[a] & followee_sets[b]),
            len(followee_sets[a] | followee_sets[b]),
        )
        for a, b in combinations(sorted(followee_sets), 2)
    )
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection / union >= min_similarity
    ]

    assert {min_similarity, 1} <= {similarity for *_, similarity in expected}
    assert (
        sorted(
            collect_tuples(
                find_lockstep_followers(
                    follows(spark, edges), min_followees, min_similarity
                )
            )
        )
        == expected
    )


def test_lockstep_prunes_candidate_pairs_when_all_followees_are_popular(
    spark, monkeypatch
):
    rng = Random(3)
    counts = {}
    original_pair_up = SkewAwareGrouping.pair_up
    original_verified = lockstep._verified
    followee_lists = [rng.sample(range(100), 10) for _ in range(4_000)]
    bitmasks = {
        f"{account:04}": sum(1 << followee for followee in followees)
        for account, followees in enumerate(followee_lists)
    }

    def count_bucket_collisions(self, left_df, right_df):
        pairs_df = original_pair_up(self, left_df, right_df)
        if self.keys == ("bucket",):
            counts["meetings"] = pairs_df.filter("small < large").count()
        return pairs_df

    def count_candidates(candidates_df, *args):
        counts["candidates"] = candidates_df.count()
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(SkewAwareGrouping, "pair_up", count_bucket_collisions)
    monkeypatch.setattr(lockstep, "_verified", count_candidates)
    edges_df = follows(
        spark,
        [
            (user_id, f"star {followee}")
            for user_id, followees in zip(bitmasks, followee_lists, strict=True)
            for followee in followees
        ],
    )
    actual = sorted(
        collect_tuples(find_lockstep_followers(edges_df), "user_a", "user_b")
    )

    assert (
        actual
        == [
            (a, b)
            for a, b in combinations(bitmasks, 2)
            if (bitmasks[a] & bitmasks[b]).bit_count() >= 7
        ]
        != []
    )
    # Bucketing by a single followee would generate over two million pairs for this input.
    assert counts["meetings"] < 600_000 and counts["candidates"] < 500
