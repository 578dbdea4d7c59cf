"""Find accounts with similar followee sets using an exact Jaccard similarity join.

Identical sets are deduplicated before the search. Each set is sorted by ascending follower count, and the first
few followees shared by two similar sets must appear early in that order (prefix filtering; Xiao et al., 2008;
Wang, Li and Feng, 2012). Popular accounts sort last, so they count toward the similarity without generating
candidate pairs among their followers.

Sets are initially bucketed by each followee in their prefix. A bucket that would pair many unrelated sets is
split by the next shared followee, repeating while that removes enough candidate pairs. No bucket is dropped.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns, union_all, with_columns
from botsieve.functions.ordered import with_window_columns, running_sum
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.edges import follow_edges
from botsieve.sources.scratch import ScratchTable, materialize

# Try splitting a bucket when its pair count exceeds this multiple of the rows the split would produce.
_PAIRS_PER_ROW = 4
_SKETCH_WORDS = [f"sketch_{i}" for i in range(4)]


def find_lockstep_followers(
    follows: DataFrame, min_followees: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Return all account pairs whose followee sets meet the minimum size and Jaccard similarity."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    edges = materialize(follow_edges(follows))
    accounts = _with_representative(edges, min_followees)
    representatives = accounts.filter("user_id = representative").selectExpr(
        "user_id AS src", "size", *_SKETCH_WORDS
    )
    sets = _order_by_frequency(edges, representatives)

    threshold = Fraction(min_similarity).limit_denominator(10_000)
    self_matches = representatives.select(
        aliased_columns(
            small="src", large="src", shared_followees="size", similarity="1D"
        )
    )
    matches = _verified(
        _generate_candidate_pairs(sets, threshold, min_followees), sets, threshold
    ).unionByName(self_matches)

    by_representative = SkewAwareGrouping.of(accounts, "representative", pairwise=True)
    for side in ("small", "large"):
        members = accounts.selectExpr("representative", f"user_id AS {side}")
        matches = by_representative.pair_up(
            members, matches.withColumnRenamed(side, "representative")
        ).drop("representative")
    return matches.filter("similarity < 1 OR small < large").selectExpr(
        "least(small, large) AS user_a",
        "greatest(small, large) AS user_b",
        "shared_followees",
        "similarity",
    )


def _with_representative(pairs: DataFrame, min_followees: int) -> DataFrame:
    """Return eligible accounts with their set ``size`` and ``representative``, the lowest id with the same set.

    Sets are compared by size and a 120-bit fingerprint, which avoids collecting their members. Each also gets
    a 256-bit sketch in which every member flips one bit, so the Hamming distance between two sketches is a
    lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    sketch_template = (
        "bit_xor(IF(pmod(hash(dst) >> 6, {}) = {}, shiftleft(1L, hash(dst)), 0))"
    )
    sketch_exprs = {
        word: sketch_template.format(len(_SKETCH_WORDS), i)
        for i, word in enumerate(_SKETCH_WORDS)
    }
    fingerprint_exprs = {
        f"half_{n}": f"bit_xor(bigint(conv(substr(digest, {1 + 15 * n}, 15), 16, 10)))"
        for n in range(2)
    }
    fingerprints = materialize(
        with_columns(pairs, digest="sha2(dst, 256)")
        .groupBy(*aliased_columns(user_id="src"))
        .agg(*aliased_columns(size="count(*)", **fingerprint_exprs, **sketch_exprs))
        .filter(f"size >= {min_followees}")
    )
    by_fingerprint = SkewAwareGrouping.of(fingerprints, "size", *fingerprint_exprs)
    representatives = fingerprints.groupBy(*by_fingerprint.keys).agg(
        *aliased_columns(representative="min(user_id)")
    )
    return materialize(
        by_fingerprint.join(fingerprints, representatives).drop(*fingerprint_exprs)
    )


def _order_by_frequency(pairs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Assign each member ``dst`` of set ``src`` a ``position`` in ascending order of follower count."""
    by_follower = SkewAwareGrouping.of(pairs, "src")
    follower_counts = pairs.groupBy("dst").agg(*aliased_columns(popularity="count(*)"))
    members = SkewAwareGrouping.of(pairs, "dst").join(
        by_follower.join(pairs, representatives), follower_counts
    )
    return materialize(
        with_window_columns(
            members, by_follower, ["popularity", "dst"], position=running_sum("1")
        )
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return pairs that share a bucket and pass the length, position and sketch filters, with no false negatives."""
    entries = _bucket_entries(sets, threshold, min_size)
    small_entries, large_entries = (
        df.selectExpr(
            "bucket",
            f"src AS {side}",
            *(f"{x} AS {side}_{x}" for x in ("size", "reach", *_SKETCH_WORDS)),
        )
        for side, df in (
            ("small", entries.filter(_can_be_smaller_set(threshold))),
            ("large", entries),
        )
    )
    hamming_distance = " + ".join(
        f"bit_count(small_{word} ^ large_{word})" for word in _SKETCH_WORDS
    )
    max_overlap = f"least(small_reach, large_reach, small_size, (small_size + large_size - ({hamming_distance})) DIV 2)"
    return (
        SkewAwareGrouping.of(large_entries, "bucket", pairwise=True)
        .pair_up(large_entries, small_entries)
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(_meets_similarity_threshold(max_overlap, threshold))
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _bucket_entries(sets: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Assign each set to a ``bucket`` for every member sequence that could start its overlap with a similar set.

    ``reach`` is an upper bound on the overlap with any set whose first shared members are that sequence.
    """
    numerator, denominator = threshold.as_integer_ratio()
    slack = f"reach - ({numerator} * size + {denominator - 1}) DIV {denominator}"
    shared_members = sets.filter("popularity > 1").drop("popularity")

    def get_prefix_members(depth: int) -> DataFrame:
        return with_columns(shared_members, reach=f"size - position + {depth}").filter(
            f"{slack} >= 0"
        )

    def estimate_bucket_costs(entries: DataFrame, *keys: str) -> DataFrame:
        pair_count_expr = (
            f"count_if({_can_be_smaller_set(threshold)}) * (count(*) - 1D) / 2"
        )
        return entries.groupBy(*keys).agg(
            *aliased_columns(pairs=pair_count_expr, rows_if_split=f"sum({slack} + 1)")
        )

    finalised_entries, entries = [], with_columns(
        get_prefix_members(1), bucket="xxhash64(dst)"
    ).drop("dst")
    min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
    for depth in range(2, min_overlap + 1):
        oversized_df = estimate_bucket_costs(entries, "bucket").filter(
            f"pairs > {_PAIRS_PER_ROW} * rows_if_split"
        )
        if not (oversized := ScratchTable(oversized_df, size="count(*)")).figures[
            "size"
        ]:
            break
        by_bucket = SkewAwareGrouping.of(entries, "bucket")
        child_entries = materialize(
            by_bucket.join(entries, oversized.rows, "left_semi")
            .selectExpr("src", "bucket AS parent", "position AS last")
            .join(get_prefix_members(depth), "src")
            .filter("position > last")
            .selectExpr("* EXCEPT (dst, last)", "xxhash64(parent, dst) AS bucket")
        )
        # Sets from a bot farm also share their next members, so splitting their bucket would only duplicate pairs.
        split_costs = (
            estimate_bucket_costs(child_entries, "parent", "bucket")
            .groupBy(*aliased_columns(bucket="parent"))
            .agg(*aliased_columns(left="sum(pairs)"))
        )
        buckets_to_split = ScratchTable(
            split_costs.join(oversized.rows, "bucket").filter("2 * left < pairs"),
            size="count(*)",
        )
        if not buckets_to_split.figures["size"]:
            break
        finalised_entries.append(
            by_bucket.join(entries, buckets_to_split.rows, "left_anti")
        )
        parents = buckets_to_split.rows.selectExpr("bucket AS parent")
        entries = materialize(
            SkewAwareGrouping.of(child_entries, "parent")
            .join(child_entries, parents, "left_semi")
            .drop("parent")
        )
    return union_all([*finalised_entries, entries])


def _can_be_smaller_set(threshold: Fraction) -> str:
    """Build a SQL predicate that checks whether an entry's ``reach`` allows a match with an equal or larger set."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{denominator + numerator} * reach >= {2 * numerator} * size"


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter candidate pairs by exact similarity, counting overlaps with joins so no set has to fit in one row."""
    candidates = materialize(candidates)
    return (
        SkewAwareGrouping.of(candidates, "small")
        .join(candidates, sets.selectExpr("src AS small", "dst"))
        .join(sets.selectExpr("src AS large", "dst"), ["large", "dst"])
        .groupBy("small", "small_size", "large", "large_size")
        .agg(*aliased_columns(shared_followees="count(*)"))
        .filter(_meets_similarity_threshold("shared_followees", threshold))
        .selectExpr(
            "small",
            "large",
            "shared_followees",
            "shared_followees / (small_size + large_size - shared_followees) AS similarity",
        )
    )


def _meets_similarity_threshold(overlap_expr: str, threshold: Fraction) -> str:
    """Build a SQL predicate that checks an overlap against the Jaccard threshold using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{denominator + numerator} * {overlap_expr} >= {numerator} * (small_size + large_size)"
