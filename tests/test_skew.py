"""Tests that hot keys are detected and salted without changing results."""

from __future__ import annotations

from collections import namedtuple
from datetime import timedelta
from random import Random

import pytest

from botsieve.functions import ordered
from botsieve.functions.clock import HOUR
from botsieve.functions.expressions import create_local_df
from botsieve.functions.sieve import apply_bloom_filter
from botsieve.functions.skew import SkewAwareGrouping
from tests.support import timestamp_at, collect_by_key, collect_tuples

Event = namedtuple("Event", "id key sparse amount time")


@pytest.fixture
def events():
    rng = Random(1)
    keys = (
        ["hot"] * 120 + [None] * 90 + [f"cold {rng.randrange(40)}" for _ in range(150)]
    )
    rng.shuffle(keys)
    return [
        Event(
            n,
            key,
            rng.choice([None, None, n]),
            rng.randrange(-3, 9),
            timestamp_at(hours=rng.randrange(40)),
        )
        for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, events):
    return create_local_df(
        spark, events, "id int, key string, sparse int, amount int, time timestamp"
    )


def test_hot_key_in_large_table_is_salted_evenly(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key"
    )
    grouping = SkewAwareGrouping.of(skewed_df, "key")

    assert collect_tuples(grouping.hot(skewed_df).select("key").distinct()) == [(-1,)]
    max_bucket_size = (
        grouping.spread(skewed_df)
        .groupBy(*grouping.lane_keys)
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_bucket_size < 600_000 / 16


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        SkewAwareGrouping.of(
            spark.range(1_200_000).selectExpr("id % 20 AS key"), "key"
        ).hot_keys
        is None
    )


def test_null_can_be_a_hot_key(rows, hot_keys):
    assert set(collect_tuples(SkewAwareGrouping.of(rows, "key").hot(rows), "key")) == {
        ("hot",),
        (None,),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, hot_keys, how):
    lookup_df = create_local_df(
        spark,
        [("hot", "a"), (None, "b"), ("cold 3", "c"), ("absent", "d")],
        "key string, name string",
    )
    assert collect_by_key(
        SkewAwareGrouping.of(rows, "key").join(rows, lookup_df, how), "id"
    ) == collect_by_key(rows.join(lookup_df, "key", how), "id")


def test_self_join_emits_each_pair_once(rows, events, hot_keys):
    pairs_df = SkewAwareGrouping.of(rows, "key", pairwise=True).pair_up(
        rows, rows.selectExpr("key", "id AS other")
    )
    expected = [
        (a.id, b.id)
        for a in events
        for b in events
        if a.key is not None and a.key == b.key
    ]
    assert sorted(collect_tuples(pairs_df, "id", "other")) == expected


def test_window_functions_match_reference_implementation(rows, events, either_layout):
    window_columns = {
        "so_far": ordered.running_sum("amount"),
        "total": ordered.group_sum("amount"),
        "before": ordered.previous_non_null("sparse"),
        "after": ordered.next_non_null("sparse"),
        "long_before": ordered.previous_non_null("IF(id < 9, id, NULL)"),
    }
    result_df = ordered.with_window_columns(
        rows, SkewAwareGrouping.of(rows, "key"), ["id"], **window_columns
    )

    def compute_expected_row(event):
        group = [other for other in events if other.key == event.key]
        preceding = group[: group.index(event)]
        following = group[group.index(event) + 1 :]
        return (
            event.id,
            sum(other.amount for other in [*preceding, event]),
            sum(other.amount for other in group),
            max(
                (other.sparse for other in preceding if other.sparse is not None),
                default=None,
            ),
            min(
                (other.sparse for other in following if other.sparse is not None),
                default=None,
            ),
            max((other.id for other in preceding if other.id < 9), default=None),
        )

    assert sorted(collect_tuples(result_df, "id", *window_columns)) == [
        compute_expected_row(event) for event in events
    ]


def test_trailing_count_excludes_rows_on_window_lower_bound(
    rows, events, either_layout
):
    grouping = SkewAwareGrouping.of(rows, "key")
    result_df = ordered.with_trailing_count(
        rows, grouping, ["time", "id"], 5 * HOUR, "recent", counted="amount > 0"
    )
    counted_events = [event for event in events if event.amount > 0]

    def count_in_window(event):
        events_up_to_current = (
            other
            for other in counted_events
            if (other.time, other.id) <= (event.time, event.id)
        )
        return sum(
            other.key == event.key and event.time - other.time < timedelta(hours=5)
            for other in events_up_to_current
        )

    assert sorted(collect_tuples(result_df.filter("amount > 0"), "id", "recent")) == [
        (e.id, count_in_window(e)) for e in counted_events
    ]


def test_row_numbers_are_consecutive_across_partitions(rows, events):
    sorted_events = sorted(events, key=lambda event: (-event.amount, event.id))
    result_df = ordered.with_row_number(rows, ["-amount", "id"], "place")
    assert sorted(collect_tuples(result_df, "place", "id")) == [
        (n, event.id) for n, event in enumerate(sorted_events, start=1)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-300_000, 300_000)
    filtered_df = apply_bloom_filter(df, df.filter("id % 3 = 0"), "id")
    assert (
        filtered_df.filter("id % 3 = 0").count() == 200_000
        and filtered_df.count() < 200_100
    )
