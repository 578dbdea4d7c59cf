from __future__ import annotations

import math

import pytest

from botsieve.operators.generator import (
    MEASURE_DISTRIBUTIONS,
    NULL_INJECTION_COLUMNS,
    generate_labels,
    generate_accounts,
)
from botsieve.session import session_settings
from tests.support import get_physical_plan, collect_tuples

SAMPLE_SIZE = 60_000


@pytest.fixture(scope="module")
def accounts(spark):
    return generate_accounts(spark, SAMPLE_SIZE).toArrow().to_pandas()


def is_within_sampling_error(
    observed: float, expected: float, sample_size: int
) -> bool:
    return abs(observed - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / sample_size
    )


@pytest.mark.parametrize(
    ("count", "share", "bots"),
    [
        (0, 0.3, 0),
        (3, 0.3, 0),
        (4, 0.3, 1),
        (509, 0.3, 152),
        (100, 0.29, 29),
        (7, 1, 7),
        (7, 0, 0),
    ],
)
def test_bot_count_is_exact(spark, count, share, bots):
    labels = [
        label for _, label in collect_tuples(generate_labels(spark, count, share))
    ]
    assert (len(labels), sum(labels)) == (count, bots)


def test_ids_are_zero_padded_without_truncation_and_bots_are_evenly_distributed(
    accounts,
):
    assert accounts.user_id.tolist() == [f"U{i:04}" for i in range(1, SAMPLE_SIZE + 1)]
    for subset in (
        accounts[:500],
        accounts[-500:],
        *(accounts[start::10] for start in range(10)),
    ):
        assert is_within_sampling_error(subset.is_bot_label.mean(), 0.3, len(subset))


@pytest.mark.parametrize("measure", MEASURE_DISTRIBUTIONS)
def test_measures_are_uniform_within_class_range(accounts, measure):
    distribution = MEASURE_DISTRIBUTIONS[measure]
    for label, (low, high) in ((1, distribution.bot), (0, distribution.human)):
        values = accounts[accounts.is_bot_label == label][measure].dropna()
        tolerance = (high - low) / 1000
        assert (
            low <= values.min() <= low + tolerance
            and high - tolerance <= values.max() <= high
        )
        assert abs(values.mean() - (low + high) / 2) <= 5 * values.sem()
        assert values.equals(values.round(distribution.decimals))


def test_sampled_values_and_injected_nulls_are_independent(accounts):
    null_mask = accounts.isna()
    assert set(null_mask.columns[null_mask.any()]) == set(NULL_INJECTION_COLUMNS)
    assert all(
        is_within_sampling_error(null_mask[name].mean(), 0.03, SAMPLE_SIZE)
        for name in NULL_INJECTION_COLUMNS
    )

    humans = accounts[accounts.is_bot_label == 0]
    samples = humans[list(MEASURE_DISTRIBUTIONS)].join(
        null_mask[list(NULL_INJECTION_COLUMNS)], rsuffix=" is missing"
    )
    assert (samples.corr().abs() > 5 / math.sqrt(len(humans))).sum().tolist() == [
        1
    ] * len(samples.columns)


def test_half_of_bots_share_fifteen_ip_addresses(accounts):
    shared_ip_accounts = accounts[
        accounts.groupby("ip_address").ip_address.transform("size") > 5
    ]
    assert (
        shared_ip_accounts.ip_address.nunique() == 15
        and shared_ip_accounts.is_bot_label.all()
    )
    assert is_within_sampling_error(
        len(shared_ip_accounts) / (0.3 * SAMPLE_SIZE), 0.5, int(0.3 * SAMPLE_SIZE)
    )

    octets = accounts.ip_address.str.split(".", expand=True).astype(int)
    assert (octets.min().tolist(), octets.max().tolist()) == (
        [1, 0, 0, 1],
        [254, 255, 255, 254],
    )


def test_output_depends_on_seed_and_not_parallelism(spark):
    def generate_rows(seed: int, parallelism: int):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(parallelism)}
        ):
            return collect_tuples(generate_accounts(spark, 300, seed=seed))

    assert (
        generate_rows(seed=-1, parallelism=1)
        == generate_rows(seed=-1, parallelism=7)
        != generate_rows(seed=2, parallelism=1)
    )
    assert "Exchange" not in get_physical_plan(generate_accounts(spark, 10**12))
