from __future__ import annotations

import math

import numpy as np

from botsieve.operators import cleaning
from botsieve.operators.audits import cleaning_audit, null_audit
from botsieve.sources.schemas import METRIC_COLUMNS
from tests.support import collect_by_key, human, create_platform_df, collect_tuples

DIRTY_ACCOUNTS = [
    human("X1", posts_per_day=1.0, failed_logins=2.0, profile_completeness=-0.2),
    human("X1", posts_per_day=1.0, failed_logins=2.0, profile_completeness=-0.2),
    human("X2", posts_per_day=3.0, failed_logins=5.0, profile_completeness=1.5),
    human("X3", posts_per_day=600.0, failed_logins=None, profile_completeness=0.5),
    human("X4", posts_per_day=900.0, failed_logins=math.nan, profile_completeness=None),
    human("X5", posts_per_day=None, failed_logins=None, profile_completeness=0.75),
]


def run_cleaning(spark, *accounts):
    return cleaning.clean_accounts(create_platform_df(spark, "raw_users", accounts))


def test_medians_are_computed_after_deduplication_and_before_capping(spark):
    actual = collect_tuples(
        run_cleaning(spark, *DIRTY_ACCOUNTS),
        "user_id",
        "posts_per_day",
        "failed_logins",
        "profile_completeness",
    )
    assert sorted(actual) == [
        ("X1", 1.0, 2, 0.0),
        ("X2", 3.0, 5, 1.0),
        ("X3", 500.0, 3, 0.5),
        ("X4", 500.0, 3, 0.625),
        ("X5", 301.5, 3, 0.75),
    ]


def test_deduplicates_after_null_normalisation_and_before_capping(spark):
    cleaned_df = run_cleaning(
        spark,
        human("same", posts_per_day=None, ip_address=""),
        human("same", posts_per_day=math.nan, ip_address=None),
        human("capped alike", reports=70),
        human("capped alike", reports=80),
    )
    assert sorted(collect_tuples(cleaned_df, "user_id", "reports")) == [
        ("capped alike", 50),
        ("capped alike", 50),
        ("same", 0),
    ]


def test_follower_ratio_rounds_half_even_and_handles_extreme_counts(spark):
    cleaned_df = run_cleaning(
        spark,
        human("plain", followers=200, following=2),
        human("tie", followers=1, following=31),
        human("follows nobody", followers=500, following=0),
        human("unknown following", following=-1),
        human("runaway", followers=2**63 - 1, following=2**63 - 1),
    )
    assert dict(collect_tuples(cleaned_df, "user_id", "ff_ratio")) == {
        "plain": 66.6667,
        "tie": 0.0312,
        "follows nobody": 500.0,
        "unknown following": None,
        "runaway": 19.9996,
    }


def test_values_that_cannot_be_imputed_or_cast_to_integer_are_null(spark):
    rows_by_user = collect_by_key(
        run_cleaning(
            spark,
            human(
                "a",
                reports=None,
                failed_logins=-1e30,
                is_bot_label=None,
                account_age_days=2**62 + 1,
            ),
            human("b", reports=None, failed_logins=-2.9),
        )
    )
    assert [
        rows_by_user["a"][name] for name in ("reports", "failed_logins", "is_bot_label")
    ] == [None, None, None]
    assert (
        rows_by_user["a"]["account_age_days"],
        rows_by_user["b"]["failed_logins"],
    ) == (2**62 + 1, -2)


def test_extra_columns_pass_through_and_label_is_optional(spark):
    raw_df = (
        create_platform_df(spark, "raw_users", [human("a")])
        .drop("is_bot_label")
        .selectExpr("*", "'vip' AS `a.note`")
    )
    assert cleaning.clean_accounts(raw_df).columns == [*raw_df.columns, "ff_ratio"]


def test_caps_are_configurable_and_skip_missing_columns(spark):
    accounts_df = create_platform_df(
        spark, "raw_users", [human("a", followers=900), human("b", followers=None)]
    )
    assert collect_tuples(
        cleaning.cap_outliers(accounts_df, {"followers": 100, "messages": 5}),
        "followers",
    ) == [(100,), (None,)]


def test_audits_report_all_cleaning_changes(spark):
    raw_df = create_platform_df(spark, "raw_users", DIRTY_ACCOUNTS)
    deduplicated_df = cleaning.deduplicate_accounts(raw_df)

    assert dict(collect_tuples(null_audit(deduplicated_df))) == {
        "posts_per_day": 1,
        "failed_logins": 3,
        "profile_completeness": 1,
    }
    assert collect_tuples(
        cleaning_audit(
            raw_df, deduplicated_df, cleaning.compute_exact_medians(deduplicated_df)
        )
    ) == [
        ("rows_in", "*", 6),
        ("duplicates_dropped", "*", 1),
        ("values_missing", "posts_per_day", 1),
        ("values_missing", "failed_logins", 3),
        ("values_missing", "profile_completeness", 1),
        ("median_used", "posts_per_day", 301.5),
        ("median_used", "failed_logins", 3.5),
        ("median_used", "profile_completeness", 0.625),
        ("values_capped", "posts_per_day", 2),
        ("rows_out", "*", 5),
    ]


def test_approximate_medians_are_within_rank_error_tolerance(spark):
    metrics_df = spark.range(120_000, numPartitions=16).selectExpr(
        *(
            f"IF(id % 9 = {i}, NULL, exp(randn({i}))) AS {name}"
            for i, name in enumerate(METRIC_COLUMNS)
        )
    )
    metrics_table = metrics_df.toArrow()
    for name, median in cleaning.compute_approximate_medians(metrics_df).items():
        non_null_values = metrics_table[name].drop_null().to_numpy()
        assert max(
            np.sum(non_null_values < median), np.sum(non_null_values > median)
        ) <= 0.501 * len(non_null_values)
