"""Tests for KPIs, analyst reports, SQL reports and chart tables using hand-built accounts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from botsieve import Condition, Rule, RuleSet
from botsieve.functions.expressions import create_local_df
from botsieve.functions.rounding import HALF_UP, decimal_mean
from botsieve.operators import distributions, kpis, reports, sql_reports, tuning
from botsieve.operators.sql_reports import run_statement
from botsieve.queries.inputs import PlatformTables
from tests.support import (
    BOUNDARY_ACCOUNTS,
    assert_same_rows,
    bot,
    collect_by_key,
    human,
    get_physical_plan,
    collect_dicts,
    scored,
    collect_tuples,
)

RATE_COLUMNS = ("bot_detection_rate", "false_positive_rate", "new_acct_high_risk_pct")


@pytest.fixture(scope="module")
def boundaries(spark):
    return scored(spark, BOUNDARY_ACCOUNTS)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return PlatformTables(spark, str(data_dir / "sf0.01")).stored_scores.rows


def test_kpi_overview_and_detection_quality(boundaries):
    assert collect_tuples(kpis.kpi_overview(boundaries)) == [
        (8, 2, 2, 4, 25.0, 50.0, 16.7, 100.0, 33.5, 23.2)
    ]
    assert collect_tuples(kpis.compute_detection_quality(boundaries)) == [
        (1, 1, 1, 5, 0, 50.0, 16.7, 50.0, 100.0)
    ]


def test_zero_rate_is_numeric_in_overview_and_na_in_summary(spark):
    scored_df = scored(spark, [bot("a"), human("b")])
    assert collect_tuples(kpis.kpi_overview(scored_df), *RATE_COLUMNS) == [
        (100.0, 0.0, 100.0)
    ]
    assert [
        dict(collect_tuples(kpis.kpi_summary(scored_df)))[rate] for rate in RATE_COLUMNS
    ] == ["100.0", "N/A", "100.0"]


def test_summary_reports_nonzero_rate_that_rounds_to_zero(spark):
    scored_df = scored(
        spark, [bot("wrongly flagged", is_bot_label=0), *[human("b")] * 3000]
    )
    assert (
        dict(collect_tuples(kpis.kpi_summary(scored_df)))["false_positive_rate"]
        == "0.0"
    )


def test_rates_are_na_without_label_column(boundaries):
    summary = dict(collect_tuples(kpis.kpi_summary(boundaries.drop("is_bot_label"))))
    assert [metric for metric, value in summary.items() if value == "N/A"] == list(
        RATE_COLUMNS
    )
    assert (summary["total_users"], summary["avg_risk_score"]) == ("8", "33.5")


def test_analyst_reports_round_half_even_and_sql_reports_round_half_up(spark):
    # The mean score is exactly 4.45, and one account in sixteen is exactly 6.25%.
    shared_ip_accounts = [
        human("a", location_changes=9),
        human("b", profile_completeness=0.1),
        human("c"),
        human("d"),
    ]
    scored_df = scored(
        spark,
        [*shared_ip_accounts, *(human(str(n), ip_address=str(n)) for n in range(12))],
    )
    frequency_statement = sql_reports.build_signal_frequency_statement()

    assert collect_tuples(reports.shared_ips(scored_df), "avg_risk_score") == [(4.4,)]
    assert collect_tuples(
        run_statement(scored_df, sql_reports.SHARED_IPS), "avg_risk_score"
    ) == [(4.5,)]
    assert collect_tuples(reports.signal_frequency(scored_df))[0] == (
        "incomplete_profile",
        1,
        6.2,
    )
    assert collect_tuples(run_statement(scored_df, frequency_statement))[0] == (
        "incomplete_profile",
        1,
        6.3,
    )


@pytest.mark.parametrize(
    ("values", "half_even", "half_up"),
    [
        ([0.1, 0.2, None], 0.2, 0.2),
        ([-0.2, -0.3], -0.2, -0.3),
        ([None], None, None),
        ([-4e30, 0], -2e30, -2e30),
    ],
)
def test_decimal_mean_rounding_modes(spark, values, half_even, half_up):
    mean_exprs = (
        f"{decimal_mean('x', 1)} AS a",
        f"{decimal_mean('x', 1, HALF_UP)} AS b",
    )
    assert collect_tuples(
        create_local_df(spark, zip(values), "x double").selectExpr(*mean_exprs)
    ) == [(half_even, half_up)]


def test_only_sql_report_groups_null_ip_addresses(boundaries):
    assert collect_tuples(reports.shared_ips(boundaries)) == []
    assert collect_tuples(run_statement(boundaries, sql_reports.SHARED_IPS)) == [
        (None, 8, 33.5, 2, 2)
    ]


def test_empty_tier_handling_per_report(spark):
    scored_df = scored(spark, [bot("a"), human("b")])

    assert [row[:2] for row in collect_tuples(reports.tier_profile(scored_df))] == [
        ("Low", 1),
        ("Medium", None),
        ("High", 1),
    ]
    assert collect_tuples(
        run_statement(scored_df, sql_reports.TIER_PROFILE), "risk_tier"
    ) == [("High",), ("Low",)]
    assert collect_tuples(distributions.tier_distribution(scored_df)) == [
        ("Low", 1, 50),
        ("Medium", 0, 0),
        ("High", 1, 50),
    ]


def test_age_buckets_sort_ascending_with_null_for_zero_high_risk_count(boundaries):
    assert collect_tuples(
        run_statement(boundaries, sql_reports.AGE_BUCKETS),
        "age_bucket",
        "total_accounts",
        "high_risk",
    ) == [
        ("0-7 days", 1, None),
        ("8-30 days", 1, 1),
        ("31-90 days", 4, 1),
        ("91-365 days", 1, None),
        ("1+ year", 1, None),
    ]


def test_top_n_breaks_ties_by_id_then_remaining_columns(spark):
    accounts = [
        bot("U2"),
        bot("U10", failed_logins=None),
        bot("U10", failed_logins=7),
        bot("U3", location_changes=13),
    ]
    top_df = reports.location_hoppers(scored(spark, accounts), limit=3)
    assert collect_tuples(top_df, "user_id", "failed_logins") == [
        ("U3", 9),
        ("U10", 7),
        ("U10", None),
    ]


def test_histogram_matches_numpy_for_all_possible_scores(spark):
    scores_df = spark.range(1001).selectExpr(
        "id / 10 AS risk_score", "'Low' AS risk_tier"
    )
    counts = collect_tuples(
        distributions.score_histogram(scores_df).where("risk_tier = 'Low'"),
        "account_count",
    )
    assert [count for (count,) in counts] == np.histogram(
        np.arange(1001) / 10, np.linspace(0, 100, 30)
    )[0].tolist()


def test_constant_flag_has_null_correlation_even_with_itself(spark):
    scored_df = scored(
        spark, [bot("a", reports=0, failed_logins=0.0), human("b", failed_logins=9.0)]
    )
    correlations = {
        (a, b): correlation
        for a, b, correlation in collect_tuples(
            distributions.signal_correlation(scored_df)
        )
    }

    assert (
        correlations["community_reported", "community_reported"]
        is correlations["extreme_posts", "community_reported"]
        is None
    )
    assert (
        correlations["extreme_posts", "extreme_posts"],
        correlations["extreme_posts", "failed_login_flag"],
    ) == (1, -1)


def test_whisker_is_clamped_to_quartile_when_all_values_beyond_are_outliers(spark):
    ratios_df = create_local_df(
        spark,
        [("Low", x) for x in (0.05, 1, 1, 101, None)],
        "risk_tier string, ff_ratio double",
    )
    assert collect_tuples(distributions.box_stats(ratios_df)) == [
        ("Low", 4, pytest.approx(0.7625), 1, 26, 0.05, 26, 1, 1)
    ]


def test_grid_binning_bounds_scatter_table_and_preserves_threshold_counts(boundaries):
    cells = collect_dicts(distributions.logins_vs_posts(boundaries, cell_width=1000))
    assert {(cell["logins_per_day"], cell["posts_per_day"]) for cell in cells} == {
        (0, 0)
    }
    assert (
        sum(cell["account_count"] for cell in cells if cell["above_login_threshold"])
        == 5
    )


def test_cohort_percentiles_match_between_salted_and_broadcast_joins(sample, hot_keys):
    salted_df = distributions.age_cohort_percentiles(sample, max_broadcast_rows=0)
    assert_same_rows(
        salted_df.toArrow(), distributions.age_cohort_percentiles(sample).toArrow()
    )


def test_approximate_quantiles_are_within_rank_error_tolerance(sample):
    accounts_pdf = sample.toArrow().to_pandas()
    quantiles = collect_dicts(distributions.approximate_tier_quantiles(sample))
    assert len(quantiles) == 4 * 10 * 5
    for row in quantiles:
        tier_pdf = (
            accounts_pdf
            if row["risk_tier"] == "All"
            else accounts_pdf[accounts_pdf.risk_tier == row["risk_tier"]]
        )
        values = tier_pdf[row["measure_name"]].dropna()
        probability = row["percentile_no"] / 100
        assert row["value_count"] == len(values)
        assert (values < row["quantile_value"]).sum() <= (probability + 0.001) * len(
            values
        ) + 1
        assert (values > row["quantile_value"]).sum() <= (1.001 - probability) * len(
            values
        ) + 1


def test_infinite_rate_propagates_to_mean(spark):
    scored_df = scored(spark, [human("a", posts_per_day=-math.inf), human("b")])
    assert (
        collect_by_key(reports.tier_profile(scored_df), "risk_tier")["Low"][
            "avg_posts_per_day"
        ]
        == -math.inf
    )


@pytest.mark.parametrize(
    "report", [kpis.kpi_overview, reports.tier_profile, reports.abnormal_logins]
)
def test_results_do_not_depend_on_partitioning(sample, report):
    assert collect_tuples(report(sample.repartition(23))) == collect_tuples(
        report(sample.coalesce(1))
    )


@pytest.mark.parametrize(
    "report",
    [kpis.kpi_summary, reports.signal_frequency, distributions.signal_correlation],
)
def test_aggregate_reports_scan_table_once(sample, report):
    assert get_physical_plan(report(sample)).count("FileScan") == 1


@pytest.mark.parametrize("name", sql_reports.build_standard_statements())
def test_sql_reports_scan_table_once(sample, name):
    assert (
        get_physical_plan(
            run_statement(sample, sql_reports.build_standard_statements()[name])
        ).count("FileScan")
        == 1
    )


def test_top_n_pushes_down_filter_and_avoids_shuffle(sample):
    plan = get_physical_plan(reports.location_hoppers(sample))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThan(location_changes,5)" in plan and "followers" not in plan


def test_flag_reports_support_more_than_64_rules(spark):
    range_conditions = [
        (Condition("followers", ">=", n), Condition("followers", "<=", n + 1))
        for n in range(70)
    ]
    rules = RuleSet(
        tuple(
            Rule(f"near_{n}", 1, conditions)
            for n, conditions in enumerate(range_conditions)
        )
    )
    scored_df = scored(spark, [human(str(n), followers=n) for n in range(100)], rules)

    correlations = {
        (a, b): value
        for a, b, value in collect_tuples(
            distributions.signal_correlation(scored_df, rules)
        )
    }
    assert len(correlations) == 70 * 70 and correlations[
        "near_68", "near_69"
    ] == pytest.approx((100 - 2 * 2) / (2 * 98))
    assert (
        dict(
            collect_tuples(
                tuning.signal_effectiveness(scored_df, rules),
                "signal",
                "humans_flagged",
            )
        )["near_69"]
        == 2
    )
    assert tuning.signal_combinations(scored_df, rules).count() == 70 + 69
