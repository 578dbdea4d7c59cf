"""Jobs that build reports from a stored table of scored accounts. Each report is written under its own name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import map_concurrently
from botsieve.functions.expressions import create_local_df
from botsieve.operators import distributions, kpis, reports
from botsieve.operators.sql_reports import SCORED_VIEW, build_standard_statements
from botsieve.plans.run_log import log
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.files import join_path
from botsieve.sources.tables import (
    CSV,
    PARQUET,
    read_scored_accounts,
    require_no_path_overlap,
    write_table,
)

Report = Callable[[DataFrame], DataFrame]

KPI_SUMMARY = "kpi_summary"


def analysis_outputs(rules: RuleSet = STANDARD_RULES) -> dict[str, Report]:
    """Return the builders for the KPI summary and the six analyst reports, keyed by output name."""
    return {
        KPI_SUMMARY: kpis.kpi_summary,
        "abnormal_logins_df": reports.abnormal_logins,
        "shared_ips_df": reports.shared_ips,
        "new_account_burst_df": reports.new_account_burst,
        "location_hoppers_df": reports.location_hoppers,
        "tier_profile_df": reports.tier_profile,
        "signal_frequency_df": partial(reports.signal_frequency, rules=rules),
    }


def chart_outputs(rules: RuleSet = STANDARD_RULES) -> dict[str, Report]:
    """Return the builders for the six chart tables, keyed by output name."""
    return {
        "tier_distribution": distributions.tier_distribution,
        "score_histogram": distributions.score_histogram,
        "signal_correlation": partial(distributions.signal_correlation, rules=rules),
        "logins_vs_posts": distributions.logins_vs_posts,
        "ff_ratio_box_stats": distributions.box_stats,
        "age_vs_risk": distributions.age_vs_risk,
    }


def run_analysis(
    spark: SparkSession,
    scored_path: str,
    folder: str,
    rules: RuleSet = STANDARD_RULES,
    file_format: str = PARQUET,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Write the KPI summary (always a single CSV file) and the analyst reports, and return the stored tables."""
    return _write_reports(
        spark,
        scored_path,
        folder,
        analysis_outputs(rules),
        rules,
        file_format,
        multiline,
    )


def run_charts(
    spark: SparkSession,
    scored_path: str,
    folder: str,
    rules: RuleSet = STANDARD_RULES,
    file_format: str = PARQUET,
    multiline: bool = True,
) -> DataFrame:
    """Write the chart tables and return one row per chart with its row count and the number of accounts covered."""
    chart_dfs = _write_reports(
        spark, scored_path, folder, chart_outputs(rules), rules, file_format, multiline
    )

    def count_rows_and_accounts(df: DataFrame) -> tuple:
        account_count_expr = (
            "coalesce(sum(account_count), 0)"
            if "account_count" in df.columns
            else "NULL"
        )
        return tuple(df.selectExpr("count(*)", account_count_expr).first())

    chart_counts = zip(
        chart_dfs,
        map_concurrently(spark, count_rows_and_accounts, chart_dfs.values()),
        strict=True,
    )
    return create_local_df(
        spark,
        [
            (chart_no, name, *counts)
            for chart_no, (name, counts) in enumerate(chart_counts, start=1)
        ],
        "chart_no int, chart string, row_count bigint, accounts_covered bigint",
    )


def run_sql_reports(
    spark: SparkSession,
    scored_path: str,
    folder: str,
    rules: RuleSet = STANDARD_RULES,
    file_format: str = PARQUET,
    only: Iterable[str] | None = None,
    further_statements: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Run and write all SQL reports, or those named in ``only``, and return one status row per report.

    A failed statement is recorded with its error message and does not stop the others.
    """
    statements = {**build_standard_statements(rules), **(further_statements or {})}
    requested = set(statements if only is None else only)
    if invalid_names := [
        name
        for name in sorted(requested)
        if name not in statements or not name.isidentifier()
    ]:
        raise ValueError(
            f"Unknown or unusable report names: {', '.join(map(repr, invalid_names))}"
        )
    require_no_path_overlap(
        spark, scored_path, *(join_path(folder, name) for name in requested)
    )
    scored_df = read_scored_accounts(
        spark, scored_path, rules, for_many_scans=True, multiline=multiline
    )
    scored_df.createOrReplaceTempView(SCORED_VIEW)

    def run_report(report: tuple[int, str]) -> tuple:
        report_no, name = report
        try:
            report_df = write_table(
                spark.sql(statements[name]), join_path(folder, name), file_format
            )
            return report_no, name, True, report_df.count(), None
        except (PySparkException, Py4JJavaError) as error:
            message = (
                str(getattr(error, "java_exception", error)).strip().splitlines()[0]
            )
            log.error("Report %s failed: %s", name, message)
            return report_no, name, False, None, message

    return create_local_df(
        spark,
        map_concurrently(
            spark,
            run_report,
            [
                report
                for report in enumerate(statements, start=1)
                if report[1] in requested
            ],
        ),
        "report_no int, report string, succeeded boolean, row_count bigint, error_message string",
    )


def _write_reports(
    spark: SparkSession,
    scored_path: str,
    folder: str,
    builders: Mapping[str, Report],
    rules: RuleSet,
    file_format: str,
    multiline: bool,
) -> dict[str, DataFrame]:
    require_no_path_overlap(
        spark, scored_path, *(join_path(folder, name) for name in builders)
    )
    scored_df = read_scored_accounts(
        spark, scored_path, rules, for_many_scans=True, multiline=multiline
    )

    def write_report(name: str) -> DataFrame:
        if name == KPI_SUMMARY:
            return write_table(
                builders[name](scored_df).coalesce(1), join_path(folder, name), CSV
            )
        return write_table(
            builders[name](scored_df), join_path(folder, name), file_format
        )

    return dict(
        zip(builders, map_concurrently(spark, write_report, builders), strict=True)
    )
