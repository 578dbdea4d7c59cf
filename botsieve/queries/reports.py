"""KPIs, analyst reports, SQL reports and chart tables over the scored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import addresses, distributions, kpis, reports, sql_reports
from botsieve.operators.sql_reports import run_statement
from botsieve.plans.reporting import (
    KPI_SUMMARY,
    run_analysis,
    run_charts,
    run_sql_reports,
)
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job and return the ten-line KPI summary it publishes with the analyst reports."""
    return run_analysis(
        spark,
        PlatformTables(spark, folder).stored_scores.path,
        new_scratch_path(spark, "analysis"),
    )[KPI_SUMMARY]


def sql_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL reporting job and return the status of each of its eight reports."""
    return run_sql_reports(
        spark,
        PlatformTables(spark, folder).stored_scores.path,
        new_scratch_path(spark, "sql"),
    )


def chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the charting job and return the size of each of its six output tables."""
    return run_charts(
        spark,
        PlatformTables(spark, folder).stored_scores.path,
        new_scratch_path(spark, "charts"),
    )


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten KPIs as a single typed row."""
    return kpis.kpi_overview(PlatformTables(spark, folder).scored)


def detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return confusion matrix counts and rates for the High tier against the known labels."""
    return kpis.compute_detection_quality(PlatformTables(spark, folder).scored)


def abnormal_logins_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 accounts by login rate."""
    return reports.abnormal_logins(PlatformTables(spark, folder).scored)


def shared_ips_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 IP addresses by account count, with the risk of those accounts."""
    return reports.shared_ips(PlatformTables(spark, folder).scored)


def new_account_burst_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 accounts by posting rate among those under 30 days old."""
    return reports.new_account_burst(PlatformTables(spark, folder).scored)


def location_hoppers_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 accounts by number of location changes."""
    return reports.location_hoppers(PlatformTables(spark, folder).scored)


def tier_profile_df(spark: SparkSession, folder: str) -> DataFrame:
    """Compare profile completeness, activity and follower ratio across the three tiers."""
    return reports.tier_profile(PlatformTables(spark, folder).scored)


def signal_frequency_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often each signal is triggered."""
    return reports.signal_frequency(PlatformTables(spark, folder).scored)


def rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rule's weight, description and hit count."""
    return reports.summarize_rules(PlatformTables(spark, folder).scored)


def abnormal_logins_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 accounts by login rate, with their posting rate."""
    return run_statement(
        PlatformTables(spark, folder).scored, sql_reports.ABNORMAL_LOGINS
    )


def shared_ips_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most shared IP addresses, with their High and Medium account counts."""
    return run_statement(PlatformTables(spark, folder).scored, sql_reports.SHARED_IPS)


def new_account_burst_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accounts under 30 days old with more than 20 posts per day."""
    return run_statement(
        PlatformTables(spark, folder).scored, sql_reports.NEW_ACCOUNT_BURST
    )


def location_hoppers_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 accounts by number of location changes, with their IP address."""
    return run_statement(
        PlatformTables(spark, folder).scored, sql_reports.LOCATION_HOPPERS
    )


def tier_profile_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account count, mean behaviour metrics and mean score of each non-empty tier."""
    return run_statement(PlatformTables(spark, folder).scored, sql_reports.TIER_PROFILE)


def signal_frequency_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of accounts that trigger each signal."""
    return run_statement(
        PlatformTables(spark, folder).scored,
        sql_reports.build_signal_frequency_statement(),
    )


def priority_review_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 highest-priority accounts for manual review."""
    return run_statement(
        PlatformTables(spark, folder).scored, sql_reports.PRIORITY_REVIEW
    )


def age_buckets_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account count, High-risk share and mean score per account age bucket."""
    return run_statement(PlatformTables(spark, folder).scored, sql_reports.AGE_BUCKETS)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of accounts in each tier."""
    return distributions.tier_distribution(PlatformTables(spark, folder).scored)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the histogram of risk scores for each tier."""
    return distributions.score_histogram(PlatformTables(spark, folder).scored)


def signal_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full correlation matrix of the signal flags."""
    return distributions.signal_correlation(PlatformTables(spark, folder).scored)


def logins_vs_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joint distribution of login rate and posting rate per tier."""
    return distributions.logins_vs_posts(PlatformTables(spark, folder).scored)


def ff_ratio_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact box plot statistics of the follower ratio per tier."""
    return distributions.box_stats(PlatformTables(spark, folder).scored)


def ff_ratio_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the follower ratios outside the whiskers of their tier's box plot."""
    return distributions.find_box_plot_outliers(PlatformTables(spark, folder).scored)


def age_vs_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joint distribution of account age and risk score."""
    return distributions.age_vs_risk(PlatformTables(spark, folder).scored)


def age_cohort_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's activity and score percentiles within its age cohort."""
    return distributions.age_cohort_percentiles(PlatformTables(spark, folder).scored)


def approx_tier_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return five approximate quantiles of each metric, per tier and overall, with at most 0.1% rank error."""
    return distributions.approximate_tier_quantiles(
        PlatformTables(spark, folder).scored
    )


def shared_ip_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts on IP addresses shared by three or more accounts, ranked within each address."""
    return addresses.shared_ip_accounts(PlatformTables(spark, folder).scored)


def subnet_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up account counts and risk by /8, /16 and /24 subnet."""
    return addresses.subnet_rollup(PlatformTables(spark, folder).scored)
