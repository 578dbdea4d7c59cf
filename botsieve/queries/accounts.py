"""Queries for account ingestion, generation, cleaning and scoring, and the related audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import audits, cleaning, scoring
from botsieve.plans.accounts import (
    publish_queue,
    run_cleaning,
    run_generation,
    run_scoring,
)
from botsieve.plans.ingest import IngestStore
from botsieve.plans.review import RiskReview
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.deliveries import validate_records, get_rejected_records
from botsieve.sources.scratch import ScratchTable, new_scratch_path
from botsieve.sources.tables import PARQUET, write_table


def clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated, imputed, capped and typed snapshot written by the cleaning job."""
    return run_cleaning(
        spark,
        PlatformTables(spark, folder).path_of("raw_users"),
        new_scratch_path(spark, "clean"),
    ).accounts


def score_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned account with its eight flags, score and tier, as written by the scoring job."""
    clean_table = ScratchTable(PlatformTables(spark, folder).clean)
    return run_scoring(
        spark,
        clean_table.path,
        new_scratch_path(spark, "scored"),
        new_scratch_path(spark, "queue"),
    ).accounts


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each High-tier row with all its evidence, read back from the published queue."""
    return publish_queue(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "queue")
    )


def risk_review_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stage and row count for each of the 24 outputs of a full risk review."""
    return RiskReview(
        spark,
        PlatformTables(spark, folder).path_of("raw_users"),
        new_scratch_path(spark, "review"),
    ).run()


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records of the delivered CSV files, parsed and typed using each file's header."""
    store = IngestStore(spark, new_scratch_path(spark, "deliveries"))
    store.load_lines(PlatformTables(spark, folder)["user_csv_lines"])
    return store.accepted()


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid records of the delivered CSV files with their rejection reasons."""
    validated_df = validate_records(PlatformTables(spark, folder)["user_csv_lines"])
    return write_table(
        get_rejected_records(validated_df), new_scratch_path(spark, "quarantine")
    )


def generate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a synthetic, labelled raw table with the same number of accounts as the snapshot."""
    return run_generation(
        spark,
        new_scratch_path(spark, "generated"),
        PlatformTables(spark, folder).account_count,
    )


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of missing values for each snapshot column that has any."""
    return audits.null_audit(
        cleaning.deduplicate_accounts(PlatformTables(spark, folder)["raw_users"])
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cleaning summary: duplicates dropped, medians used, values imputed and values capped."""
    tables = PlatformTables(spark, folder)
    return audits.cleaning_audit(tables["raw_users"], tables.distinct, tables.medians)


def approx_median_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fill values of a cleaning run that uses approximate medians (rank error within 0.1%)."""
    raw_path = PlatformTables(spark, folder).path_of("raw_users")
    return run_cleaning(
        spark,
        raw_path,
        new_scratch_path(spark, "clean"),
        file_format=PARQUET,
        approximate=True,
    ).fills


def conflicting_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts with conflicting rows and whether the conflict affects their tier."""
    tables = PlatformTables(spark, folder)
    return audits.conflicting_rows(tables.distinct, tables.medians)


def imputation_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that may be excluded from the queue only because of median imputation."""
    tables = PlatformTables(spark, folder)
    return audits.imputation_blind_spots(tables.distinct, tables.medians)


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reasons for each Medium- and High-tier row's score, in descending order of weight."""
    return scoring.explain_scores(PlatformTables(spark, folder).scored)
