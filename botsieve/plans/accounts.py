"""Batch jobs that generate, derive, clean and score account tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.clock import to_utc
from botsieve.functions.concurrency import run_concurrently
from botsieve.operators.activity import ActivityLogs, compute_account_measures
from botsieve.operators.audits import cleaning_audit, fill_report
from botsieve.operators.cleaning import (
    STANDARD_CAPS,
    Caps,
    compute_approximate_medians,
    clean_with_medians,
    deduplicate_accounts,
    compute_imputation_medians,
)
from botsieve.operators.distributions import tier_distribution
from botsieve.operators.generator import (
    DEFAULT_BOT_SHARE,
    DEFAULT_SEED,
    generate_accounts,
)
from botsieve.operators.reports import summarize_rules
from botsieve.operators.scoring import review_queue, score_accounts
from botsieve.plans.run_log import log_report
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.files import join_path
from botsieve.sources.scratch import materialize
from botsieve.sources.tables import (
    CSV,
    read_clean_accounts,
    read_raw_accounts,
    require_no_path_overlap,
    write_table,
)


@dataclass(frozen=True)
class CleaningRun:
    """Cleaning job outputs: the written clean table, the cleaning audit and the imputation values."""

    accounts: DataFrame
    audit: DataFrame
    fills: DataFrame


@dataclass(frozen=True)
class ScoringRun:
    """Scoring job outputs: the written scored table and review queue, and row counts per signal and per tier."""

    accounts: DataFrame
    queue: DataFrame
    signals: DataFrame
    tiers: DataFrame


def run_generation(
    spark: SparkSession,
    raw_path: str,
    count: int,
    bot_share: float = DEFAULT_BOT_SHARE,
    seed: int = DEFAULT_SEED,
    file_format: str = CSV,
) -> DataFrame:
    """Overwrite ``raw_path`` with synthetic raw accounts and return the written table."""
    return write_table(
        generate_accounts(spark, count, bot_share, seed), raw_path, file_format
    )


def run_cleaning(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    caps: Caps = STANDARD_CAPS,
    file_format: str = CSV,
    approximate: bool = False,
    multiline: bool = True,
) -> CleaningRun:
    """Clean a raw Parquet or CSV table and overwrite ``clean_path`` with the result."""
    require_no_path_overlap(spark, raw_path, clean_path)
    raw = read_raw_accounts(spark, raw_path, multiline)
    deduplicated = materialize(deduplicate_accounts(raw))
    medians = (
        compute_approximate_medians(deduplicated)
        if approximate
        else compute_imputation_medians(deduplicated)
    )
    cleaned, audit = run_concurrently(
        spark,
        lambda: write_table(
            clean_with_medians(deduplicated, medians, caps), clean_path, file_format
        ),
        lambda: log_report(
            "cleaning", cleaning_audit(raw, deduplicated, medians, caps)
        ),
    )
    return CleaningRun(cleaned, audit, fill_report(deduplicated, medians))


def run_scoring(
    spark: SparkSession,
    clean_path: str,
    scored_path: str,
    queue_path: str,
    rules: RuleSet = STANDARD_RULES,
    file_format: str = CSV,
    multiline: bool = True,
) -> ScoringRun:
    """Score the clean table and overwrite the scored table and review queue. The queue is always CSV."""
    require_no_path_overlap(spark, clean_path, scored_path, queue_path)
    scored = score_accounts(
        read_clean_accounts(
            spark, clean_path, for_many_scans=True, multiline=multiline
        ),
        rules,
    )
    return ScoringRun(
        *run_concurrently(
            spark,
            lambda: write_table(scored, scored_path, file_format),
            lambda: publish_queue(scored, queue_path),
            lambda: log_report("signals", summarize_rules(scored, rules)),
            lambda: log_report("tiers", tier_distribution(scored)),
        )
    )


def publish_queue(scored: DataFrame, queue_path: str) -> DataFrame:
    """Overwrite the review queue with CSV files, sorted by descending risk score when read in filename order."""
    return write_table(review_queue(scored), queue_path, CSV)


def run_activity_scoring(
    logs: ActivityLogs,
    as_of: datetime,
    output_dir: str,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Derive, clean and score accounts as of a timestamp, and return the written scored table.

    ``raw_accounts``, ``scored_accounts`` and ``review_queue`` are written to a subdirectory named after
    ``as_of``, so a rerun overwrites only its own outputs.
    """
    run_dir = join_path(output_dir, f"{to_utc(as_of):%Y%m%dT%H%M%S.%fZ}")
    raw = write_table(
        compute_account_measures(logs, as_of), join_path(run_dir, "raw_accounts")
    )
    cleaned = clean_with_medians(raw, compute_imputation_medians(raw))
    scored = write_table(
        score_accounts(cleaned, rules), join_path(run_dir, "scored_accounts")
    )
    publish_queue(scored, join_path(run_dir, "review_queue"))
    return scored
