"""Queries that evaluate the rules against the labels and backtest alternative rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import tuning
from botsieve.plans.models import run_backtest
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path


def score_cut_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review queue size, detections and false positives at every possible score threshold."""
    return tuning.score_cut_sweep(PlatformTables(spark, folder).scored)


def signal_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each signal against the labels and measure how removing it would affect the review queue."""
    return tuning.signal_effectiveness(PlatformTables(spark, folder).scored)


def signal_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the support, lift and bot share of every set of co-occurring signals."""
    return tuning.signal_combinations(PlatformTables(spark, folder).scored)


def measure_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold for each metric that best separates known bots from humans."""
    return tuning.find_best_thresholds(PlatformTables(spark, folder).clean)


def rule_set_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the tiers assigned by each candidate rule set with the standard tiers."""
    tables = PlatformTables(spark, folder)
    return run_backtest(
        tables.scored, tables["signal_rules"], new_scratch_path(spark, "invalid_rules")
    ).tiers
