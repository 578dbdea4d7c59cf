"""Jobs that backtest rules or fit models on scored accounts and save the artifacts for later runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from botsieve.learning.behaviour import standardised_behaviour
from botsieve.learning.classifier import compare_with_rules, cross_fitted_probabilities
from botsieve.learning.clusters import cluster_accounts
from botsieve.learning.consensus import estimate_consensus
from botsieve.learning.proposals import propose_rules
from botsieve.learning.weights import fit_signal_weights
from botsieve.operators.backtest import compare_rule_sets, invalid_rules, load_rule_sets
from botsieve.plans.run_log import log, log_report
from botsieve.sources.files import join_path
from botsieve.sources.schemas import LABEL_COLUMN, SIGNAL_RULES
from botsieve.sources.tables import write_table


@dataclass(frozen=True)
class BacktestRun:
    """Backtest result: each rule set's tiers compared with the current tiers, and the invalid rules that were skipped."""

    tiers: DataFrame
    invalid_rules: DataFrame


def run_backtest(
    scored_df: DataFrame, rules_df: DataFrame, invalid_path: str
) -> BacktestRun:
    """Backtest the valid rules. Write any invalid rules with their reasons and log a warning with their count."""
    invalid_df = write_table(invalid_rules(rules_df), invalid_path)
    if invalid_count := invalid_df.count():
        log.warning(
            "Ignoring %d invalid rules, which are listed in %s",
            invalid_count,
            invalid_path,
        )
    return BacktestRun(
        compare_rule_sets(scored_df, load_rule_sets(rules_df)), invalid_df
    )


def run_weight_fitting(scored_df: DataFrame, weights_path: str) -> DataFrame:
    """Fit a coefficient for each signal, then write and return the coefficients."""
    return write_table(fit_signal_weights(scored_df).coalesce(1), weights_path)


def run_classifier_training(scored_df: DataFrame, folder: str) -> DataFrame:
    """Return each account's bot probability and save the ``model`` and its held-out ``quality`` metrics."""
    probabilities_df = cross_fitted_probabilities(scored_df, join_path(folder, "model"))
    log_report(
        "held-out quality",
        write_table(compare_with_rules(probabilities_df), join_path(folder, "quality")),
    )
    return probabilities_df


def run_anomaly_scoring(scored_df: DataFrame, feature_space_path: str) -> DataFrame:
    """Return each account's anomaly score and save the means and covariance for scoring new accounts."""
    standardised_df, feature_space = standardised_behaviour(scored_df)
    feature_space.save(scored_df.sparkSession, feature_space_path)
    return feature_space.anomaly_scores(standardised_df)


def run_clustering(
    scored_df: DataFrame, folder: str, num_clusters: int = 8
) -> DataFrame:
    """Return each account's behaviour cluster and save the ``clusters`` and the feature ``space`` of their centroids."""
    standardised_df, feature_space = standardised_behaviour(scored_df)
    assignments_df, profiles_df = cluster_accounts(standardised_df, num_clusters)
    feature_space.save(scored_df.sparkSession, join_path(folder, "space"))
    write_table(profiles_df.coalesce(1), join_path(folder, "clusters"))
    return assignments_df


def run_rule_learning(scored_df: DataFrame, rules_path: str) -> DataFrame:
    """Return proposed rules with their evidence and write them as a rule table for backtesting."""
    proposals_df = propose_rules(scored_df)
    write_table(proposals_df.select(*SIGNAL_RULES).coalesce(1), rules_path)
    return proposals_df


def run_labelling(verdicts_df: DataFrame, raw_df: DataFrame, folder: str) -> DataFrame:
    """Return each labelled account's bot probability and write the ``labels`` and the reliability of the ``sources``."""
    consensus_df, sources_df = estimate_consensus(verdicts_df, raw_df)
    write_table(
        consensus_df.selectExpr(
            "user_id", f"int(bot_probability > 0.5) AS {LABEL_COLUMN}"
        ),
        join_path(folder, "labels"),
    )
    write_table(sources_df, join_path(folder, "sources"))
    return consensus_df
