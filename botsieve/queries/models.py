"""Queries that fit models to the scored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.learning.behaviour import standardised_behaviour
from botsieve.learning.precedents import nearest_known_bots
from botsieve.learning.weights import calibrate_scores
from botsieve.plans import models
from botsieve.queries.inputs import PlatformTables
from botsieve.sources.scratch import new_scratch_path


def learned_signal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each signal's log-odds, fitted to the labels, alongside its current weight."""
    return models.run_weight_fitting(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "weights")
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate scores to monotonically non-decreasing bot probabilities."""
    return calibrate_scores(PlatformTables(spark, folder).scored)


def bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's bot probability with a model that was not trained on its label."""
    return models.run_classifier_training(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "classifier")
    )


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's multivariate anomaly score across all metrics."""
    return models.run_anomaly_scoring(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "space")
    )


def behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to one of eight behaviour clusters, without using labels."""
    return models.run_clustering(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "clusters")
    )


def nearest_known_bot(spark: SparkSession, folder: str) -> DataFrame:
    """Find the known bot with the most similar behaviour for each unlabelled account."""
    standardised_df, _ = standardised_behaviour(PlatformTables(spark, folder).scored)
    return nearest_known_bots(standardised_df)


def learned_rule_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a few threshold rules for bots that the High tier misses, with their holdout performance."""
    return models.run_rule_learning(
        PlatformTables(spark, folder).scored, new_scratch_path(spark, "rules")
    )


def labels_from_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each reviewed account's bot probability, weighting verdicts by review desk reliability."""
    tables = PlatformTables(spark, folder)
    return models.run_labelling(
        tables["review_verdicts"],
        tables["raw_users"],
        new_scratch_path(spark, "labels"),
    )
