"""Standardised behaviour features and anomaly scores for accounts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    create_local_df,
    with_columns,
)
from botsieve.operators.scoring import ACCOUNT_LABEL, ensure_label_column
from botsieve.sources.schemas import LABEL_COLUMN, METRIC_COLUMNS
from botsieve.sources.scratch import ScratchTable
from botsieve.sources.tables import write_table

_SPACE_SCHEMA = (
    "measure_name string, mean double, deviation double, covariance array<double>"
)

# Relative tolerance below which standard deviations and eigenvalues are rounding error and treated as zero.
_EPSILON = 1e-12


def account_behaviour(
    scored: DataFrame, metric_columns: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Return each account's label, maximum risk score and mean ``ln(1 + value)`` for each metric."""
    feature_exprs = {
        name: f"avg(log1p(greatest({name}, 0)))" for name in metric_columns
    }
    agg_columns = aliased_columns(
        **{LABEL_COLUMN: ACCOUNT_LABEL}, risk_score="max(risk_score)", **feature_exprs
    )
    return ensure_label_column(scored).groupBy("user_id").agg(*agg_columns)


def standardised_behaviour(scored: DataFrame) -> tuple[DataFrame, BehaviourSpace]:
    """Return each account's features as z-scores, along with the fitted feature space."""
    features = ScratchTable(
        account_behaviour(scored),
        **{name: f"coalesce(avg({name}), 0)" for name in METRIC_COLUMNS},
    )
    space = BehaviourSpace.around(
        features.rows, np.array([features.figures[name] for name in METRIC_COLUMNS])
    )
    return space.standardise(features.rows), space


def dot_product(weights: Sequence[float]) -> str:
    """Build a SQL expression for the dot product of an account's feature vector and ``weights``."""
    return (
        "("
        + " + ".join(
            f"{double(weight)} * {name}"
            for name, weight in zip(METRIC_COLUMNS, weights, strict=True)
        )
        + ")"
    )


@dataclass(frozen=True)
class BehaviourSpace:
    """The mean and standard deviation of each feature, and the covariance matrix of the standardised features."""

    means: np.ndarray
    deviations: np.ndarray
    covariance: np.ndarray

    @classmethod
    def around(cls, features: DataFrame, centre: np.ndarray) -> BehaviourSpace:
        """Fit the feature space in one scan. ``centre`` should be near the mean to avoid catastrophic cancellation."""
        index_pairs = list(combinations_with_replacement(range(len(METRIC_COLUMNS)), 2))
        centred_exprs = {
            name: f"coalesce({name}, 0) - {double(offset)}"
            for name, offset in zip(METRIC_COLUMNS, centre, strict=True)
        }
        moment_exprs = [
            *METRIC_COLUMNS,
            *(
                f"{METRIC_COLUMNS[row]} * {METRIC_COLUMNS[column]}"
                for row, column in index_pairs
            ),
        ]
        moments = (
            features.select(aliased_columns(**centred_exprs))
            .selectExpr(*(f"coalesce(avg({x}), 0)" for x in moment_exprs))
            .first()
        )

        shift = np.array(moments[: len(METRIC_COLUMNS)])
        covariance = np.zeros((len(METRIC_COLUMNS), len(METRIC_COLUMNS)))
        for (row, column), second_moment in zip(
            index_pairs, moments[len(METRIC_COLUMNS) :], strict=True
        ):
            covariance[row, column] = covariance[column, row] = (
                second_moment - shift[row] * shift[column]
            )
        deviations = np.sqrt(covariance.diagonal().clip(0))
        deviations[deviations <= _EPSILON * np.abs(centre)] = 0
        return cls(
            centre + shift,
            deviations,
            covariance
            * np.outer(_safe_reciprocal(deviations), _safe_reciprocal(deviations)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BehaviourSpace:
        """Load a feature space written by :meth:`save`."""
        rows_by_metric = {
            row.measure_name: row
            for row in spark.read.schema(_SPACE_SCHEMA)
            .parquet(path)
            .take(len(METRIC_COLUMNS))
        }
        return cls(
            *(
                np.array([rows_by_metric[n][field] for n in METRIC_COLUMNS])
                for field in ("mean", "deviation", "covariance")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature space as one row per metric so it can be applied to new accounts."""
        rows = zip(
            METRIC_COLUMNS,
            self.means.tolist(),
            self.deviations.tolist(),
            self.covariance.tolist(),
            strict=True,
        )
        write_table(create_local_df(spark, rows, _SPACE_SCHEMA).coalesce(1), path)

    def standardise(self, features: DataFrame) -> DataFrame:
        """Convert each feature to a z-score. Constant features become 0."""
        scaling_params = zip(
            METRIC_COLUMNS, self.means, _safe_reciprocal(self.deviations), strict=True
        )
        # Features are never null. Coalesce tells Spark so, avoiding null checks that make long sums too large for the JVM to compile.
        scaled_exprs = {
            name: f"(coalesce({name}, 0) - {double(mean)}) * {double(scale)}"
            for name, mean, scale in scaling_params
        }
        return with_columns(features, **scaled_exprs)

    def anomaly_scores(self, standardised: DataFrame) -> DataFrame:
        """Compute each account's squared Mahalanobis distance, ignoring directions with zero variance."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        has_variance = eigenvalues > _EPSILON * len(METRIC_COLUMNS)
        whitening_matrix = (
            eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
        ).T
        distance_expr = " + ".join(
            ["0D", *(f"pow({dot_product(axis)}, 2)" for axis in whitening_matrix)]
        )
        return standardised.selectExpr(
            "user_id", f"{distance_expr} AS anomaly_score", "risk_score"
        )


def _safe_reciprocal(deviations: np.ndarray) -> np.ndarray:
    return np.divide(1, deviations, out=np.zeros_like(deviations), where=deviations > 0)
