"""Cluster all accounts by behaviour with k-means.

A single k-means run can converge to a poor local optimum. Several runs are therefore initialised with k-means||
and iterated to convergence over all accounts, and the run with the lowest cost is selected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    create_local_df,
    with_columns,
)
from botsieve.learning.behaviour import dot_product
from botsieve.learning.lloyd import fit_kmeans
from botsieve.rules import STANDARD_RULES, TIERS, RuleSet
from botsieve.sources.schemas import METRIC_COLUMNS


def cluster_accounts(
    standardised: DataFrame,
    num_clusters: int = 8,
    runs: int = 8,
    tolerance: float = 1e-3,
    rules: RuleSet = STANDARD_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return each account's cluster and distance to its centroid, and each cluster's size, tier counts and centroid.

    A run converges when no centroid moves by more than ``tolerance`` standard deviations.
    """
    assignments = with_columns(
        standardised,
        cluster_no=_nearest(
            _fit_cluster_centres(standardised, num_clusters, runs, tolerance)
        ),
    )
    tier_count_exprs = {
        f"{tier.lower()}_risk_count": f"count_if({rules.tier('risk_score')} = '{tier}')"
        for tier in TIERS
    }
    agg_exprs = {
        "cluster_size": "count(*)",
        **tier_count_exprs,
        **{name: f"avg({name})" for name in METRIC_COLUMNS},
    }
    summary_rows = (
        assignments.groupBy("cluster_no").agg(*aliased_columns(**agg_exprs)).collect()
    )

    fields_ddl = ", ".join(
        f"{name} {'double' if name in METRIC_COLUMNS else 'bigint'}"
        for name in agg_exprs
    )
    profiles = create_local_df(
        standardised.sparkSession, sorted(summary_rows), f"cluster_no int, {fields_ddl}"
    )
    centroids = profiles.selectExpr(
        "cluster_no", "cluster_size", f"struct({', '.join(METRIC_COLUMNS)}) AS mean"
    )
    distance_expr = f"sqrt({' + '.join(f'pow({name} - mean.{name}, 2)' for name in METRIC_COLUMNS)}) AS distance"
    members = assignments.join(broadcast(centroids), "cluster_no", "left")
    return (
        members.selectExpr(
            "user_id", "cluster_no", "cluster_size", distance_expr, "risk_score"
        ),
        profiles,
    )


def _fit_cluster_centres(
    standardised: DataFrame, num_clusters: int, runs: int, tolerance: float
) -> list[np.ndarray]:
    if num_clusters < 2 or standardised.isEmpty():
        return []
    return list(
        fit_kmeans(standardised.select(*METRIC_COLUMNS), num_clusters, runs, tolerance)
    )


def _nearest(centres: Sequence[np.ndarray]) -> str:
    """Build a SQL expression for the nearest centre's index. Omits the account's squared norm, which is the same for all centres."""
    if len(centres) < 2:
        return "0"
    distances = (
        f"{double(centre @ centre)} + {dot_product(-2 * centre)}" for centre in centres
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS number)"
        for index, distance in enumerate(distances)
    )
    return f"least({', '.join(candidates)}).number"
