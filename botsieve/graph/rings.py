"""Detect bot farms as connected components of accounts that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.components import connected_components
from botsieve.operators.scoring import get_high_risk_ids
from botsieve.sources.scratch import materialize


def device_rings(
    logins: DataFrame, scored: DataFrame, min_accounts: int = 3
) -> DataFrame:
    """Return each account in a shared-device ring with the ring's id, size, device count and high-risk count.

    Each account is linked only to the lowest account id on each of its devices. This yields the same
    components as linking all pairs, but keeps the edge count linear even for widely cloned devices.
    """
    valid_logins = logins.filter(
        "succeeded AND user_id IS NOT NULL AND device_id IS NOT NULL"
    ).select("user_id", "device_id")
    user_devices = materialize(valid_logins.distinct())
    owners = materialize(
        user_devices.groupBy("device_id").agg(*aliased_columns(owner="min(user_id)"))
    )
    edges = (
        SkewAwareGrouping.of(user_devices, "device_id")
        .join(user_devices, owners)
        .selectExpr("user_id AS src", "owner AS dst")
    )

    members = materialize(
        connected_components(edges)
        .withColumnRenamed("vertex", "user_id")
        .join(
            owners.groupBy(*aliased_columns(user_id="owner")).agg(
                *aliased_columns(devices="count(*)")
            ),
            "user_id",
            "left",
        )
        .join(get_high_risk_ids(scored), "user_id", "left")
    )
    rings = (
        members.groupBy("component")
        .agg(
            *aliased_columns(
                ring_id="min(user_id)",
                ring_size="count(*)",
                device_count="sum(devices)",
                high_risk_accounts="count(is_high)",
            )
        )
        .filter(f"ring_size >= {min_accounts}")
    )
    return (
        SkewAwareGrouping.of(members, "component")
        .join(members.select("user_id", "component"), rings)
        .drop("component")
    )
