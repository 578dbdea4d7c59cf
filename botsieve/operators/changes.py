"""Apply the account change feed and measure how risk has changed since the snapshot.

Functions here take the scored snapshot and the feed scored with the snapshot's frozen medians. An
update replaces all rows of its account. Duplicate deliveries and arrival order do not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.clock import utc_week
from botsieve.functions.expressions import (
    aliased_columns,
    posexplode_columns,
    explode_records,
    quote_identifier,
    create_local_df,
    with_columns,
)
from botsieve.functions.ordered import group_sum, with_window_columns, running_sum
from botsieve.functions.quantiles import median_of_ranked
from botsieve.functions.rounding import to_tenths
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import aggregate_account_risk
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS
from botsieve.sources.scratch import materialize

# Sort key for an account's updates; update_id breaks timestamp ties.
RECENCY_KEY = "struct(measured_at, update_id)"


def get_latest_updates(updates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest update per account, or per account and ``extra_keys`` if given.

    Uses an aggregate instead of a window so that hot accounts are partially aggregated before the shuffle.
    """
    keys = ["user_id", *extra_keys]
    value_columns_sql = ", ".join(
        quote_identifier(name) for name in updates.columns if name not in keys
    )
    latest = updates.groupBy(*keys).agg(
        *aliased_columns(latest=f"max_by(struct({value_columns_sql}), {RECENCY_KEY})")
    )
    return latest.select(*keys, "latest.*")


def apply_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each account's latest upsert or delete to the snapshot, keeping the snapshot's columns."""
    latest = get_latest_updates(
        updates.select("measured_at", "update_id", "is_deleted", *snapshot.columns)
    )
    unchanged = SkewAwareGrouping.of(snapshot, "user_id").join(
        snapshot, latest.select("user_id"), "left_anti"
    )
    return unchanged.unionByName(
        latest.filter("NOT is_deleted").select(snapshot.columns)
    )


def compare_risk_scores(
    snapshot: DataFrame, updates: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return ``old_score``, ``new_score`` and ``is_updated`` for each account.

    A score is null if the account does not exist on that side of the comparison.
    """
    old_scores = aggregate_account_risk(snapshot, rules).selectExpr(
        "user_id", "risk_score AS old_score"
    )
    latest = get_latest_updates(
        updates.selectExpr(
            "user_id",
            "measured_at",
            "update_id",
            "IF(is_deleted, NULL, risk_score) AS score",
        )
    )
    return old_scores.join(latest, "user_id", "full").selectExpr(
        "user_id",
        "old_score",
        "IF(update_id IS NULL, old_score, score) AS new_score",
        "update_id IS NOT NULL AS is_updated",
    )


def tier_migration(
    snapshot: DataFrame, updates: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Count accounts per tier transition. A missing old tier is ``New`` and a missing new tier is ``Deleted``."""
    transition_columns = aliased_columns(
        from_tier=f"coalesce({rules.tier('old_score')}, 'New')",
        to_tier=f"coalesce({rules.tier('new_score')}, 'Deleted')",
    )
    return (
        compare_risk_scores(snapshot, updates, rules)
        .groupBy(*transition_columns)
        .agg(
            *aliased_columns(
                account_count="count(*)",
                updated_count="count_if(is_updated)",
                avg_score_change=f"sum({to_tenths('new_score')} - {to_tenths('old_score')}) / (10 * count(*))",
            )
        )
    )


def weekly_risk_trend(
    snapshot: DataFrame, updates: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute tier counts, mean score and signal counts as of the end of each week that has an update.

    To avoid rebuilding the table for every week, each row contributes a positive delta in the week it
    appears and a negative delta in the week it is replaced. Totals are running sums of the weekly deltas.
    Both windows have at most one row per week in each partition.
    """
    risk_columns = ["risk_score", "risk_tier", *rules.signals]
    updates_with_week = updates.selectExpr(
        "user_id",
        "measured_at",
        "update_id",
        "is_deleted",
        *risk_columns,
        f"{utc_week('measured_at')} AS since",
    )
    next_change = "lead(since) OVER (PARTITION BY user_id ORDER BY since)"
    update_intervals = with_columns(
        get_latest_updates(updates_with_week, "since"), until=next_change
    )
    first_change = updates_with_week.groupBy("user_id").agg(
        *aliased_columns(until="min(since)")
    )
    snapshot_intervals = SkewAwareGrouping.of(snapshot, "user_id").join(
        snapshot, first_change, "left"
    )
    intervals = update_intervals.unionByName(
        snapshot_intervals.selectExpr(*risk_columns, "until", "false AS is_deleted"),
        allowMissingColumns=True,
    )

    metric_exprs = {
        "total_users": "1",
        "high_risk_count": "int(risk_tier = 'High')",
        "medium_risk_count": "int(risk_tier = 'Medium')",
        "low_risk_count": "int(risk_tier = 'Low')",
        "avg_risk_score": to_tenths("risk_score"),
        **{signal: signal for signal in rules.signals},
    }
    # Snapshot rows start in a null week, which sorts first and seeds the running totals.
    explode_expr = explode_records(
        [{"week_start": "since", "step": 1}, {"week_start": "until", "step": -1}]
    )
    weekly_deltas = (
        intervals.selectExpr("*", explode_expr)
        .filter("step = 1 OR until IS NOT NULL")
        .groupBy("week_start")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(IF(is_deleted, 0, step * {expr}))"
                    for name, expr in metric_exprs.items()
                }
            )
        )
    )
    totals = with_columns(
        weekly_deltas,
        **{name: f"sum({name}) OVER (ORDER BY week_start)" for name in metric_exprs},
    )
    return with_columns(
        totals, avg_risk_score="try_divide(avg_risk_score, 10 * total_users)"
    ).filter("week_start IS NOT NULL")


def measure_drift(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each metric before and after the updates: counts, exact medians and exact Kolmogorov-Smirnov distance."""
    metrics = [*CLEAN_METRIC_COLUMNS, "risk_score"]
    baseline = snapshot.select("user_id", *metrics)
    combined = with_columns(baseline, is_current="false").unionByName(
        with_columns(apply_updates(baseline, updates), is_current="true")
    )
    value_counts = materialize(
        combined.selectExpr("is_current", posexplode_columns(metrics))
        .filter("value IS NOT NULL")
        .groupBy("series", "value")
        .agg(
            *aliased_columns(old="count_if(NOT is_current)", new="count_if(is_current)")
        )
    )
    cumulative_counts = with_window_columns(
        value_counts,
        SkewAwareGrouping.of(value_counts, "series"),
        ["value"],
        old_up_to=running_sum("old"),
        new_up_to=running_sum("new"),
        all_old=group_sum("old"),
        all_new=group_sum("new"),
    )
    drift = cumulative_counts.groupBy("series").agg(
        *aliased_columns(
            snapshot_count="sum(old)",
            current_count="sum(new)",
            snapshot_median=median_of_ranked("value", "old_up_to", "all_old"),
            current_median=median_of_ranked("value", "new_up_to", "all_new"),
            ks_distance="max(abs(try_divide(old_up_to, all_old) - try_divide(new_up_to, all_new)))",
        )
    )
    metric_names = create_local_df(
        snapshot.sparkSession, enumerate(metrics), "series int, measure_name string"
    )
    return (
        metric_names.join(drift, "series", "left")
        .drop("series")
        .fillna(0, ["snapshot_count", "current_count"])
    )
