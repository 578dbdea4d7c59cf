"""Evaluation metrics on labelled accounts for tuning rule weights, thresholds and tier cutoffs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.expressions import (
    double,
    name_at,
    aliased_columns,
    posexplode_columns,
    explode_records,
    create_local_df,
    text,
    with_columns,
)
from botsieve.functions.ordered import group_sum, with_window_columns, running_sum
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.scoring import (
    IS_BOT,
    IS_HUMAN,
    count_signal_patterns,
    ensure_label_column,
)
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS, LABEL_COLUMN
from botsieve.sources.scratch import ScratchTable, materialize

# A row with this many triggered signals already explodes into about a million subsets.
_MAX_COOCCURRING_SIGNALS = 20


def score_cut_sweep(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Compute review queue size, detection rate and false positive rate at each possible raw score cutoff."""
    cutoffs_expr = f"sequence(0, {rules.total_weight}, {math.gcd(*(rule.weight for rule in rules))})"
    meets_cutoff = "raw_score >= raw_score_cut"
    return (
        with_columns(
            count_signal_patterns(scored, rules),
            raw_score_cut=f"explode({cutoffs_expr})",
        )
        .groupBy("raw_score_cut")
        .agg(
            *aliased_columns(
                risk_score_cut=rules.risk_score("raw_score_cut"),
                flagged=_sum_if_sql("accounts", meets_cutoff),
                bots_flagged=_sum_if_sql("bots", meets_cutoff),
                humans_flagged=_sum_if_sql("humans", meets_cutoff),
                detection_rate=_share_sql("bots", meets_cutoff),
                false_positive_rate=_share_sql("humans", meets_cutoff),
                bot_precision=_precision_sql(meets_cutoff),
            )
        )
        .orderBy("raw_score_cut")
    )


def signal_effectiveness(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute each signal's precision and recall, and count the rows that would leave the High tier without it."""
    unpivot_expr = explode_records(
        {
            "signal": text(rule.signal),
            "weight": rule.weight,
            "is_set": f"flags[{index}] = 1",
        }
        for index, rule in enumerate(rules)
    )
    high_with_signal, high_without_signal = (
        rules.is_high(rules.risk_score(expr))
        for expr in ("raw_score", "raw_score - weight")
    )
    drops_from_high = f"is_set AND {high_with_signal} AND NOT {high_without_signal}"
    return (
        count_signal_patterns(scored, rules)
        .selectExpr("*", unpivot_expr)
        .groupBy("signal")
        .agg(
            *aliased_columns(
                bots_flagged=_sum_if_sql("bots", "is_set"),
                humans_flagged=_sum_if_sql("humans", "is_set"),
                bot_precision=_precision_sql("is_set"),
                detection_rate=_share_sql("bots", "is_set"),
                high_lost=_sum_if_sql("accounts", drops_from_high),
                high_bots_lost=_sum_if_sql("bots", drops_from_high),
                high_humans_lost=_sum_if_sql("humans", drops_from_high),
            )
        )
    )


def signal_combinations(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compute support, lift and bot share for every set of signals that co-occur in at least one row.

    Each flag pattern expands only to subsets of its triggered signals, so unobserved combinations add no cost.
    """
    signal_indices = range(len(rules.signals))
    triggered_expr = (
        f"filter(sequence(0, {signal_indices[-1]}), place -> flags[place] = 1)"
    )
    patterns = ScratchTable(
        with_columns(count_signal_patterns(scored, rules), fired=triggered_expr),
        total="sum(accounts)",
        most="max(size(fired))",
        shares=f"array({', '.join(_share_sql('accounts', f'flags[{index}] = 1') for index in signal_indices)})",
    )
    if patterns.figures["most"] > _MAX_COOCCURRING_SIGNALS:
        raise ValueError(
            f"Some rows set {patterns.figures['most']} signals, which have too many subsets to list"
        )
    signal_rates = f"array({', '.join(map(double, patterns.figures['shares']))})"
    expected_rate = (
        f"aggregate(members, 1D, (product, place) -> product * {signal_rates}[place])"
    )
    return (
        with_columns(
            patterns.rows.filter("size(fired) > 0"),
            subset="explode(sequence(1, (1 << size(fired)) - 1))",
        )
        .withColumn(
            "members", F.expr("filter(fired, (place, bit) -> getbit(subset, bit) = 1)")
        )
        .groupBy("members")
        .agg(
            *aliased_columns(
                support="sum(accounts)",
                exact_count=_sum_if_sql("accounts", "size(members) = size(fired)"),
                bot_share=_precision_sql("true"),
            )
        )
        .selectExpr(
            f"array_join(transform(members, place -> {name_at(rules.signals, 'place')}), ',') AS signals",
            "size(members) AS signal_count",
            "support",
            "exact_count",
            f"try_divide(support, {patterns.figures['total']} * {expected_rate}) AS lift",
            "bot_share",
        )
    )


def find_best_thresholds(cleaned: DataFrame) -> DataFrame:
    """Compute each metric's ROC AUC and the threshold that maximizes the Youden index.

    Both are derived from running counts over the metric's distinct values. Candidates are compared using
    integer arithmetic, so ties are exact and resolve to the smallest threshold.
    """
    label_counts = materialize(
        ensure_label_column(cleaned)
        .filter(f"{IS_BOT} OR {IS_HUMAN}")
        .selectExpr(LABEL_COLUMN, posexplode_columns(CLEAN_METRIC_COLUMNS))
        .filter("value IS NOT NULL")
        .groupBy("series", "value")
        .agg(
            *aliased_columns(bots=f"count_if({IS_BOT})", humans=f"count_if({IS_HUMAN})")
        )
    )
    running_counts = with_window_columns(
        label_counts,
        SkewAwareGrouping.of(label_counts, "series"),
        ["value"],
        bots_up_to=running_sum("bots"),
        humans_up_to=running_sum("humans"),
        all_bots=group_sum("bots"),
        all_humans=group_sum("humans"),
    )

    def product_sql(left: str, right: str) -> str:
        return f"CAST({left} AS DECIMAL(17, 0)) * CAST({right} AS DECIMAL(17, 0))"

    def best_threshold_sql(
        comparator: str, bots_flagged: str, humans_flagged: str
    ) -> str:
        candidate = (
            f"struct('{comparator}' AS comparator, value AS threshold,"
            f" ({bots_flagged}) / all_bots AS detection_rate, ({humans_flagged}) / all_humans AS false_positive_rate)"
        )
        return f"max_by({candidate}, struct({product_sql(bots_flagged, 'all_humans')} - {product_sql(humans_flagged, 'all_bots')}, -value))"

    metric_results = (
        running_counts.filter("all_bots > 0 AND all_humans > 0")
        .groupBy("series")
        .agg(
            *aliased_columns(
                pairs=f"max({product_sql('all_bots', 'all_humans')})",
                twice_won=f"sum({product_sql('bots', '2 * humans_up_to - humans')})",
                upward=best_threshold_sql(
                    ">=",
                    "all_bots - bots_up_to + bots",
                    "all_humans - humans_up_to + humans",
                ),
                downward=best_threshold_sql("<=", "bots_up_to", "humans_up_to"),
            )
        )
        .selectExpr(
            "series",
            "double(twice_won) / pairs / 2 AS auc",
            "IF(twice_won >= pairs, upward, downward) AS cut",
        )
    )
    metric_names = create_local_df(
        cleaned.sparkSession,
        enumerate(CLEAN_METRIC_COLUMNS),
        "series int, measure_name string",
    )
    return metric_names.join(metric_results, "series", "left").select(
        "measure_name", "auc", "cut.*"
    )


def _sum_if_sql(column: str, condition: str) -> str:
    return f"sum(IF({condition}, {column}, 0))"


def _share_sql(column: str, condition: str) -> str:
    return f"try_divide({_sum_if_sql(column, condition)}, sum({column}))"


def _precision_sql(condition: str) -> str:
    return f"try_divide({_sum_if_sql('bots', condition)}, {_sum_if_sql('bots + humans', condition)})"
