"""Compute signal flags, risk scores, tiers and the review queue from cleaned accounts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from botsieve.functions.expressions import (
    with_columns_no_pushdown,
    double,
    aliased_columns,
    concat_matching_names,
    with_columns,
)
from botsieve.operators.cleaning import STANDARD_CAPS, Caps, Medians, clean_with_medians
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import LABEL_COLUMN

IS_HIGH = "risk_tier = 'High'"
IS_BOT = f"{LABEL_COLUMN} = 1"
IS_HUMAN = f"{LABEL_COLUMN} = 0"

# Aggregates an account's labels: bot if any row is labelled bot, else human if any is labelled human, else null.
ACCOUNT_LABEL = f"max(IF({IS_BOT} OR {IS_HUMAN}, {LABEL_COLUMN}, NULL))"


def add_signals(cleaned: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add a 0/1 flag column for each rule. Null inputs do not trigger a rule."""
    return with_columns(
        cleaned, **{rule.signal: f"IF({rule.sql}, 1, 0)" for rule in rules}
    )


def add_scores(flagged: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Add the weighted raw score, 0-100 risk score, triggered signal count and risk tier."""
    sum_exprs = {
        "_weight": " + ".join(f"{r.weight} * {r.signal}" for r in rules),
        "_flags": " + ".join(rules.signals),
    }
    return with_columns(
        with_columns_no_pushdown(flagged, **sum_exprs),
        raw_score="_weight",
        risk_score=rules.risk_score("_weight"),
        signals_triggered="_flags",
        risk_tier=rules.tier(rules.risk_score("_weight")),
    ).drop(*sum_exprs)


def score_accounts(cleaned: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Score each row independently. Requires no shuffle and supports streaming DataFrames."""
    return add_scores(add_signals(cleaned, rules), rules)


def clean_and_score(
    accounts: DataFrame,
    medians: Medians,
    rules: RuleSet = STANDARD_RULES,
    caps: Caps = STANDARD_CAPS,
) -> DataFrame:
    """Clean raw rows using precomputed medians and score them. Does not deduplicate."""
    return score_accounts(clean_with_medians(accounts, medians, caps), rules)


def review_queue(scored: DataFrame) -> DataFrame:
    """Return all High-risk rows with all their columns, sorted by descending risk score."""
    return scored.filter(IS_HIGH).orderBy(desc("risk_score"), "user_id")


def aggregate_account_risk(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each account's maximum ``risk_score`` and the corresponding ``risk_tier``."""
    max_scores = scored.groupBy("user_id").agg(
        *aliased_columns(risk_score="max(risk_score)")
    )
    return with_columns(max_scores, risk_tier=rules.tier("risk_score"))


def get_high_risk_ids(scored: DataFrame, join_key: str = "user_id") -> DataFrame:
    """Return distinct High-risk user IDs aliased as ``join_key``, with an ``is_high`` flag for left joins."""
    return (
        scored.filter(IS_HIGH)
        .select("user_id")
        .distinct()
        .selectExpr(f"user_id AS {join_key}", "true AS is_high")
    )


def ensure_label_column(accounts: DataFrame) -> DataFrame:
    """Add an all-null label column if the column is missing."""
    return (
        accounts
        if LABEL_COLUMN in accounts.columns
        else with_columns(accounts, **{LABEL_COLUMN: "CAST(NULL AS INT)"})
    )


def aggregate_account_labels(accounts: DataFrame) -> DataFrame:
    """Return one label per account. The bot label takes precedence when rows conflict."""
    return (
        ensure_label_column(accounts)
        .groupBy("user_id")
        .agg(*aliased_columns(**{LABEL_COLUMN: ACCOUNT_LABEL}))
    )


def count_signal_patterns(
    scored: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Count ``accounts``, ``bots`` and ``humans`` per combination of flags.

    ``flags[i]`` is the flag for rule ``i``. This small aggregate is sufficient for any analysis of flags
    and labels. It has at most 256 rows for eight rules, plus a zero-count row so that reports still
    produce their expected rows on empty input.
    """
    counts = (
        ensure_label_column(scored)
        .groupBy(*rules.signals, "raw_score")
        .agg(
            *aliased_columns(
                accounts="count(*)",
                bots=f"count_if({IS_BOT})",
                humans=f"count_if({IS_HUMAN})",
            )
        )
        .selectExpr(
            f"array({', '.join(rules.signals)}) AS flags",
            "raw_score",
            "accounts",
            "bots",
            "humans",
        )
    )
    return counts.union(
        scored.sparkSession.sql(
            f"SELECT array_repeat(0, {len(rules.signals)}), 0, 0L, 0L, 0L"
        )
    )


def explain_scores(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """List each Medium and High row's triggered signals and how many must be cleared to lower its tier.

    Signals are sorted by descending weight. Clearing them greedily in that order gives the minimum count,
    so a triggered signal is counted if and only if the tier is unchanged after clearing all preceding ones.
    """
    rules_by_weight = sorted(rules, key=lambda rule: -rule.weight)
    remaining_scores = accumulate(
        (f" - {rule.weight} * {rule.signal}" for rule in rules_by_weight[:-1]),
        initial="raw_score",
    )
    tier_threshold = (
        f"IF({IS_HIGH}, {double(rules.high_from)}, {double(rules.medium_from)})"
    )
    must_clear_exprs = (
        f"IF({rules.risk_score(remaining_score)} >= {tier_threshold}, {rule.signal}, 0)"
        for rule, remaining_score in zip(rules_by_weight, remaining_scores, strict=True)
    )
    reasons = concat_matching_names(
        {rule.signal: f"{rule.signal} = 1" for rule in rules_by_weight}
    )
    return with_columns(scored.filter("risk_tier <> 'Low'"), reasons=reasons).select(
        "user_id",
        "risk_score",
        "risk_tier",
        "reasons",
        *aliased_columns(
            top_reason="substring_index(reasons, ',', 1)",
            signals_to_lower_tier=" + ".join(must_clear_exprs),
        ),
    )
