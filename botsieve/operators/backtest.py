"""Trying candidate rule sets, kept as rows of a table, against the rules in force."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from botsieve.functions.expressions import (
    aliased_columns,
    explode_records,
    create_local_df,
    union_all,
    text,
    with_columns,
)
from botsieve.operators.scoring import IS_BOT, IS_HUMAN, ensure_label_column
from botsieve.rules import COMPARATORS, Condition, Rule, RuleSet
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS, LABEL_COLUMN

# Rules become generated code. More sets than this in one scan would outgrow what the JVM compiles.
_RULE_SETS_PER_SCAN = 16
_MAX_RULES = 20_000

_RESULT_SCHEMA = (
    "rule_set string, standard_tier string, candidate_tier string,"
    " account_count bigint, bot_count bigint, human_count bigint"
)


def validate_rules(rule_rows: DataFrame) -> DataFrame:
    """Append ``problem``: the first reason why a rule cannot be used, or null for a valid rule."""

    def some_condition_fails(test: str) -> str:
        return f"exists(conditions, c -> ({test}) IS NOT TRUE)"

    measures, comparators = (
        ", ".join(map(text, names)) for names in (CLEAN_METRIC_COLUMNS, COMPARATORS)
    )
    problems = {
        "weight is not positive": "(weight > 0) IS NOT TRUE",
        "no conditions": "(array_size(conditions) > 0) IS NOT TRUE",
        "unknown measure": some_condition_fails(f"c.measure_name IN ({measures})"),
        "unknown comparator": some_condition_fails(f"c.comparator IN ({comparators})"),
        "threshold is not a number": some_condition_fails(
            "c.threshold IS NOT NULL AND NOT isnan(c.threshold)"
        ),
    }
    branches = " ".join(
        f"WHEN {test} THEN {text(problem)}" for problem, test in problems.items()
    )
    return with_columns(rule_rows, problem=f"CASE {branches} END")


def invalid_rules(rule_rows: DataFrame) -> DataFrame:
    """The rules that a backtest ignores, with the reason."""
    return (
        validate_rules(rule_rows)
        .filter("problem IS NOT NULL")
        .select("rule_id", "rule_set", "signal_name", "problem")
    )


def load_rule_sets(rule_rows: DataFrame) -> dict[str, RuleSet]:
    """The valid rules by set. Signal names in the table may repeat, so each rule is named by position."""
    valid = (
        validate_rules(rule_rows)
        .filter("problem IS NULL")
        .orderBy("rule_id")
        .take(_MAX_RULES + 1)
    )
    if len(valid) > _MAX_RULES:
        raise ValueError(
            f"More than {_MAX_RULES} rules; backtest fewer rule sets at a time"
        )
    sets: dict[str, list[Rule]] = defaultdict(list)
    for row in valid:
        conditions = tuple(
            Condition(c.measure_name, c.comparator, c.threshold) for c in row.conditions
        )
        sets[row.rule_set].append(
            Rule(f"rule_{len(sets[row.rule_set]) + 1}", row.weight, conditions)
        )
    return {name: RuleSet(tuple(rules)) for name, rules in sets.items()}


def compare_rule_sets(
    scored: DataFrame, candidates: Mapping[str, RuleSet]
) -> DataFrame:
    """Accounts, bots and humans per candidate set, present tier and the tier under that set."""

    def tier_under(rules: RuleSet) -> str:
        return rules.tier(
            rules.risk_score(
                " + ".join(f"IF({rule.sql}, {rule.weight}L, 0L)" for rule in rules)
            )
        )

    def one_scan(names: tuple[str, ...]) -> DataFrame:
        tiers = {
            f"tier_{number}": tier_under(candidates[name])
            for number, name in enumerate(names)
        }
        per_set = (
            {"rule_set": text(name), "candidate_tier": tier}
            for name, tier in zip(names, tiers, strict=True)
        )
        return (
            ensure_label_column(scored)
            .groupBy(LABEL_COLUMN, *aliased_columns(standard_tier="risk_tier", **tiers))
            .count()
            .selectExpr(
                LABEL_COLUMN, "standard_tier", "count", explode_records(per_set)
            )
            .groupBy("rule_set", "standard_tier", "candidate_tier")
            .agg(
                *aliased_columns(
                    account_count="sum(count)",
                    bot_count=f"sum(IF({IS_BOT}, count, 0))",
                    human_count=f"sum(IF({IS_HUMAN}, count, 0))",
                )
            )
        )

    scans = map(one_scan, batched(candidates, _RULE_SETS_PER_SCAN))
    return union_all([create_local_df(scored.sparkSession, [], _RESULT_SCHEMA), *scans])
