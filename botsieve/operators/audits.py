"""Data quality audits for a snapshot: issues found, changes made by cleaning, and risk masked by imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import (
    double,
    aliased_columns,
    concat_matching_names,
    explode_records,
    quote_identifier,
    text,
    with_columns,
)
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.cleaning import STANDARD_CAPS, Caps, Medians
from botsieve.operators.scoring import IS_HIGH, clean_and_score
from botsieve.rules import STANDARD_RULES, Rule, RuleSet
from botsieve.sources.schemas import METRIC_COLUMNS

# Maps each derived metric to the raw columns it is computed from.
_DERIVED_COLUMN_SOURCES = {"ff_ratio": ("followers", "following")}


def null_audit(deduped_df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    count_exprs = {
        f"nulls_{index}": f"count_if({quote_identifier(name)} IS NULL)"
        for index, name in enumerate(deduped_df.columns)
    }
    unpivot_expr = explode_records(
        {"column_name": text(name), "null_count": count_col}
        for name, count_col in zip(deduped_df.columns, count_exprs, strict=True)
    )
    return (
        deduped_df.agg(*aliased_columns(**count_exprs))
        .selectExpr(unpivot_expr)
        .filter("null_count > 0")
    )


def cleaning_audit(
    raw_df: DataFrame,
    deduped_df: DataFrame,
    medians: Medians,
    caps: Caps = STANDARD_CAPS,
) -> DataFrame:
    """Summarize each cleaning step as ``(step, column_name, value)`` rows.

    Row counts are always included. A metric is included only if some of its values were imputed or capped.
    """
    caps = {name: cap for name, cap in caps.items() if name in deduped_df.columns}
    stats_df = deduped_df.agg(
        *aliased_columns(
            rows_out="count(*)",
            **{
                f"missing_{name}": f"count_if({name} IS NULL)"
                for name in METRIC_COLUMNS
            },
            **{
                f"capped_{name}": f"count_if(coalesce({name}, {double(medians.get(name))}) > {double(cap)})"
                for name, cap in caps.items()
            },
        )
    )

    def build_audit_row(
        step: str, column: str, value: str, include_if: str = "true"
    ) -> dict[str, str]:
        return {
            "step": text(step),
            "column_name": text(column),
            "value": f"double({value})",
            "listed": include_if,
        }

    rows_in = raw_df.count()
    audit_rows = [
        build_audit_row("rows_in", "*", f"{rows_in}"),
        build_audit_row("duplicates_dropped", "*", f"{rows_in} - rows_out"),
        *(
            build_audit_row(
                "values_missing", name, f"missing_{name}", f"missing_{name} > 0"
            )
            for name in METRIC_COLUMNS
        ),
        *(
            build_audit_row(
                "median_used", name, double(medians[name]), f"missing_{name} > 0"
            )
            for name in METRIC_COLUMNS
        ),
        *(
            build_audit_row(
                "values_capped", name, f"capped_{name}", f"capped_{name} > 0"
            )
            for name in caps
        ),
        build_audit_row("rows_out", "*", "rows_out"),
    ]
    return (
        stats_df.selectExpr(explode_records(audit_rows)).filter("listed").drop("listed")
    )


def fill_report(deduped_df: DataFrame, medians: Medians) -> DataFrame:
    """Return the non-null count, null count and imputed value for each metric."""
    counts_df = deduped_df.agg(
        *aliased_columns(
            total="count(*)", **{name: f"count({name})" for name in METRIC_COLUMNS}
        )
    )
    unpivot_expr = explode_records(
        {
            "measure_name": text(name),
            "value_count": name,
            "missing_count": f"total - {name}",
            "fill_value": double(medians[name]),
        }
        for name in METRIC_COLUMNS
    )
    return counts_df.selectExpr(unpivot_expr)


def conflicting_rows(
    deduped_df: DataFrame, medians: Medians, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Find accounts with multiple distinct rows, reporting which columns differ and whether risk tiers conflict."""
    compared_columns = {
        name: f"as_measured.{quote_identifier(name)}"
        for name in deduped_df.columns
        if name != "user_id"
    }
    conflict_exprs = {
        name: f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        for name, column in compared_columns.items()
    }
    # Duplicate IDs are rare, so find them first to avoid running the wide aggregation over every row.
    duplicate_ids_df = (
        deduped_df.groupBy("user_id").count().filter("count > 1").select("user_id")
    )
    accounts_df = (
        _score_with_raw_values(
            SkewAwareGrouping.of(deduped_df, "user_id").join(
                deduped_df, duplicate_ids_df
            ),
            medians,
            rules,
        )
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                differing_columns=concat_matching_names(conflict_exprs),
                min_risk_score="min(risk_score)",
                max_risk_score="max(risk_score)",
            )
        )
    )
    return with_columns(
        accounts_df,
        tier_conflict=f"{rules.tier('min_risk_score')} <> {rules.tier('max_risk_score')}",
    )


def imputation_blind_spots(
    deduped_df: DataFrame, medians: Medians, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Find rows below the High tier that would reach it with worst-case values for their missing metrics.

    Medians resemble human behavior, so an imputed metric rarely triggers a rule and can mask a bot.
    """

    def build_worst_case_predicate(rule: Rule) -> str:
        predicates = []
        for condition in rule.conditions:
            source_columns = [
                source
                for name in condition.reads
                for source in _DERIVED_COLUMN_SOURCES.get(name, (name,))
            ]
            predicates.append(
                " OR ".join(
                    [
                        f"({condition.sql})",
                        *(f"as_measured.{name} IS NULL" for name in source_columns),
                    ]
                )
            )
        return " AND ".join(f"({predicate})" for predicate in predicates)

    incomplete_df = deduped_df.filter(
        " OR ".join(f"{name} IS NULL" for name in METRIC_COLUMNS)
    )
    max_weight_expr = " + ".join(
        f"IF({build_worst_case_predicate(rule)}, {rule.weight}, 0)" for rule in rules
    )
    return (
        _score_with_raw_values(incomplete_df, medians, rules)
        .select(
            "user_id",
            "risk_score",
            "risk_tier",
            *aliased_columns(
                possible_risk_score=rules.risk_score(max_weight_expr),
                missing_measures=concat_matching_names(
                    {name: f"as_measured.{name} IS NULL" for name in METRIC_COLUMNS}
                ),
            ),
        )
        .filter(f"NOT {IS_HIGH} AND {rules.is_high('possible_risk_score')}")
    )


def _score_with_raw_values(
    deduped_df: DataFrame, medians: Medians, rules: RuleSet
) -> DataFrame:
    """Clean and score rows, preserving their raw values in the ``as_measured`` struct."""
    return clean_and_score(
        with_columns(deduped_df, as_measured="struct(*)"), medians, rules
    )
