"""Compute the KPIs of a scoring run. Each report scans the scored table once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.expressions import aliased_columns, explode_records, text
from botsieve.functions.rounding import percentage, rounded_quotient, to_tenths
from botsieve.operators.scoring import IS_BOT, IS_HIGH, IS_HUMAN, ensure_label_column
from botsieve.rules import NEW_ACCOUNT
from botsieve.sources.schemas import LABEL_COLUMN

_COUNTS = {
    "total_users": "everyone",
    "high_risk_count": "high",
    "medium_risk_count": "medium",
    "low_risk_count": "low",
}

# Rate name -> (numerator, denominator). These rates are only reported for labelled tables.
_DETECTION_RATES = {
    "bot_detection_rate": ("high_bots", "bots"),
    "false_positive_rate": ("high_humans", "humans"),
    "new_acct_high_risk_pct": ("high_new", "high"),
}


def kpi_overview(scored: DataFrame) -> DataFrame:
    """Return the ten KPIs as a single typed row. Rates, means and medians over zero rows are null."""
    return _compute_totals(scored).select(
        aliased_columns(**_build_kpi_expressions(scored))
    )


def kpi_summary(scored: DataFrame) -> DataFrame:
    """The ten figures as ``(metric, value)`` text for the weekly review.

    An undefined figure reads ``N/A``, and so does a detection rate that counts no account at all.
    """
    kpi_exprs = _build_kpi_expressions(scored)
    for metric, (numerator, _) in _DETECTION_RATES.items():
        kpi_exprs[metric] = f"IF({numerator} > 0, {kpi_exprs[metric]}, NULL)"
    explode_expr = explode_records(
        {"metric": text(metric), "value": f"coalesce(string({expr}), 'N/A')"}
        for metric, expr in kpi_exprs.items()
    )
    return _compute_totals(scored).selectExpr(explode_expr)


def compute_detection_quality(scored: DataFrame) -> DataFrame:
    """Evaluate the High tier against the known labels, returning confusion matrix counts and rates as one row."""
    kpi_exprs = _build_kpi_expressions(scored)
    return _compute_totals(scored).select(
        aliased_columns(
            true_positives="high_bots",
            false_positives="high_humans",
            false_negatives="bots - high_bots",
            true_negatives="humans - high_humans",
            unlabelled="everyone - bots - humans",
            bot_detection_rate=kpi_exprs["bot_detection_rate"],
            false_positive_rate=kpi_exprs["false_positive_rate"],
            precision_pct=percentage("high_bots", "high_bots + high_humans"),
            new_acct_high_risk_pct=kpi_exprs["new_acct_high_risk_pct"],
        )
    )


def _build_kpi_expressions(scored: DataFrame) -> dict[str, str]:
    """Build each KPI's SQL expression over the output of :func:`_compute_totals`, in report order."""
    is_labelled = LABEL_COLUMN in scored.columns
    return {
        **_COUNTS,
        "high_risk_pct": percentage("high", "everyone"),
        **{
            name: percentage(*operands) if is_labelled else "double(NULL)"
            for name, operands in _DETECTION_RATES.items()
        },
        "avg_risk_score": rounded_quotient("total_tenths", "10 * everyone", 1),
        "median_risk_score": "rint(median_tenths) / 10",
    }


def _compute_totals(scored: DataFrame) -> DataFrame:
    """Aggregate counts and score statistics into a single row.

    Scores have at most 1,001 distinct values, so the exact median is cheap to compute.
    """
    count_conditions = {
        "everyone": "true",
        "high": IS_HIGH,
        "medium": "risk_tier = 'Medium'",
        "low": "risk_tier = 'Low'",
        "bots": IS_BOT,
        "humans": IS_HUMAN,
        "high_bots": f"{IS_HIGH} AND {IS_BOT}",
        "high_humans": f"{IS_HIGH} AND {IS_HUMAN}",
        "high_new": f"{IS_HIGH} AND {NEW_ACCOUNT.sql}",
    }
    return (
        ensure_label_column(scored)
        .groupBy(*aliased_columns(score=to_tenths("risk_score")))
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                }
            )
        )
        .agg(
            *aliased_columns(
                total_tenths="sum(score * everyone)",
                median_tenths="percentile(score, 0.5, everyone)",
                **{name: f"coalesce(sum({name}), 0)" for name in count_conditions},
            )
        )
    )
