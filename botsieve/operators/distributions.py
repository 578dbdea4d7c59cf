"""Compute score and metric distributions for charts and percentile tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from botsieve.functions.expressions import (
    double,
    name_at,
    aliased_columns,
    posexplode_columns,
    explode_records,
    text,
    with_columns,
)
from botsieve.functions.ordered import group_sum, with_window_columns, running_sum
from botsieve.functions.quantiles import exact_quantiles
from botsieve.functions.rounding import percentage, to_tenths
from botsieve.functions.sketches import sketch_columns, quantiles_from_sketches
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.operators.reports import AGE_BUCKET, build_tier_dimension
from botsieve.operators.scoring import count_signal_patterns
from botsieve.rules import (
    EXTREME_POSTING,
    LOW_FOLLOWER_RATIO,
    FREQUENT_LOGINS,
    NEW_ACCOUNT,
    STANDARD_RULES,
    TIERS,
    Condition,
    RuleSet,
)
from botsieve.sources.schemas import CLEAN_METRIC_COLUMNS
from botsieve.sources.scratch import ScratchTable, materialize

_TIER_INDEX = (
    "CASE risk_tier "
    + " ".join(f"WHEN '{tier}' THEN {n}" for n, tier in enumerate(TIERS))
    + " END"
)

# A percentile lookup row is under 60 bytes, so this row count stays well below the broadcast size limits.
_MAX_BROADCAST_ROWS = 500_000


def tier_distribution(scored: DataFrame) -> DataFrame:
    """Return the count and percentage of accounts in each tier, ordered from Low to High."""
    counts = scored.agg(
        *aliased_columns(
            total="count(*)",
            **{tier: f"count_if(risk_tier = '{tier}')" for tier in TIERS},
        )
    )
    tier_records = (
        {
            "risk_tier": text(tier),
            "account_count": tier,
            "pct": percentage(tier, "total"),
        }
        for tier in TIERS
    )
    return counts.selectExpr(explode_records(tier_records))


def score_histogram(scored: DataFrame, bins: int = 29) -> DataFrame:
    """Count accounts per tier in equal-width score bins over [0, 100], keeping empty bins. The last includes 100."""
    bin_expr = (
        f"CAST(least({to_tenths('risk_score')} * {bins} DIV 1000 + 1, {bins}) AS INT)"
    )
    counts = scored.groupBy("risk_tier", *aliased_columns(bin_no=bin_expr)).count()
    tier_bins = with_columns(
        build_tier_dimension(scored.sparkSession),
        bin_no=f"explode(sequence(1, {bins}))",
    )
    return (
        tier_bins.join(counts, ["risk_tier", "bin_no"], "left")
        .orderBy("tier_no", "bin_no")
        .select(
            "risk_tier",
            "bin_no",
            *aliased_columns(
                bin_start=f"100D * (bin_no - 1) / {bins}",
                bin_end=f"100D * bin_no / {bins}",
                account_count="coalesce(count, 0)",
            ),
        )
    )


def signal_correlation(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of signal flags, or null if either is constant.

    Flags are binary, so each correlation is derived from four counts. These are multiplied as decimals to
    avoid catastrophic cancellation.
    """
    num_signals = len(rules.signals)
    flag_a = f"flags[int(cell DIV {num_signals})]"
    flag_b = f"flags[cell % {num_signals}]"
    weights = {"n": "1", "a": flag_a, "b": flag_b, "ab": f"{flag_a} * {flag_b}"}
    pair_counts = (
        with_columns(
            count_signal_patterns(scored, rules),
            cell=f"explode(sequence(0, {num_signals * num_signals - 1}))",
        )
        .groupBy("cell")
        .agg(
            *aliased_columns(
                **{
                    name: f"CAST(sum(accounts * {w}) AS DECIMAL(18, 0))"
                    for name, w in weights.items()
                }
            )
        )
    )
    return pair_counts.orderBy("cell").select(
        aliased_columns(
            signal_a=name_at(rules.signals, f"int(cell DIV {num_signals})"),
            signal_b=name_at(rules.signals, f"cell % {num_signals}"),
            correlation="try_divide(double(n * ab - a * b), sqrt(double(a * (n - a)) * double(b * (n - b))))",
        )
    )


def logins_vs_posts(scored: DataFrame, cell_width: float | None = None) -> DataFrame:
    """Count accounts by tier, login rate and posting rate, flagging rates above their rule thresholds.

    ``cell_width`` rounds both rates down to a grid, for tables with too many points to plot.
    """
    flag_conditions = {
        "above_login_threshold": FREQUENT_LOGINS,
        "above_post_threshold": EXTREME_POSTING,
    }
    return _compute_joint_distribution(
        scored, ["logins_per_day", "posts_per_day"], flag_conditions, cell_width
    )


def age_vs_risk(scored: DataFrame, cell_width: float | None = None) -> DataFrame:
    """Count accounts by tier, age and risk score, flagging new accounts."""
    return _compute_joint_distribution(
        scored,
        ["account_age_days", "risk_score"],
        {"is_new_account": NEW_ACCOUNT},
        cell_width,
    )


def box_stats(
    scored: DataFrame, threshold: Condition = LOW_FOLLOWER_RATIO
) -> DataFrame:
    """Compute exact box plot statistics per tier for the metric that ``threshold`` tests.

    Whiskers extend to the furthest value within 1.5 * IQR of the box and never end inside it.
    """
    return (
        _with_quartiles(scored, threshold.measure)
        .groupBy("series")
        .agg(
            *aliased_columns(
                risk_tier=name_at(TIERS, "series"),
                account_count="count(*)",
                q1="max(q1)",
                q2="max(q2)",
                q3="max(q3)",
                whisker_low="min(IF(is_outlier, q1, least(value, q1)))",
                whisker_high="max(IF(is_outlier, q3, greatest(value, q3)))",
                outlier_count="count_if(is_outlier)",
                below_threshold_count=f"count_if(value < {double(threshold.threshold)})",
            )
        )
        .orderBy("series")
        .drop("series")
    )


def find_box_plot_outliers(scored: DataFrame, metric: str = "ff_ratio") -> DataFrame:
    """Return each tier's distinct values beyond the box plot whiskers, with their account counts."""
    return (
        _with_quartiles(scored, metric)
        .filter("is_outlier")
        .groupBy(
            *aliased_columns(risk_tier=name_at(TIERS, "series"), **{metric: "value"})
        )
        .agg(*aliased_columns(account_count="count(*)"))
    )


def approximate_tier_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each metric's quantiles per tier and overall (``All``) in one scan, to within 0.1% rank error."""
    sketches = sketch_columns(scored, CLEAN_METRIC_COLUMNS, "risk_tier")
    rollup_sketches = with_columns(
        sketches, risk_tier="explode(array(risk_tier, 'All'))"
    )
    explode_expr = explode_records(
        {
            "percentile_no": percentile,
            "value_count": "value_count",
            "quantile_value": f"quantiles[{index}]",
        }
        for index, percentile in enumerate(percentiles)
    )
    quantiles = quantiles_from_sketches(
        rollup_sketches, [percentile / 100 for percentile in percentiles], "risk_tier"
    )
    return quantiles.selectExpr(
        "risk_tier", "column_name AS measure_name", explode_expr
    )


def age_cohort_percentiles(
    scored: DataFrame, max_broadcast_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute each row's ``cume_dist`` for posting rate, login rate and risk score within its age bucket.

    A window over all accounts would have only five partitions, giving too little parallelism. The
    percentiles are computed over the distinct values instead and joined back to the accounts.
    """
    output_columns = {
        "posts_per_day": "posts_percentile",
        "logins_per_day": "logins_percentile",
        "risk_score": "score_percentile",
    }
    accounts = scored.selectExpr(
        "user_id", f"{AGE_BUCKET} AS age_bucket", *output_columns
    )
    value_counts = materialize(
        accounts.selectExpr("age_bucket", posexplode_columns(output_columns))
        .filter("value IS NOT NULL")
        .groupBy("age_bucket", "series", "value")
        .count()
    )
    cohort_grouping = SkewAwareGrouping.of(value_counts, "age_bucket", "series")
    ranked = with_window_columns(
        value_counts,
        cohort_grouping,
        ["value"],
        reached=running_sum("count"),
        total=group_sum("count"),
    )
    percentile_table = ScratchTable(
        ranked.selectExpr("age_bucket", "series", "value", "reached / total AS share"),
        n="count(*)",
    )

    enriched = accounts
    for series, (metric, output_column) in enumerate(output_columns.items()):
        lookup = percentile_table.rows.filter(f"series = {series}").selectExpr(
            "age_bucket", f"value AS {metric}", f"share AS {output_column}"
        )
        if percentile_table.figures["n"] <= max_broadcast_rows:
            enriched = enriched.join(broadcast(lookup), ["age_bucket", metric], "left")
        else:
            enriched = SkewAwareGrouping.of(accounts, "age_bucket", metric).join(
                enriched, lookup, "left"
            )
    return enriched.select("user_id", "age_bucket", *output_columns.values())


def _with_quartiles(scored: DataFrame, metric: str) -> DataFrame:
    """Return each ``value`` of a metric with its tier index, the tier's quartiles and an ``is_outlier`` flag."""
    values = materialize(
        scored.selectExpr(f"{_TIER_INDEX} AS series", f"double({metric}) AS value")
    ).dropna()
    quartiles = exact_quantiles(values, [0.25, 0.5, 0.75])
    quartile_arrays = zip(
        *(quartiles.get(series, [None] * 3) for series in range(len(TIERS))),
        strict=True,
    )
    q1, q2, q3 = (
        f"array({', '.join(map(double, tier_values))})[series]"
        for tier_values in quartile_arrays
    )
    return with_columns(
        with_columns(values, q1=q1, q2=q2, q3=q3),
        is_outlier="value < q1 - 1.5D * (q3 - q1) OR value > q3 + 1.5D * (q3 - q1)",
    )


def _compute_joint_distribution(
    scored: DataFrame,
    axes: Sequence[str],
    flag_conditions: dict[str, Condition],
    cell_width: float | None,
) -> DataFrame:
    width = double(cell_width)
    axis_exprs = {
        axis: axis if cell_width is None else f"floor({axis} / {width}) * {width}"
        for axis in axes
    }
    return (
        scored.dropna(subset=list(axes))
        .groupBy(
            "risk_tier",
            *aliased_columns(
                **axis_exprs,
                **{name: condition.sql for name, condition in flag_conditions.items()},
            ),
        )
        .agg(*aliased_columns(account_count="count(*)"))
        .select("risk_tier", *axes, "account_count", *flag_conditions)
    )
