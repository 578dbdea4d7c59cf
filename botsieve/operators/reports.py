"""Analyst reports for the weekly fraud review, built from the scored accounts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from botsieve.functions.expressions import (
    aliased_columns,
    explode_records,
    create_local_df,
    text,
)
from botsieve.functions.rounding import decimal_mean, mean_score, percentage
from botsieve.operators.scoring import IS_HIGH
from botsieve.rules import (
    FREQUENT_POSTING,
    FREQUENT_LOGINS,
    FREQUENT_LOCATION_CHANGES,
    STANDARD_RULES,
    TIERS,
    Condition,
    RuleSet,
)

# Burst reports use a lower account age cutoff than the new-account signal.
FIRST_MONTH = Condition("account_age_days", "<", 30)

# Maps each bucket label to its exclusive upper bound. Despite its label, "0-7 days" excludes day 7, and so on.
AGE_BUCKETS = {"0-7 days": 7, "8-30 days": 30, "31-90 days": 90, "91-365 days": 365}
OLDEST_BUCKET = "1+ year"
AGE_BUCKET = (
    "CASE "
    + " ".join(
        f"WHEN account_age_days < {upper_bound} THEN '{label}'"
        for label, upper_bound in AGE_BUCKETS.items()
    )
    + f" ELSE '{OLDEST_BUCKET}' END"
)


def get_top_accounts(
    scored: DataFrame,
    condition: str,
    sort_column: str,
    columns: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the top matching rows by ``sort_column``. The other columns break ties for deterministic results."""
    sort_order = [
        desc(sort_column),
        *(asc_nulls_last(name) for name in columns if name != sort_column),
    ]
    return scored.filter(condition).select(*columns).orderBy(*sort_order).limit(limit)


def abnormal_logins(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the accounts with the highest login frequency, a sign of polling scripts."""
    columns = ["user_id", "logins_per_day", "risk_score", "risk_tier"]
    return get_top_accounts(
        scored, FREQUENT_LOGINS.sql, "logins_per_day", columns, limit
    )


def new_account_burst(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the accounts with the highest posting rate among those in their first month."""
    columns = [
        "user_id",
        "account_age_days",
        "posts_per_day",
        "risk_score",
        "risk_tier",
    ]
    return get_top_accounts(
        scored,
        f"{FIRST_MONTH.sql} AND {FREQUENT_POSTING.sql}",
        "posts_per_day",
        columns,
        limit,
    )


def location_hoppers(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the accounts with the most location changes, a sign of proxy rotation."""
    columns = [
        "user_id",
        "location_changes",
        "failed_logins",
        "risk_score",
        "risk_tier",
    ]
    return get_top_accounts(
        scored, FREQUENT_LOCATION_CHANGES.sql, "location_changes", columns, limit
    )


def shared_ips(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the non-null IP addresses shared by the most accounts, with risk metrics for each."""
    return (
        scored.filter("ip_address IS NOT NULL")
        .groupBy("ip_address")
        .agg(
            *aliased_columns(
                account_count="count(*)",
                avg_risk_score=mean_score("risk_score"),
                high_risk_count=f"count_if({IS_HIGH})",
            )
        )
        .filter("account_count > 1")
        .orderBy(desc("account_count"), "ip_address")
        .limit(limit)
    )


def tier_profile(scored: DataFrame) -> DataFrame:
    """Return the row count and average metrics per tier, Low to High. Empty tiers have null counts and metrics."""
    profiles = scored.groupBy("risk_tier").agg(
        *aliased_columns(
            user_count="count(*)",
            avg_completeness=decimal_mean("profile_completeness", 3),
            avg_posts_per_day=decimal_mean("posts_per_day", 3),
            avg_logins_per_day=decimal_mean("logins_per_day", 3),
            avg_ff_ratio=decimal_mean("ff_ratio", 3),
        )
    )
    tiers = build_tier_dimension(scored.sparkSession)
    return tiers.join(profiles, "risk_tier", "left").orderBy("tier_no").drop("tier_no")


def signal_frequency(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Return the trigger count and percentage per signal, most frequent first."""
    unpivot_expr = explode_records(
        {
            "signal": text(signal),
            "triggered_count": signal,
            "triggered_pct": percentage(signal, "_accounts"),
        }
        for signal in rules.signals
    )
    return (
        _count_rule_hits(scored, rules)
        .selectExpr(unpivot_expr)
        .orderBy(desc("triggered_count"), "signal")
    )


def summarize_rules(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Return the weight, hit count and description of each scoring rule, in rule order."""
    unpivot_expr = explode_records(
        {
            "rule_no": rule_no,
            "signal": text(rule.signal),
            "weight": rule.weight,
            "triggered": rule.signal,
            "description": text(rule.description),
        }
        for rule_no, rule in enumerate(rules, start=1)
    )
    return _count_rule_hits(scored, rules).selectExpr(unpivot_expr)


def build_tier_dimension(spark: SparkSession) -> DataFrame:
    """Build a dimension table of the three tiers and their sort order, so reports can include empty tiers."""
    return create_local_df(spark, enumerate(TIERS), "tier_no int, risk_tier string")


def _count_rule_hits(scored: DataFrame, rules: RuleSet) -> DataFrame:
    return scored.agg(
        *aliased_columns(
            _accounts="count(*)",
            **{signal: f"count_if({signal} = 1)" for signal in rules.signals},
        )
    )
