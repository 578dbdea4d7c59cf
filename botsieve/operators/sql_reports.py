"""Named Spark SQL reports over the ``scored_users`` view.

These are the SQL counterparts of the analyst reports. They have higher row limits, include more
columns and use SQL's HALF_UP rounding (ties round away from zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.functions.rounding import HALF_UP, decimal_mean, mean_score, percentage
from botsieve.operators.reports import AGE_BUCKET, FIRST_MONTH
from botsieve.operators.scoring import IS_HIGH
from botsieve.rules import (
    FREQUENT_POSTING,
    FREQUENT_LOGINS,
    FREQUENT_LOCATION_CHANGES,
    STANDARD_RULES,
    RuleSet,
)

SCORED_VIEW = "scored_users"

ABNORMAL_LOGINS = f"""
    SELECT user_id, logins_per_day, posts_per_day, risk_score, risk_tier
    FROM {SCORED_VIEW}
    WHERE {FREQUENT_LOGINS}
    ORDER BY logins_per_day DESC, user_id, posts_per_day NULLS LAST, risk_score
    LIMIT 20
"""

SHARED_IPS = f"""
    SELECT ip_address,
           count(*) AS account_count,
           {mean_score("risk_score", HALF_UP)} AS avg_risk_score,
           count_if({IS_HIGH}) AS high_risk_accounts,
           count_if(risk_tier = 'Medium') AS medium_risk_accounts
    FROM {SCORED_VIEW}
    GROUP BY ip_address
    HAVING account_count > 1
    ORDER BY account_count DESC, avg_risk_score DESC, ip_address NULLS FIRST
    LIMIT 15
"""

NEW_ACCOUNT_BURST = f"""
    SELECT user_id, account_age_days, posts_per_day, logins_per_day, followers, following, risk_score
    FROM {SCORED_VIEW}
    WHERE {FIRST_MONTH} AND {FREQUENT_POSTING}
    ORDER BY posts_per_day DESC, user_id
"""

LOCATION_HOPPERS = f"""
    SELECT user_id, location_changes, failed_logins, ip_address, risk_score, risk_tier
    FROM {SCORED_VIEW}
    WHERE {FREQUENT_LOCATION_CHANGES}
    ORDER BY location_changes DESC, user_id, failed_logins NULLS LAST, ip_address NULLS LAST, risk_score
    LIMIT 20
"""

TIER_PROFILE = f"""
    SELECT risk_tier,
           count(*) AS user_count,
           {decimal_mean("profile_completeness", 3, HALF_UP)} AS avg_profile_completeness,
           {decimal_mean("posts_per_day", 2, HALF_UP)} AS avg_posts_per_day,
           {decimal_mean("logins_per_day", 2, HALF_UP)} AS avg_logins_per_day,
           {decimal_mean("ff_ratio", 4, HALF_UP)} AS avg_ff_ratio,
           {mean_score("risk_score", HALF_UP)} AS avg_risk_score
    FROM {SCORED_VIEW}
    GROUP BY risk_tier
    ORDER BY avg_risk_score DESC
"""

PRIORITY_REVIEW = f"""
    SELECT user_id, signals_triggered, risk_score, account_age_days, posts_per_day, logins_per_day,
           location_changes, failed_logins, profile_completeness, ff_ratio
    FROM {SCORED_VIEW}
    WHERE {IS_HIGH} AND signals_triggered >= 3
    ORDER BY risk_score DESC, user_id, signals_triggered, account_age_days NULLS LAST,
             posts_per_day NULLS LAST, logins_per_day NULLS LAST, location_changes NULLS LAST,
             failed_logins NULLS LAST, profile_completeness NULLS LAST, ff_ratio NULLS LAST
    LIMIT 25
"""

AGE_BUCKETS = f"""
    SELECT {AGE_BUCKET} AS age_bucket,
           count(*) AS total_accounts,
           nullif(count_if({IS_HIGH}), 0) AS high_risk,
           {percentage(f"count_if({IS_HIGH})", "count(*)", HALF_UP)} AS high_risk_pct,
           {mean_score("risk_score", HALF_UP)} AS avg_risk_score
    FROM {SCORED_VIEW}
    GROUP BY age_bucket
    ORDER BY min(account_age_days) NULLS LAST
"""


def build_signal_frequency_statement(rules: RuleSet = STANDARD_RULES) -> str:
    """Build a query that sums a rule set's signals in a single scan and unpivots the counts."""
    sums_sql = ", ".join(f"sum({signal}) AS {signal}" for signal in rules.signals)
    return f"""
        SELECT signal, triggered, {percentage("triggered", "_accounts", HALF_UP)} AS pct
        FROM (SELECT count(*) AS _accounts, {sums_sql} FROM {SCORED_VIEW})
        UNPIVOT INCLUDE NULLS (triggered FOR signal IN ({", ".join(rules.signals)}))
        ORDER BY triggered DESC, signal
    """


def build_standard_statements(rules: RuleSet = STANDARD_RULES) -> dict[str, str]:
    """Return the eight report queries keyed by name, in output order."""
    return {
        "abnormal_logins_sql": ABNORMAL_LOGINS,
        "shared_ips_sql": SHARED_IPS,
        "new_account_burst_sql": NEW_ACCOUNT_BURST,
        "location_hoppers_sql": LOCATION_HOPPERS,
        "tier_profile_sql": TIER_PROFILE,
        "signal_frequency_sql": build_signal_frequency_statement(rules),
        "priority_review_sql": PRIORITY_REVIEW,
        "age_buckets_sql": AGE_BUCKETS,
    }


def run_statement(scored: DataFrame, statement: str) -> DataFrame:
    """Create or replace the scored accounts temp view and run a SQL statement."""
    scored.createOrReplaceTempView(SCORED_VIEW)
    return scored.sparkSession.sql(statement)
