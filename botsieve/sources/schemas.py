"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

LABEL_COLUMN = "is_bot_label"

RAW_ACCOUNTS_SCHEMA: Schema = {
    "user_id": "string",
    "account_age_days": "bigint",
    "posts_per_day": "double",
    "logins_per_day": "double",
    "ip_address": "string",
    "location_changes": "bigint",
    "failed_logins": "double",
    "followers": "bigint",
    "following": "bigint",
    "reports": "bigint",
    "profile_completeness": "double",
    LABEL_COLUMN: "int",
}

CLEAN_ACCOUNTS_SCHEMA: Schema = {
    **RAW_ACCOUNTS_SCHEMA,
    "failed_logins": "bigint",
    "ff_ratio": "double",
}

# The nine account metrics, the subset that are integers after cleaning, and all metrics available to rules.
METRIC_COLUMNS = tuple(
    name
    for name in RAW_ACCOUNTS_SCHEMA
    if name not in ("user_id", "ip_address", LABEL_COLUMN)
)
COUNT_METRIC_COLUMNS = tuple(
    name for name in METRIC_COLUMNS if CLEAN_ACCOUNTS_SCHEMA[name] == "bigint"
)
CLEAN_METRIC_COLUMNS = (*METRIC_COLUMNS, "ff_ratio")

USER_UPDATES: Schema = {
    "update_id": "bigint",
    "user_id": "string",
    "measured_at": "timestamp",
    "received_at": "timestamp",
    "is_deleted": "boolean",
    **RAW_ACCOUNTS_SCHEMA,
}

USER_CSV_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# Optional, user-provided profile fields.
PROFILE_FIELDS = ("display_name", "bio", "avatar_url", "website", "home_town")

USER_PROFILES: Schema = {
    "user_id": "string",
    "created_at": "timestamp",
    "signup_ip": "string",
    **dict.fromkeys(PROFILE_FIELDS, "string"),
}

LOGIN_EVENTS: Schema = {
    "login_id": "bigint",
    "user_id": "string",
    "attempted_at": "timestamp",
    "received_at": "timestamp",
    "succeeded": "boolean",
    "ip_address": "string",
    "device_id": "bigint",
    "place_id": "bigint",
    "user_agent": "string",
}

POST_EVENTS: Schema = {
    "post_id": "bigint",
    "user_id": "string",
    "posted_at": "timestamp",
    "received_at": "timestamp",
    "body": "string",
}

FOLLOW_EDGES: Schema = {
    "follower_id": "string",
    "followee_id": "string",
    "followed_at": "timestamp",
}

ABUSE_REPORTS: Schema = {
    "report_id": "bigint",
    "user_id": "string",
    "reporter_id": "string",
    "post_id": "bigint",
    "reported_at": "timestamp",
    "received_at": "timestamp",
    "reason": "string",
    "details": "string",
}

REVIEW_VERDICTS: Schema = {
    "verdict_id": "bigint",
    "user_id": "string",
    "decided_at": "timestamp",
    "reviewer": "string",
    "verdict": "string",
}

PLACES: Schema = {
    "place_id": "bigint",
    "place_name": "string",
    "latitude": "double",
    "longitude": "double",
}

SIGNAL_RULES: Schema = {
    "rule_id": "bigint",
    "rule_set": "string",
    "signal_name": "string",
    "weight": "int",
    "conditions": "array<struct<measure_name: string, comparator: string, threshold: double>>",
}

PLATFORM_TABLES: Mapping[str, Schema] = {
    "raw_users": RAW_ACCOUNTS_SCHEMA,
    "user_updates": USER_UPDATES,
    "user_csv_lines": USER_CSV_LINES,
    "user_profiles": USER_PROFILES,
    "login_events": LOGIN_EVENTS,
    "post_events": POST_EVENTS,
    "follow_edges": FOLLOW_EDGES,
    "abuse_reports": ABUSE_REPORTS,
    "review_verdicts": REVIEW_VERDICTS,
    "places": PLACES,
    "signal_rules": SIGNAL_RULES,
}


def scored_accounts(signals: Iterable[str]) -> Schema:
    """Build the schema of accounts scored with the given signals."""
    return {
        **CLEAN_ACCOUNTS_SCHEMA,
        **dict.fromkeys(signals, "int"),
        "raw_score": "int",
        "risk_score": "double",
        "signals_triggered": "int",
        "risk_tier": "string",
    }


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
