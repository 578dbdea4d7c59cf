"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.functions.skew import MIN_HOT_ROWS
from botsieve.operators.scoring import clean_and_score
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources.schemas import (
    LABEL_COLUMN,
    METRIC_COLUMNS,
    PLATFORM_TABLES,
    to_ddl,
)

SNAPSHOT_TIME = datetime(2025, 3, 3, tzinfo=UTC)

LOW_HOT_KEY_THRESHOLD_CONF = {MIN_HOT_ROWS: "2"}

# The human defaults trigger no rules; the bot defaults trigger all eight.
HUMAN_DEFAULTS = {
    "account_age_days": 900,
    "posts_per_day": 2.0,
    "logins_per_day": 1.5,
    "ip_address": "192.0.2.1",
    "location_changes": 1,
    "failed_logins": 0.0,
    "followers": 500,
    "following": 99,
    "reports": 0,
    "profile_completeness": 0.9,
    "is_bot_label": 0,
}
BOT_DEFAULTS = {
    "account_age_days": 5,
    "posts_per_day": 140.0,
    "logins_per_day": 25.0,
    "ip_address": "203.0.113.9",
    "location_changes": 12,
    "failed_logins": 9.0,
    "followers": 10,
    "following": 3999,
    "reports": 6,
    "profile_completeness": 0.1,
    "is_bot_label": 1,
}

_BOUNDARY_VALUES = {
    "every rule just misses": (60, 100.0, 10.0, 5, 5, 100, 999, 2, 0.40, 0),
    "every rule just fires": (59, 100.1, 10.1, 6, 6, 99, 999, 3, 0.39, 1),
    "highest Low": (59, 20.0, 10.1, 0, 0, 500, 0, 0, 0.39, 0),
    "on the Medium cut": (365, 1.0, 10.1, 6, 0, 500, 99, 0, 0.90, 0),
    "missed bot": (30, 20.1, 10.1, 6, 0, 500, 99, 3, 0.90, 1),
    "false alarm": (7, 20.1, 10.1, 6, 6, 500, 99, 0, 0.39, 0),
    "ratio rounds up": (90, 1.0, 1.0, 0, 0, 2499, 24999, 0, 0.90, 0),
    "low ratio": (6, 1.0, 1.0, 0, 0, 1, 31, 0, 0.90, 0),
}
BOUNDARY_ACCOUNTS = [
    {"user_id": name, **dict(zip((*METRIC_COLUMNS, LABEL_COLUMN), values, strict=True))}
    for name, values in _BOUNDARY_VALUES.items()
]


def human(user_id: str, **changes) -> dict:
    return {"user_id": user_id, **HUMAN_DEFAULTS, **changes}


def bot(user_id: str, **changes) -> dict:
    return {"user_id": user_id, **BOT_DEFAULTS, **changes}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from SNAPSHOT_TIME."""
    return SNAPSHOT_TIME + timedelta(**offset)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named platform table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(to_ddl(PLATFORM_TABLES[table_name]))),
    )


def create_platform_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def scored(
    spark: SparkSession, accounts: Iterable[Mapping], rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Clean and score raw accounts without imputing missing values."""
    return clean_and_score(create_platform_df(spark, "raw_users", accounts), {}, rules)


def write_platform(platform_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all platform tables as Parquet and return the directory path. Omitted tables are empty."""
    platform_dir.mkdir(parents=True, exist_ok=True)
    for table_name in PLATFORM_TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            platform_dir / f"{table_name}.parquet",
        )
    return str(platform_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]


def collect_by_key(df: DataFrame, key: str = "user_id") -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_expected_table(platform_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a platform directory."""
    with duckdb.connect() as conn:
        for table_name in PLATFORM_TABLES:
            path = Path(platform_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(table: pa.Table) -> Iterable[tuple]:
    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    sorted_table = table.sort_by(
        [
            (name, "ascending")
            for name in sorted(table.column_names, key=float_columns.__contains__)
        ]
    )
    tz_naive_columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in sorted_table
    )
    return zip(*(column.to_pylist() for column in tz_naive_columns), strict=True)


def _agree(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
