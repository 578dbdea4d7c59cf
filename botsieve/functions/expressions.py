"""Helpers for building column expressions as Spark SQL strings.

A SQL string takes one JVM call per expression, whereas chained ``Column`` methods take several per
operator. The strings can also be shared between the DataFrame reports and the named SQL statements.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def numeric_literal(value: float) -> str:
    """Return an integer literal if possible, else a double, to preserve predicate pushdown on integer columns."""
    return (
        f"{int(value)}L"
        if float(value).is_integer() and abs(value) < 2**53
        else double(value)
    )


def text(value: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append the given columns, or replace them in place where they exist."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def explode_records(records: Iterable[Mapping[str, object]]) -> str:
    """Return a SQL generator that emits one row per record. Each record maps column names to expressions."""
    structs = (
        ", ".join(f"{text(name)}, {sql}" for name, sql in record.items())
        for record in records
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns while preventing downstream filters from inlining their long expressions.

    Spark pushes a filter through a projection by inlining the expression into every comparison that uses
    it. A single-row generator blocks that pushdown. Filters on other columns are still pushed down.
    """
    return df.selectExpr("*", explode_records([expressions]))


def posexplode_columns(columns: Iterable[str]) -> str:
    """Return a SQL generator that unpivots columns to ``(series, value)`` rows; ``series`` is the column index."""
    values = ", ".join(f"CAST({column} AS DOUBLE)" for column in columns)
    return f"posexplode(array({values})) AS (series, value)"


def name_at(names: Iterable[str], position: str) -> str:
    """Return SQL that maps a zero-based index, such as one from :func:`posexplode_columns`, to its name."""
    return f"array({', '.join(map(text, names))})[{position}]"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for a comma-separated list of the names whose condition is true, in the given order."""
    name_exprs = ", ".join(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics as a local relation, which needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
