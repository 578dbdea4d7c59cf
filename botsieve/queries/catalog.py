"""Look up queries by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from botsieve.queries import (
    accounts,
    activity,
    changes,
    graph,
    models,
    reports,
    steps,
    streams,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (accounts, steps, reports, tuning, changes, activity, streams, graph, models)
_SQL_FOLDER = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name. The first line of each query's docstring describes its result."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(name: str) -> str | None:
    """Return the DuckDB SQL that computes a query's expected result, or ``None`` if it has no SQL equivalent.

    The statements are stored in ``sql/`` and run against the platform tables. A ``{name}`` placeholder expands
    to a subquery containing another statement or a shared fragment from ``sql/parts/``.
    """
    return _load_statement(name) if (_SQL_FOLDER / f"{name}.sql").is_file() else None


def _load_statement(name: str) -> str:
    statement_path = _SQL_FOLDER / f"{name}.sql"
    fragment_path = _SQL_FOLDER / "parts" / f"{name}.sql"
    sql = (statement_path if statement_path.is_file() else fragment_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{_load_statement(match[1])})", sql
    )
