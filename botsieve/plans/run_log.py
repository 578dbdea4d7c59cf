"""Logging for job run metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("botsieve")

_MAX_LOGGED_ROWS = 100


def log_report(title: str, report_df: DataFrame) -> DataFrame:
    """Log a report's first rows and return the full report. Short reports are computed only once."""
    head = report_df.limit(_MAX_LOGGED_ROWS + 1).toArrow()
    for row in head.to_pylist()[:_MAX_LOGGED_ROWS]:
        log.info(
            "%s: %s", title, ", ".join(f"{name}={value}" for name, value in row.items())
        )
    if head.num_rows > _MAX_LOGGED_ROWS:
        log.info("%s: further rows are not logged", title)
        return report_df
    return report_df.sparkSession.createDataFrame(head, report_df.schema)
