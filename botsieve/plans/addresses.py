"""Write the daily sketches used to estimate distinct accounts per IP address over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsieve.operators.addresses import build_daily_ip_sketches


def run_address_sketching(logins: DataFrame, path: str) -> DataFrame:
    """Write sketches for each day in ``logins`` and return the full sketch table.

    The table is partitioned by day and written with dynamic partition overwrite, so ``logins`` must contain
    complete days: the new day and any earlier days with late-arriving logins. Date range queries read only
    the matching partitions.
    """
    sketches = build_daily_ip_sketches(logins)
    (
        sketches.hint("rebalance", "login_date")
        .write.partitionBy("login_date")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    return logins.sparkSession.read.schema(sketches.schema).parquet(path)
