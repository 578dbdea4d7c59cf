"""Streaming sources that monitor a landing directory or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import with_columns
from botsieve.sources import files
from botsieve.sources.schemas import Schema, to_ddl
from botsieve.sources.scratch import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def replay_feed(feed: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a stored feed for backfills, in roughly equal micro-batches ordered by ``received_at``.

    Every row is emitted unchanged, including duplicates.
    """
    spark = feed.sparkSession
    quantiles = ", ".join(f"{n / batches}D" for n in range(1, batches + 1))
    upper_bounds = (
        feed.selectExpr(
            f"percentile_approx(unix_micros(received_at), array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    bucket_terms = (
        f"IF(received_at > timestamp_micros({bound}), 1, 0)"
        for bound in upper_bounds[:-1]
    )
    landing_path = new_scratch_path(spark, "feed")
    with_columns(feed, batch_no=" + ".join(["0", *bucket_terms])).write.partitionBy(
        "batch_no"
    ).parquet(landing_path)
    # Backdate each partition, because the file source reads files in modification time order.
    partition_ages = {
        files.join_path(landing_path, f"batch_no={n}"): 10 * (batches - n)
        for n in range(batches)
    }
    file_count = sum(
        files.backdate_files(spark, folder, seconds)
        for folder, seconds in partition_ages.items()
    )
    pattern = files.join_path(landing_path, "batch_no=*", "*.parquet")
    return read_parquet_stream(
        spark, pattern, dict(feed.dtypes), math.ceil(file_count / batches)
    )
