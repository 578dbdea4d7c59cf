"""Base class for streaming jobs: checkpointing, state store settings and exactly-once micro-batch processing."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.functions.clock import micros_between
from botsieve.operators.deliveries import LATENESS_LIMIT
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.session import session_settings
from botsieve.sources.files import join_path
from botsieve.sources.incremental import BatchLog, KeyedTable
from botsieve.sources.schemas import Schema
from botsieve.sources.scratch import ScratchTable, scratch_scope

# RocksDB keeps growing state on disk, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def is_within_lateness_limit(event_time: str) -> str:
    """Return a SQL predicate for events received within the lateness limit, independent of read order."""
    return f"{micros_between(event_time, 'received_at')} <= {LATENESS_LIMIT}"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``folder`` and resumes from them on restart.

    By default, Spark keeps every ID in state, so results are exact even with late or duplicate events.
    If a feed guarantees a maximum delivery delay, such as ``"10 days"``, pass it as ``horizon`` to set a
    watermark: state is evicted that long after its event time, and later arrivals are dropped. Jobs that keep
    no IDs in state reject ``horizon``. ``state_partitions`` sets the number of state store partitions, which
    is fixed on the first run. ``rules`` are used for account scoring and risk tier lookups.
    """

    remembers_ids = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        rules: RuleSet = STANDARD_RULES,
        horizon: str | None = None,
        state_partitions: int | None = None,
    ):
        if horizon and not self.remembers_ids:
            raise ValueError(
                f"{type(self).__name__} keeps no state that a horizon could bound"
            )
        self.spark = spark
        self.folder = str(folder)
        self.rules = rules
        self.horizon = horizon
        self.state_partitions = state_partitions
        self._tables: list[KeyedTable] = []

    @abstractmethod
    def writers(self, *streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval ``every``, or with ``availableNow`` if it is omitted."""
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers(*streams)
        # Each query keeps its own copy of the session settings it started with.
        with _query_start_lock, session_settings(self.spark, settings):
            return [
                writer.option(
                    "checkpointLocation", join_path(self.folder, "_checkpoints", name)
                )
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def superseded_folders(self) -> list[str]:
        """List old table versions that a retention policy may delete. The job itself deletes nothing."""
        return [
            folder for table in self._tables for folder in table.superseded_folders()
        ]

    def _table(
        self, name: str, schema: Schema, *keys: str, timed_by: str | None = None
    ) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, join_path(self.folder, name), schema, keys, timed_by)
        )
        return self._tables[-1]

    def _log(self, name: str, schema: Schema) -> BatchLog:
        return BatchLog(self.spark, join_path(self.folder, name), schema)

    def _within_horizon(self, stream: DataFrame, event_time: str) -> DataFrame:
        return (
            stream.withWatermark(event_time, self.horizon) if self.horizon else stream
        )

    def _first_deliveries(
        self, stream: DataFrame, event_time: str, *id_columns: str
    ) -> DataFrame:
        return self._within_horizon(stream, event_time).dropDuplicates(
            [*id_columns, event_time]
        )

    def _each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` with each non-empty micro-batch and its 1-based number.

        The batch is materialized first. This commits the stream's state even if ``process_batch`` skips an
        already applied batch, and lets ``process_batch`` read it several times with adaptive query execution.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                staged_batch = ScratchTable(batch_df, self.spark)
                if not staged_batch.rows.isEmpty():
                    process_batch(staged_batch.rows, batch_id + 1)

        return stream.writeStream.outputMode("update").foreachBatch(handle_batch)
