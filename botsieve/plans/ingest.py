"""Ingest delivered CSV files into a typed raw table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import run_concurrently
from botsieve.functions.expressions import aliased_columns
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.plans.run_log import log_report
from botsieve.sources.deliveries import (
    get_accepted_records,
    validate_records,
    read_lines,
    get_rejected_records,
)
from botsieve.sources.files import join_path
from botsieve.sources.incremental import BatchLog
from botsieve.sources.schemas import METRIC_COLUMNS, RAW_ACCOUNTS_SCHEMA
from botsieve.sources.scratch import materialize, scratch_scope

_POSITION_SCHEMA = {"file_name": "string", "line_no": "bigint"}
_COUNT_EXPRESSIONS = {
    "records": "count(line_no)",
    "accepted": "count(line_no) - count(reason)",
    "rejected": "count(reason)",
}

_ACCEPTED_SCHEMA = {
    **_POSITION_SCHEMA,
    **RAW_ACCOUNTS_SCHEMA,
    **dict.fromkeys(METRIC_COLUMNS, "double"),
}
_REJECTED_SCHEMA = {**_POSITION_SCHEMA, "reason": "string", "line_text": "string"}
_MANIFEST_SCHEMA = {
    "file_name": "string",
    **dict.fromkeys(_COUNT_EXPRESSIONS, "bigint"),
}


class IngestStore:
    """Store for the accepted and rejected records of every file loaded into ``folder``.

    Each load appends its records, then commits by appending its file manifest. Readers get each file's records
    from the latest committed load that lists it. Reloading a file therefore replaces its accepted and rejected
    rows atomically, and an interrupted load has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._accepted = BatchLog(
            spark, join_path(folder, "accepted"), _ACCEPTED_SCHEMA
        )
        self._quarantine = BatchLog(
            spark, join_path(folder, "quarantine"), _REJECTED_SCHEMA
        )
        self._loads = BatchLog(spark, join_path(folder, "loads"), _MANIFEST_SCHEMA)

    def load_files(self, path: str) -> DataFrame:
        """Load a CSV file or a folder of CSV files, and return the total, accepted and rejected counts per file.

        Zero-byte files are treated as failed transfers and ignored. To remove a file's rows, deliver a
        header-only version of it.
        """
        with scratch_scope():
            return self.load_lines(read_lines(self.spark, path))

    def load_lines(self, lines_df: DataFrame) -> DataFrame:
        """Load files given as rows of ``file_name``, ``line_no`` and ``line_text``, like :meth:`load_files`."""
        batch_no = 1 + max([0, *self._accepted.batches(), *self._quarantine.batches()])
        with scratch_scope():
            validated_df = materialize(validate_records(lines_df))
            run_concurrently(
                self.spark,
                lambda: self._accepted.append(
                    get_accepted_records(validated_df), batch_no
                ),
                lambda: self._quarantine.append(
                    get_rejected_records(validated_df), batch_no
                ),
            )
            delivered_df = (
                lines_df.select("file_name")
                .distinct()
                .unionByName(validated_df, allowMissingColumns=True)
            )
            self._loads.append(
                delivered_df.groupBy("file_name").agg(
                    *aliased_columns(**_COUNT_EXPRESSIONS)
                ),
                batch_no,
            )
        return log_report("loaded", self._loads.read([batch_no]))

    def accepted(self) -> DataFrame:
        """Return the typed records with their source file name and line number."""
        return self._current(self._accepted)

    def raw_accounts(self) -> DataFrame:
        """Return the typed records as a raw account table for the cleaning job."""
        return self.accepted().drop(*_POSITION_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their file name, line number and rejection reason."""
        return self._current(self._quarantine)

    def _current(self, batch_log: BatchLog) -> DataFrame:
        committed_batches = self._loads.batches()
        if len(committed_batches) <= 1:
            return batch_log.read(committed_batches)
        latest_df = (
            self._loads.read_numbered(committed_batches)
            .groupBy("file_name")
            .agg(*aliased_columns(batch_no="max(batch_no)"))
        )
        df = batch_log.read_numbered(committed_batches)
        return (
            SkewAwareGrouping.of(df, "file_name", "batch_no")
            .join(df, latest_df, "left_semi")
            .select(*batch_log.schema)
        )
