"""Streaming jobs for the account change feed. Each is initialized once from a snapshot with ``start_from``."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from botsieve.functions.expressions import create_local_df, with_columns
from botsieve.operators.changes import RECENCY_KEY, get_latest_updates
from botsieve.operators.cleaning import (
    STANDARD_CAPS,
    Caps,
    Medians,
    caps_to_settings,
    deduplicate_accounts,
    compute_exact_medians,
    normalize_missing_values,
)
from botsieve.operators.history import (
    build_initial_periods,
    build_snapshot_observations,
    build_tier_periods,
    build_update_observations,
)
from botsieve.operators.scoring import (
    IS_HIGH,
    aggregate_account_risk,
    clean_and_score,
    ensure_label_column,
)
from botsieve.sources import files
from botsieve.sources.incremental import KeyedTable, BatchKeys
from botsieve.sources.schemas import (
    METRIC_COLUMNS,
    RAW_ACCOUNTS_SCHEMA,
    to_ddl,
    scored_accounts,
)
from botsieve.sources.scratch import materialize, scratch_scope
from botsieve.sources.tables import write_table
from botsieve.streaming.job import StreamJob

_UPDATE_VERSION_SCHEMA = {"update_id": "bigint", "measured_at": "timestamp"}
_MEDIANS_DDL = to_ddl(dict.fromkeys(METRIC_COLUMNS, "double"))
_OBSERVATION_SCHEMA = {
    "user_id": "string",
    **_UPDATE_VERSION_SCHEMA,
    "state": "string",
    "risk_score": "double",
}
_QUEUE_ENTRY_SCHEMA = {
    "user_id": "string",
    "risk_score": "double",
    **_UPDATE_VERSION_SCHEMA,
    "in_starting_queue": "boolean",
}
_TIER_PERIOD_SCHEMA = {
    "user_id": "string",
    "period_no": "int",
    "state": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "opening_risk_score": "double",
}


class CurrentAccounts(StreamJob):
    """Maintain the current state of the raw account table.

    A deleted account leaves a tombstone with its deletion time, so that an older, late-arriving update
    cannot restore it.
    """

    remembers_ids = False

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._accounts = self._table(
            "accounts",
            {**RAW_ACCOUNTS_SCHEMA, **_UPDATE_VERSION_SCHEMA, "is_deleted": "boolean"},
            "user_id",
        )

    def start_from(self, raw_df: DataFrame) -> Self:
        """Initialize the table from the snapshot, unless it is already initialized."""
        self._accounts.start_with(
            _add_null_update_version(deduplicate_accounts(raw_df))
        )
        return self

    def apply(self, updates_df: DataFrame, batch_no: int) -> None:
        """Upsert one batch of updates. Batch numbers increase from 1."""
        self._accounts.upsert(
            normalize_missing_values(
                _get_newer_updates(updates_df, self._accounts, batch_no)
            ),
            batch_no,
        )

    def writers(self, updates_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"accounts": self._each_batch(updates_df, self.apply)}

    def result(self) -> DataFrame:
        return self._accounts.read().filter("NOT is_deleted").drop("is_deleted")


class FrozenMedianJob(StreamJob):
    """A job that scores updates with the snapshot's medians, so that no score depends on other updates."""

    def __init__(
        self, spark: SparkSession, folder: str, *, caps: Caps = STANDARD_CAPS, **options
    ):
        super().__init__(spark, folder, **options)
        self.caps = caps
        self._medians_path = files.join_path(folder, "medians")

    @cached_property
    def medians(self) -> Medians:
        """The persisted snapshot medians."""
        return (
            self.spark.read.schema(_MEDIANS_DDL)
            .parquet(self._medians_path)
            .first()
            .asDict()
        )

    def start_from(self, raw_df: DataFrame) -> Self:
        """Write the snapshot's medians and the job's initial tables, skipping any that already exist."""
        settings_path = files.join_path(self.folder, "_settings")
        settings = self._settings()
        deduped_df = deduplicate_accounts(raw_df)
        with scratch_scope():
            if not files.is_complete(self.spark, self._medians_path):
                deduped_df = materialize(deduped_df)
                self.medians = compute_exact_medians(deduped_df)
                files.write_text_file(self.spark, settings_path, settings)
                write_table(
                    create_local_df(
                        self.spark, [tuple(self.medians.values())], _MEDIANS_DDL
                    ),
                    self._medians_path,
                )
            elif files.read_text_file(self.spark, settings_path) != settings:
                raise ValueError(
                    f"{self.folder} holds scores under other rules or caps; start in a new folder"
                )
            self._start_tables(deduped_df)
        return self

    def _start_tables(self, deduped_df: DataFrame) -> None:
        """Initialize any job-specific tables from the deduplicated snapshot."""

    def _settings(self) -> str:
        return json.dumps(
            {"rules": self.rules.as_settings(), "caps": caps_to_settings(self.caps)},
            indent=2,
        )

    def _scored(self, accounts_df: DataFrame) -> DataFrame:
        return clean_and_score(accounts_df, self.medians, self.rules, self.caps)


class CurrentScores(FrozenMedianJob):
    """Maintain the scored table and the review queue by rescoring only changed accounts."""

    remembers_ids = False

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        schema = {**scored_accounts(self.rules.signals), **_UPDATE_VERSION_SCHEMA}
        self._scores = self._table(
            "scored", {**schema, "is_deleted": "boolean"}, "user_id"
        )
        self._queue = self._table("review_queue", schema, "user_id")

    def apply(self, updates_df: DataFrame, batch_no: int) -> None:
        """Rescore the accounts in one batch. Batch numbers increase from 1."""
        self._scores.upsert(
            self._scored(_get_newer_updates(updates_df, self._scores, batch_no)),
            batch_no,
        )
        rescored_df = self._scores.changes(batch_no)
        self._queue.upsert(
            rescored_df,
            batch_no,
            remove_if=f"is_deleted OR NOT {IS_HIGH}",
            cluster=False,
        )

    def writers(self, updates_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"scores": self._each_batch(updates_df, self.apply)}

    def result(self) -> DataFrame:
        return (
            self._scores.read()
            .filter("NOT is_deleted")
            .drop("is_deleted", "measured_at")
        )

    def queue(self) -> DataFrame:
        """Return the stored review queue: the High-tier rows of :meth:`result`."""
        return self._queue.read().drop("measured_at")

    def _start_tables(self, deduped_df: DataFrame) -> None:
        # Skip clustering: batches only look up earlier updates, so the initial rows are never read by key.
        self._scores.start_with(
            _add_null_update_version(self._scored(deduped_df)), cluster=False
        )
        self._queue.start_with(
            self._scores.read(before=1).filter(IS_HIGH), cluster=False
        )


class TierHistory(FrozenMedianJob):
    """Maintain each account's risk tier history as validity periods.

    All observations are retained, because a late update can split a period or merge two. Each batch
    recomputes the periods of the affected accounts and writes only those that changed.
    """

    remembers_ids = False

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._observations = self._table(
            "observations", _OBSERVATION_SCHEMA, "user_id", "update_id"
        )
        self._periods = self._table(
            "periods", _TIER_PERIOD_SCHEMA, "user_id", "period_no"
        )

    def apply(self, updates_df: DataFrame, batch_no: int) -> None:
        """Merge one batch of updates into the history. Batch numbers increase from 1."""
        self._observations.upsert(
            build_update_observations(self._scored(updates_df)), batch_no
        )
        batch_keys = BatchKeys(updates_df, "user_id")
        observations_df = materialize(self._observations.read(touched=batch_keys))
        self._periods.replace(
            self._periods.read(before=batch_no, touched=batch_keys),
            build_tier_periods(observations_df),
            batch_no,
        )

    def writers(self, updates_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"history": self._each_batch(updates_df, self.apply)}

    def result(self) -> DataFrame:
        return self._periods.read()

    def _start_tables(self, deduped_df: DataFrame) -> None:
        self._observations.start_with(
            build_snapshot_observations(self._scored(deduped_df), self.rules)
        )
        self._periods.start_with(
            build_initial_periods(self._observations.read(before=1))
        )


class ScoredLog(FrozenMedianJob):
    """Clean and score each incoming measurement, and append it exactly once to a Parquet table."""

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._path = files.join_path(folder, "scored_log")
        self._schema = {**_UPDATE_VERSION_SCHEMA, **scored_accounts(self.rules.signals)}

    def writers(self, updates_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        measurements_df = self._first_deliveries(
            updates_df.filter("NOT is_deleted"), "measured_at", "update_id"
        )
        scored_df = self._scored(measurements_df).select(*self._schema)
        return {
            "scored_log": scored_df.writeStream.format("parquet").option(
                "path", self._path
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._schema)).parquet(self._path)


class LiveReviewQueue(FrozenMedianJob):
    """Track accounts whose latest measurement scores High. The state store holds each account's latest update."""

    remembers_ids = False

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._starters = self._table(
            "starting_queue", {"user_id": "string", "risk_score": "double"}, "user_id"
        )
        self._queue = self._table("queue", _QUEUE_ENTRY_SCHEMA, "user_id")

    def writers(self, updates_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        scores_df = self._scored(updates_df).selectExpr(
            "user_id",
            *_UPDATE_VERSION_SCHEMA,
            "risk_score",
            f"NOT is_deleted AND {IS_HIGH} AS is_queued",
        )
        return {"queue": self._each_batch(get_latest_updates(scores_df), self._apply)}

    def result(self) -> DataFrame:
        return self._queue.read()

    def _apply(self, latest_df: DataFrame, batch_no: int) -> None:
        initial_queue_df = self._starters.read(touched=BatchKeys(latest_df, "user_id"))
        flagged_df = latest_df.join(
            initial_queue_df.selectExpr("user_id", "true AS in_starting_queue"),
            "user_id",
            "left",
        )
        self._queue.upsert(
            flagged_df.fillna({"in_starting_queue": False}),
            batch_no,
            remove_if="NOT is_queued",
        )

    def _start_tables(self, deduped_df: DataFrame) -> None:
        self._starters.start_with(
            aggregate_account_risk(self._scored(deduped_df).filter(IS_HIGH), self.rules)
        )
        self._queue.start_with(
            with_columns(
                _add_null_update_version(self._starters.read()),
                in_starting_queue="true",
            )
        )


def _add_null_update_version(snapshot_df: DataFrame) -> DataFrame:
    """Add a null update ID and timestamp to snapshot rows, so that any update supersedes them."""
    return with_columns(
        ensure_label_column(snapshot_df),
        update_id="NULL",
        measured_at="NULL",
        is_deleted="false",
    )


def _get_newer_updates(
    updates_df: DataFrame, table: KeyedTable, batch_no: int
) -> DataFrame:
    """Return each account's latest update, if it is newer than the stored version."""
    existing_df = table.read(
        before=batch_no,
        touched=BatchKeys(updates_df, "user_id"),
        values=list(_UPDATE_VERSION_SCHEMA),
        with_start=False,
    )
    applied_versions_df = existing_df.filter("update_id IS NOT NULL").selectExpr(
        "user_id", f"{RECENCY_KEY} AS applied"
    )
    return (
        get_latest_updates(updates_df)
        .join(applied_versions_df, "user_id", "left")
        .filter(f"applied IS NULL OR {RECENCY_KEY} > applied")
    )
