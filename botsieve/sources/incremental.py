"""Incremental Parquet tables that apply each numbered batch exactly once, without rewriting existing data.

Each batch is stored in its own folder and is committed only when Spark marks it complete. Replaying a committed
batch is a no-op, and a partially written batch is invisible until it is rewritten. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import (
    aliased_columns,
    create_local_df,
    union_all,
    with_columns,
)
from botsieve.sources import files
from botsieve.sources.schemas import Schema, to_ddl
from botsieve.sources.scratch import ScratchTable
from botsieve.sources.tables import write_table

_NUM_KEY_BUCKETS = 1 << 16
# For a batch with more keys than this, filtering by bucket would skip almost no data.
_MAX_FILTER_BUCKETS = 1024
_COMPACTION_LEVELS = 3


class BatchLog:
    """An append-only table. Any Parquet reader sees it as partitioned by ``batch_no``."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = str(path)
        self.schema = schema

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return files.is_complete(self.spark, self.folder(batch_no))

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Write the rows as the given batch, unless it is already committed."""
        if not self.has(batch_no):
            cast_exprs = (
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.schema.items()
            )
            write_table(df.selectExpr(*cast_exprs), self.folder(batch_no))

    def batches(self, after: int = -1, before: int | None = None) -> list[int]:
        """Return the committed batch numbers strictly between ``after`` and ``before``, in ascending order."""
        partitions = (
            name.partition("=")
            for name in files.list_complete_subfolders(self.spark, self.path)
        )
        batch_nos = sorted(
            int(value) for column, _, value in partitions if column == "batch_no"
        )
        return [
            batch_no
            for batch_no in batch_nos
            if after < batch_no and (before is None or batch_no < before)
        ]

    def read(self, batch_nos: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_nos is None else batch_nos
        ).drop("batch_no")

    def read_numbered(self, batch_nos: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` partition column."""
        schema = to_ddl({**self.schema, "batch_no": "bigint"})
        if not batch_nos:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, batch_nos))
        )

    def folder(self, batch_no: int) -> str:
        """Return the partition path of a batch."""
        return files.join_path(self.path, f"batch_no={batch_no}")


class BatchKeys:
    """The distinct values of a key column in a batch, used to filter reads of a :class:`KeyedTable`."""

    def __init__(self, batch_df: DataFrame, key: str):
        self._key = key
        self._values = ScratchTable(batch_df.select(key).distinct())
        self._parts = [
            bucket
            for (bucket,) in self._values.rows.selectExpr(_key_bucket_sql(key)).take(
                _MAX_FILTER_BUCKETS + 1
            )
        ]

    def among(self, df: DataFrame) -> DataFrame:
        """Filter stored rows to these keys. Spark knows the key table's size and broadcasts it if it is small."""
        if 0 < len(self._parts) <= _MAX_FILTER_BUCKETS:
            df = df.filter(
                f"key_part IN ({', '.join(map(str, self._parts))}) OR key_part IS NULL"
            )
        return df.join(self._values.rows, self._key, "left_semi")


class KeyedTable:
    """A merge-on-read table with upserts and deletes, stored as a full snapshot plus subsequent deltas.

    Each batch writes only its changes. Every ``compact_after`` deltas on one level are compacted into a single
    delta on the next, which limits the number of folders to read. A new snapshot is written only when the deltas
    reach ``rewrite_share`` of the current snapshot's row count. The initial snapshot may contain duplicate keys;
    a change replaces all rows for its key.

    Rows are clustered by a hash of the first key and by the optional timestamp column ``timed_by``, so that
    reads of a few keys or of recent rows skip most data. A key's timestamp must never decrease.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        timed_by: str | None = None,
        compact_after: int = 16,
        rewrite_share: float = 0.25,
    ):
        self.keys, self.columns = list(keys), list(schema)
        self.compact_after = compact_after
        self.rewrite_share = rewrite_share
        # Also store the time as epoch microseconds, since Parquet keeps no statistics for Spark's default timestamps.
        self._layout = {"micros": f"unix_micros({timed_by})"} if timed_by else {}
        self._layout["key_part"] = _key_bucket_sql(self.keys[0])
        storage_schema = {**schema, **dict.fromkeys(self._layout, "bigint")}
        self._copies = BatchLog(spark, files.join_path(path, "full"), storage_schema)
        self._levels = [
            BatchLog(
                spark,
                files.join_path(path, name),
                {**storage_schema, "is_removal": "boolean"},
            )
            for name in (
                "changes",
                *(f"merged_{level + 1}" for level in range(_COMPACTION_LEVELS)),
            )
        ]

    def start_with(self, df: DataFrame, cluster: bool = True) -> None:
        """Write the initial snapshot as batch 0, unless it is already committed.

        ``cluster`` costs a shuffle and a sort, which is only worthwhile if rows are looked up by key or time.
        """
        self._copies.append(
            self._clustered(df) if cluster else self._with_layout(df), 0
        )

    def read(
        self,
        before: int | None = None,
        touched: BatchKeys | None = None,
        since: int | None = None,
        *,
        values: Sequence[str] | None = None,
        with_start: bool = True,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``.

        ``touched`` filters by key, ``since`` sets an inclusive lower time bound in epoch microseconds, and
        ``values`` selects the non-key columns. All are applied to the snapshot and deltas before merging.
        ``with_start=False`` skips batch 0, but a later snapshot is still read, including any initial rows in it.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            df = (
                df
                if since is None
                else df.filter(f"micros >= {since} OR micros IS NULL")
            )
            return touched.among(df) if touched else df

        columns = self.columns if values is None else [*self.keys, *values]
        snapshot_batch_nos, pending_deltas = self._parts(before)
        if snapshot_batch_nos == [0] and not with_start:
            snapshot_batch_nos = []
        snapshot_df = apply_filters(self._copies.read(snapshot_batch_nos)).select(
            columns
        )
        if not pending_deltas:
            return snapshot_df
        changes_df = apply_filters(
            union_all(
                level.read_numbered(batch_nos)
                for level, batch_nos in pending_deltas.items()
            )
        )
        changes_df = changes_df.select(*columns, "is_removal", "batch_no")
        latest_df = (
            self._latest(changes_df)
            if sum(map(len, pending_deltas.values())) > 1
            else changes_df
        )
        upserts_df = latest_df.filter("NOT is_removal").select(columns)
        if not snapshot_batch_nos:
            return upserts_df
        return upserts_df.unionByName(
            snapshot_df.join(changes_df.select(self.keys), self.keys, "left_anti")
        )

    def changes(self, batch_no: int) -> DataFrame:
        """Return the changes of a committed batch, including ``is_removal``, to keep a derived table in sync."""
        return self._levels[0].read([batch_no]).drop(*self._layout)

    def upsert(
        self,
        df: DataFrame,
        batch_no: int,
        remove_if: str = "false",
        cluster: bool = True,
    ) -> None:
        """Apply a batch with one row per key, deleting keys where ``remove_if`` is true and upserting the rest.

        There is no need to ``cluster`` the :meth:`changes` of a table that is clustered in the same way.
        """
        changes_df = with_columns(df, is_removal=remove_if)
        self._levels[0].append(
            self._clustered(changes_df) if cluster else self._with_layout(changes_df),
            batch_no,
        )
        for level, next_level in pairwise(self._levels):
            snapshot_batch_nos, pending_deltas = self._parts(batch_no + 1)
            if len(pending_deltas.get(level, ())) < self.compact_after:
                return
            delta_row_count = union_all(
                log.read(batch_nos) for log, batch_nos in pending_deltas.items()
            ).count()
            if (
                delta_row_count
                >= self.rewrite_share * self._copies.read(snapshot_batch_nos).count()
            ):
                self._copies.append(
                    self._clustered(self.read(before=batch_no + 1)), batch_no
                )
            else:
                next_level.append(
                    self._clustered(
                        self._latest(level.read_numbered(pending_deltas[level]))
                    ),
                    batch_no,
                )

    def replace(self, old: DataFrame, new: DataFrame, batch_no: int) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        struct_expr = f"struct({', '.join(self.columns)})"
        joined_df = old.selectExpr(*self.keys, f"{struct_expr} AS old").join(
            new.selectExpr(*self.keys, f"{struct_expr} AS new"), self.keys, "full"
        )
        diff_df = joined_df.filter("NOT old <=> new").selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS is_gone"
        )
        self.upsert(diff_df.select("row.*", "is_gone"), batch_no, remove_if="is_gone")

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed for reads or batch replay, which a retention policy can delete."""
        last_batch_no = max(self._levels[0].batches(), default=0)
        snapshot_batch_nos, pending_deltas = self._parts(before=last_batch_no)
        required_batches = {self._copies: snapshot_batch_nos, **pending_deltas}
        return [
            log.folder(batch_no)
            for log in (self._copies, *self._levels)
            for batch_no in log.batches(before=last_batch_no)
            if batch_no not in required_batches.get(log, ())
        ]

    def _parts(self, before: int | None) -> tuple[list[int], dict[BatchLog, list[int]]]:
        """Return the batch numbers of the latest snapshot, if any, and of each level's deltas awaiting compaction."""
        snapshot_batch_nos = self._copies.batches(before=before)[-1:]
        pending_deltas = {}
        compacted_through = max(snapshot_batch_nos, default=-1)
        for level in reversed(self._levels):
            if batch_nos := level.batches(after=compacted_through, before=before):
                pending_deltas[level], compacted_through = batch_nos, batch_nos[-1]
        return snapshot_batch_nos, pending_deltas

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(*self.keys)
            .agg(*aliased_columns(row="max_by(struct(*), batch_no)"))
            .select("row.*")
        )

    def _with_layout(self, df: DataFrame) -> DataFrame:
        return with_columns(df, **self._layout)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return (
            self._with_layout(df)
            .hint("rebalance", "key_part")
            .sortWithinPartitions(*self._layout)
        )


def _key_bucket_sql(key: str) -> str:
    return f"pmod(xxhash64({key}), {_NUM_KEY_BUCKETS})"
