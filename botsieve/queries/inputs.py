"""Access to the platform's source tables and the derived tables shared by many queries."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import run_concurrently
from botsieve.functions.skew import get_shuffle_partitions
from botsieve.operators.cleaning import (
    Medians,
    clean_with_medians,
    deduplicate_accounts,
    compute_exact_medians,
    compute_imputation_medians,
)
from botsieve.operators.scoring import score_accounts, clean_and_score
from botsieve.sources import files
from botsieve.sources.scratch import ScratchTable, materialize
from botsieve.sources.tables import read_platform_table
from botsieve.streaming.accounts import CurrentAccounts, FrozenMedianJob
from botsieve.streaming.feeds import replay_feed

_FEED_BYTES_PER_STATE_PARTITION = 4 << 20
_MIN_STATE_PARTITIONS = 4


@dataclass
class PlatformTables:
    """Per-query accessor for the tables in ``folder``. Derived tables are computed lazily, at most once."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_platform_table(self.spark, self.folder, table_name)

    def path_of(self, table_name: str) -> str:
        """Return the path of the named table."""
        return files.join_path(self.folder, f"{table_name}.parquet")

    @cached_property
    def account_count(self) -> int:
        """The number of distinct accounts in the snapshot."""
        return self["raw_users"].select("user_id").distinct().count()

    @cached_property
    def distinct(self) -> DataFrame:
        """The deduplicated snapshot."""
        return materialize(deduplicate_accounts(self["raw_users"]))

    @cached_property
    def medians(self) -> Medians:
        """The exact medians of the metrics that have missing values in the snapshot."""
        return compute_imputation_medians(self.distinct)

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned snapshot."""
        return clean_with_medians(self.distinct, self.medians)

    @cached_property
    def scored(self) -> DataFrame:
        """The snapshot scored with the standard rules."""
        return score_accounts(self.clean)

    @cached_property
    def stored_scores(self) -> ScratchTable:
        """The scored snapshot as a scratch table, for jobs that read their input from storage."""
        return ScratchTable(self.scored)

    @cached_property
    def scored_updates(self) -> DataFrame:
        """The change feed, imputed with the snapshot's medians and scored."""
        cached_medians = {
            name: median for name, median in self.medians.items() if median is not None
        }
        remaining_medians = compute_exact_medians(
            self.distinct, [name for name in self.medians if name not in cached_medians]
        )
        return clean_and_score(
            self["user_updates"], {**remaining_medians, **cached_medians}
        )

    def replayed(self, feed: str, without: tuple[str, ...] = ()) -> DataFrame:
        """Replay a feed as a stream in arrival order, dropping the unused columns listed in ``without``."""
        return replay_feed(self[feed].drop(*without))

    def after_updates(self, job: CurrentAccounts | FrozenMedianJob) -> DataFrame:
        """Bootstrap the job from the snapshot, process the full change feed and return the resulting table."""
        _, updates_df = run_concurrently(
            self.spark,
            lambda: job.start_from(self["raw_users"]),
            lambda: self.replayed("user_updates"),
        )
        return job.catch_up(updates_df).result()

    def state_partitions(self, feed: str) -> int:
        """Return a state partition count based on feed size, since even empty state stores add overhead to each batch."""
        num_partitions = math.ceil(
            files.size_in_bytes(self.spark, self.path_of(feed))
            / _FEED_BYTES_PER_STATE_PARTITION
        )
        return min(
            max(num_partitions, _MIN_STATE_PARTITIONS),
            get_shuffle_partitions(self.spark),
        )
