"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and gives the optimizer column pruning and true
sizes. Each application makes one folder of its own there, which is removed when it exits.
"""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import aliased_columns
from botsieve.functions.skew import get_shuffle_partitions
from botsieve.sources.files import join_path, resolve_hadoop_path

_ROWS_PER_FILE = 500_000
_MAX_FILE_COUNT_RATIO = 16

_session_scratch_dirs: WeakKeyDictionary = WeakKeyDictionary()
_session_scratch_dirs_lock = threading.Lock()
_tables_in_scope: ContextVar[list[ScratchTable]] = ContextVar("tables_in_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    with _session_scratch_dirs_lock:
        if spark.sparkContext not in _session_scratch_dirs:
            _session_scratch_dirs[spark.sparkContext] = _create_scratch_dir(spark)
        return join_path(
            _session_scratch_dirs[spark.sparkContext], f"{prefix}-{uuid.uuid4().hex}"
        )


class ScratchTable:
    """A DataFrame materialized as Parquet, with the results of any requested aggregations in ``figures``."""

    def __init__(
        self,
        df: DataFrame,
        read_session: SparkSession | None = None,
        /,
        **agg_exprs: str,
    ):
        self._spark = read_session or df.sparkSession
        self.path = new_scratch_path(self._spark, "table")
        _tables_in_scope.get([]).append(self)
        df.write.parquet(self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)
        # An Observation would avoid this column-pruned scan, but in Spark 4.1 it makes the session
        # non-serializable, which breaks every MLlib model fitted in that session afterwards.
        self.figures = (
            self.rows.agg(*aliased_columns(**agg_exprs)).collect()[0].asDict()
            if agg_exprs
            else {}
        )

    def discard(self) -> None:
        """Delete the table to free space early. Iterative jobs call this once the next state is safely written."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table, so that a plan can reuse it without recomputation."""
    return ScratchTable(df).rows


def compact_partitions(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition based on ``estimated_rows`` if the shuffle partition count would produce many small files.

    Upstream stages keep their full parallelism, and a table large enough to fill its files is not reshuffled.
    """
    num_files = max(2, math.ceil(estimated_rows / _ROWS_PER_FILE))
    return (
        df.repartition(num_files)
        if get_shuffle_partitions(df.sparkSession) > _MAX_FILE_COUNT_RATIO * num_files
        else df
    )


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read several tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate in long-running jobs.

    Yields the list of tracked tables. Remove a table from the list to keep it.
    """
    tables: list[ScratchTable] = []
    token = _tables_in_scope.set(tables)
    try:
        yield tables
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            table.discard()


def _create_scratch_dir(spark: SparkSession) -> str:
    scratch_dir = join_path(get_checkpoint_dir(spark), f"botsieve-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="botsieve-"))
    return sc.getCheckpointDir()
