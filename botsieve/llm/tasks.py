"""Helpers for running vectorized code in Spark tasks, one bounded block of rows at a time."""

from __future__ import annotations

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.llm.arrays import bounded_slices
from botsieve.sources.files import resolve_hadoop_path
from botsieve.sources.scratch import new_scratch_path

BLOCK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_shipped_sessions: WeakSet = WeakSet()
_shipping_lock = threading.Lock()


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema_ddl: str,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns declared in ``schema_ddl``, replacing any with the same names.

    ``compute`` receives one Arrow array per input and returns the values of each output column. The first input
    must be text, and each call receives at most ``block_bytes`` of it, or a single longer text. Other columns
    stay in the JVM.
    """
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in bounded_slices(batch.field(0), block_bytes):
                yield _to_record_batch(
                    compute(*batch[block].flatten()), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    return with_struct_fields(df, arrow_udf(run, schema)(input_struct))


def with_struct_fields(
    df: DataFrame, struct_column: Column, beside: str = "*"
) -> DataFrame:
    """Select the ``beside`` columns and append a struct's fields, replacing any columns with the same names.

    The struct is expanded by a generator expression, so downstream filters do not recompute it.
    """
    temp_name = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select(beside, struct_column.alias(temp_name))
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", inline(array(temp_name)))
        .drop(temp_name)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition's Arrow batches to new rows. ``transform`` yields the values of each output column."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def iter_query_blocks(queries: DataFrame, max_size: int) -> Iterator[list[Row]]:
    """Yield blocks of rows whose ``size`` column sums to at most ``max_size``, so they are safe to broadcast.

    An oversized row gets its own block, and an empty table yields one empty block. Blocks are fetched lazily.
    """
    total_size = queries.agg(F.sum("size")).first()[0] or 1
    block, block_size = [], 0
    for row in queries.repartition(math.ceil(total_size / max_size)).toLocalIterator():
        if block and block_size + row["size"] > max_size:
            yield block
            block, block_size = [], 0
        block.append(row)
        block_size += row["size"]
    yield block


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the workers, and limit the Arrow batch size unless the session already sets it.

    The JVM, its send buffer and the Python worker all hold a batch at the same time, and all of it is off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers.

    Skipped if the library was loaded from an archive, since it was then submitted with the job.
    """
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        if spark.sparkContext in _shipped_sessions or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_sessions.add(spark.sparkContext)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
