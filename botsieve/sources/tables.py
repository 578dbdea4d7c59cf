"""Read and write whole tables as Parquet or as CSV with a header.

By default, quoted CSV fields may contain line breaks, so each file is read by a single task. If the producer writes
one record per line, ``multiline=False`` lets Spark split large files. The mode never depends on file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from botsieve.functions.expressions import quote_identifier
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources import files, schemas
from botsieve.sources.schemas import Schema
from botsieve.sources.scratch import materialize

CSV = "csv"
PARQUET = "parquet"

# Standard quoting, no trimming and full precision, so that every value round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_ROWS_PER_FILE = 2_000_000
# Spark reads a quoted empty field as null unless nullValue is overridden. This is a Unicode noncharacter.
_SENTINEL_CHAR = "\uffff"
_PARQUET_MAGIC = b"PAR1"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def read_platform_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = schemas.to_ddl(schemas.PLATFORM_TABLES[name])
    return spark.read.schema(schema).parquet(files.join_path(folder, f"{name}.parquet"))


def read_raw_accounts(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read raw accounts. Counts not stored as integers are read as doubles to preserve fractions until cleaning."""
    df, is_csv = _load_table(spark, path, multiline)
    type_overrides = {
        field.name: "double"
        for field in df.schema
        if field.name in schemas.METRIC_COLUMNS
        and not isinstance(field.dataType, IntegralType)
    }
    return _conform_to_schema(
        df, {**schemas.RAW_ACCOUNTS_SCHEMA, **type_overrides}, is_csv, path
    )


def read_clean_accounts(
    spark: SparkSession, path: str, for_many_scans: bool = False, multiline: bool = True
) -> DataFrame:
    """Read the output of the cleaning job."""
    return read_table(
        spark, path, schemas.CLEAN_ACCOUNTS_SCHEMA, for_many_scans, multiline
    )


def read_scored_accounts(
    spark: SparkSession,
    path: str,
    rules: RuleSet = STANDARD_RULES,
    for_many_scans: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the scored table or the review queue."""
    return read_table(
        spark, path, schemas.scored_accounts(rules.signals), for_many_scans, multiline
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    for_many_scans: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a Parquet or CSV table, validate it against ``schema`` and cast it to the declared types.

    Columns are matched by name. The label column is optional, and extra columns follow the declared ones.
    ``for_many_scans`` eagerly materializes a CSV table to avoid parsing it on every scan.
    """
    df, is_csv = _load_table(spark, path, multiline)
    typed_df = _conform_to_schema(df, schema, is_csv, path)
    return materialize(typed_df) if is_csv and for_many_scans else typed_df


def validate_raw_values(spark: SparkSession, path: str, multiline: bool = True) -> None:
    """Check a raw CSV table's numeric columns for non-numeric values, which a header check cannot detect."""
    df, is_csv = _load_table(spark, path, multiline)
    if is_csv:
        numeric_columns = [
            name
            for name in (*schemas.METRIC_COLUMNS, schemas.LABEL_COLUMN)
            if name in df.columns
        ]
        invalid_counts_df = df.selectExpr(
            *(
                f"count_if({c} <> '' AND try_cast({c} AS DOUBLE) IS NULL)"
                for c in numeric_columns
            )
        )
        if invalid_columns := [
            name
            for name, count in zip(
                numeric_columns, invalid_counts_df.first(), strict=True
            )
            if count
        ]:
            raise SchemaError(
                f"{path} has text that is not a number in: {', '.join(invalid_columns)}"
            )


def detect_table_format(spark: SparkSession, path: str) -> str:
    """Detect whether the file or folder contains Parquet or CSV."""
    return (
        PARQUET
        if files.read_leading_bytes(spark, path, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
        else CSV
    )


def write_table(df: DataFrame, path: str, file_format: str = PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Sorted input stays sorted across files in file-name order."""
    spark = df.sparkSession
    _require_replaceable(spark, path)
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    if file_format == PARQUET:
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if file_format == CSV:
        writer.options(
            **_CSV_DIALECT, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(path)
        return _build_csv_reader(spark, path).schema(df.schema).csv(path)
    raise ValueError(f"Unknown file format {file_format!r}; use {CSV!r} or {PARQUET!r}")


def require_no_path_overlap(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise if writing to any output path would overwrite the job's input."""
    for output_path in output_paths:
        if files.contains_path(spark, output_path, input_path):
            raise ValueError(
                f"Writing {output_path} would replace the input {input_path}"
            )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Allow overwriting only previous Spark output, so that a mistyped path cannot delete unrelated files."""
    if files.is_complete(spark, path):
        return
    if any(
        not name.startswith(("part-", ".part-", "_temporary", "._SUCCESS"))
        for name in files.list_folder(spark, path)
    ):
        raise ValueError(
            f"{path} holds something other than a table written by Spark, and will not be replaced"
        )


def _load_table(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[DataFrame, bool]:
    """Load the table without casting and return ``(df, is_csv)``. CSV columns are read as strings."""
    if files.exists(
        spark, files.join_path(path, "_temporary")
    ) and not files.is_complete(spark, path):
        raise ValueError(
            f"{path} is still being written, or the job that wrote it stopped halfway"
        )
    if detect_table_format(spark, path) == PARQUET:
        return spark.read.parquet(path), False
    return _build_csv_reader(spark, path, multiline).csv(path), True


def _build_csv_reader(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrameReader:
    """Build a strict reader for CSV files with the same header. Spark-written part files never need splitting."""
    reader = spark.read.options(
        **_CSV_DIALECT, mode="FAILFAST", enforceSchema=False, nullValue=_SENTINEL_CHAR
    )
    if files.is_complete(spark, path):
        return reader.options(multiLine=True, lineSep="\n")
    return reader.options(multiLine=multiline)


def _conform_to_schema(
    df: DataFrame, schema: Schema, is_csv: bool, path: str
) -> DataFrame:
    if is_csv and files.is_complete(df.sparkSession, path):
        # Spark-written values are in canonical form, and the CSV parser converts them three times as fast as casts.
        header_ddl = ", ".join(
            f"{quote_identifier(name)} {schema.get(name, 'string')}"
            for name in df.columns
        )
        df = _build_csv_reader(df.sparkSession, path).schema(header_ddl).csv(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [
        name
        for name in schema
        if name not in actual_types and name != schemas.LABEL_COLUMN
    ]
    if missing_columns:
        raise SchemaError(
            f"{path} lacks required columns: {', '.join(missing_columns)}"
        )
    expected_types = {
        name: sql_type for name, sql_type in schema.items() if name in actual_types
    }
    type_mismatches = [
        f"{name} is {actual_types[name].simpleString()}, not {sql_type}"
        for name, sql_type in expected_types.items()
        if not is_csv and not _is_convertible(actual_types[name], sql_type)
    ]
    if type_mismatches:
        raise SchemaError(
            f"{path} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )
    return df.selectExpr(
        *(
            f"{_build_cast_expr(quote_identifier(name), actual_types[name], sql_type)} AS {quote_identifier(name)}"
            for name, sql_type in expected_types.items()
        ),
        *(
            quote_identifier(name)
            for name in actual_types
            if name not in expected_types
        ),
    )


def _is_convertible(source_type: DataType, target_type: str) -> bool:
    return source_type.simpleString() == target_type or (
        isinstance(source_type, NumericType)
        and target_type in ("int", "bigint", "double")
    )


def _build_cast_expr(column: str, source_type: DataType, target_type: str) -> str:
    if source_type.simpleString() == target_type:
        return column
    value = (
        f"IF({column} = '', NULL, {column})"
        if isinstance(source_type, StringType)
        else column
    )
    if target_type in ("int", "bigint"):
        # Other tools write integers as "2.0" and missing values as NaN.
        return f"coalesce(try_cast({value} AS {target_type}), CAST(nanvl(CAST({value} AS DOUBLE), NULL) AS {target_type}))"
    return f"CAST({value} AS {target_type})"
