"""Parse and validate third-party account CSV files. Each has its own header, and any line may be malformed.

Spark's CSV reader applies one header to all files and tolerates invalid quoting, so records are validated
here line by line with regular expressions. Multiline records are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import (
    with_columns_no_pushdown,
    aliased_columns,
    text,
    with_columns,
)
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.sources.schemas import LABEL_COLUMN, METRIC_COLUMNS, RAW_ACCOUNTS_SCHEMA
from botsieve.sources.scratch import materialize

# Possessive quantifiers never backtrack, so very long fields match in linear time without a stack overflow.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_BARE_TEXT = '[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf'\G"?((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?,'
_OPTIONAL_NUMBER_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?|NaN)?"
_MEASURES_PATTERN = rf"\A{','.join([_OPTIONAL_NUMBER_PATTERN] * len(METRIC_COLUMNS))}\z"
_OPTIONAL_LABEL_PATTERN = r"\A(?:|NaN|(?:-?0++|0*+1)(?:\.0++)?)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of the files in a folder, as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in splits. A line's number is its position within its split plus the line count
    of the preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        )
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(*aliased_columns(size="count(*)", last="max(position)"))
        .selectExpr(
            "file_name",
            "split",
            "sum(size) OVER (PARTITION BY file_name ORDER BY split) - last AS shift",
        )
    )
    joined_df = lines_df.join(split_offsets_df, ["file_name", "split"])
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line_text")


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Return each record with its account fields as strings and a rejection ``reason`` (null if valid)."""
    joined_df = SkewAwareGrouping.of(lines_df, "file_name").join(
        lines_df, _parse_headers(lines_df)
    )
    records_df = with_columns_no_pushdown(
        joined_df.filter("line_no > header_no AND line_text <> ''"),
        fields=_split_fields_sql("line_text"),
    )
    parsed_df = with_columns(
        records_df,
        **{name: f"get(fields, {name}_index)" for name in RAW_ACCOUNTS_SCHEMA},
    )
    rejection_conditions = {
        "bad_header": "header_ok IS NOT TRUE",
        "malformed": "NOT array_size(fields) <=> width",
        "missing_id": "user_id = ''",
        "bad_number": f"NOT concat_ws(',', {', '.join(METRIC_COLUMNS)}) RLIKE r'{_MEASURES_PATTERN}'",
        "bad_label": f"NOT {LABEL_COLUMN} RLIKE r'{_OPTIONAL_LABEL_PATTERN}'",
    }
    reason_sql = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in rejection_conditions.items()
        )
        + " END"
    )
    return parsed_df.selectExpr(
        "file_name",
        "line_no",
        f"{reason_sql} AS reason",
        "line_text",
        *RAW_ACCOUNTS_SCHEMA,
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return valid records cast to their column types. Empty fields and NaN become null; nothing else is cleaned."""

    def build_cast_sql(name: str) -> str:
        if RAW_ACCOUNTS_SCHEMA[name] == "string":
            return f"""replace(nullif({name}, ''), '""', '"')"""
        number_sql = f"nanvl(double(nullif({name}, '')), NULL)"
        return f"int({number_sql})" if name == LABEL_COLUMN else number_sql

    return validated_df.filter("reason IS NULL").select(
        "file_name",
        "line_no",
        *aliased_columns(
            **{name: build_cast_sql(name) for name in RAW_ACCOUNTS_SCHEMA}
        ),
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return invalid records as raw lines, each with its first matching rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the line number, field count, account column indexes and validity of each file's header."""
    headers_df = lines_df.groupBy("file_name").agg(
        *aliased_columns(header_no="min(line_no)", header="min_by(line_text, line_no)")
    )
    occurrences = {
        name: f"array_size(names) - array_size(array_remove(names, {text(name)}))"
        for name in RAW_ACCOUNTS_SCHEMA
    }
    return with_columns(headers_df, names=_split_fields_sql("header")).select(
        "file_name",
        "header_no",
        *aliased_columns(
            width="array_size(names)",
            header_ok=" AND ".join(
                f"{count_sql} {'<=' if name == LABEL_COLUMN else '='} 1"
                for name, count_sql in occurrences.items()
            ),
            **{
                f"{name}_index": f"int(array_position(names, {text(name)})) - 1"
                for name in RAW_ACCOUNTS_SCHEMA
            },
        ),
    )


def _split_fields_sql(line_column: str) -> str:
    """Return SQL that splits a line into fields without their enclosing quotes (null if the quoting is invalid)."""
    return f"""CASE
        WHEN NOT contains({line_column}, '"') THEN split({line_column}, ',')
        WHEN {line_column} RLIKE r'{_VALID_QUOTING_PATTERN}' THEN regexp_extract_all({line_column} || ',', r'{_NEXT_FIELD_PATTERN}', 1)
    END"""
