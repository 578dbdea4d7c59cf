"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.expressions import create_local_df

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tö", "ra")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "1234 5678 !!!",
    "ÉCOLE École école ΟΔΟΣ İstanbul ẞ",
    "e\u0301 a\u0308\u0323 \u0301 no\u00a0break\u2003wide\u0085next\x1cfile \x00nul",
    "日本語のテキスト 한국어 🙂🙃 👩‍👩‍👧 ½ ² ٣",
    "it's we'll THEY'RE 'quoted'  double  spaces\n\nand lines ",
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = """row a.b version bytes member leader fingerprint matches SCORE rejected repeats kept rest start anchor
    host rule tokens wrapper decoded n_words labels size count"""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hex_digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def read_sample_rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()
