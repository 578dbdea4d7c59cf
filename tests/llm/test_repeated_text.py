from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.functions.expressions import create_local_df
from botsieve.llm import pieces
from botsieve.llm.hashed_suffixes import HASH_BASE, sort_suffixes
from botsieve.llm.queries import repeated_bytes
from botsieve.llm.repeated_text import mark_repeats, remove_repeats
from botsieve.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    hex_digest,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_dicts, collect_tuples


def reference_mark_repeats(texts, window=100) -> list[tuple[int, list[dict], bytes]]:
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                len(content),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def run_mark_repeats(spark, texts, **options) -> list[tuple]:
    return collect_tuples(
        mark_repeats(create_documents_df(spark, texts), **options).orderBy("doc_id"),
        "n_bytes",
        "removed",
        "kept",
    )


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["good hash", "hash under which all anagrams collide"]
)
@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=70).map(str.encode),
    st.integers(1, 70),
    st.integers(0, 12),
)
def test_suffix_sort_is_exact_regardless_of_hash_collisions(
    base, content, bucket_size, depth
):
    starts = np.arange(len(content))
    lengths = np.minimum(len(content) - starts, depth)
    sorted_suffixes = sort_suffixes(
        np.frombuffer(content, np.uint8),
        starts,
        lengths,
        starts % bucket_size == 0,
        base,
    )

    keys = [(start // bucket_size, content[start : start + depth]) for start in starts]
    assert [keys[start] for start in np.argsort(sorted_suffixes.slots)] == sorted(keys)
    full_length_starts = starts[lengths == depth]
    assert len(set(sorted_suffixes.classes(full_length_starts, depth))) == len(
        {keys[start] for start in full_length_starts}
    )


def test_marks_only_repeats_of_at_least_100_bytes(spark):
    passage = generate_text(random.Random(0), 60, "abcdefgh")[:100]
    texts = [
        f"1{passage}2",
        f"3{passage[:99]}4",
        f"5{passage}6",
        passage[:50],
        passage[50:],
        "z" * 101,
    ]
    assert run_mark_repeats(spark, texts) == [
        (102, [], texts[0].encode()),
        (101, [], texts[1].encode()),
        (102, [{"start": 1, "stop": 101}], b"56"),
        (50, [], texts[3].encode()),
        (50, [], texts[4].encode()),
        (101, [{"start": 1, "stop": 101}], b"z"),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_rows"), [(100, 2048), (100, 8), (12, 30), (2, 2048)]
)
def test_mark_repeats_matches_brute_force_across_bucket_sizes(
    spark, hot_keys, window, bucket_rows
):
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        generate_text(rng, 12_000 if bucket_rows > 100 else 50),
    ]
    for _ in range(60):
        source_text = rng.choice(texts[-9:]) or ""
        start = rng.randrange(len(source_text) + 1)
        parts = [
            generate_text(rng, 15),
            line,
            generate_text(rng, 15),
            passage,
            source_text[start : start + rng.randrange(250)],
        ]
        texts.append(" ".join(rng.sample(parts, 4)))
    texts += [texts[-1]] * 30
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        actual = run_mark_repeats(
            spark, texts, min_bytes=window, bucket_rows=bucket_rows
        )
    assert actual == reference_mark_repeats(texts, window)


@pytest.mark.parametrize("window", [100, 9])
def test_periodic_runs_match_brute_force(spark, window):
    rng = random.Random(window)
    patterns = ["-", "ab", "the ", "é=", "abcdefghijk", "x" * 40 + "y"]
    texts = [
        "".join(rng.choice(patterns) * rng.randrange(window) for _ in range(4))
        for _ in range(80)
    ]
    texts += ["=" * 130_000, "=" * window, "=" * (window - 1)]
    assert run_mark_repeats(spark, texts, min_bytes=window) == reference_mark_repeats(
        texts, window
    )


@given(st.lists(st.text("ab", max_size=90).map(str.encode), min_size=1, max_size=4))
def test_chunks_and_repeat_detection_are_independent_of_batch_position(contents):
    def get_chunks(doc_ids: list[int]) -> list[tuple]:
        batch = pieces.TextBatch.of(
            pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "version": doc_ids,
                    "bytes": [contents[i] for i in doc_ids],
                }
            )
        )
        column_batches = (
            [*batch.locate(chunks.starts, chunks.stops), batch.echoes(chunks)]
            for chunks in batch.cut(6, 2)
        )
        return [row for columns in column_batches for row in zip(*columns, strict=True)]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(pieces, "_STRETCH_BYTES", 25)
        assert get_chunks(list(range(len(contents)))) == [
            row for i in range(len(contents)) for row in get_chunks([i])
        ]


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
    ]
    marked_rows = collect_dicts(
        mark_repeats(create_local_df(spark, rows, "doc_id long, text string"))
    )
    assert len(marked_rows) == len(rows)
    assert all(
        bool(row["removed"]) == ((row["doc_id"], row["text"]) == (2, text_a))
        for row in marked_rows
    )


def test_remove_repeats_preserves_valid_utf8_and_drops_fully_duplicated_documents(
    spark,
):
    passage = generate_text(random.Random(4), 60, "abcdefgh")
    # In UTF-8 "é" and "ũ" end in the same byte, and "ä" and "ö" begin with the same byte.
    texts = [f"é{passage}ä", f"<ũ{passage}ö>", passage, None, ""]
    assert dict(collect_tuples(remove_repeats(create_documents_df(spark, texts)))) == {
        0: texts[0],
        1: "<>",
        3: None,
        4: "",
    }


def test_repeated_bytes_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hex_digest(retained_bytes),
        )
        for row, (n_bytes, spans, retained_bytes) in zip(
            rows, reference_mark_repeats(row["text"] for row in rows), strict=True
        )
    ]
    assert sorted(collect_tuples(repeated_bytes(spark, str(sample_dir)))) == expected
