from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from botsieve.functions.expressions import create_local_df
from botsieve.llm.arrays import TokenizedTexts
from botsieve.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from botsieve.llm.queries import benchmark_overlap
from botsieve.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    hex_digest,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_contamination(
    texts, items, ngram_size=10
) -> list[tuple[int, int, list[str]]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(
                str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


@given(st.lists(st.none() | st.text("aB é.1", max_size=40), min_size=1, max_size=6))
def test_tokenization_and_suffix_array_match_reference(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    tokens = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert [
        tokens[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words_of, texts))
    index = SuffixArray(tokenized)
    assert index.order.tolist() == sorted(
        range(len(index.symbols)), key=lambda start: index.symbols[start:].tolist()
    )


@pytest.mark.parametrize(
    "layout",
    [{}, {"shard_bytes": 300, "benchmark_block_bytes": 300}],
    ids=["whole", "in parts"],
)
def test_mark_contamination_matches_brute_force(spark, layout):
    rng = random.Random(1)
    texts = [
        *(" ".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "a " * 50_000,
    ]
    passages = [" ".join(rng.choices("ab", k=rng.randrange(8, 25))) for _ in range(12)]
    items = list(
        enumerate(
            [*passages, passages[0], "TWO, words!", "école", "a " * 30, "", None, "?!"]
        )
    )

    marked_df = mark_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items * 2),
        **layout,
    ).orderBy("doc_id")
    assert collect_tuples(
        marked_df, "n_words", "n_hit", "item_ids"
    ) == reference_contamination(texts, items)


def test_reports_maximal_matches_with_offsets(spark):
    item_words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(["x", "y", *item_words[5:19], "z", *item_words[:10]]),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = create_benchmark_df(spark, [(None, " ".join(item_words))])

    assert collect_by_key(mark_contamination(docs_df, benchmark_df), "doc_id")[0][
        "matches"
    ] == [
        {"doc_start": 2, "length": 14, "item_id": "", "item_start": 5},
        {"doc_start": 17, "length": 10, "item_id": "", "item_start": 0},
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(collect_tuples(clean_df)) == list(enumerate(texts))[1:]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_finds_longest_match_per_suffix_across_shards(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 60, "ab") for _ in range(20)]
    item_text = generate_text(rng, 30, "ab") + " unseen"
    matches = collect_dicts(
        longest_matches(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, [(1, item_text)]),
            shard_bytes=400,
        )
    )

    suffixes = [
        words[start:] for words in map(words_of, texts) for start in range(len(words))
    ]
    assert sorted(row["item_start"] for row in matches) == list(range(30))
    for row in matches:
        item_suffix = words_of(item_text)[row["item_start"] :]
        assert row["length"] == max(
            len(commonprefix([item_suffix, suffix])) for suffix in suffixes
        )
        assert row["length"] == len(
            commonprefix(
                [item_suffix, words_of(texts[row["doc_id"]])[row["doc_start"] :]]
            )
        )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            hex_digest(",".join(item_ids)),
            n_hit > 0,
        )
        for row, (n_words, n_hit, item_ids) in zip(
            rows,
            reference_contamination([row["text"] for row in rows], items),
            strict=True,
        )
    ]
    assert (
        sorted(
            collect_tuples(
                benchmark_overlap(spark, str(sample_dir)).drop("longest_match")
            )
        )
        == expected
    )
    assert any(row[-1] for row in expected)
