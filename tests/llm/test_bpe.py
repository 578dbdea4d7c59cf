from __future__ import annotations

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botsieve.functions.expressions import create_local_df
from botsieve.llm.arrays import sizes_to_offsets
from botsieve.llm.bpe import BytePairTokenizer, decode, encode, round_trip
from botsieve.llm.merge_trees import MergeTable
from botsieve.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    hex_digest,
    read_sample_rows,
)
from tests.support import collect_by_key, collect_tuples

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def path_of(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def both(request):
    return BytePairTokenizer.from_file(path_of(request.param)), Tokenizer.from_file(
        str(path_of(request.param))
    )


def assert_same_tokens(tokenizer_pair, texts: list[str | None]) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return word


@pytest.mark.parametrize("count", [10, 2000], ids=["one by one", "in step"])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    merges = [
        (3, 1, 7),
        (0, 0, 3),
        (1, 0, 4),
        (3, 3, 5),
        (0, 2, 6),
        (4, 6, 8),
        (2, 4, 9),
        (5, 0, 10),
    ]
    words = [rng.choices([0, 0, 1, 2], k=rng.randrange(40)) for _ in range(count)]
    tokens, offsets = MergeTable(np.array(merges)).apply(
        np.concatenate(words), sizes_to_offsets(list(map(len, words)))
    )
    assert [tokens[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_edge_case_and_long_texts_match_reference_tokenizer(both):
    special_token_texts = [
        "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext|>",
        "<|ENDOFTEXT|> <|endoftext|",
    ]
    assert_same_tokens(
        both,
        [
            *EDGE_CASE_TEXTS,
            *special_token_texts,
            "ab" * 30_000,
            "=" * 20_001,
            "word, " * 50_000,
        ],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text(" \n\t'stlé1Σ\u0301\u00a0.A"), min_size=1, max_size=5)
)
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    assert_same_tokens(both, texts)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BytePairTokenizer.from_file(path_of(BYTE_LEVEL))
    decoded_df = decode(
        encode(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer
    )
    assert dict(collect_tuples(decoded_df, "doc_id", "decoded")) == dict(
        enumerate(text or "" for text in EDGE_CASE_TEXTS)
    )
    assert sorted(collect_tuples(decoded_df)) == sorted(
        collect_tuples(
            round_trip(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer)
        )
    )


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = create_local_df(
        spark, [(None,), ([64, None, -1, 999_999, 65],)], "token_ids array<int>"
    )
    assert collect_tuples(
        decode(token_ids_df, BytePairTokenizer.from_file(path_of(BYTE_LEVEL))),
        "decoded",
    ) == [("",), ("ab",)]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(path_of(BYTE_LEVEL).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairTokenizer(config)


def test_token_digests_match_reference_tokenizer_on_sample_data(spark, data_dir):
    reference = Tokenizer.from_file(str(path_of(WORD_LEVEL)))
    folder = data_dir / "sf0.01"
    report = collect_by_key(token_digests(spark, str(folder)), "doc_id")
    for row in read_sample_rows(folder, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        digests = hex_digest(" ".join(map(str, ids))), hex_digest(
            reference.decode(ids, skip_special_tokens=False)
        )
        assert tuple(report.pop(row["doc_id"]).values()) == (
            row["doc_id"],
            len(ids),
            *digests,
        )
    assert not report
