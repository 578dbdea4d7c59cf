from __future__ import annotations

import random

import pytest

import corpus_pipeline
from botsieve.functions.expressions import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_by_key

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, benchmark_text: str) -> str:
    with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_DDL)).write.parquet(
        str(folder / "documents.parquet")
    )
    create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 12)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(30)} | {
        30: generate_text(rng, 60_000),
        31: f"{generate_text(rng, 40)} [{passage}]",
        32: f"{generate_text(rng, 40)} ({passage})",
        None: generate_text(rng, 50),
    }
    texts_to_drop = {
        40: None,
        41: "",
        42: "12 34",
        50: texts[3],
        51: texts[30] + " ka",
        60: texts[30][:900],
    }
    texts_to_drop[70] = (
        f"{generate_text(rng, 30)} {benchmark_text.replace('k', 'K')}, {generate_text(rng, 30)}"
    )
    rows = [
        (doc_id, text, None if doc_id == 7 else "aa", None, None)
        for doc_id, text in (texts | texts_to_drop).items()
    ]
    return (
        write_corpus(
            spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[5]], benchmark_text
        ),
        texts,
        passage,
    )


def test_each_stage_drops_expected_documents(spark, planted, tmp_path):
    folder, *_ = planted
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row[0]
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[40, 41, 42], [5, 50, 51], [60], [70]]


def test_pipeline_keeps_and_tokenizes_clean_documents(spark, planted):
    folder, texts, passage = planted
    result = collect_by_key(corpus_pipeline.run(spark, folder), "doc_id")

    assert {doc_id: row["text"] for doc_id, row in result.items()} == texts | {
        32: texts[32].replace(passage, "")
    }
    for row in result.values():
        assert (
            row["n_chars"] == len(row["text"])
            and row["n_tokens"] == len(row["token_ids"]) > 0
        )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "an item")).count()
        == 0
    )
