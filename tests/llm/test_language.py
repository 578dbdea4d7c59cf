from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from botsieve.functions.expressions import create_local_df
from botsieve.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from botsieve.llm.queries import language_predictions
from tests.llm.corpus import create_documents_df, generate_text, read_sample_rows
from tests.support import collect_by_key, collect_dicts, collect_tuples

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ra"],
    "bb": ["ka", "lo", "mi", "ne", "tö", "vy"],
    "cc": ["ша", "ло", "ми", "не", "жу"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, rng.randint(1, 80), syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(400)
    ]
    return create_local_df(
        spark,
        [*rows, (None, "aa"), ("123", "digits"), ("kalo", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    rng = random.Random(1)
    true_labels = rng.choices(["aa", "bb"], k=2000)
    texts = [
        generate_text(rng, rng.choice([1, 2, 3, 40]), SYLLABLES[lang])
        for lang in true_labels
    ]
    predictions = collect_dicts(
        identify_language(create_documents_df(spark, texts), model)
    )
    correct, scores, rejected = np.array(
        [
            (
                row["lang_pred"] == true_labels[row["doc_id"]],
                row["score"],
                row["rejected"],
            )
            for row in predictions
        ]
    ).T

    assert model.languages == ("aa", "bb", "cc")
    assert abs(correct.mean() - scores.mean()) < 0.06
    assert correct[scores > 0.9].mean() > 0.97
    assert correct[rejected == 1].mean() < 0.8


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    long_text = (
        generate_text(random.Random(2), 100, SYLLABLES["aa"]) + " шало мине" * 200_000
    )
    docs_df = create_documents_df(
        spark,
        [
            None,
            "",
            "12 ... 🙂 ½",
            "日本語のテキストと漢字があります",
            long_text,
            "ШАЛО МИНЕ ЖУША",
        ],
    )
    predictions = collect_by_key(identify_language(docs_df, model), "doc_id")

    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"])
        for doc_id in range(3)
    ] == [("und", 0)] * 3
    assert predictions[3]["lang_pred"] in model.languages
    assert predictions[4]["lang_pred"] == predictions[5]["lang_pred"] == "cc"
    assert sorted(collect_tuples(drop_unidentified(docs_df, model), "doc_id")) == [
        (4,),
        (5,),
    ]


def test_model_is_invariant_to_partitioning_and_duplicates(labelled, model):
    refitted_model = fit_language_model(labelled.union(labelled).repartition(7))
    assert (
        np.array_equal(refitted_model.evidence, model.evidence)
        and refitted_model.sharpness == model.sharpness
    )


def test_training_uses_entire_sample(spark):
    # Synthetic texts in which each of 200 rare letters occurs exactly once.
    rare_letters = [chr(0x4E00 + offset) for offset in range(200)]
    rows = [
        ("".join(f"{'kalo ' * 500}{letter} " for letter in rare_letters), "aa"),
        ("mine " * 100, "bb"),
    ]
    fitted_model = fit_language_model(
        create_local_df(spark, rows, "text string, lang string")
    )

    evidence, _ = fitted_model.mean_evidence(
        pa.array([letter.encode() for letter in rare_letters])
    )
    assert int(evidence.any(axis=1).sum()) == len(rare_letters)


def test_training_skips_texts_exceeding_max_sample_bytes(spark):
    training_df = create_local_df(
        spark, [("kalo", "aa"), ("mine " * 100, "bb")], "text string, lang string"
    )
    assert fit_language_model(training_df, max_sample_bytes=100).languages == ("aa",)


def test_empty_model_rejects_only_texts_without_letters(spark, labelled):
    predictions_df = identify_language(
        create_documents_df(spark, ["kalo", "42"]),
        fit_language_model(labelled.limit(0)),
    )
    assert sorted(collect_tuples(predictions_df.drop("text"))) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]


def test_language_predictions_are_accurate_on_held_out_sample_data(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(data_dir / "sf0.01", "documents")
    }
    report = collect_by_key(
        language_predictions(spark, str(data_dir / "sf0.01")), "doc_id"
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }

    assert {doc_id for doc_id, row in report.items() if row["held_out"]} == held_out_ids
    assert (
        np.mean(
            [
                report[doc_id]["lang_pred"] == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in report.values()]) < 0.03
