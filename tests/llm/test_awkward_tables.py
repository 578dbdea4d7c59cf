"""Test all document and page operators against nulls, duplicates, column name collisions and empty input."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from botsieve.functions.expressions import aliased_columns, create_local_df
from botsieve.llm.bpe import round_trip
from botsieve.llm.decontamination import mark_contamination
from botsieve.llm.html_extraction import extract_main_text
from botsieve.llm.language import fit_language_model, identify_language
from botsieve.llm.licenses import scan_licenses
from botsieve.llm.queries import SITE_RULES, load_standard_tokenizer
from botsieve.llm.repeated_text import mark_repeats
from botsieve.llm.simhash import near_duplicate_groups
from botsieve.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_dicts

OPERATORS = {
    "url filter": lambda df: classify_urls(df, SITE_RULES, mine_rules(df)),
    "byte-pair encoding": lambda df: round_trip(df, load_standard_tokenizer()),
    "html extraction": extract_main_text,
    "decontamination": lambda df: mark_contamination(df, df.filter("doc_id < 5")),
    "repeated text": mark_repeats,
    "simhash": near_duplicate_groups,
    "licenses": scan_licenses,
    "language": lambda df: identify_language(df, fit_language_model(df)),
}


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 100_000)]),
        (None, "no id"),
        (None, None),
    ]
    df = create_local_df(spark, rows * 2, "doc_id long, text string")
    input_columns = aliased_columns(
        html="text",
        url="'a://b/' || text",
        lang="left(text, 1)",
        blocked="doc_id > 3",
        item_id="doc_id",
    )
    return with_conflicting_columns(df.select("*", *input_columns))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_returns_identical_results_for_duplicates(
    awkward, name
):
    result = OPERATORS[name](awkward)
    rows = collect_dicts(result)

    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert len(rows) == awkward.count() and set(Counter(map(str, rows)).values()) == {2}
    assert all(
        row.get(column, "extra") == "extra"
        for row in rows
        for column in ("row", "a.b", "version")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(awkward, name):
    assert collect_dicts(OPERATORS[name](awkward.limit(0))) == []
