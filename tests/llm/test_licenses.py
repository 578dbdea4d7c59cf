from __future__ import annotations

import random
import re

import pytest

from botsieve.llm.license_templates import FULL_TEXT, NAME, NOTICE, LicenseTemplate
from botsieve.llm.licenses import Automaton, scan_licenses
from botsieve.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    words_of,
)
from tests.support import collect_by_key, collect_dicts, collect_tuples

MIT_LICENSE_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
 * documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
 * rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
 * permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
 * notice and this permission notice shall be included in all copies or substantial portions of the Software."""

CASES = [
    (MIT_LICENSE_TEXT, ["mit"], FULL_TEXT),
    (
        MIT_LICENSE_TEXT.upper().replace("THIS SOFTWARE AND ASSOCIATED", "these"),
        ["mit"],
        FULL_TEXT,
    ),
    (
        MIT_LICENSE_TEXT.replace(
            "permission notice", "permission notice (including the next paragraph)"
        ),
        ["mit"],
        FULL_TEXT,
    ),
    (MIT_LICENSE_TEXT.replace("free of charge", "for a fee"), [], 0),
    (
        MIT_LICENSE_TEXT.replace(
            "this software", "this software and also some very many other things"
        ),
        [],
        0,
    ),
    ("Released under the MIT License.", ["mit"], NOTICE),
    ("Some people dislike the Apache\nlicense.", ["apache"], NAME),
    ("Licensed under the GNU Lesser General Public License", ["gpl", "lgpl"], NOTICE),
    ("Distributed under the 3-clause BSD licence", ["bsd"], NOTICE),
    (
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        ["all-rights-reserved", "cc-by-nc"],
        NOTICE,
    ),
    ("// SPDX-License-Identifier: MPL-2.0", ["mpl"], NOTICE),
    ("Submit license forms, and cc by mail. It ends with MIT", [], 0),
    ("license begins the next document", [], 0),
    ("filler " * 400_000 + "mit license", ["mit"], NAME),
    *((text, [], 0) for text in EDGE_CASE_TEXTS),
]


def test_license_detection_requires_mandatory_wording(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, [case[0] for case in CASES]).coalesce(1)
    )
    assert collect_tuples(scanned_df, "labels", "score") == [case[1:] for case in CASES]


def test_automaton_matches_equivalent_regex(spark):
    template = LicenseTemplate(
        "x", 1.0, "[c] a [b [c] | a a] {gap:2} (b | c c) [{tail:1} a]"
    )
    pattern = re.compile("c?a(bc?|aa)?.{1,2}(b|cc)(.a)?")
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(200)]

    for row in collect_dicts(
        scan_licenses(
            create_documents_df(spark, map(" ".join, texts)),
            [template],
            base_phrases=[],
        )
    ):
        text = texts[row["doc_id"]]
        spans = {
            start: stop
            for start in range(len(text))
            for stop in range(start, len(text) + 1)
            if pattern.fullmatch(text, start, stop)
        }
        assert [(match["start"], match["stop"]) for match in row["matches"]] == list(
            spans.items()
        )


@pytest.mark.parametrize("wording", ["a [b", "a b)", "a (b]", "[a]", "{name:3} a", ""])
def test_rejects_malformed_templates(wording):
    with pytest.raises(ValueError, match="template"):
        Automaton(wording)


def test_license_findings_include_every_base_phrase_in_sample_data(spark, data_dir):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    report = collect_by_key(license_findings(spark, str(data_dir / "sf0.01")), "doc_id")
    for row in read_sample_rows(data_dir / "sf0.01", "documents"):
        words, finding = words_of(row["text"]), report[row["doc_id"]]
        labels_by_offset = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert tuple(finding.values())[1:6] == (
            len(words),
            len(labels_by_offset),
            *bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert set(labels_by_offset.values()) <= set(finding["labels"].split(","))
    assert any(
        finding["labels"] != finding["base_labels"] for finding in report.values()
    )
