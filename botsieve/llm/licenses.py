"""License detection using templates compiled into word-level finite automata.

A template's required words must match exactly and in order. Optional sections compile to epsilon transitions,
and placeholders to wildcard transitions. Each automaton evaluates all candidate start positions in a batch of
documents at once, so a scan is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.functions.expressions import with_columns
from botsieve.llm.arrays import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    changes,
    find_segment_indices,
    find_positions,
)
from botsieve.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from botsieve.llm.tasks import to_utf8_bytes, with_computed_columns

_TEMPLATE_SYNTAX = re.compile(r"([\[\]()|]|\{\w+:[1-9]\d*\})")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_NO_WORD, _ANY_WORD = b"", b"*"
_MATCH_FIELDS = ("start", "stop", "label", "score", "is_base")
_SCAN_SCHEMA = "n_words long, matches array<struct<start: long, stop: long, label: string, score: double, is_base: boolean>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Add columns describing the licenses mentioned or quoted in each row's ``text``.

    ``matches`` lists, in order, the longest match per template and start position: its span within the
    ``n_words`` words, its label and score, and whether it comes from ``base_phrases``. ``labels`` holds the
    sorted distinct labels, and ``score`` the maximum score, or 0 if nothing matches. Existing columns with
    these names are overwritten. Words are runs of digits, letters and non-ASCII characters, with A-Z
    lowercased; null text has no words. Rows are scanned independently.
    """
    all_templates = [*base_phrases, *templates]
    if not all_templates:
        raise ValueError("There is no template to scan for")
    scan = partial(
        _scan,
        all_templates,
        [Automaton(template.wording) for template in all_templates],
        len(base_phrases),
    )
    return with_columns(
        with_computed_columns(docs, scan, _SCAN_SCHEMA, to_utf8_bytes("text")),
        labels="sort_array(array_distinct(matches.label))",
        score="coalesce(array_max(matches.score), 0D)",
    )


class Automaton:
    """An acyclic NFA for a template, with states topologically ordered from the start state to the accepting state."""

    def __init__(self, wording: str):
        self._edges: list[list[tuple[bytes, int]]] = [[]]
        self._compile_region(iter(_TEMPLATE_SYNTAX.split(wording)), 0, None)
        self.words = {word for edges in self._edges for word, _ in edges} - {
            _NO_WORD,
            _ANY_WORD,
        }
        self.first_words = self._words_from(0)
        if self.first_words - self.words:
            raise ValueError(
                f"Every reading of a template must begin with a given word: {wording!r}"
            )

    def run(
        self,
        codes: np.ndarray,
        code_by_word: dict[bytes, int],
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest match from each start within its limit, as a two-row array of starts and stops."""
        # Each candidate packs its start index into the high 32 bits and its current position into the low 32 bits.
        candidates_by_state = defaultdict(
            list, {0: [np.arange(len(starts)) << 32 | starts]}
        )
        while candidates_by_state:
            state = min(candidates_by_state)
            candidates = np.sort(np.concatenate(candidates_by_state.pop(state)))
            candidates = candidates[changes(candidates)]
            start_indices, positions = np.divmod(candidates, 1 << 32)
            if not self._edges[state]:
                return np.stack([starts[start_indices], positions])[
                    :, np.roll(changes(start_indices), -1)
                ]
            in_bounds = positions < limits[start_indices]
            next_codes = codes.take(positions, mode="clip")
            for word, target in self._edges[state]:
                if word == _NO_WORD:
                    advanced = candidates
                else:
                    advanced = (
                        candidates[
                            (
                                in_bounds
                                if word == _ANY_WORD
                                else in_bounds & (next_codes == code_by_word[word])
                            )
                        ]
                        + 1
                    )
                if len(advanced):
                    candidates_by_state[target].append(advanced)
        return np.empty((2, 0), np.int64)

    def _compile_region(
        self, tokens: Iterator[str], entry_state: int, closing_bracket: str | None
    ) -> int:
        """Compile the alternatives up to ``closing_bracket`` and return their shared end state."""
        state, end_states = entry_state, [entry_state] if closing_bracket == "]" else []
        while (token := next(tokens, None)) != closing_bracket:
            if token is None or token in _CLOSING_BRACKETS.values():
                raise ValueError("The brackets of a template do not pair up")
            if token in _CLOSING_BRACKETS:
                state = self._compile_region(tokens, state, _CLOSING_BRACKETS[token])
            elif token == "|":
                state, end_states = entry_state, [*end_states, state]
            elif _TEMPLATE_SYNTAX.fullmatch(token):
                max_words = int(token[:-1].partition(":")[2])
                state = self._step(
                    [state := self._step([state], _ANY_WORD) for _ in range(max_words)],
                    _NO_WORD,
                )
            else:
                for word in token.encode().translate(LETTERS_AND_DIGITS).split():
                    state = self._step([state], word)
        return self._step([*end_states, state], _NO_WORD)

    def _step(self, sources: Sequence[int], word: bytes) -> int:
        for source in sources:
            self._edges[source].append((word, len(self._edges)))
        self._edges.append([])
        return len(self._edges) - 1

    def _words_from(self, state: int) -> set[bytes]:
        next_words = (
            {word} if word != _NO_WORD else self._words_from(target)
            for word, target in self._edges[state]
        )
        return set().union(*next_words) or {_NO_WORD}


def _scan(
    templates: Sequence[LicenseTemplate],
    automata: Sequence[Automaton],
    base_count: int,
    texts: pa.Array,
) -> list:
    words = TokenizedTexts.of(texts)
    terms = list(set().union(*(automaton.words for automaton in automata)))
    code_by_word = dict(
        zip(
            terms,
            find_positions(words.vocabulary, pa.array(terms, pa.large_binary())),
            strict=True,
        )
    )
    first_codes = [
        [code_by_word[word] for word in automaton.first_words] for automaton in automata
    ]
    candidate_starts = np.flatnonzero(np.isin(words.codes, np.concatenate(first_codes)))
    start_codes = words.codes[candidate_starts]
    limits = words.bounds[find_segment_indices(words.bounds, candidate_starts) + 1]

    spans_by_template = []
    for automaton, codes in zip(automata, first_codes, strict=True):
        is_candidate = np.isin(start_codes, codes)
        spans_by_template.append(
            automaton.run(
                words.codes,
                code_by_word,
                candidate_starts[is_candidate],
                limits[is_candidate],
            )
        )
    template_ids = np.repeat(
        np.arange(len(templates)), [spans.shape[1] for spans in spans_by_template]
    )
    spans = np.concatenate(spans_by_template, axis=1)
    sort_order = np.argsort(spans[0], kind="stable")
    spans, template_ids = spans[:, sort_order], template_ids[sort_order]

    starts, stops = spans - words.bounds[find_segment_indices(words.bounds, spans[0])]
    labels = pa.array([template.label for template in templates]).take(template_ids)
    scores = np.array([template.score for template in templates], float)[template_ids]
    matches = pa.StructArray.from_arrays(
        [starts, stops, labels, scores, template_ids < base_count], _MATCH_FIELDS
    )
    return [
        words.counts,
        pa.LargeListArray.from_arrays(spans[0].searchsorted(words.bounds), matches),
    ]
