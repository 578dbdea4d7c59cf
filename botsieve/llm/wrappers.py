"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is built from one page and generalised with each additional page. A text mismatch becomes a variable
slot. On a tag mismatch, the unmatched terms become a repeated group if they repeat adjacent terms, and are optional
otherwise. Alternation is not supported. Wrappers merge the same way, so a site's pages can be partially aggregated.
"""

from __future__ import annotations

import json
import operator
import zlib
from collections import deque
from collections.abc import Container, Generator, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import batched, groupby
from typing import NamedTuple

from botsieve.llm.page_outline import TextBlock, Element, run_trampoline

TEXT = "#text"

_MAX_GROUP_LENGTH = 6
# These tags naturally repeat, so adjacent ones form a repeated group even without an alignment mismatch.
_ITEM_TAGS = frozenset(("p", "li"))

AlignedPair = tuple["Term | None", "Term | None"]
RepeatPattern = tuple[str, ...]


class Term(NamedTuple):
    """A text node, an element containing a ``body``, or a group whose body repeats, as identified by ``label``.

    ``opening`` is the term's signature: its leading tokens down to the first text node. For a text node,
    ``wording`` is the hash of the text shared by all its ``pages``, or ``None`` if it is a variable slot.
    ``blocks`` holds its source text blocks in the current page.
    """

    label: str
    opening: str
    body: tuple[Term, ...] = ()
    optional: bool = False
    wording: int | None = None
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    blocks: tuple[TextBlock, ...] = ()

    @property
    def is_group(self) -> bool:
        """Whether this term is a repeated group."""
        return self.label.startswith("(")

    def terms(self) -> list[Term]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.body
        return terms

    def labels(self) -> frozenset[str]:
        """Return the labels of this term and all its descendants."""
        return frozenset(term.label for term in self.terms())

    def shape(self) -> str:
        """Return a structural fingerprint that is identical for terms differing only in text content."""
        parts, stack = [], [self]
        while stack:
            if term := stack.pop():
                stack += (None, *term.body[::-1])
            parts.append(f"{term.opening}[" if term else "]")
        return "".join(parts)

    def expression(self) -> str:
        """Render the term as an expression, such as ``<ul> (<li> #slot </li>)+ </ul> (<p> #text </p>)?``."""
        inner = " ".join([term.expression() for term in self.body])
        if self.is_group:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.label == TEXT:
            rendered = "#slot" if self.wording is None else TEXT
        else:
            rendered = f"<{self.label}> {inner} </{self.label}>"
        return f"({rendered})?" if self.optional else rendered


def get_element_label(element: Element) -> str:
    """Return an element's tag and names joined with dots, such as ``div.post.body``."""
    return ".".join((element.opening.tag, *element.opening.names))


def build_page_term(element: Element, labels: Container[str] | None = None) -> Term:
    """Build a wrapper for one page outline. If the site's ``labels`` are given, other names become the wildcard ``*``."""
    return run_trampoline(_build_page_term(element, labels))


def generalise(known: Term, fresh: Term, same_page: bool = False) -> Term:
    """Merge two terms with the same label into the least general term that accepts everything either accepts."""
    return run_trampoline(_generalise(known, fresh, same_page))


def match(wrapper: Term | None, page: Term) -> Iterator[tuple[Term, Term]]:
    """Yield ``(wrapper_term, page_term)`` for each text node in a page. Unmatched nodes are paired with themselves."""
    stack = [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        if page_term.label == TEXT:
            yield wrapper_term or page_term, page_term
        else:
            stack += (
                pair
                for pair in run_trampoline(
                    _reconcile((wrapper_term or page_term).body, page_term.body)
                )
                if pair[1]
            )


def to_json(wrapper: Term, max_terms: int) -> list[str]:
    """Serialize a wrapper in breadth-first order as JSON arrays of at most ``max_terms`` terms each."""
    terms = ([*term[:2], len(term.body), *term[3:-1]] for term in wrapper.terms())
    return [
        json.dumps(chunk, separators=(",", ":")) for chunk in batched(terms, max_terms)
    ]


def from_json(chunks: Iterable[str]) -> Term:
    """Deserialize a wrapper from the output of :func:`to_json`."""
    queue = deque()
    for label, signature, child_count, *rest in reversed(
        [term for chunk in chunks for term in json.loads(chunk)]
    ):
        body = [queue.popleft() for _ in range(child_count)]
        queue.append(Term(label, signature, tuple(body[::-1]), *rest))
    return queue[0]


def _build_page_term(
    element: Element, labels: Container[str] | None
) -> Generator[Generator, Term, Term]:
    body = []
    for item_signature, siblings in groupby(element.children, _get_item_signature):
        if item_signature == TEXT:
            body.append(_build_text_term(list(siblings)))
        elif item_signature:
            items = list(siblings)
            item = _build_element_term(
                items[0],
                (
                    _build_text_term(
                        [block for item in items for block in item.children]
                    ),
                ),
                labels,
            )
            body.append(_build_group_term([item]))
        else:
            for child in siblings:
                body.append((yield _build_page_term(child, labels)))
    return _build_element_term(element, tuple(body), labels)


def _generalise(
    known: Term, fresh: Term, same_page: bool
) -> Generator[Generator, Term, Term]:
    body = []
    for left, right in (yield from _reconcile(known.body, fresh.body)):
        if left and right:
            body.append((yield _generalise(left, right, same_page)))
        else:
            body.append((left or right)._replace(optional=True))
    return Term(
        known.label,
        known.opening,
        tuple(body),
        known.optional or fresh.optional,
        known.wording if known.wording == fresh.wording else None,
        max(known.pages, fresh.pages) if same_page else known.pages + fresh.pages,
        known.chars + fresh.chars,
        known.link_chars + fresh.link_chars,
        known.blocks + fresh.blocks if same_page else (),
    )


def _get_item_signature(node: Element | TextBlock) -> object:
    if isinstance(node, TextBlock):
        return TEXT
    is_item = node.opening.tag in _ITEM_TAGS and Element not in map(type, node.children)
    return node.opening if is_item else None


def _build_text_term(blocks: Sequence[TextBlock]) -> Term:
    text = "\n".join([block.text for block in blocks])
    text_hash = zlib.crc32(text.encode(errors="replace"))
    link_chars = sum([block.link_chars for block in blocks])
    return Term(
        TEXT,
        TEXT,
        wording=text_hash,
        chars=len(text),
        link_chars=link_chars,
        blocks=tuple(blocks),
    )


def _build_element_term(
    element: Element, body: tuple[Term, ...], labels: Container[str] | None
) -> Term:
    label = get_element_label(element)
    numbers = element.opening.numbers
    if element.opening.names and labels is not None and label not in labels:
        label, numbers = f"{element.opening.tag}.*", ""
    return Term(
        label,
        _shorten_signature(f"{label}{numbers} {body[0].opening if body else ''}"),
        body,
    )


def _build_group_term(body: Sequence[Term]) -> Term:
    label = _format_group_label(_get_signatures(body))
    return Term(label, label, tuple(body))


def _format_group_label(pattern: RepeatPattern) -> str:
    return f"({_shorten_signature(','.join(pattern))})"


def _shorten_signature(signature: str) -> str:
    return signature if len(signature) < 40 else f"{zlib.crc32(signature.encode()):x}"


def _get_signatures(terms: Sequence[Term]) -> RepeatPattern:
    return tuple([term.opening for term in terms])


def _reconcile(
    known: Sequence[Term], fresh: Sequence[Term]
) -> Generator[Generator, Term, list[AlignedPair]]:
    """Align two sequences, first collapsing repetitions that cause mismatches into groups."""
    if _get_signatures(known) == _get_signatures(fresh):
        return list(zip(known, fresh, strict=True))
    patterns = list(dict.fromkeys(_iter_group_patterns([*known, *fresh])))
    applied_patterns = set()
    while True:
        for pattern in patterns:
            known, fresh = (yield from _collapse_repeats(known, pattern)), (
                yield from _collapse_repeats(fresh, pattern)
            )
        applied_patterns.update(patterns)
        pairs = _align(known, fresh)
        new_patterns = {
            pattern
            for side in (0, 1)
            for pattern in _find_repeats_at_mismatches(pairs, side)
        } - applied_patterns
        if not new_patterns:
            return pairs
        patterns = sorted(
            pattern
            for pattern in new_patterns
            if len(pattern) == min(map(len, new_patterns))
        )


def _iter_group_patterns(terms: Sequence[Term]) -> Iterator[RepeatPattern]:
    """Yield the repeat pattern of each group in a sequence, innermost first."""
    for term in terms:
        if term.is_group and term.body:
            yield from _iter_group_patterns(term.body)
            yield _get_signatures(term.body)


def _find_repeats_at_mismatches(
    pairs: Sequence[AlignedPair], side: int
) -> Iterator[RepeatPattern]:
    """Yield the first pattern found at an unmatched term that repeats the preceding or following terms."""
    side_pairs = [pair for pair in pairs if pair[side]]
    signatures = _get_signatures([pair[side] for pair in side_pairs])
    for start in (index for index, pair in enumerate(side_pairs) if not all(pair)):
        for length in range(1, min(_MAX_GROUP_LENGTH, len(signatures) - start) + 1):
            pattern = signatures[start : start + length]
            if pattern in (
                signatures[max(start - length, 0) : start],
                signatures[start + length : start + 2 * length],
            ):
                while start and signatures[start - 1] == signatures[start + length - 1]:
                    start -= 1
                yield signatures[start : start + length]
                return


def _collapse_repeats(
    terms: Sequence[Term], pattern: RepeatPattern
) -> Generator[Generator, Term, list[Term]]:
    """Collapse each run of one or more occurrences of ``pattern`` into a single group."""
    signatures = _get_signatures(terms)
    label = _format_group_label(pattern)
    grouped_terms, position = [], 0
    while position < len(terms):
        is_match = signatures[position : position + len(pattern)] == pattern
        grouped_terms.append(
            _build_group_term(terms[position : position + len(pattern)])
            if is_match
            else terms[position]
        )
        position += len(pattern) if is_match else 1
    collapsed = []
    for is_repeat, run in groupby(grouped_terms, lambda term: term.label == label):
        collapsed += [(yield _merge_repetitions(list(run)))] if is_repeat else run
    return collapsed


def _merge_repetitions(repetitions: Sequence[Term]) -> Generator[Generator, Term, Term]:
    if not (mid := len(repetitions) // 2):
        return repetitions[0]
    left, right = (yield _merge_repetitions(repetitions[:mid])), (
        yield _merge_repetitions(repetitions[mid:])
    )
    return (yield _generalise(left, right, same_page=True))


def _align(
    known: Sequence[Term],
    fresh: Sequence[Term],
    keys: Sequence[str] = ("opening", "label"),
) -> list[AlignedPair]:
    """Align terms by signature, then by label within the gaps. Unmatched terms are paired with ``None``."""
    if not (known and fresh and keys):
        return [*((term, None) for term in known), *((None, term) for term in fresh)]
    key = operator.attrgetter(keys[0])
    pairs = []
    for opcode, *bounds in SequenceMatcher(
        None, list(map(key, known)), list(map(key, fresh))
    ).get_opcodes():
        left = known[slice(*bounds[:2])]
        right = fresh[slice(*bounds[2:])]
        pairs += (
            zip(left, right, strict=True)
            if opcode == "equal"
            else _align(left, right, keys[1:])
        )
    return pairs
