"""Parse a page's HTML tokens into a tree of block elements and text blocks, repairing invalid nesting."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from botsieve.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    parse_attributes,
    normalize_whitespace,
    tokenize_html,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords in class names and ids that identify an advert.
ADVERT_NAMES = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert adverts advertisement advertising promo sponsor sponsored".split()
)

# Inline elements whose text belongs to controls, fallback content or graphics, never to the main content.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)
_SHORT_NUMBER = re.compile(r"(?<!\d)\d{1,2}(?!\d)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|hidden|id|style)\b", re.IGNORECASE)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class StartTag(NamedTuple):
    """A parsed start tag with a hidden flag and the words from its class, id, role and itemprop attributes.

    ``numbers`` holds the one- and two-digit numbers in the class, which distinguish ``col-3`` from ``col-9``.
    Longer numbers are ignored because they identify individual pages.
    """

    tag: str
    names: tuple[str, ...] = ()
    hidden: bool = False
    numbers: str = ""


@dataclass(slots=True, eq=False)
class TextBlock:
    """A line of text, with ``link_chars`` counting the characters inside links."""

    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A block element and its children in document order."""

    opening: StartTag
    children: list[Element | TextBlock] = field(default_factory=list)

    def descendants(self) -> Iterator[Element | TextBlock]:
        """Yield all descendant nodes in document order."""
        stack = self.children[::-1]
        while stack:
            yield (node := stack.pop())
            if isinstance(node, Element):
                stack += node.children[::-1]


def parse_outline(html: str) -> Element:
    """Parse the page body, inferring missing end tags, ignoring unmatched ones and flattening inline markup to text."""
    body = Element(StartTag("body"))
    stack, depths_by_tag = [body], defaultdict(list)
    text_buffer, link_chars, in_link = [], 0, False
    ignored_tag = None
    ignored_nesting = 0
    ignored_depth = 0

    for text, token, detail in [*tokenize_html(html), ("", "br", "")]:
        if text and not ignored_tag:
            text_buffer.append(text)
            link_chars += len(text) if in_link else 0
        tag = token.lstrip("/")
        is_end = tag != token
        if tag not in BLOCK_TAGS:
            if tag == "a":
                in_link = not is_end
            if tag == ignored_tag:
                ignored_nesting += -1 if is_end else 1
                ignored_tag = ignored_tag if ignored_nesting else None
            elif not (ignored_tag or is_end) and _should_ignore_content(tag, detail):
                ignored_tag = tag
                ignored_nesting = 1
                ignored_depth = len(stack)
            continue

        if text_buffer:
            if line := normalize_whitespace("".join(text_buffer)):
                stack[-1].children.append(TextBlock(line, min(link_chars, len(line))))
            text_buffer, link_chars = [], 0
        if tag in VOID_TAGS or tag == "body":
            continue
        if is_end:
            depth = depths_by_tag[tag][-1] if depths_by_tag[tag] else len(stack)
        else:
            depth = _depth_after_implied_ends(stack, tag)
        while len(stack) > depth:
            depths_by_tag[stack.pop().opening.tag].pop()
        ignored_tag = ignored_tag if depth >= ignored_depth else None
        in_link = in_link and not is_end
        if not is_end:
            element = Element(_parse_start_tag(tag, detail))
            stack[-1].children.append(element)
            stack.append(element)
            depths_by_tag[tag].append(depth)
    return body


def run_trampoline[Result](call: Generator[Generator, object, Result]) -> Result:
    """Run a generator that yields its recursive calls, since page nesting can exceed Python's recursion limit."""
    call_stack, result = [call], None
    while call_stack:
        try:
            call_stack.append(call_stack[-1].send(result))
            result = None
        except StopIteration as exc:
            call_stack.pop()
            result = exc.value
    return result


def _depth_after_implied_ends(stack: list[Element], tag: str) -> int:
    """Return the number of elements still open after applying the end tags that a start tag implies."""
    depth = len(stack)
    while (
        (open_tag := stack[depth - 1].opening.tag) == "p"
        or open_tag in HEADINGS
        or open_tag in _IMPLIED_END_TAGS.get(tag, ())
    ):
        depth -= 1
    return depth


def _should_ignore_content(tag: str, detail: str) -> bool:
    if tag in _IGNORED_TAGS:
        return not detail.endswith("/")
    if tag in VOID_TAGS or not ("-" in tag or _RELEVANT_ATTRIBUTE.search(detail)):
        return False
    start_tag = _parse_start_tag(tag, detail)
    return start_tag.hidden or not ADVERT_NAMES.isdisjoint(
        (*start_tag.names, *tag.split("-"))
    )


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, detail: str) -> StartTag:
    attributes = parse_attributes(detail)
    if tag in HEADINGS:
        # A heading's id is usually just a slug of its text, such as "side-effects".
        attributes.pop("id", None)
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = dict.fromkeys(
        map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", raw_names)))
    )
    is_invisible = _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    is_hidden = (
        is_invisible
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
    return StartTag(
        tag,
        tuple(names),
        is_hidden,
        "-".join(_SHORT_NUMBER.findall(attributes.get("class", ""))),
    )
