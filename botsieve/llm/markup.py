"""A lenient HTML tokenizer that runs in linear time on any input. Unclosed markup extends to the end of the input."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}>?((?:[^<]++|<(?!/\1[\s/>]))*+)(?:<[^>]*+>?)?
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:[^-]++|-(?!->))*+(?:-->)?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(text, tag, detail)`` for each run of entity-decoded text and the markup that follows it.

    ``tag`` is lowercase, with a leading slash for end tags; it is empty for comments, declarations and the end
    of input. ``detail`` holds the raw attributes. A script, style, textarea or title element is emitted as a
    single token with its content in ``detail``, since markup is not parsed inside it.
    """
    parts = iter([*_MARKUP.split(html), None, None, None, None])
    for text, raw_tag, content, tag, attribute_text in zip(
        parts, parts, parts, parts, parts, strict=True
    ):
        yield decode_entities(text) if "&" in text else text, (
            tag or raw_tag or ""
        ).lower(), attribute_text or content or ""


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value for duplicate names."""
    return {
        name.lower(): decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
    }


def decode_entities(text: str) -> str:
    """Decode HTML character references in the text."""
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Treat these as invalid code points.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace into a single space."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
