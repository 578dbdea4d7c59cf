"""Parse the message format shared by WARC records and HTTP responses, and decode archived responses to text."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

# Guard against decompression bombs: a payload that decompresses to more than this raises an error.
MAX_DECOMPRESSED_BYTES = 128 << 20

_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# HTML must declare its encoding within this many leading bytes.
_DECLARATION_BYTES = 1024


class HttpMessage(NamedTuple):
    """A message with a start line, headers (order and duplicates preserved) and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> HttpMessage:
        """Parse a message, splitting at the first blank line. Bare line feeds and folded header lines are accepted."""
        head, *body = _END_OF_HEADERS.split(content, maxsplit=1)
        first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def header(self, name: str) -> str:
        """Return the first value of a header (case-insensitive), or an empty string if it is missing."""
        normalized_name = name.lower()
        for field, value in self.headers:
            if field.lower() == normalized_name:
                return value
        return ""

    @property
    def is_html(self) -> bool:
        """Whether the body is declared as HTML or, if Content-Type is missing, begins with a tag."""
        content_type = self.header("Content-Type").lower()
        return (
            "html" in content_type
            if content_type
            else self.body.lstrip().startswith(b"<")
        )


def decode_response_text(response: HttpMessage) -> str | None:
    """Decode the body of an HTML or text response. Return ``None`` for other content types.

    Raises ``ValueError`` if the transfer or content encoding cannot be decoded.
    """
    content_type = response.header("Content-Type")
    if not (response.is_html or content_type.lower().startswith("text/")):
        return None
    content = response.body
    if "chunked" in response.header("Transfer-Encoding").lower():
        content = _decode_chunked(content)
    content = _decompress(content, response.header("Content-Encoding").lower())

    bom_encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_encodings = _CHARSET.findall(content_type) or _CHARSET.findall(
        content[:_DECLARATION_BYTES].decode("latin-1")
    )
    for encoding in (*bom_encodings, *declared_encodings):
        with suppress(LookupError, UnicodeError):
            return content.decode(encoding, "replace")
    return content.decode(errors="replace")


def _decode_chunked(content: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(content):
        if not (size_match := _CHUNK_SIZE.match(content, offset)):
            raise ValueError("broken chunked encoding")
        if not (size := int(size_match[1], 16)):
            break
        offset = size_match.end() + size
        chunks.append(content[size_match.end() : offset])
    return b"".join(chunks)


def _decompress(content: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return content
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Try a gzip or zlib header first, then fall back to the raw stream that some servers send as "deflate".
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressed = zlib.decompressobj(wbits).decompress(
                content, MAX_DECOMPRESSED_BYTES + 1
            )
            if len(decompressed) > MAX_DECOMPRESSED_BYTES:
                raise ValueError("the payload unpacks to too many bytes")
            return decompressed
    raise ValueError(f"broken {encoding} encoding")
