"""Flat NumPy representations of text columns, and array utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_casefold_table(ascii_word_bytes: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII bytes not in ``ascii_word_bytes`` to spaces."""
    return bytes(
        byte if byte > 0x7F or byte in ascii_word_bytes else 0x20
        for byte in bytes(range(256)).lower()
    )


# Translation tables that define word characters. All non-ASCII characters count as word characters.
LETTERS = _build_casefold_table(b"abcdefghijklmnopqrstuvwxyz")
LETTERS_AND_DIGITS = _build_casefold_table(b"abcdefghijklmnopqrstuvwxyz0123456789")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and offsets, where text ``i`` spans ``offsets[i]:offsets[i + 1]``. Nulls are empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that flags the first row and every row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_changed


def find_positions(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each distinct key, or -1. Only ``keys``, the smaller array, is put in a hash table."""
    key_indices = pc.index_in(values, keys).fill_null(-1).to_numpy()
    positions = np.full(len(keys), -1)
    positions[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return positions


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text or token ids. An oversized row gets its own slice."""
    is_list = pa.types.is_list(texts.type)
    sizes = (
        pc.multiply(texts.value_lengths(), texts.type.value_type.byte_width)
        if is_list
        else pc.binary_length(texts)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + max_bytes))
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes[bounds[i]:bounds[i + 1]]`` are the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = LETTERS_AND_DIGITS
    ) -> TokenizedTexts:
        """Lowercase A-Z and split on every byte outside the alphabet. A null text has no words."""
        data, offsets = flatten_bytes(texts)
        normalized = data.tobytes().translate(alphabet)
        in_word = np.frombuffer(normalized, np.uint8) != 0x20
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = to_binary_array(
            normalized.translate(None, b" "), sizes_to_offsets(ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)
