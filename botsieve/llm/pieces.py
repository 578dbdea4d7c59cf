"""Minimizer-based text chunking that always assigns identical windows to pieces with the same anchor.

A *window* is a fixed-length byte range within a document. Its *anchor* is the shorter, fixed-length substring
with the smallest hash (a minimizer; Roberts et al., 2004), so identical windows have the same anchor at the same
offset. Consecutive windows usually share an anchor, and those that do form a *piece*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from botsieve.llm.arrays import (
    to_binary_array,
    changes,
    flatten_bytes,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)
from botsieve.llm.hashed_suffixes import HASH_BASE, PrefixHashes

# Hashing this many bytes at a time keeps the working arrays in the CPU cache.
_STRETCH_BYTES = 60_000
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchoredPieces(NamedTuple):
    """Pieces ``data[start:stop]``, with each anchor's hash in ``anchors`` and its offset within the piece in ``leads``."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray

    def only(self, mask: np.ndarray) -> AnchoredPieces:
        """Return the pieces selected by ``mask``."""
        return AnchoredPieces(*(values[mask] for values in self))


class TextBatch(NamedTuple):
    """Concatenated document segments. Segment ``i`` starts at byte ``origins[i]`` of its document."""

    data: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    versions: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TextBatch:
        """Build from the ``bytes`` column, which holds whole documents, or pieces if there is a ``start`` column."""
        origins = (
            batch["start"].to_numpy()
            if "start" in batch.schema.names
            else np.zeros(len(batch), np.int64)
        )
        return cls(
            *flatten_bytes(batch["bytes"]),
            batch["doc_id"].to_numpy(),
            batch["version"].to_numpy(),
            origins,
        )

    def cut(
        self, window: int, anchor_bytes: int, base: int = HASH_BASE
    ) -> Iterator[AnchoredPieces]:
        """Assign every window to exactly one piece. Each segment is split independently of its neighbours."""
        for begin, end in self._stretches(len(self.data) - window + 1):
            hashes = PrefixHashes(
                self.data[begin : end + window - 1], base
            ).of_all_substrings(anchor_bytes)
            keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minimizers = _sliding_minimum(keys, window - anchor_bytes + 1)

            is_piece_start = changes(minimizers)
            boundaries = (
                self.offsets[slice(*self.offsets.searchsorted([begin, end + window]))]
                - begin
            )
            boundaries = np.concatenate([boundaries, boundaries - window + 1])
            is_piece_start[
                boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
            ] = True
            starts = np.flatnonzero(is_piece_start)
            stops = np.append(starts[1:], len(minimizers)) + window - 1
            anchor_starts = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
            pieces = AnchoredPieces(
                begin + starts,
                begin + stops,
                hashes[anchor_starts].view(np.int64),
                anchor_starts - starts,
            )
            if (
                in_one_segment := pieces.stops
                <= self.offsets[find_segment_indices(self.offsets, pieces.starts) + 1]
            ).any():
                yield pieces.only(in_one_segment)

    def locate(self, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        """Map byte ranges in ``data`` to document ids, versions and document-relative starts and stops."""
        segments = find_segment_indices(self.offsets, starts)
        shift = self.origins[segments] - self.offsets[segments]
        return [
            self.doc_ids[segments],
            self.versions[segments],
            starts + shift,
            stops + shift,
        ]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> TextBatch:
        """Extract byte ranges as the segments of a new batch. Ranges must be short and in ascending order."""
        lengths = stops - starts
        width = int(lengths.max())
        padded = np.concatenate(
            [self.data[starts[0] : stops[-1]], np.zeros(width, np.uint8)]
        )
        data = sliding_window_view(padded, width)[starts - starts[0]][
            np.arange(width) < lengths[:, None]
        ]
        return TextBatch(
            data, sizes_to_offsets(lengths), *self.locate(starts, stops)[:3]
        )

    def echoes(self, pieces: AnchoredPieces) -> np.ndarray:
        """Return a mask of the pieces that repeat the previous piece's anchor and the bytes around it."""
        periods = np.diff(pieces.starts + pieces.leads, prepend=0)
        is_repeat = ~changes(pieces.anchors) & (
            pieces.starts - periods
            >= self.offsets[find_segment_indices(self.offsets, pieces.starts)]
        )
        starts = pieces.starts[is_repeat]
        stops = pieces.stops[is_repeat]
        positions = concat_ranges(starts, stops)
        bytes_match = (
            self.data[positions]
            == self.data[positions - np.repeat(periods[is_repeat], stops - starts)]
        )
        is_repeat[is_repeat.copy()] = np.logical_and.reduceat(
            bytes_match, sizes_to_offsets(stops - starts)[:-1]
        )
        return is_repeat

    def pieces(self, pieces: AnchoredPieces) -> list:
        """Return columns of document id, version, start, stop, anchor hash, anchor offset and bytes for the pieces."""
        content = self.excerpts(pieces.starts, pieces.stops)
        locations = self.locate(pieces.starts, pieces.stops)
        return [
            *locations,
            pieces.anchors,
            pieces.leads,
            to_binary_array(content.data, content.offsets),
        ]

    def _stretches(self, limit: int) -> Iterator[tuple[int, int]]:
        """Yield ranges up to ``limit`` that end at segment boundaries, or at fixed steps from a long segment's start."""
        begin = 0
        while begin < limit:
            boundary = int(
                self.offsets[find_segment_indices(self.offsets, begin + _STRETCH_BYTES)]
            )
            end = min(boundary if boundary > begin else begin + _STRETCH_BYTES, limit)
            yield begin, end
            begin = end


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
