"""Spark jobs for training many trees at once: binning rows and counting labels by node, feature and bin.

A packed row stores one byte per feature, called a *cell*, encoded as ``2 * bin + label``.
Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a block to stay in the CPU cache while all trees of a forest read it.
_ROWS_PER_BLOCK = 40_000
_POISSON_TABLE_SIZE = 1 << 16


@dataclass(frozen=True)
class TreeLevel:
    """The splits so far, indexed by forest, tree and node, and the candidate features for the current level.

    A row goes left if its bin for the node's split feature is at most the node's split bin in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    candidates: np.ndarray
    width: int
    bins: int
    bootstrap: bool


def pack_rows(
    df: DataFrame, thresholds: Sequence[Sequence[np.ndarray]], seed: int
) -> DataFrame:
    """Bin and pack each forest's rows into blocks.

    The input columns must be the label, then the features, then one membership flag per forest.
    """
    return df.mapInArrow(
        partial(_pack_partition, thresholds, seed),
        "forest long, seed long, cells binary",
    )


def count_labels(blocks: DataFrame, level: TreeLevel) -> np.ndarray:
    """Count rows by forest, tree, node in the level, candidate feature, bin and label in a single pass."""
    schema = "forest long, tree long, counts binary"
    partial_counts = blocks.mapInArrow(partial(_count_partition, level), schema)
    counts = np.zeros((*level.candidates.shape, level.bins, 2))
    for forest, tree, total in (
        partial_counts.repartition("forest", "tree")
        .mapInArrow(_merge_counts, schema)
        .collect()
    ):
        counts[forest, tree] = np.frombuffer(total).reshape(counts.shape[2:])
    return counts


def _pack_partition(
    thresholds: Sequence[Sequence[np.ndarray]],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for block in _coalesce_batches(batches):
        labels, *columns = (column.to_numpy() for column in block.columns)
        features, flags = columns[: -len(thresholds)], columns[-len(thresholds) :]
        if not all(np.isfinite(values).all() for values in features):
            raise ValueError("Features must be finite numbers")
        for forest, is_member in enumerate(flags):
            cells = np.empty((np.count_nonzero(is_member), len(features)), np.uint8)
            for feature, values in enumerate(features):
                cells[:, feature] = 2 * thresholds[forest][feature].searchsorted(
                    values[is_member]
                )
            cells += labels[is_member, None].astype(np.uint8)
            yield pa.record_batch(
                {
                    "forest": [forest],
                    "seed": [rng.integers(1 << 63)],
                    "cells": [cells.tobytes()],
                }
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_partition(
    level: TreeLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, num_trees, num_nodes, subset_size = level.candidates.shape
    weight_table = (
        _build_poisson_table()
        if level.bootstrap
        else np.ones(_POISSON_TABLE_SIZE, np.uint8)
    )
    max_left_cells = (2 * level.cuts + 1).astype(np.uint8)
    totals = defaultdict(lambda: np.zeros((num_nodes, subset_size, 2 * level.bins)))
    for forest, seed, block in _iter_records(batches):
        # The per-block seed gives each tree the same bootstrap sample on every pass.
        cells = np.frombuffer(block, np.uint8)
        rng = np.random.default_rng(seed)
        for tree in range(num_trees):
            sample_counts = weight_table.take(
                rng.integers(
                    _POISSON_TABLE_SIZE, size=len(cells) // level.width, dtype=np.uint16
                )
            )
            sampled_rows = np.flatnonzero(sample_counts > 0)
            row_offsets = sampled_rows * level.width
            weights = sample_counts.take(sampled_rows).astype(float)
            node = np.ones_like(sampled_rows)
            for _ in range(num_nodes.bit_length() - 1):
                cell = cells.take(row_offsets + level.features[forest, tree].take(node))
                node += node + (cell > max_left_cells[forest, tree].take(node))
            node -= num_nodes
            node_offsets = node * (2 * level.bins)
            for index, candidate in enumerate(level.candidates[forest, tree].T):
                histogram_indices = node_offsets + cells.take(
                    row_offsets + candidate.take(node)
                )
                counts = np.bincount(
                    histogram_indices, weights, num_nodes * 2 * level.bins
                )
                totals[forest, tree][:, index] += counts.reshape(num_nodes, -1)
    yield from _to_record_batches(totals)


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps uniform random indices to Poisson(1) samples."""
    pmf = np.exp(-1) / np.cumprod([1, *range(1, 12)])
    return (
        pmf.cumsum()
        .searchsorted((np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE)
        .astype(np.uint8)
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for forest, tree, counts in _iter_records(batches):
        totals[forest, tree] += np.frombuffer(counts)
    yield from _to_record_batches(totals)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def _to_record_batches(
    totals: dict[tuple[int, int], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for (forest, tree), counts in totals.items():
        yield pa.record_batch(
            {"forest": [forest], "tree": [tree], "counts": [counts.tobytes()]}
        )
