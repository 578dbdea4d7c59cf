"""Multiple k-means runs that share each pass over a single packed copy of the points.

Each run is initialised with k-means|| (Bahmani et al., 2012) and refined with Lloyd's algorithm. Every pass scans
all points, and each task returns only a few sampled points or partial sums per run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a batch's distances to fit in the CPU cache.
_POINT_BATCH_SIZE = 1024
_INIT_STEPS = 4
_TRIES_ON_CANDIDATES = 4
_ROUNDS_ON_CANDIDATES = 30


def fit_kmeans(
    points: DataFrame, num_clusters: int, num_runs: int, tolerance: float
) -> np.ndarray:
    """Return the centres of the lowest-cost run. ``points`` must be non-empty, and every column is a coordinate."""
    blocks = points.mapInArrow(_pack_points, "block binary").persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        centres, costs = _run_until_converged(
            blocks,
            _init_centres(blocks, len(points.columns), num_clusters, num_runs),
            tolerance,
        )
    finally:
        blocks.unpersist()
    return np.unique(centres[costs.argmin()], axis=0)


def _init_centres(
    blocks: DataFrame, num_dims: int, num_clusters: int, num_runs: int
) -> np.ndarray:
    """Sample candidates by squared distance from earlier ones, weight them by cluster size, and recluster them."""
    candidates = np.empty((num_runs, 0, num_dims))
    for count in [1] + [2 * num_clusters] * _INIT_STEPS:
        partition_samples = blocks.mapInArrow(
            partial(_sample_candidates, candidates, count), "drawn binary"
        ).collect()
        sampled = _select_smallest_draws(
            [
                np.frombuffer(row.drawn).reshape(num_runs, -1, num_dims + 1)
                for row in partition_samples
            ],
            count,
        )
        candidates = np.concatenate([candidates, sampled[..., :-1]], axis=1)
    weights = _aggregate_cluster_stats(blocks, candidates)[..., -2]
    return np.array(
        [
            _weighted_kmeans_plus_plus(candidates[run], weights[run], num_clusters, run)
            for run in range(num_runs)
        ]
    )


def _weighted_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Cluster one run's candidates locally with weighted k-means++. Centres repeat if too few are distinct."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((centres[:, None] - candidates) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres = candidates[:0]
        sampling_weights = weights
        for _ in range(num_clusters):
            centres = np.vstack(
                [
                    centres,
                    (
                        rng.choice(
                            candidates, p=sampling_weights / sampling_weights.sum()
                        )
                        if sampling_weights.any()
                        else centres[0]
                    ),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=0)
        for _ in range(_ROUNDS_ON_CANDIDATES):
            member_weights = weights * (
                squared_distances(centres).argmin(axis=0)
                == np.arange(num_clusters)[:, None]
            )
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            np.divide(
                member_weights @ candidates,
                cluster_sizes,
                out=centres,
                where=cluster_sizes > 0,
            )
        return centres

    return min(
        (fit_once() for _ in range(_TRIES_ON_CANDIDATES)),
        key=lambda solution: weights @ squared_distances(solution).min(axis=0),
    )


def _run_until_converged(
    blocks: DataFrame, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's centres and cost once no centre moves more than ``tolerance``. Convergence is guaranteed."""
    costs = np.zeros(len(centres))
    active_runs = np.arange(len(centres))
    while len(active_runs):
        prev_centres = centres[active_runs]
        sums, counts, squared_norm_sums = np.split(
            _aggregate_cluster_stats(blocks, prev_centres), [-2, -1], axis=2
        )
        centres[active_runs] = np.divide(
            sums, counts, out=prev_centres.copy(), where=counts > 0
        )
        costs[active_runs] = squared_norm_sums.sum(axis=(1, 2)) - (
            centres[active_runs] * sums
        ).sum(axis=(1, 2))
        active_runs = active_runs[
            np.linalg.norm(centres[active_runs] - prev_centres, axis=2).max(axis=1)
            > tolerance
        ]
    return centres, costs


def _aggregate_cluster_stats(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the coordinate sums, point count and sum of squared norms for each cluster of each run."""
    partition_stats = blocks.mapInArrow(
        partial(_partial_cluster_stats, centres), "totals binary"
    ).collect()
    return reduce(
        np.add, (np.frombuffer(row.totals) for row in partition_stats)
    ).reshape(*centres.shape[:2], -1)


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coordinates = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
        )
        if not np.isfinite(coordinates).all():
            raise ValueError("Coordinates must be finite numbers")
        yield pa.record_batch({"block": [coordinates.tobytes()]})


def _unpack_points(
    batches: Iterable[pa.RecordBatch], num_dims: int
) -> Iterator[np.ndarray]:
    """Yield small batches with one column per point: its coordinates, a constant 1 and its squared norm."""
    for block in (block for batch in batches for block in batch["block"]):
        coordinates = np.frombuffer(block.as_buffer()).reshape(num_dims, -1)
        for start in range(0, coordinates.shape[1], _POINT_BATCH_SIZE):
            chunk = coordinates[:, start : start + _POINT_BATCH_SIZE]
            yield np.vstack(
                [chunk, np.ones(chunk.shape[1]), np.einsum("ij,ij->j", chunk, chunk)]
            )


def _distance_coefficients(centres: np.ndarray) -> np.ndarray:
    """Return one row per centre whose dot product with an unpacked point is their squared distance."""
    squared_norms = (centres**2).sum(axis=2, keepdims=True)
    return np.concatenate(
        [-2 * centres, squared_norms, np.ones_like(squared_norms)], axis=2
    )


def _sample_candidates(
    candidates: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reservoir-sample points using exponential keys, weighted by squared distance to the nearest candidate."""
    num_runs, num_candidates, num_dims = candidates.shape
    rng = np.random.default_rng([num_candidates, TaskContext.get().partitionId()])
    coefficients = _distance_coefficients(candidates)
    reservoir = np.empty((num_runs, 0, num_dims + 1))
    for points in _unpack_points(batches, num_dims):
        weights = (
            np.array(
                [
                    (run_coefficients @ points).min(axis=0)
                    for run_coefficients in coefficients
                ]
            ).clip(1e-100)
            if num_candidates
            else 1
        )
        keys = rng.standard_exponential((num_runs, points.shape[1])) / weights
        selected = keys.argpartition(min(count, points.shape[1]) - 1, axis=1)[:, :count]
        batch_draws = np.dstack(
            [points[:num_dims].T[selected], np.take_along_axis(keys, selected, axis=1)]
        )
        reservoir = _select_smallest_draws([reservoir, batch_draws], count)
    if reservoir.size:
        yield pa.record_batch({"drawn": [reservoir.tobytes()]})


def _select_smallest_draws(draws: Sequence[np.ndarray], count: int) -> np.ndarray:
    merged = np.concatenate(draws, axis=1)
    return np.take_along_axis(
        merged, merged[..., -1:].argsort(axis=1)[:, :count], axis=1
    )


def _partial_cluster_stats(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coefficients = _distance_coefficients(centres)
    totals = np.zeros_like(coefficients)
    for points in _unpack_points(batches, centres.shape[2]):
        distances = coefficients @ points
        is_nearest = distances == distances.min(axis=1, keepdims=True)
        # Break ties by assigning the point to the first of its nearest centres.
        if np.count_nonzero(is_nearest) > len(centres) * points.shape[1]:
            is_nearest = (
                is_nearest.argmax(axis=1)[:, None]
                == np.arange(centres.shape[1])[:, None]
            )
        distances[:] = is_nearest
        totals += distances @ points.T
    yield pa.record_batch({"totals": [totals.tobytes()]})
