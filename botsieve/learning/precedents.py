"""Approximate nearest-neighbour search for the known bot most similar to each unlabelled account.

The feature space is partitioned into cells with roughly equal numbers of bots. Each account is compared
with the bots in its own cell, then with those in any other cell that could contain a significantly closer one.
All bots are searchable, and each result is within a given factor of the true nearest distance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from botsieve.functions.expressions import aliased_columns, with_columns
from botsieve.functions.skew import get_shuffle_partitions
from botsieve.operators.scoring import IS_BOT
from botsieve.sources.schemas import LABEL_COLUMN, METRIC_COLUMNS
from botsieve.sources.scratch import ScratchTable, materialize

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits the k-d tree to half a megabyte, built from a sample of at most about a million bots.
_MAX_CELLS = 1 << 15
_SAMPLE_BOTS_PER_CELL = 32
_BLOCK_SIZE = 512
_QUERY_BATCH_SIZE = 65_536

_ACCOUNT_COLUMNS = ("user_id", *METRIC_COLUMNS)
_QUERY_SCHEMA = f"user_id string, {', '.join(f'{name} double' for name in METRIC_COLUMNS)}, distance double"


class KDTreePartitioner:
    """A k-d tree that partitions space into ``2 ** depth`` cells with roughly equal numbers of the given points."""

    def __init__(self, points: np.ndarray, min_cells: float):
        self.depth = max(0, math.ceil(math.log2(min_cells)))
        self.axis = np.zeros(1 << self.depth, dtype=np.int64)
        self.cut = np.full(1 << self.depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 1 << self.depth):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                self.axis[node] = node_points.var(axis=0).argmax()
                self.cut[node] = _find_median_split(
                    np.sort(node_points[:, self.axis[node]])
                )
            is_right = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def other_boxes_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and cell IDs for cells within each point's radius, excluding its own cell."""
        indices, node, axis_offsets = (
            np.arange(len(points)),
            np.ones(len(points), dtype=np.int64),
            np.zeros_like(points),
        )
        for _ in range(self.depth):
            split_offset = points[indices, self.axis[node]] - self.cut[node]
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(indices)), self.axis[node]] = split_offset
            within_radius = np.linalg.norm(far_offsets, axis=1) < radius[indices]
            near_child = 2 * node + (split_offset > 0)
            indices, node, axis_offsets = (
                np.concatenate([near, far[within_radius]])
                for near, far in (
                    (indices, indices),
                    (near_child, near_child ^ 1),
                    (axis_offsets, far_offsets),
                )
            )
        return indices[len(points) :], node[len(points) :]


def nearest_known_bots(
    standardised: DataFrame,
    slack: float = 1.09,
    bots_per_cell: int = 65_536,
    accounts_per_lane: int = 131_072,
) -> DataFrame:
    """Return a bot and its distance for each unlabelled account, within ``slack`` times the true nearest distance.

    Regardless of table size, a task holds only one cell's bots and one salt bucket (lane) of the accounts querying it.
    """
    accounts = standardised.filter(f"{LABEL_COLUMN} IS NULL").select(*_ACCOUNT_COLUMNS)
    # Deduplicate bots by feature vector, since identical vectors cannot be split across cells.
    distinct_bots = (
        standardised.filter(IS_BOT)
        .groupBy(*METRIC_COLUMNS)
        .agg(*aliased_columns(user_id="min(user_id)"))
    )
    bots = ScratchTable(distinct_bots, size="count(*)")
    if not (num_bots := bots.figures["size"]):
        return accounts.selectExpr(
            "user_id", "string(NULL) AS bot_user_id", "double(NULL) AS distance"
        )

    # Larger cells mean fewer neighbouring cells to search, but every task should get at least one cell.
    parallelism = min(
        get_shuffle_partitions(standardised.sparkSession), num_bots // _BLOCK_SIZE
    )
    num_cells = min(_MAX_CELLS, max(parallelism, math.ceil(num_bots / bots_per_cell)))
    bot_sample = bots.rows.filter(
        f"pmod(xxhash64(user_id), {num_bots}) < {num_cells * _SAMPLE_BOTS_PER_CELL}"
    )
    partitioner = KDTreePartitioner(_to_feature_matrix(bot_sample.toArrow()), num_cells)
    bots_with_cell = _assign_cells(bots.rows, partitioner)
    accounts_with_cell = _assign_cells(accounts, partitioner)

    def search(queries: pa.Table, cell_bots: pa.Table) -> pa.Table:
        """Find a bot in this cell closer than each account's current ``distance``, or null if there is none."""
        indices, distances = nearest_points(
            _to_feature_matrix(queries),
            _to_feature_matrix(cell_bots),
            slack,
            queries["distance"].to_numpy(),
        )
        nearest_ids = cell_bots["user_id"].take(pa.array(indices, mask=indices < 0))
        return pa.table(
            {
                **{name: queries[name] for name in _ACCOUNT_COLUMNS},
                "distance": distances,
                "bot_user_id": nearest_ids,
            }
        )

    def explode_neighbour_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per account for each additional cell it needs to search."""
        for block in (
            batch.slice(start, _BLOCK_SIZE)
            for batch in batches
            for start in range(0, len(batch), _BLOCK_SIZE)
        ):
            indices, cell_ids = partitioner.other_boxes_within(
                _to_feature_matrix(block), block["distance"].to_numpy() / slack
            )
            yield block.take(indices).append_column("cell", pa.array(cell_ids))

    initial_queries = accounts_with_cell.selectExpr(
        *_ACCOUNT_COLUMNS, "double('inf') AS distance", "cell"
    )
    initial_matches = materialize(
        _search_salted_cells(initial_queries, bots_with_cell, search, accounts_per_lane)
    )
    neighbour_queries = materialize(
        initial_matches.drop("bot_user_id").mapInArrow(
            explode_neighbour_cells, f"{_QUERY_SCHEMA}, cell bigint"
        )
    )
    return (
        initial_matches.union(
            _search_salted_cells(
                neighbour_queries, bots_with_cell, search, accounts_per_lane
            )
        )
        .filter("bot_user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aliased_columns(best="min(struct(distance, bot_user_id))"))
        .select("user_id", "best.bot_user_id", "best.distance")
    )


def nearest_points(
    queries: np.ndarray,
    points: np.ndarray,
    slack: float,
    upper_bound: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's approximate nearest neighbour locally, within a single task.

    Return its index and distance, or -1 and ``upper_bound`` if no closer point is found.
    """
    nearest_indices = np.full(len(queries), -1)
    distances = np.full(len(queries), upper_bound, dtype=float)
    if not len(points) or not len(queries):
        return nearest_indices, distances
    partitioner = KDTreePartitioner(points, len(points) / _BLOCK_SIZE)
    indices_by_cell = dict(
        _group_by_key(np.arange(len(points)), partitioner.box_of(points))
    )

    def search_cells(query_indices: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell_id, indices in _group_by_key(query_indices, cell_ids):
            cell_points = points[indices_by_cell[cell_id]]
            cell_queries = queries[indices]
            lower_bound = np.linalg.norm(
                cell_queries
                - cell_queries.clip(cell_points.min(axis=0), cell_points.max(axis=0)),
                axis=1,
            )
            for block in _iter_blocks(
                indices[lower_bound < distances[indices] / slack], _BLOCK_SIZE
            ):
                best = (
                    (cell_points**2).sum(axis=1) - 2 * queries[block] @ cell_points.T
                ).argmin(axis=1)
                block_distances = np.linalg.norm(
                    queries[block] - cell_points[best], axis=1
                )
                is_closer = block_distances < distances[block]
                nearest_indices[block[is_closer]], distances[block[is_closer]] = (
                    indices_by_cell[cell_id][best[is_closer]],
                    block_distances[is_closer],
                )

    for query_indices in _iter_blocks(np.arange(len(queries)), _QUERY_BATCH_SIZE):
        search_cells(query_indices, partitioner.box_of(queries[query_indices]))
        batch_indices, cell_ids = partitioner.other_boxes_within(
            queries[query_indices], distances[query_indices] / slack
        )
        search_cells(query_indices[batch_indices], cell_ids)
    return nearest_indices, distances


def _search_salted_cells(
    accounts: DataFrame, bots: DataFrame, search: Callable, accounts_per_lane: int
) -> DataFrame:
    """Salt each cell's accounts into buckets, replicate its bots to every bucket, and run ``search`` per bucket."""
    # Safe to broadcast: one row per cell, so at most _MAX_CELLS rows.
    salt_counts = broadcast(
        accounts.groupBy("cell").agg(
            *aliased_columns(lanes=f"ceil(count(*) / {accounts_per_lane})")
        )
    )
    grouped_accounts, grouped_bots = (
        with_columns(df.join(salt_counts, "cell"), lane=salt_expr)
        .drop("lanes")
        .repartition(get_shuffle_partitions(accounts.sparkSession), "cell", "lane")
        .groupBy("cell", "lane")
        for df, salt_expr in (
            (accounts, "pmod(xxhash64(user_id), lanes)"),
            (bots, "explode(sequence(0L, lanes - 1))"),
        )
    )
    return grouped_accounts.cogroup(grouped_bots).applyInArrow(
        search, f"{_QUERY_SCHEMA}, bot_user_id string"
    )


def _assign_cells(accounts: DataFrame, partitioner: KDTreePartitioner) -> DataFrame:
    """Add a ``cell`` column to the accounts and materialize the result."""

    def append_cell_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(partitioner.box_of(_to_feature_matrix(batch)))
            )

    return materialize(
        accounts.mapInArrow(
            append_cell_column, with_columns(accounts, cell="bigint(NULL)").schema
        )
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in METRIC_COLUMNS])


def _find_median_split(sorted_values: np.ndarray) -> float:
    """Return a split threshold between adjacent distinct values, as close to the median as ties allow."""
    boundaries = np.flatnonzero(np.diff(sorted_values))
    if not len(boundaries):
        return np.inf
    split_index = boundaries[np.abs(boundaries + 1 - len(sorted_values) / 2).argmin()]
    return min(
        sorted_values[split_index : split_index + 2].mean(),
        np.nextafter(sorted_values[split_index + 1], -np.inf),
    )


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys, np.split(values[order], starts)[1:], strict=True)


def _iter_blocks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
