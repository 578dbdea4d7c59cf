"""Train multiple binary (0/1) random forests that share each pass over the data.

Binning, bootstrap sampling, Gini splits and pruning follow MLlib, and the results are standard MLlib models.
Only the random draws differ. A cached training row uses one byte per feature, versus about 200 bytes in MLlib.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import map_concurrently
from botsieve.functions.expressions import double, create_local_df, with_columns
from botsieve.learning.tree_counts import TreeLevel, count_labels, pack_rows
from botsieve.sources.files import join_path
from botsieve.sources.scratch import new_scratch_path

# Approximate sample size for computing bin thresholds, as in MLlib. The trees are still trained on all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
_MAX_BINS = 128
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: long, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def fit_forests(
    estimator: RandomForestClassifier,
    df: DataFrame,
    feature_cols: Sequence[str],
    training_filters: Sequence[str],
) -> list[RandomForestClassificationModel]:
    """Fit one forest per training filter on the matching rows. ``df`` should be cheap to scan.

    Supported ``estimator`` params: ``labelCol``, ``numTrees``, ``maxDepth``, ``maxBins``, ``minInstancesPerNode``,
    ``bootstrap``, ``seed`` and ``featureSubsetStrategy`` (any value other than ``all`` is treated as ``sqrt``).
    """
    if estimator.getMaxBins() > _MAX_BINS:
        raise ValueError(f"A packed feature has at most {_MAX_BINS} bins")
    spark = df.sparkSession
    seed = abs(estimator.getSeed())
    thresholds = _compute_bin_thresholds(
        df, feature_cols, training_filters, estimator.getMaxBins(), seed
    )
    blocks = pack_rows(
        _with_training_flags(
            df, [estimator.getLabelCol(), *feature_cols], training_filters
        ),
        thresholds,
        seed,
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        node_arrays = _grow_trees(
            blocks, estimator, len(training_filters), len(feature_cols), seed
        )
    finally:
        blocks.unpersist()

    def build_model(forest: int) -> RandomForestClassificationModel:
        trees = zip(*(array[forest] for array in node_arrays), strict=True)
        return _to_mllib_model(
            spark,
            estimator,
            len(feature_cols),
            [list(_to_mllib_nodes(*tree, thresholds[forest])) for tree in trees],
        )

    return map_concurrently(spark, build_model, range(len(training_filters)))


def _with_training_flags(
    df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    flags = (
        f"({condition}) IS TRUE AS _meets_{index}"
        for index, condition in enumerate(conditions)
    )
    return df.filter(
        " OR ".join(f"({condition})" for condition in conditions)
    ).selectExpr(*columns, *flags)


def _compute_bin_thresholds(
    df: DataFrame,
    feature_cols: Sequence[str],
    training_filters: Sequence[str],
    max_bins: int,
    seed: int,
) -> list[list[np.ndarray]]:
    """Compute bin thresholds per forest and feature from a sample of that forest's training rows."""
    row_counts = df.selectExpr(
        *(f"count_if({condition})" for condition in training_filters)
    ).first()
    sample_filters = [
        f"({condition}) AND _lot < {double(max(_THRESHOLD_SAMPLE_ROWS, max_bins**2) / row_count)}"
        for condition, row_count in zip(training_filters, row_counts, strict=True)
    ]
    sample = _with_training_flags(
        with_columns(df, _lot=f"rand({seed})"), feature_cols, sample_filters
    ).toArrow()
    columns = [column.to_numpy() for column in sample.columns]
    feature_values = columns[: len(feature_cols)]
    flags = columns[len(feature_cols) :]
    return [
        [_compute_bin_edges(values[is_member], max_bins) for values in feature_values]
        for is_member in flags
    ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, reduced to approximate quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    if len(distinct) <= max_bins:
        return midpoints
    edges = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        target_count = (len(edges) + 1) * len(values) / max_bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def _grow_trees(
    blocks: DataFrame,
    estimator: RandomForestClassifier,
    num_forests: int,
    num_features: int,
    seed: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's split feature, split bin, gain and label counts. Leaves have zero gain and route rows left."""
    num_bins = estimator.getMaxBins()
    rng = np.random.default_rng(seed)
    subset_size = (
        num_features
        if estimator.getFeatureSubsetStrategy() == "all"
        else math.ceil(math.sqrt(num_features))
    )
    shape = (num_forests, estimator.getNumTrees(), 2 << estimator.getMaxDepth())
    split_features = np.zeros(shape, int)
    split_bins = np.full(shape, num_bins - 1)
    gains = np.zeros(shape)
    label_counts = np.zeros((*shape, 2))
    for level_size in (1 << depth for depth in range(estimator.getMaxDepth())):
        nodes = np.arange(level_size, 2 * level_size)
        candidates = np.sort(
            rng.random((*shape[:2], level_size, num_features)).argsort()[
                ..., :subset_size
            ]
        )
        level = TreeLevel(
            split_features[..., :level_size],
            split_bins[..., :level_size],
            candidates,
            num_features,
            num_bins,
            estimator.getBootstrap(),
        )
        left_counts = (
            count_labels(blocks, level)
            .cumsum(axis=-2)
            .reshape(*shape[:2], level_size, subset_size * num_bins, 2)
        )
        total_counts = left_counts[..., -1, :]
        candidate_gains = _impurity_gains(
            left_counts, total_counts[..., None, :], estimator.getMinInstancesPerNode()
        )
        best_split = candidate_gains.argmax(axis=-1)
        best_gain = candidate_gains.max(axis=-1)
        should_split = (best_gain > 0) & ((nodes == 1) | (gains[..., nodes // 2] > 0))
        split_features[..., nodes] = np.take_along_axis(
            candidates, best_split[..., None] // num_bins, axis=-1
        )[..., 0]
        split_bins[..., nodes], gains[..., nodes] = np.where(
            should_split, best_split % num_bins, num_bins - 1
        ), np.where(should_split, best_gain, 0)
        best_left_counts = np.take_along_axis(
            left_counts, best_split[..., None, None], axis=-2
        )[..., 0, :]
        label_counts[:, :, nodes] = total_counts
        label_counts[:, :, 2 * nodes], label_counts[:, :, 2 * nodes + 1] = (
            best_left_counts,
            total_counts - best_left_counts,
        )
    return split_features, split_bins, gains, label_counts


def _impurity_gains(
    left_counts: np.ndarray, total_counts: np.ndarray, min_instances: int
) -> np.ndarray:
    """Return the Gini gain of each split, or zero if either child has fewer than ``min_instances`` rows."""
    node_sizes = total_counts.sum(axis=-1).clip(1)
    gains, is_valid = _gini(total_counts), True
    for child_counts in (left_counts, total_counts - left_counts):
        gains = gains - child_counts.sum(axis=-1) / node_sizes * _gini(child_counts)
        is_valid &= child_counts.sum(axis=-1) >= min_instances
    return np.where(is_valid, gains, 0)


def _gini(label_counts: np.ndarray) -> np.ndarray:
    squared_probs = (
        label_counts / label_counts.sum(axis=-1, keepdims=True).clip(1)
    ) ** 2
    return 1 - squared_probs[..., 0] - squared_probs[..., 1]


def _to_mllib_nodes(
    split_features: np.ndarray,
    split_bins: np.ndarray,
    gains: np.ndarray,
    label_counts: np.ndarray,
    thresholds: Sequence[np.ndarray],
) -> Iterator[dict]:
    """Yield a tree's nodes in MLlib's storage format, pruning subtrees whose leaves all predict the same label."""

    def get_leaf_predictions(node: int) -> set[int]:
        return (
            get_leaf_predictions(2 * node) | get_leaf_predictions(2 * node + 1)
            if gains[node] > 0
            else {label_counts[node].argmax()}
        )

    queue = [1]
    for node_id, node in enumerate(queue):
        gain = -1.0
        children = (-1, -1)
        feature = -1
        threshold = []
        if len(get_leaf_predictions(node)) > 1:
            gain = gains[node]
            children = (len(queue), len(queue) + 1)
            feature = int(split_features[node])
            threshold = [thresholds[feature][split_bins[node]]]
            queue.extend([2 * node, 2 * node + 1])
        yield {
            "id": node_id,
            "prediction": float(label_counts[node].argmax()),
            "impurity": float(_gini(label_counts[node])),
            "impurityStats": label_counts[node].tolist(),
            "rawCount": int(label_counts[node].sum()),
            "gain": gain,
            "leftChild": children[0],
            "rightChild": children[1],
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }


def _to_mllib_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    num_features: int,
    trees: Sequence[Sequence[dict]],
) -> RandomForestClassificationModel:
    """Write the trees to a scratch directory and load them, since MLlib only accepts prebuilt trees as a saved model."""

    def build_metadata(model_type: str, **extra_fields: object) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": estimator.uid,
        }
        return json.dumps(
            {
                **base_fields,
                "timestamp": 0,
                "sparkVersion": spark.version,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForest",
        paramMap=params,
        numFeatures=num_features,
        numClasses=2,
        numTrees=len(trees),
    )
    tree_metadata = [
        (tree_id, build_metadata("DecisionTree", paramMap={}), 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    path = new_scratch_path(spark, "forest")
    for subdir, file_format, rows, schema in (
        ("metadata", "text", [(forest_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _NODE_SCHEMA),
    ):
        create_local_df(spark, rows, schema).coalesce(1).write.save(
            join_path(path, subdir), file_format
        )
    return RandomForestClassificationModel.load(path)
