"""Histogram-based gradient boosting with squared loss for large datasets.

``GBTRegressor`` processes one object per row at every level of every tree. Here each level is a single Spark job that
aggregates residuals by node and bin over blocks of binned rows. The larger sibling's histogram is derived by
subtracting the smaller sibling's from the parent's. Training uses every row in every iteration, follows the
regressor's rules, and returns a standard Spark model.
"""

import json
import math
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession

from nightrate.ml.binning import (
    CODE_BITS,
    BitField,
    binned_blocks,
    code_count,
    fit_cut_points,
    pack_fields,
)
from nightrate.sources.storage import Folder, shared_root
from nightrate.sources.tables import create_local_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Packed bin codes, targets for the next tree, and the per-leaf sums of squared targets for each fitted tree.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps each internal node to (feature, last bin of the left child). The root is 1; node n has children 2n and 2n + 1.
Splits = dict[int, tuple[int, int]]

# Below this row count, Python task startup takes longer than the regressor's own pass over the data.
FEWEST_BINNED_ROWS = 100_000

_FEWEST_BYTES_PER_TASK = 16 * 2**20
_MAX_BYTES_PER_TASK = 64 * 2**20
_MAX_PARTIALS = 64
_ROUNDS_PER_CHECKPOINT = 20
# Node IDs and bin indices must each fit in one byte.
_MAX_DEPTH = 7
_MAX_BINS = 256
_FAST_PATH_PARAMS = {
    "lossType": "squared",
    "featureSubsetStrategy": "all",
    "subsamplingRate": 1.0,
    "minInfoGain": 0.0,
    "minWeightFractionPerNode": 0.0,
}
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Tree:
    """A tree's weight, splits, split gains, and per-node row count and target sum."""

    weight: float
    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, np.ndarray] = field(default_factory=dict)


def fit_boosted(
    regressor: GBTRegressor, train_df: DataFrame, num_rows: int
) -> GBTRegressionModel:
    """Fit the regressor, using histograms for large inputs with supported params. ``num_rows`` may be an estimate."""
    features_col = regressor.getFeaturesCol()
    if (
        num_rows < FEWEST_BINNED_ROWS
        or not _supports_fast_path(regressor, train_df)
        or not (num_rows := train_df.count())
    ):
        return regressor.fit(train_df)

    cuts = fit_cut_points(
        train_df.select(features_col),
        num_rows,
        regressor.getMaxBins(),
        regressor.getSeed(),
    )
    fields = pack_fields(cuts)
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_bytes = num_rows * (2 * code_count(fields) + 8)
    num_tasks = min(
        math.ceil(num_bytes / _FEWEST_BYTES_PER_TASK),
        cores * math.ceil(num_bytes / cores / _MAX_BYTES_PER_TASK),
    )
    empty_squares = np.zeros((0, 2 << regressor.getMaxDepth()))
    blocks = binned_blocks(
        train_df, features_col, regressor.getLabelCol(), cuts, num_tasks
    )
    blocks = blocks.map(lambda pair: (*pair, empty_squares))

    trees, cached_rdds = [], []
    try:
        for iteration in range(regressor.getMaxIter()):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration and iteration % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = _grow_tree(
                _Tree(regressor.getStepSize() if trees else 1.0),
                blocks,
                fields,
                regressor,
            )
            steps = np.zeros(empty_squares.shape[1])
            steps[list(tree.totals)] = [
                tree.weight * total / count for count, total in tree.totals.values()
            ]
            # The first tree fits the label; later trees fit the negative gradient, which is twice the residual.
            target_scale = 1.0 if trees else 2.0
            blocks = blocks.map(
                partial(
                    _update_residuals,
                    fields=fields,
                    splits=tree.splits,
                    keep=target_scale,
                    steps=2 * steps,
                )
            )
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
        squares = _sum_arrays(blocks.map(lambda block: block[2]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_spark_model(train_df.sparkSession, regressor, trees, squares, cuts)


def _supports_fast_path(regressor: GBTRegressor, train_df: DataFrame) -> bool:
    """Check for numeric-only features and supported params: no sampling or weights, and bounded depth and bins."""
    attrs_by_type = (
        train_df.schema[regressor.getFeaturesCol()]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
    )
    return (
        set(attrs_by_type) <= {"numeric"}
        and all(
            regressor.getOrDefault(name) == value
            for name, value in _FAST_PATH_PARAMS.items()
        )
        and not any(map(regressor.isDefined, ("weightCol", "validationIndicatorCol")))
        and 1 <= regressor.getMaxDepth() <= _MAX_DEPTH
        and regressor.getMaxBins() <= _MAX_BINS
        and regressor.getMaxIter() >= 1
    )


def _sum_arrays(arrays: RDD) -> np.ndarray:
    return (
        arrays.reduce(np.add)
        if arrays.getNumPartitions() <= _MAX_PARTIALS
        else arrays.treeReduce(np.add)
    )


def _grow_tree(
    tree: _Tree, blocks: RDD, fields: Sequence[BitField], regressor: GBTRegressor
) -> _Tree:
    nodes_to_scan, parent_histograms = [1], {}
    for _ in range(regressor.getMaxDepth()):
        aggregate_partition = partial(
            _build_histograms,
            fields=fields,
            splits=dict(tree.splits),
            nodes=nodes_to_scan,
        )
        histograms = dict(
            zip(nodes_to_scan, _sum_arrays(blocks.mapPartitions(aggregate_partition)))
        )
        histograms |= {
            node ^ 1: parent_histograms[node // 2] - histograms[node]
            for node in nodes_to_scan
            if node > 1
        }
        nodes_to_scan, parent_histograms = [], histograms
        for node, histogram in histograms.items():
            tree.totals.setdefault(node, histogram[:, 0].sum(axis=1))
            if best := _best_split(histogram, regressor.getMinInstancesPerNode()):
                tree.splits[node], tree.gains[node], left, right = best
                tree.totals |= {2 * node: left, 2 * node + 1: right}
                nodes_to_scan.append(2 * node + int(right[0] < left[0]))
        if not nodes_to_scan:
            break
    return tree


def _best_split(
    histogram: np.ndarray, min_instances: int
) -> tuple[tuple[int, int], float, np.ndarray, np.ndarray] | None:
    """Return the split that reduces variance most, its gain and its child totals. Ties resolve to the first split."""
    left = np.cumsum(histogram * (histogram[0] > 0), axis=2)
    right = left[..., -1:] - left
    count, total = left[:, 0, -1]
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = (
        (np.minimum(left[0], right[0]) >= min_instances)
        * left[0]
        * right[0]
        * (mean_diff / count) ** 2
    )
    # Floating-point sums vary between runs. Use tolerances so that rounding error cannot create a split or break a tie.
    if gains.max() <= np.finfo(float).eps * (total / count) ** 2:
        return None
    feature, split_bin = divmod(
        int(np.argmax(gains >= gains.max() * (1 - 1e-10))), gains.shape[1]
    )
    return (
        (feature, split_bin),
        float(gains[feature, split_bin]),
        left[:, feature, split_bin].copy(),
        right[:, feature, split_bin].copy(),
    )


def _assign_nodes(
    codes: np.ndarray, fields: Sequence[BitField], splits: Splits
) -> np.ndarray:
    """Return the leaf node ID for each row."""
    node_ids = np.ones(codes.shape[1], np.uint8)
    for node, (feature, split_bin) in sorted(splits.items()):
        code, shift, bits = fields[feature]
        is_right = (codes[code] & ((2**bits - 1) << shift)) > (split_bin << shift)
        node_ids += (node_ids == node).view(np.uint8) * (is_right.view(np.uint8) + node)
    return node_ids


def _build_histograms(
    blocks: Iterable[Block],
    fields: Sequence[BitField],
    splits: Splits,
    nodes: list[int],
) -> Iterator[np.ndarray]:
    """Yield one array per partition with each node's row counts and target sums by feature and bin."""
    node_offsets = np.full(2 << _MAX_DEPTH, -1)
    node_offsets[nodes] = np.arange(len(nodes)) << CODE_BITS
    code_histograms = np.zeros((code_count(fields), 2, len(nodes) << CODE_BITS))
    for codes, targets, _ in blocks:
        row_offsets = node_offsets.take(_assign_nodes(codes, fields, splits))
        if splits:
            rows = np.flatnonzero(row_offsets >= 0)
            row_offsets = row_offsets.take(rows)
            codes = codes.take(rows, axis=1)
            targets = targets.take(rows)
        for (counts, sums), code in zip(code_histograms, codes):
            flat_indices = row_offsets + code
            counts += np.bincount(flat_indices, minlength=len(counts))
            sums += np.bincount(flat_indices, targets, len(sums))

    histograms = np.zeros(
        (len(nodes), 2, len(fields), 2 ** max(bits for _, _, bits in fields))
    )
    for feature, (code, shift, bits) in enumerate(fields):
        joint_histogram = code_histograms[code].reshape(
            2, len(nodes), -1, 2**bits, 2**shift
        )
        histograms[:, :, feature, : 2**bits] = (
            joint_histogram.sum(axis=2).sum(axis=3).swapaxes(0, 1)
        )
    yield histograms


def _update_residuals(
    block: Block,
    fields: Sequence[BitField],
    splits: Splits,
    keep: float,
    steps: np.ndarray,
) -> Block:
    codes, targets, squares = block
    leaves = _assign_nodes(codes, fields, splits).astype(np.intp)
    leaf_squares = np.bincount(leaves, targets * targets, len(steps))
    return (
        codes,
        keep * targets - steps.take(leaves),
        np.vstack([squares, leaf_squares]),
    )


def _flatten_subtree(
    tree: _Tree,
    squares: np.ndarray,
    cuts: Sequence[np.ndarray],
    node: int = 1,
    start_id: int = 0,
) -> list[tuple]:
    """Return the subtree's node records in preorder, with IDs beginning at ``start_id``."""
    left, right, sum_squares, split = (
        [],
        [],
        float(squares[node]),
        (-1.0, -1, -1, (-1, [], -1)),
    )
    if node in tree.splits:
        feature, split_bin = tree.splits[node]
        left = _flatten_subtree(tree, squares, cuts, 2 * node, start_id + 1)
        right = _flatten_subtree(
            tree, squares, cuts, 2 * node + 1, start_id + 1 + len(left)
        )
        sum_squares = sum(moments[2] for _, _, _, moments, *_ in (left[0], right[0]))
        split = (
            tree.gains[node],
            start_id + 1,
            start_id + 1 + len(left),
            (feature, [float(cuts[feature][split_bin])], -1),
        )
    count, total = tree.totals[node].tolist()
    variance = max(0.0, sum_squares / count - (total / count) ** 2)
    return [
        (
            start_id,
            total / count,
            variance,
            [count, total, sum_squares],
            int(count),
            *split,
        ),
        *left,
        *right,
    ]


def _to_spark_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: list[_Tree],
    squares: np.ndarray,
    cuts: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Write the trees to a temporary folder in Spark's model format and load them back.

    Loading is the only way to build a Spark model from existing trees.
    """
    root = Folder(spark, shared_root(spark))
    name = f"trees-{uuid.uuid4().hex}"
    model_dir = root.child(name)
    package = "org.apache.spark.ml.regression"
    model_metadata = {
        "class": f"{package}.GBTRegressionModel",
        "numFeatures": len(cuts),
        "numTrees": len(trees),
    }
    tree_metadata = {
        "class": f"{package}.DecisionTreeRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    metadata_rows = [
        (
            tree_id,
            json.dumps(
                tree_metadata
                | {"uid": f"tree_{tree_id}", "paramMap": {}, "defaultParamMap": {}}
            ),
            tree.weight,
        )
        for tree_id, tree in enumerate(trees)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _flatten_subtree(tree, squares[tree_id], cuts)
    ]
    try:
        DefaultParamsWriter.saveMetadata(
            regressor, model_dir.path, spark, model_metadata
        )
        model_dir.write_table(
            "treesMetadata",
            create_local_dataframe(
                spark, metadata_rows, "treeID int, metadata string, weights double"
            ),
        )
        model_dir.write_table(
            "data", create_local_dataframe(spark, nodes, _NODE_SCHEMA)
        )
        return GBTRegressionModel.load(model_dir.path)
    finally:
        root.remove(name)
