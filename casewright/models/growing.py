"""Histogram-based tree training on cells (binned, weighted rows), with one aggregation per level.

MLlib's bootstrap samples and stores a Poisson(1) count for every row and tree. That does not work
for weighted rows, because all cases in a row would be sampled together or not at all. However, the
samples for the n cases in a cell sum to one Poisson(n) sample, so an equivalent forest can be
trained at a cost that scales with the number of cells.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log2, min_by, struct, try_divide, when

from casewright.models.settings import RANDOM_FOREST, Settings

# Maximum number of class counts per task. Levels that need more are processed in multiple passes.
COUNTS_PER_PASS = 4_000_000


@dataclass
class Branch:
    """A tree node with per-class counts. Cases with ``feature`` <= ``bin`` go to the first child."""

    counts: Sequence[int]
    feature: int = 0
    bin: int = 0
    gain: float = 0.0
    children: list["Branch"] = field(default_factory=list)

    @property
    def majority(self) -> int:
        return int(np.argmax(self.counts))

    def numbered(self) -> Iterator[tuple["Branch", int]]:
        """Yield each node breadth-first with the index of its first child, or 0 for a leaf."""
        queue = [self]
        for node in queue:
            yield node, len(queue) if node.children else 0
            queue += node.children

    def prune(self) -> None:
        """Recursively remove splits whose children are leaves that predict the same class."""
        for child in self.children:
            child.prune()
        if all(
            not child.children and child.majority == self.majority
            for child in self.children
        ):
            self.children = []


def grow_trees(
    cells_df: DataFrame, n_classes: int, settings: Settings, seed: int
) -> list[Branch]:
    """Train a tree or forest on ``count_cells`` output using MLlib's rules, and return the roots.

    Each node in a forest considers its own random subset of sqrt(n_features) features.
    """
    is_forest = settings.algorithm == RANDOM_FOREST
    n_features = len(cells_df.columns) - 2
    roots = [
        Branch([0] * n_classes) for _ in range(settings.n_trees if is_forest else 1)
    ]
    features_per_node = (
        math.ceil(math.sqrt(n_features)) if len(roots) > 1 else n_features
    )
    nodes_per_pass = max(
        1, COUNTS_PER_PASS // (features_per_node * settings.max_bins * n_classes)
    )
    rng, frontier = np.random.default_rng(seed), list(enumerate(roots))
    for _ in range(max(settings.max_depth, 1)):
        for node_batch in batched(frontier, nodes_per_pass):
            feature_subsets = rng.random((len(node_batch), n_features)).argsort()[
                :, :features_per_node
            ]
            broadcast_plan = cells_df.sparkSession.sparkContext.broadcast(
                (_build_routing_tables(roots, node_batch), feature_subsets)
            )
            histograms_df = _compute_histograms(
                cells_df,
                broadcast_plan,
                settings.max_bins,
                n_classes,
                seed if is_forest else None,
            )
            for split in _find_best_splits(histograms_df, settings.impurity).collect():
                _, node = node_batch[split.node]
                node.counts = [
                    left + right for left, right in zip(split.left, split.right)
                ]
                if split.gain > 0 and settings.max_depth:
                    node.feature, node.bin, node.gain = (
                        split.feature,
                        split.bin,
                        split.gain,
                    )
                    node.children = [Branch(split.left), Branch(split.right)]
            broadcast_plan.destroy()
        children = [
            (tree_index, child)
            for tree_index, node in frontier
            for child in node.children
        ]
        frontier = [
            (tree_index, child)
            for tree_index, child in children
            if np.count_nonzero(child.counts) > 1
        ]
    for root in roots:
        root.prune()
    return roots


def _build_routing_tables(
    roots: Sequence[Branch], node_batch: Sequence[tuple[int, Branch]]
) -> dict[int, np.ndarray]:
    """Return each node's feature, bin, first child and ``node_batch`` position (or -1), per tree."""
    batch_positions = {
        id(node): position for position, (_, node) in enumerate(node_batch)
    }
    return {
        tree_index: np.array(
            [
                (n.feature, n.bin, left, batch_positions.get(id(n), -1))
                for n, left in roots[tree_index].numbered()
            ]
        ).T
        for tree_index in {tree_index for tree_index, _ in node_batch}
    }


def _compute_histograms(
    cells_df: DataFrame,
    broadcast_plan: Broadcast,
    n_bins: int,
    n_classes: int,
    seed: int | None,
) -> DataFrame:
    """Compute ``node, feature, bin, n_<class>`` histograms for each partition.

    Counts all cases, or a bootstrap sample if ``seed`` is set. Sampling is deterministic given a
    partition's content, so every pass and task retry draws the same sample.
    """
    output_cols = [
        "node",
        "feature",
        "bin",
        *(f"n_{index}" for index in range(n_classes)),
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_arrays = [
            np.array([values.to_numpy() for values in batch.columns])
            for batch in batches
        ]
        if not batch_arrays:
            return
        partition_data, (routing_tables, feature_subsets) = (
            np.hstack(batch_arrays),
            broadcast_plan.value,
        )
        bins = partition_data[:-2]
        labels = partition_data[-2]
        weights = partition_data[-1]
        for tree_index, (
            split_features,
            split_bins,
            left_children,
            batch_positions,
        ) in routing_tables.items():
            sample_weights = weights
            if seed is not None:
                sample_weights = np.random.default_rng(
                    [seed, tree_index, *partition_data[:, 0]]
                ).poisson(weights)
            row_indices = np.flatnonzero(sample_weights)
            current_nodes = np.zeros_like(row_indices)
            while (left := left_children[current_nodes]).any():
                current_nodes = np.where(
                    left,
                    left
                    + (
                        bins[split_features[current_nodes], row_indices]
                        > split_bins[current_nodes]
                    ),
                    current_nodes,
                )
            in_node_batch = batch_positions[current_nodes] >= 0
            row_indices = row_indices[in_node_batch]
            node_positions = batch_positions[current_nodes[in_node_batch]]
            node_offset = batch_positions[batch_positions >= 0].min()
            histogram_size = (
                (batch_positions.max() + 1 - node_offset) * n_bins * n_classes
            )
            for features in feature_subsets.T:
                bin_offsets = (
                    (node_positions - node_offset) * n_bins
                    + bins[features[node_positions], row_indices]
                ) * n_classes
                histogram = np.bincount(
                    bin_offsets + labels[row_indices],
                    sample_weights[row_indices],
                    histogram_size,
                ).reshape(-1, n_classes)
                nonempty_bins = np.flatnonzero(histogram.any(axis=1))
                bin_nodes = node_offset + nonempty_bins // n_bins
                output_arrays = [
                    bin_nodes,
                    features[bin_nodes],
                    nonempty_bins % n_bins,
                    *histogram[nonempty_bins].T.astype(np.int64),
                ]
                yield pa.record_batch(output_arrays, names=output_cols)

    return cells_df.mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _find_best_splits(histograms_df: DataFrame, impurity: str) -> DataFrame:
    """Return the highest-``gain`` ``feature, bin`` per ``node``, with ``left, right`` class counts."""
    count_cols = histograms_df.columns[3:]
    feature_window = Window.partitionBy("node", "feature")
    cumulative_counts = [
        F.sum(name).over(feature_window.orderBy("bin")) for name in count_cols
    ]
    remaining_counts = [
        F.sum(name).over(feature_window) - count
        for name, count in zip(count_cols, cumulative_counts)
    ]
    left, right = (
        [col(side)[i] for i in range(len(count_cols))] for side in ("left", "right")
    )
    n_left = col("n_left")
    n_right = col("n_right")
    parent_impurity = _impurity(
        [a + b for a, b in zip(left, right)], n_left + n_right, impurity
    )
    weighted_child_impurity = n_left * _impurity(left, n_left, impurity)
    weighted_child_impurity += n_right * _impurity(right, n_right, impurity)
    gain = when(
        n_right > 0, parent_impurity - weighted_child_impurity / (n_left + n_right)
    ).otherwise(0.0)
    split = struct("feature", "bin", "gain", "left", "right")
    return (
        histograms_df.repartition("node")
        .groupBy("node", "feature", "bin")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {"left": array(cumulative_counts), "right": array(remaining_counts)}
        )
        .withColumns({"n_left": sum(left), "n_right": sum(right)})
        .withColumn("gain", gain)
        .groupBy("node")
        .agg(min_by(split, struct(-col("gain"), "feature", "bin")).alias("split"))
        .select("node", "split.*")
    )


def _impurity(counts: Sequence[Column], total: Column, impurity: str) -> Column:
    proportions = [try_divide(count, total) for count in counts]
    if impurity == "gini":
        return 1 - sum(p * p for p in proportions)
    return -sum(when(p > 0, p * log2(p)).otherwise(0.0) for p in proportions)
