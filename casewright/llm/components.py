"""Distributed connected components using star contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from casewright.llm.tasks import ship_package
from casewright.operators.joins import attach
from casewright.sources.workspace import stage

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a materialised (node, root) table from materialised edges (a, b) of integer node IDs.

    The root is the smallest node in its component and has no row of its own. In each iteration,
    every task contracts its edges to stars, then pointer jumping moves each node to its root's
    root. A task emits at most one edge per node, so partitioning by node cannot overload a task.
    """
    ship_package(edges.sparkSession)
    n_partitions = max(1, -(-edges.count() // links_per_task))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = edges.repartition(n_partitions)
    while True:
        stars = stage(edges.mapInArrow(_contract_partition, "node long, root long"))
        endpoints = stars.union(stars.select("root", lit(None)))
        unresolved = stage(
            endpoints.groupBy(col("node").alias("root"))
            .agg(F.min("root").alias("above"), count("*").alias("degree"))
            .where("above IS NOT NULL AND degree > 1")
        )
        if unresolved.isEmpty():
            return stars
        with_grandparents = attach(stars, unresolved, ["root"], "degree", "left")
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        edges = edges.repartition(n_partitions, "node").sortWithinPartitions("node")


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract the edges from ``src`` to ``dst`` into one star (node, root) per component."""
    nodes, node_indices = np.unique(
        np.r_[src, dst].astype(np.int64), return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield from contract_to_stars(*endpoints).to_batches()
