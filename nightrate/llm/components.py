"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit

from nightrate.llm.rows import with_group_totals
from nightrate.operators.execution import cut_lineage

# Approximate number of edges that each task contracts locally before the star iterations.
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component. ``edges`` has two long columns.

    The iteration count is logarithmic in the size of the largest component, and no single task has to hold all of
    a node's edges.
    """
    edges = cut_lineage(_canonicalize_edges(edges))
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    partitioned = edges.repartitionByRange(num_partitions, "root", "node")
    edges = cut_lineage(
        _canonicalize_edges(
            partitioned.mapInArrow(_contract_partition, "node long, root long")
        )
    )
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller ``root``, dropping self-loops and duplicates."""
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    bidirectional = edges.union(edges.select("root", "node")).toDF("center", "neighbor")
    with_min = with_group_totals(
        bidirectional, "center", "neighbor", lowest=F.min(least("center", "neighbor"))
    )
    return with_min.filter("neighbor > center").select(
        col("neighbor").alias("node"), col("lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    with_min = with_group_totals(edges, "node", "root", lowest=F.min("root"))
    return _canonicalize_edges(
        with_min.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node has exactly one edge, to its root."""
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root AND links > 1").count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per local component using vectorized union-find."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[[batch["node"], batch["root"]] for batch in batches],
        ]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    parent, (src, dst) = np.arange(len(nodes)), indices.reshape(endpoints.shape)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
