"""Connected components of a table of links, without holding the graph in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.scratch import stored


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b and the smallest node each can reach."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    parent = np.arange(len(nodes))
    x, y = ends[: len(a)], ends[len(a):]
    while len(x):
        low, high = np.minimum(x, y), np.maximum(x, y)
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        x, y = parent[x], parent[y]
        apart = x != y
        x, y = x[apart], y[apart]
    return nodes, nodes[parent]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of links reduced to one link per node, to its root in that batch."""
    for batch in batches:
        nodes, roots = union_find(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        own = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(roots[own])], ["node", "root"])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) per linked node, where root is the smallest node reachable from it.

    Union-find inside each batch leaves a forest; then every node repeatedly
    hangs its larger neighbours, and next its smaller ones, on the smallest
    node it knows, until only stars remain.  Both steps are an aggregation and
    a join on the node, so no task needs all links of a component.  Links with
    a null end, and links of a node to itself, are ignored.  An empty table gives none.
    """
    pairs = (links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root"))
             .where("node != root"))
    forest = stored(pairs.mapInArrow(_forests, "node long, root long").distinct(), "links")
    while True:
        both = forest.unionAll(forest.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root != least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        after = stored(small.unionAll(least.toDF("node", "root")).distinct(), "links")
        # Stars only: no node hangs on two roots, and no root hangs on another node.
        nodes = after.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
        deep = after.join(after.select(F.col("node").alias("root")), "root", "left_semi")
        forest = after
        if nodes.where("n > 1").isEmpty() and deep.isEmpty():
            return forest
