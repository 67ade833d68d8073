"""Distributed connected components for graphs of any size.

Each task contracts a bounded partition of the edges into stars rooted at their smallest nodes.
Between iterations, each star is reattached to its root's own smallest root, and the edges are
repartitioned by node. These are the large-star and small-star steps of Kiveris et al. (2014), so
even long chains converge in few iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import Batches
from skyledger.operators.lookup import join_dimension
from skyledger.runtime import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each `node` in `edges` (node, other) with `component`, its smallest reachable node.

    `edges` should be materialized. Duplicate edges and self-loops are allowed; edges with a null
    endpoint are ignored.
    """
    edges = edges.select(
        F.col("node").cast("long"), F.col("other").cast("long")
    ).dropna()
    num_partitions = max(2, math.ceil(edges.count() / edges_per_task))
    partitioned_edges = edges.repartition(num_partitions, "node", "other")
    while True:
        stars = materialize(
            partitioned_edges.mapInArrow(
                _contract_local_components, "node long, other long"
            )
        )
        root_bounds = (F.min("other").alias("component"), F.max("other").alias("rival"))
        roots = materialize(stars.groupBy("node").agg(*root_bounds))
        if roots.filter("component != rival").isEmpty():
            return roots.drop("rival")
        relabelled = join_dimension(
            stars, roots.selectExpr("node AS other", "component"), "other"
        )
        partitioned_edges = relabelled.select(
            "node", F.col("component").alias("other")
        ).repartition(num_partitions, "node")


def _contract_local_components(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition, including roots, to its smallest locally reachable node."""
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "other": nodes[parent]})
