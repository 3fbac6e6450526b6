"""Connected components by iterative graph contraction.

In each iteration, every partition contracts its local components to one root each. Roots that share
a node form the edges of the next iteration. Choosing roots in a new random order each time shrinks
even a long path by a constant factor, so the iteration count is logarithmic in the graph size rather
than proportional to path length (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import attach
from duebook.operators.skew import get_rows_per_task
from duebook.session import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node`, given undirected `edges` between ids `a` and `b`."""
    edges_per_task = get_rows_per_task(edges.sparkSession)
    edges = checkpoint(edges.select("a", "b"))
    label_history = []
    while edge_count := edges.count():
        # Range partitioning co-locates edges with equal or nearby node ids but still splits high-degree nodes.
        num_partitions = ceil(edge_count / edges_per_task)
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        roots = checkpoint(
            partitioned.mapInArrow(
                partial(_find_local_roots, seed=len(label_history)),
                "node long, root long",
            )
        )
        if num_partitions == 1:
            label_history.append(roots.withColumnRenamed("root", "component"))
            break
        label_history.append(
            checkpoint(roots.groupBy("node").agg(F.min("root").alias("component")))
        )
        linked_roots = attach(roots, label_history[-1], "node", "inner").filter(
            "root <> component"
        )
        edges = checkpoint(
            linked_roots.selectExpr("component AS a", "root AS b").distinct()
        )
    labels = label_history.pop() if label_history else edges.toDF("node", "component")
    for earlier_labels in reversed(label_history):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        merged = attach(earlier_labels, component_mapping, "component")
        labels = checkpoint(
            merged.selectExpr("node", "nvl(merged_into, component) AS component")
        )
    return labels


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable index, given the current `roots` and new edges from `src` to `dst`."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its local component's root: the first node in a seeded random order."""
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    ids = np.concatenate(edge_arrays, axis=1)
    # Multiplying by an odd number permutes the 64-bit integers, in the same way in every task.
    permuted_ids = ids * (np.random.default_rng(seed).integers(1 << 63) | 1)
    _, first_indices, inverse_indices = np.unique(
        permuted_ids.ravel(), return_index=True, return_inverse=True
    )
    nodes, (src, dst) = ids.ravel()[first_indices], inverse_indices.reshape(2, -1)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[union_components(np.arange(len(nodes)), src, dst)],
        }
    )
