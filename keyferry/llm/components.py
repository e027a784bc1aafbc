"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.storage.scratch import Workspace

_BATCHES_PER_CONTRACTION = 100


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``0..num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_roots(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two bigint columns. Each iteration hooks a node's parents to the smallest one and applies pointer
    jumping, which halves path lengths. Between iterations, each task contracts its local edges. The edges of a
    high-degree node are never collected into a single task.
    """
    parents = workspace.keep(_contract_edges(edges.toDF("node", "root")))
    while not _is_star_forest(parents):
        min_parents = workspace.keep(
            parents.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        hooked = parents.join(min_parents, "node").selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )
        with_grandparents = hooked.join(
            min_parents.toDF("root", "lowest"), "root", "left"
        )
        parents = workspace.keep(
            _contract_edges(
                with_grandparents.selectExpr(
                    "node", "coalesce(lowest, root) AS root"
                ).distinct()
            )
        )
    return parents


def with_component_id(
    workspace: Workspace, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest label in each component. ``nodes`` must have ``node`` and ``label``."""
    with_roots = nodes.join(find_roots(workspace, edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.min("label").alias("component_id"), F.count("*").alias("members")
    )
    components = workspace.keep(components.filter("members > 1").drop("members"))
    return with_roots.join(components, "root", "left").withColumn(
        "component_id", F.coalesce("component_id", "label")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            roots = nodes[find_local_roots(len(nodes), *local_ids.reshape(2, -1))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
            )

    return edges.hint("rebalance", "root").mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("uses"), F.bool_or("is_child").alias("is_child")
    )
    return degrees.filter("is_child AND uses > 1").count() == 0
