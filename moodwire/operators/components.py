"""Connected components of a graph given as an edge list with integer columns ``a`` and ``b``."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, labelled with one of its node IDs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash until no edges remain. Each iteration shrinks any graph,
    including long chains, by a constant factor, and materializes an aggregate and two joins. Both
    sides of the joins are materialized, so adaptive query execution can split the skewed partition
    of a high-degree node.
    """
    edges = materialize(edges.select("a", "b").where(col("a") != col("b")), "edges")
    contractions = []
    while max_nodes := 2 * edges.count():
        merge_targets = checkpoint(_choose_merge_targets(edges, seed=len(contractions)))
        edges = materialize(
            _contract_edges(edges, broadcast_if_small(merge_targets, max_nodes)),
            "edges",
        )
        contractions.append((merge_targets, max_nodes))

    labels = edges.limit(0).toDF("node", "component")
    max_labels = 0
    for merge_targets, max_nodes in reversed(contractions):
        target_labels = broadcast_if_small(
            labels.toDF("target", "component"), max_labels
        )
        labels = merge_targets.join(target_labels, "target", "left").select(
            "node", coalesce("component", "target").alias("component")
        )
        max_labels = max_nodes
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str):
        return xxhash64(lit(seed), node_column)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    remapped = edges.join(merge_targets.toDF("a", "to_a"), "a").join(
        merge_targets.toDF("b", "to_b"), "b"
    )
    return (
        remapped.where(col("to_a") != col("to_b"))
        .select(least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b"))
        .distinct()
    )


def connected_components_by_group(
    edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Find the connected components within each group, labelled with their smallest node ID.

    Each group's graph must fit in a single task.
    """
    schema = StructType([edges.schema[name] for name in group_keys])

    def label_nodes(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(
            edges_pdf[["a", "b"]].to_numpy().ravel(), return_inverse=True
        )
        roots = _label_components(len(nodes), endpoints[::2], endpoints[1::2])
        key_values = {name: edges_pdf[name].iloc[0] for name in group_keys}
        return pd.DataFrame({**key_values, "node": nodes, "component": nodes[roots]})

    schema = schema.add("node", "long").add("component", "long")
    return edges.groupBy(*group_keys).applyInPandas(label_nodes, schema)


def _label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's component root, using hooking and pointer jumping.

    Hooks each root to its smallest neighbouring root until every edge's endpoints share a root.
    """
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
