"""Greedy modularity community detection for weighted graphs of a few hundred nodes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_GAIN = 1e-12


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``strength`` (weighted degree) and ``community``.

    Each community is labelled with its smallest node. ``edges`` has ``item_a``, ``item_b`` and the
    weight ``n_both``. Detection runs in a single task, so the caller must bound the number of
    nodes; only the upstream computation of edge weights scales with the data.
    """

    def assign_communities(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            edges_pdf[["item_a", "item_b"]].to_numpy().ravel(), sort=True
        )
        weights = np.zeros((len(nodes), len(nodes)), dtype=np.int64)
        weights[endpoints[::2], endpoints[1::2]] = weights[
            endpoints[1::2], endpoints[::2]
        ] = edges_pdf["n_both"]
        strength = weights.sum(axis=1)
        strength_share = strength / strength.sum()
        modularity_matrix = weights / strength.sum() - np.outer(
            strength_share, strength_share
        )
        np.fill_diagonal(modularity_matrix, 0)
        labels = _move_nodes(modularity_matrix, _merge_communities(modularity_matrix))
        _, min_node_indices, community_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        community = nodes[min_node_indices[community_indices]]
        return pd.DataFrame(
            {"node": nodes, "strength": strength, "community": community}
        )

    return edges.groupBy().applyInPandas(
        assign_communities, "node string, strength bigint, community string"
    )


def _merge_communities(modularity_matrix: np.ndarray) -> np.ndarray:
    """Greedily merge community pairs by modularity gain (Clauset, Newman and Moore, 2004)."""
    labels = np.arange(len(modularity_matrix))
    gains = modularity_matrix.copy()
    while gains.max() > MIN_GAIN:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        labels[labels == source] = target
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = gains[target, target] = 0
    return labels


def _move_nodes(modularity_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Refine the greedy merges by moving individual nodes until modularity stops improving."""
    moved = True
    while moved:
        moved = False
        for node, modularity_row in enumerate(modularity_matrix):
            community_scores = np.bincount(
                labels, weights=modularity_row, minlength=len(labels)
            )
            if community_scores.max() > community_scores[labels[node]] + MIN_GAIN:
                labels[node], moved = community_scores.argmax(), True
    return labels
