"""Vectorized BK-trees over 64-bit fingerprints, stored in flat arrays.

Based on Burkhard and Keller, "Some approaches to best-match file searching" (CACM 1973). A child is
keyed by its Hamming distance to its parent. For a query at distance d from a node, the triangle
inequality puts all matches within radius r in the subtrees keyed d - r to d + r, so the rest are
pruned. Construction and search process all trees and queries of a batch one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from studyclock.llm.batches import concat_ranges

_EDGES_PER_NODE = 65
_MAX_FRONTIER = 1 << 17


def build_trees(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per segment of `values` delimited by `offsets`, rooted at its first value.

    Returns each value's parent offset (its own index minus its parent's) and its Hamming distance
    to that parent. Both are 0 for a root.
    """
    parent_offsets = np.zeros(len(values), np.int32)
    parent_distances = np.zeros(len(values), np.int8)
    nodes = np.repeat(offsets[:-1], np.diff(offsets))
    pending = np.flatnonzero(nodes != np.arange(len(values)))
    nodes = nodes[pending]
    while len(pending):
        distances = hamming_distance(values[pending], values[nodes])
        _, first, inverse = np.unique(
            nodes * _EDGES_PER_NODE + distances, return_index=True, return_inverse=True
        )
        children = pending[first]
        parent_offsets[children], parent_distances[children] = (
            children - nodes[first],
            distances[first],
        )
        nodes = children[inverse]
        pending, nodes = pending[pending != nodes], nodes[pending != nodes]
    return parent_offsets, parent_distances


def search(
    values: np.ndarray,
    parent_offsets: np.ndarray,
    parent_distances: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays of queries and their matches within `radius`, searching from each query's root."""
    children = np.flatnonzero(parent_offsets)
    edge_keys = (
        children - parent_offsets[children]
    ) * _EDGES_PER_NODE + parent_distances[children]
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    stack = [(queries, roots)]
    while stack:
        query_batch, nodes = stack.pop()
        if len(query_batch) > _MAX_FRONTIER:
            stack += zip(np.array_split(query_batch, 2), np.array_split(nodes, 2))
        elif len(query_batch):
            distances = hamming_distance(query_batch, values[nodes])
            yield query_batch[distances <= radius], values[nodes[distances <= radius]]
            start = np.searchsorted(
                edge_keys, nodes * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                edge_keys,
                nodes * _EDGES_PER_NODE
                + np.minimum(distances + radius + 1, _EDGES_PER_NODE),
            )
            stack.append(
                (
                    np.repeat(query_batch, end - start),
                    children[concat_ranges(start, end - start)],
                )
            )


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
