"""Compute connected components with task-local union-find and recursive merging.

Each task runs union-find on its own edges. A node seen by several tasks creates edges between its
roots, and this much smaller edge set forms the next level. Duplicate clusters are dense, so the
first level eliminates nearly all edges without a shuffle, and a high-degree node never has more
rows than there are tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.llm.batches import Batches, coalesce_batches, map_batches
from studyclock.llm.steps import salted_join, checkpoint_and_free_shuffles

LINKS_PER_TASK = 1_000_000
FOREST_SCHEMA = "node long, root long"


def build_forest(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node of the edges `a`-`b` and its component's root, chosen randomly by `seed`."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    permutation = np.random.default_rng(seed).permutation(len(nodes))
    left, right = np.argsort(permutation)[endpoint_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes[permutation], nodes[permutation[parent]]


def merge_forests(forests: DataFrame, level: int = 1) -> DataFrame:
    """Merge the `build_forest` output of many tasks into one (`node`, `root`) row per node.

    Nodes share a root if and only if they are connected. Roots are chosen at random at each level,
    so even a path graph shrinks by a constant fraction per level.
    """
    random_root = F.min_by("root", F.xxhash64(F.lit(level), "root")).alias("root")
    nodes = checkpoint_and_free_shuffles(
        forests.groupBy("node").agg(random_root, F.collect_set("root").alias("roots"))
    )
    edges = nodes.select(
        F.col("root").alias("a"), F.explode("roots").alias("b")
    ).filter("a != b")
    n_edges = edges.count()
    if not n_edges:
        return nodes.drop("roots")

    edges_per_task = LINKS_PER_TASK

    def build_partition_forests(batches: Batches) -> Iterator[tuple]:
        for batch in coalesce_batches(batches, 2 * edges_per_task):
            yield build_forest(batch["a"].to_numpy(), batch["b"].to_numpy(), level)

    edges = edges.distinct().coalesce(math.ceil(n_edges / edges_per_task))
    root_mapping = merge_forests(
        map_batches(edges, build_partition_forests, FOREST_SCHEMA), level + 1
    )
    root_mapping = root_mapping.select(
        F.col("node").alias("root"), F.col("root").alias("top")
    )
    joined = salted_join(nodes.drop("roots"), root_mapping, "root", "left")
    return checkpoint_and_free_shuffles(
        joined.select("node", F.coalesce("top", "root").alias("root"))
    )
