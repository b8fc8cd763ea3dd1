"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative `component` node.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
    The hash is reseeded every time, so even a path graph shrinks by a constant fraction and the
    number of iterations is logarithmic in its length. Each iteration is checkpointed.
    """
    remaining_df = checkpoint(_symmetrize_edges(edges_df))
    mappings: list[DataFrame] = []
    while not remaining_df.isEmpty():
        mappings.append(
            checkpoint(_choose_contraction_targets(remaining_df, seed=len(mappings)))
        )
        remaining_df = checkpoint(_contract_edges(remaining_df, mappings[-1]))

    if not mappings:
        return remaining_df.select(
            F.col("a").alias("node"), F.col("b").alias("component")
        )
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = labels_df.select(
            F.col("node").alias("target"), F.col("target").alias("final")
        )
        labels_df = skew_join(mapping_df, resolved_df, "target", "left").select(
            "node", F.coalesce("final", "target").alias("target")
        )
    return labels_df.withColumnRenamed("target", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .select(F.inline(directions))
        .distinct()
    )


def _choose_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    lower_hash_neighbour = F.when(
        F.xxhash64(F.lit(seed), "b") < F.xxhash64(F.lit(seed), "a"), F.col("b")
    )
    candidates_df = edges_df.select(
        F.col("a").alias("node"),
        F.coalesce(lower_hash_neighbour, "a").alias("candidate"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("target")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their targets, dropping self-loops and duplicates.

    Edges are symmetric, so both endpoint columns have the same hot keys.
    """
    hot_keys = find_hot_keys(edges_df, "a")
    for endpoint in ("a", "b"):
        targets_df = mapping_df.select(F.col("node").alias(endpoint), "target")
        joined_df = skew_join(edges_df, targets_df, endpoint, crowded=hot_keys)
        edges_df = joined_df.withColumn(endpoint, F.col("target")).drop("target")
    return edges_df.filter(F.col("a") != F.col("b")).distinct()
