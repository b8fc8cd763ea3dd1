"""Cluster near-duplicate documents by searching SimHash fingerprints in sharded BK-trees.

Texts are hashed to 64-bit fingerprints during the scan, and the fingerprints are deduplicated. With
the bits split into `max_distance + 2` blocks, two fingerprints within `max_distance` match in at
least two blocks. Each pair of blocks therefore serves as a shard key, and a fingerprint only has to
probe the trees of its own shards. A large shard is split into several trees of bounded size, which
are joined to the shard's probes: by a broadcast join if the trees' measured size allows it, and by
a shuffle join otherwise. Most fingerprints share no shard with another and are not indexed at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.llm import bk_tree
from studyclock.llm.batches import (
    Batches,
    flatten_list_array,
    build_list_array,
    split_batches_by_bytes,
    map_batches,
)
from studyclock.llm.corpus import KEY_TYPE, document_key, to_keyed_bytes, wrap_in_struct
from studyclock.llm.steps import (
    fits_broadcast,
    salted_join,
    checkpoint_and_free_shuffles,
)
from studyclock.llm.union_find import FOREST_SCHEMA, build_forest, merge_forests

HASH_SEED = 42
TREE_SIZE = 4096
_TREE_SCHEMA = "shard long, part int, parts int, values array<long>, back array<int>, edge array<tinyint>"


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of `text` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Clusters are the connected components of fingerprints within Hamming distance `max_distance`,
    and no matching pair is missed. Null and empty texts have fingerprint 0 and are clustered
    normally. Rows with null ids are clustered too; `component_id` is null only if every id in the
    cluster is null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    return _assign_clusters(documents, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one full row per `cluster_by_simhash` cluster, choosing the one with the smallest id."""
    representatives_df = (
        _assign_clusters(documents, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    keyed_df = wrap_in_struct(documents, key=document_key()).dropDuplicates(["key"])
    return keyed_df.join(representatives_df, "key", "left_semi").select("row.*")


def cluster_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return `node` and `root` for each distinct `fingerprint` that has at least one neighbour."""
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be between 0 and 62")
    trees_df = checkpoint_and_free_shuffles(
        map_batches(
            _partition_fingerprints(distinct_df, max_distance),
            _build_bk_trees,
            _TREE_SCHEMA,
        )
    )
    probes_df = trees_df.select(
        "shard", F.col("part").alias("own"), F.col("values").alias("probes")
    )
    probes_df = probes_df.withColumn("part", F.explode(F.sequence(F.lit(0), "own")))
    if fits_broadcast(trees_df, 128 + 16 * F.size("values")):
        joined_df = probes_df.join(F.broadcast(trees_df), ["shard", "part"])
    else:
        replicated_trees_df = trees_df.withColumn(
            "own", F.explode(F.sequence("part", F.col("parts") - 1))
        )
        joined_df = probes_df.join(replicated_trees_df, ["shard", "part", "own"])
    joined_df = joined_df.select("values", "back", "edge", "probes")
    return merge_forests(
        map_batches(
            joined_df, partial(_search_bk_trees, radius=max_distance), FOREST_SCHEMA
        )
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and the key of its cluster representative (`leader`)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", 4 << 20):
            texts = batch["text"].to_pylist()
            yield batch["key"], [fingerprint(text, shingle_words) for text in texts]

    schema = f"key {KEY_TYPE}, fingerprint long"
    fingerprints_df = checkpoint_and_free_shuffles(
        map_batches(to_keyed_bytes(documents), compute_fingerprints, schema)
    )

    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    distinct_df = checkpoint_and_free_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    roots_df = cluster_fingerprints(distinct_df, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = checkpoint_and_free_shuffles(
        distinct_df.join(roots_df, "fingerprint")
    )
    min_rank_df = clustered_df.groupBy("root").agg(F.min("rank").alias("best"))
    min_rank_df = salted_join(clustered_df.drop("rank"), min_rank_df, "root")
    representatives_df = distinct_df.join(min_rank_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("best", "rank")["key"].alias("leader")
    )
    return salted_join(fingerprints_df, representatives_df, "fingerprint")


def _shard_masks(max_distance: int) -> list[int]:
    n_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)
    return masks.view(np.int64).tolist()


def _partition_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Split each non-singleton shard into `parts` and collect the `values` for one tree per part."""
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _shard_masks(max_distance)
    ]
    members_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*shard_keys)).alias("shard")
    )
    shards_df = members_df.groupBy("shard").count().filter("count > 1")
    shards_df = shards_df.select(
        "shard", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("parts")
    )
    part = F.pmod(F.hash("fingerprint"), "parts").alias("part")
    grouped = salted_join(members_df, shards_df, "shard").groupBy(
        "shard", part, "parts"
    )
    return grouped.agg(F.collect_list("fingerprint").alias("values"))


def _build_bk_trees(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        values, offsets = flatten_list_array(batch["values"])
        back, edge = bk_tree.build_trees(values, offsets)
        yield *batch.columns, build_list_array(back, offsets), build_list_array(
            edge, offsets
        )


def _search_bk_trees(batches: Batches, radius: int) -> Iterator[tuple]:
    for batch in batches:
        (values, tree_offsets), (back, _), (edge, _), (probes, probe_offsets) = map(
            flatten_list_array, batch.columns
        )
        tree_roots = np.repeat(tree_offsets[:-1], np.diff(probe_offsets))
        nodes = component_roots = np.empty(0, np.int64)
        for src, dst in bk_tree.search(values, back, edge, probes, tree_roots, radius):
            if (src != dst).any():
                nodes, component_roots = build_forest(
                    np.append(nodes, src[src != dst]),
                    np.append(component_roots, dst[src != dst]),
                )
        yield nodes, component_roots
