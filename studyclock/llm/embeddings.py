"""Cluster near-duplicate embeddings using multi-pass random-projection LSH.

Each pass hashes every vector to the signs of 63 random projections and sorts by that signature.
Similar vectors share long prefixes, so each is compared only with a sliding window of neighbours
(Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002). Pairs verified by
exact cosine similarity are linked and merged into connected components across passes. When a prefix
bucket is larger than the window, its vectors that are not yet connected are compared in tiles. A
window cannot find every link in a component larger than itself, so links are then counted exactly
within each component, without materializing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.llm.batches import (
    Batches,
    map_batches,
    iter_run_slices,
    rebatch_by_group,
)
from studyclock.llm.steps import (
    salted_join,
    checkpoint_and_free_shuffles,
    with_running_total,
)
from studyclock.llm.union_find import FOREST_SCHEMA, build_forest, merge_forests
from studyclock.operators.barrier import optimizer_barrier
from studyclock.operators.stack import union_by_name

TILE_SIZE = 1024
_PASSES_PER_SHUFFLE = 4
_SIGNATURE_BITS = 63
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Similarity threshold and recall settings for the search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        window: Number of subsequent vectors that each vector is compared with in a pass.
        miss_rate: Maximum probability of missing an isolated pair exactly at the threshold, however
            the other vectors are distributed. Determines the number of passes.
    """

    threshold: float = 0.98
    window: int = 128
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.window > 0):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and window above 0"
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the prefix length that splits uniformly distributed vectors into half-window buckets."""
        return 1 + math.ceil(math.log2(max(1, n_vectors / self.window)))

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed for `miss_rate`. A pair is found when its prefixes collide."""
        collision_probability = (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.prefix_bits(n_vectors)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))


def cluster_embeddings(
    embeddings: DataFrame, search: SimilaritySearchConfig = SimilaritySearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each row of `vec_id`, `embedding` and `label`.

    Two rows can be linked only if they have the same label and vector dimension. `component_id` is
    the minimum id in the connected component. A row has no links if its label is null, or its vector
    is null, empty, all zeros or has a null or non-finite element. Duplicate rows and rows with a null
    id count as separate vectors, other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    content_hash = F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), "label", vector) for salt in (0, 1))
    )
    keyed_df = embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.when(is_valid, content_hash).alias("content"),
    )

    distinct_df = keyed_df.filter("content IS NOT NULL").groupBy(
        "content", "space", "embedding"
    )
    distinct_df = distinct_df.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    distinct_df = checkpoint_and_free_shuffles(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    members_df = checkpoint_and_free_shuffles(
        distinct_df.join(_find_connected_components(distinct_df, search), "node")
    )
    link_counts_df = distinct_df.join(
        _count_links(members_df, search.threshold), "node", "left"
    ).select(
        "content",
        (F.coalesce("reached", "copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"),
    )
    return salted_join(
        keyed_df.select("vec_id", "content"), link_counts_df, "content", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _find_connected_components(
    distinct_df: DataFrame, search: SimilaritySearchConfig
) -> DataFrame:
    """Return the `root` of each linked `node`. Vectors are shuffled for a few passes at a time."""
    max_space_size = (
        distinct_df.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    n_passes = search.passes(max_space_size)
    signatures_df = map_batches(
        distinct_df.select(
            "node", "space", F.xxhash64("content").alias("tie"), "embedding"
        ),
        partial(_project, n_passes=n_passes, seed=search.seed),
        "node long, space long, tie long, pass int, signature long",
    ).withColumn("tie", F.xxhash64("tie", "pass"))
    sort_keys = ["pass", "space", "signature", "tie"]
    partitioned_df = checkpoint_and_free_shuffles(
        signatures_df.repartitionByRange(*sort_keys).withColumn(
            "cell", F.spark_partition_id()
        )
    )
    ranked_df = checkpoint_and_free_shuffles(
        with_running_total(partitioned_df, F.lit(1), sort_keys).select(
            "node", "pass", "before"
        )
    )

    # Overlap each block with the first window of the next so that pairs across the boundary are compared.
    block_size = 4 * search.window
    position = F.col("before")
    block_ids = F.sequence(
        F.floor((position - search.window) / block_size), F.floor(position / block_size)
    )
    forests = []
    for first_pass in range(0, n_passes, _PASSES_PER_SHUFFLE):
        chunk_df = ranked_df.filter(
            F.col("pass").between(first_pass, first_pass + _PASSES_PER_SHUFFLE - 1)
        )
        chunk_df = chunk_df.join(distinct_df, "node").select(
            F.explode(block_ids).alias("block"), "before", "node", "space", "embedding"
        )
        blocks_df = chunk_df.repartition("block").sortWithinPartitions(
            "block", "before"
        )
        forests.append(
            checkpoint_and_free_shuffles(
                map_batches(
                    blocks_df, partial(_compare_windows, search=search), FOREST_SCHEMA
                )
            )
        )

    prefix = F.shiftright(
        "signature", _SIGNATURE_BITS - search.prefix_bits(max_space_size)
    )
    buckets_df = partitioned_df.select(
        "node", "pass", F.xxhash64("pass", "space", prefix).alias("bucket")
    )
    return _connect_oversized_buckets(
        distinct_df, buckets_df, merge_forests(union_by_name(forests)), search
    )


def _connect_oversized_buckets(
    distinct_df: DataFrame,
    buckets_df: DataFrame,
    roots_df: DataFrame,
    search: SimilaritySearchConfig,
) -> DataFrame:
    """Extend `roots_df` with the links inside each `bucket` that is larger than the window.

    A bucket's largest component is its core, and the remaining vectors are its rim. Links within the
    core cannot merge components, so a large cluster of already connected near-duplicates is compared
    only with the rim.
    """
    assigned_df = buckets_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    assigned_df = checkpoint_and_free_shuffles(assigned_df)
    bucket_size = F.sum("count")
    core_size = F.max("count")
    component_sizes_df = assigned_df.groupBy("pass", "bucket", "root").count()
    oversized_df = component_sizes_df.groupBy("pass", "bucket").agg(
        bucket_size.alias("size"),
        F.max_by("root", F.struct("count", "root")).alias("core_root"),
        F.ceil(core_size / TILE_SIZE).alias("core_tiles"),
        F.ceil((bucket_size - core_size) / TILE_SIZE).alias("rim_tiles"),
    )
    oversized_df = checkpoint_and_free_shuffles(
        oversized_df.filter(
            (F.col("size") > search.window + 1) & (F.col("rim_tiles") > 0)
        )
    )
    pass_ids = sorted(
        pass_id for (pass_id,) in oversized_df.select("pass").distinct().collect()
    )
    if not pass_ids:
        return roots_df

    members_df = salted_join(assigned_df, oversized_df.drop("pass", "size"), "bucket")
    members_df = checkpoint_and_free_shuffles(
        members_df.withColumn("in_core", F.col("root") == F.col("core_root"))
    )
    link_tiles = partial(_link_tiles, threshold=search.threshold)
    forests = [roots_df]
    for start in range(0, len(pass_ids), _PASSES_PER_SHUFFLE):
        chunk_df = members_df.filter(
            F.col("pass").isin(pass_ids[start : start + _PASSES_PER_SHUFFLE])
        )
        tile_pairs_df = _pair_tiles(
            chunk_df.join(distinct_df, "node"), "bucket", "root"
        )
        forests.append(
            checkpoint_and_free_shuffles(
                map_batches(tile_pairs_df, link_tiles, FOREST_SCHEMA)
            )
        )
    return merge_forests(union_by_name(forests))


def _count_links(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return each `node` with its `component_id` and `reached`, the count of similar rows including its own.

    Pairs within a component's core need no comparison, so a large cluster of near-duplicates takes
    linear time. The rim (all non-core vectors) is split into tiles of bounded size, and each is
    compared with every tile of its component as an independent unit of work.
    """
    members_df = _with_core_flag(members_df, threshold)
    in_core = F.col("in_core")
    components_df = members_df.groupBy("root").agg(
        F.min("least").alias("component_id"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(in_core) / TILE_SIZE).alias("core_tiles"),
        F.ceil(F.count_if(~in_core) / TILE_SIZE).alias("rim_tiles"),
    )
    members_df = checkpoint_and_free_shuffles(
        salted_join(members_df, components_df, "root")
    )

    tile_counts_df = map_batches(
        _pair_tiles(members_df, "root", "node", "component_id", "copies"),
        partial(_compare_tiles, threshold=threshold),
        "node long, component_id long, reached long",
    )
    counts_df = tile_counts_df.union(
        members_df.filter(in_core).select("node", "component_id", "core_rows")
    )
    return counts_df.groupBy("node", "component_id").agg(
        F.sum("reached").alias("reached")
    )


def _pair_tiles(members_df: DataFrame, group: str, *extra_columns: str) -> DataFrame:
    """Co-locate each rim tile with every tile of its group, partitioned and sorted by `pairing`.

    `members_df` must have the `in_core` flag and its group's `core_tiles` and `rim_tiles` counts.
    """
    core_tiles = F.col("core_tiles")
    rim_tiles = F.col("rim_tiles")
    node_hash = F.xxhash64("node")
    in_core = F.col("in_core")
    tile_id = F.when(in_core, rim_tiles + F.pmod(node_hash, core_tiles)).otherwise(
        F.pmod(node_hash, rim_tiles)
    )
    other_tile_ids = F.sequence(
        F.lit(0), F.when(in_core, rim_tiles).otherwise(rim_tiles + core_tiles) - 1
    )
    pair_key = F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))
    tiled_df = (
        members_df.filter(rim_tiles > 0)
        .withColumn("tile", tile_id)
        .withColumn("other", F.explode(other_tile_ids))
    )
    tile_pairs_df = tiled_df.select(
        pair_key.alias("pairing"), "tile", "other", "embedding", *extra_columns
    )
    return tile_pairs_df.repartition("pairing").sortWithinPartitions("pairing")


def _with_core_flag(members_df: DataFrame, threshold: float) -> DataFrame:
    """Flag vectors within half the threshold angle of their component's mean direction as `in_core`.

    By the triangle inequality, all core vectors of a component are linked to each other.
    """
    norm = F.col("length")
    members_df = members_df.withColumn(
        "length", optimizer_barrier(F.sqrt(_dot("embedding", "embedding")))
    )
    sums_df = members_df.select("root", "length", F.posexplode("embedding")).groupBy(
        "root", "pos"
    )
    sums_df = sums_df.agg(F.sum(F.try_divide("col", norm)).alias("sum"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias(
        "centre"
    )
    joined_df = salted_join(members_df, sums_df.groupBy("root").agg(centroid), "root")
    cosine = F.try_divide(
        _dot("embedding", "centre"), norm * F.sqrt(_dot("centre", "centre"))
    )
    in_core = cosine.between(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE,
        1 + _ROUNDING_TOLERANCE,
    )
    flagged_df = joined_df.withColumn("in_core", in_core.eqNullSafe(True))
    return checkpoint_and_free_shuffles(
        flagged_df.select("root", "node", "least", "copies", "embedding", "in_core")
    )


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm in double precision."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(batches: Batches, n_passes: int, seed: int) -> Iterator[tuple]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            unit_vectors = _l2_normalize(rows["embedding"])
            for pass_id in range(n_passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).normal(
                    size=(dim, _SIGNATURE_BITS)
                )
                signatures = (unit_vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
                yield rows["node"], rows["space"], rows["tie"], [pass_id] * len(
                    unit_vectors
                ), signatures


def _compare_windows(
    batches: Batches, search: SimilaritySearchConfig
) -> Iterator[tuple]:
    for batch in rebatch_by_group(batches, "block"):
        nodes, edges = batch["node"].to_numpy(), []
        for run in iter_run_slices(
            batch["block"].to_numpy(), batch["space"].to_numpy()
        ):
            unit_vectors = _l2_normalize(batch["embedding"][run])
            a, b = np.nonzero(unit_vectors @ unit_vectors.T >= search.threshold)
            in_window = (a < b) & (b <= a + search.window)
            edges.append(nodes[run][np.stack([a, b])[:, in_window]])
        yield build_forest(*np.concatenate(edges, axis=1))


def _link_tiles(batches: Batches, threshold: float) -> Iterator[tuple]:
    for batch in rebatch_by_group(batches, "pairing"):
        tile_ids, other_tile_ids, roots = (
            batch[name].to_numpy() for name in ("tile", "other", "root")
        )
        edges = []
        for run in iter_run_slices(batch["pairing"].to_numpy()):
            unit_vectors = _l2_normalize(batch["embedding"][run])
            in_lower = tile_ids[run] <= other_tile_ids[run]
            in_upper = tile_ids[run] >= other_tile_ids[run]
            a, b = np.nonzero(
                unit_vectors[in_lower] @ unit_vectors[in_upper].T >= threshold
            )
            endpoints = np.stack([roots[run][in_lower][a], roots[run][in_upper][b]])
            edges.append(endpoints[:, endpoints[0] != endpoints[1]])
        yield build_forest(*np.concatenate(edges, axis=1))


def _compare_tiles(batches: Batches, threshold: float) -> Iterator[tuple]:
    for batch in rebatch_by_group(batches, "pairing"):
        tile_ids, other_tile_ids, copies = (
            batch[name].to_numpy() for name in ("tile", "other", "copies")
        )
        match_counts = np.zeros(batch.num_rows, np.int64)
        for run in iter_run_slices(batch["pairing"].to_numpy()):
            unit_vectors = _l2_normalize(batch["embedding"][run])
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            np.fill_diagonal(is_similar, True)
            match_counts[run] = (
                is_similar & (other_tile_ids[run, None] == tile_ids[run])
            ) @ copies[run]
        yield batch["node"], batch["component_id"], match_counts
