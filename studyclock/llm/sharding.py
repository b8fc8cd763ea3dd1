"""Split a corpus into shards stratified by source, using only built-in Spark functions.

The rows of each source are shuffled by a seeded hash, and row r of n gets the fractional rank
(r + u) / n. Sorting all rows by that rank interleaves the sources proportionally, so any contiguous
range, and hence any shard, preserves the source distribution. The offset u between 0 and 1 is
randomized per source, because all single-row sources would otherwise land in the same shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.llm.corpus import source_key, wrap_in_struct
from studyclock.llm.steps import (
    get_bucket_count,
    hash_range_bucket,
    checkpoint_and_free_shuffles,
    with_running_total,
)


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. Assignment is based on `doc_id` and `source` only, but
    all other columns are shuffled too, so pass narrow rows or use `write_shards`. Existing `shard`
    and `slot` columns are replaced. Null is treated as a regular source. Rows with duplicate or
    null ids get distinct slots, with ties broken by a content hash. If there are fewer rows than
    shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    spark = df.sparkSession
    shuffle_hash = F.xxhash64(F.lit(seed), "doc_id")
    hashed_df = wrap_in_struct(
        df,
        group=source_key(),
        draw=shuffle_hash,
        cell=hash_range_bucket(spark, shuffle_hash),
    )
    hashed_df = checkpoint_and_free_shuffles(
        hashed_df.withColumn("tie", _content_hash())
    )

    ranked_df = with_running_total(hashed_df, F.lit(1), ["draw", "tie"], ["group"])
    offset = F.xxhash64(F.lit(seed), "group") / 2.0**64 + 0.5
    fractional_rank = ((F.col("before") + offset) / F.col("total")).alias("fraction")
    bucket = F.floor(F.col("fraction") * get_bucket_count(spark))
    ranked_df = checkpoint_and_free_shuffles(
        ranked_df.select("row", "group", fractional_rank).withColumn("cell", bucket)
    )

    indexed_df = with_running_total(ranked_df, F.lit(1), ["fraction", "group"])
    shard = _int_div(F.col("before") * n_shards, F.col("total"))
    shard_start = _int_div(shard * F.col("total") + n_shards - 1, F.lit(n_shards))
    row = F.col("row").withField("shard", shard.cast("int"))
    row = row.withField("slot", F.col("before") - shard_start)
    return indexed_df.select(row.alias("row")).select("row.*")


def write_shards(documents: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write the rows as Parquet to `<path>/shard=<n>`, in slot order. `path` must not exist.

    Assignments are computed from ids, sources and hashes only, then joined back to the full rows.
    """
    join_key = F.struct(F.col("row.doc_id"), _content_hash().alias("content")).alias(
        "key"
    )
    keyed_df = wrap_in_struct(documents).select("row", join_key)
    assignments_df = assign_shards(
        keyed_df.select("row.doc_id", "row.source", "key"), n_shards, seed
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    sharded_df = assignments_df.join(keyed_df.dropDuplicates(["key"]), "key").select(
        row.alias("row")
    )
    sharded_df.select("row.*").orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _content_hash() -> Column:
    return F.xxhash64(F.to_json("row"))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
