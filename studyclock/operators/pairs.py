"""Frequent item pairs, using the first two passes of Apriori (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.operators.skew import skew_join
from studyclock.session import checkpoint, shuffle_partitions

# Pair generation for a basket is split into one task per this many items.
ITEMS_PER_TASK = 100


def find_frequent_pairs(baskets_df: DataFrame, min_weight: int) -> DataFrame:
    """Return the item pairs `a` < `b` with support of at least `min_weight`, with weights and `lift`.

    Identical baskets are merged and infrequent items are pruned first, so the cost scales with the
    distinct baskets of frequent items rather than the row count. Pairs are generated within each
    row's array, without a self-join. A large basket is replicated across several tasks, each of
    which uses every n-th item as the first element of its pairs.

    Args:
        baskets_df: One row per basket, with an array of non-null `items` and a `weight`.
    """
    indexed_df = _merge_identical_baskets(baskets_df).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    baskets_df = checkpoint(indexed_df).filter(F.size("items") > 0)
    basket_items_df = baskets_df.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .agg(F.sum("weight").alias("support"))
        .filter(F.col("support") >= min_weight)
    )
    pruned_df = (
        skew_join(basket_items_df, frequent_items_df, "item")
        .groupBy("basket", "weight")
        .agg(F.collect_list(F.struct("item", "support")).alias("items"))
    )

    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    num_splits = F.ceil(F.size("items") / ITEMS_PER_TASK).cast("int")
    pairs_df = (
        _merge_identical_baskets(pruned_df)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), num_splits - 1)))
        .repartition(shuffle_partitions(baskets_df.sparkSession), "items", "lane")
        .withColumn(
            "place", F.explode(F.sequence("lane", F.size("items") - 1, num_splits))
        )
        .select(
            F.get("items", "place").alias("a"),
            F.explode(later_items).alias("b"),
            "weight",
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= min_weight)
    )
    total_weight = baskets_df.select(F.sum("weight").cast("double")).scalar()
    support_product = F.col("a.support").cast("double") * F.col("b.support")
    return pairs_df.select(
        F.col("a.item").alias("a"),
        F.col("b.item").alias("b"),
        "weight",
        F.col("a.support").alias("weight_a"),
        F.col("b.support").alias("weight_b"),
        (F.col("weight") * total_weight / support_product).alias("lift"),
    )


def _merge_identical_baskets(baskets_df: DataFrame) -> DataFrame:
    items = F.sort_array(F.array_distinct("items"))
    return baskets_df.groupBy(items.alias("items")).agg(F.sum("weight").alias("weight"))
