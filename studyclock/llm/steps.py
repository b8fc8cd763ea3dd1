"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.session import checkpoint, shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
_MIN_HOT_KEY_ROWS = 100
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and have Spark clean up upstream shuffle files.

    A multi-phase job then only needs disk space for its largest phase, not for all phases combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def fits_broadcast(rows: DataFrame, row_bytes: Column) -> bool:
    """Return whether the sum of `row_bytes` over `rows` is within the broadcast size limit."""
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table of any size, salting keys that exceed one partition's share of `rows`."""
    rows_per_partition = rows.count() // shuffle_partitions(rows.sparkSession)
    return skew_join(
        rows,
        lookup_df,
        key,
        how,
        find_hot_keys(rows, key, max(rows_per_partition, _MIN_HOT_KEY_ROWS)),
    )


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets: a power of two, with several per shuffle partition."""
    return max(1024, 4 << shuffle_partitions(spark).bit_length())


def hash_range_bucket(spark: SparkSession, draw: Column) -> Column:
    """Map the 64-bit hash `draw` to a range bucket. Buckets are uniform and preserve hash order."""
    return F.shiftright(draw, 65 - get_bucket_count(spark).bit_length())


def with_running_total(
    rows: DataFrame, value: Column, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the exclusive running sum of `value` per group, and the group's `total`.

    The `cell` column must bucket `order` into consecutive ranges. Each bucket of a group is sorted
    separately and only the bucket subtotals are combined, so groups can be arbitrarily large.
    `rows` is scanned twice.
    """
    bucket_keys = [*group, "cell"]
    group_window = Window.partitionBy(*group)
    subtotals_df = rows.groupBy(*bucket_keys).agg(F.sum(value).alias("subtotal"))
    offsets_df = subtotals_df.select(
        *bucket_keys,
        (
            F.sum("subtotal").over(group_window.orderBy("cell")) - F.col("subtotal")
        ).alias("before"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_prefix_sum = F.sum(value).over(running_window) - value
    return rows.join(offsets_df, bucket_keys).withColumn(
        "before", F.col("before") + bucket_prefix_sum
    )
