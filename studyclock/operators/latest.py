"""Aggregates that return the latest value per group.

Latest means the greatest `created_at`, with ties going to the highest `id`. Unlike `max_by`, these
skip null values, and unlike a window they partially aggregate hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def versioned_value(value: Column) -> Column:
    """Return a (`created_at`, `id`, `value`) struct, or null if `value` is null.

    The maximum struct holds the latest value, and can be persisted and compared again later.
    """
    return F.when(value.isNotNull(), F.struct("created_at", "id", value.alias("value")))


def latest_non_null(value: Column) -> Column:
    """Return the latest non-null value in the group."""
    return F.max(versioned_value(value))["value"]


def extremes(df: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per key, taking the min of `first_*` columns and the max of the rest.

    The output has the same columns as the input, so it can be re-aggregated with new rows. Row
    order and duplicates do not affect the result.
    """
    value_cols = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *[
            (F.min if name.startswith("first_") else F.max)(name).alias(name)
            for name in value_cols
        ]
    )
