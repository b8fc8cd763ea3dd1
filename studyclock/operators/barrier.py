"""Prevent the optimiser from inlining an expensive expression everywhere it is referenced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator, so that Spark cannot push filters or joins through it."""
    return F.explode(F.array(value))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, but evaluate each referenced column only once.

    Spark pushes a plain filter below the projection and inlines a column's expression into every
    term that references it, so a condition with twelve terms would parse a string twelve times.
    """
    return (
        df.withColumn("_wanted", optimizer_barrier(condition))
        .filter("_wanted")
        .drop("_wanted")
    )
