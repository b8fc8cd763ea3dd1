"""Gap filling for daily and hourly time series.

Inputs have one row per day or hour, so window sizes scale with the time range, not the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studyclock.functions.times import minutes_between


def explode_date_range(first_day: Column, last_day: Column) -> Column:
    """Generate a row per date from `first_day` through `last_day`, or none if they are reversed."""
    offsets = F.when(
        first_day <= last_day, F.sequence(F.lit(0), F.datediff(last_day, first_day))
    )
    return F.explode(F.transform(offsets, lambda offset: F.date_add(first_day, offset)))


def trailing_days_window(days: int, key: str) -> WindowSpec:
    """Return a per-key window over the current row's `date` and the preceding `days` - 1 days."""
    return (
        Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    )


def fill_missing_days(
    counts_df: DataFrame, key: str, last_day: Column | None = None
) -> DataFrame:
    """Zero-fill missing dates per key, through `last_day` or else the key's last `date`."""
    day = F.col("date")
    day_before_next = F.date_sub(
        F.lead(day).over(Window.partitionBy(key).orderBy(day)), 1
    )
    fill_until = F.coalesce(day_before_next, day if last_day is None else last_day)
    days_df = counts_df.withColumn("_until", fill_until).withColumn(
        "_day", explode_date_range(day, F.col("_until"))
    )
    value_cols = [
        F.when(F.col("_day") == day, F.col(name)).otherwise(0).alias(name)
        for name in counts_df.columns
        if name not in (key, "date")
    ]
    return days_df.select(key, F.col("_day").alias("date"), *value_cols)


def fill_missing_hours(
    counts_df: DataFrame, hour_col: str, max_gap: int | None = None
) -> DataFrame:
    """Zero-fill the missing hours between the rows of an hourly count table.

    Args:
        max_gap: Gaps between rows more than this many hours apart are left unfilled.
    """
    gap = (
        minutes_between(
            F.col(hour_col), F.lead(hour_col).over(Window.orderBy(hour_col))
        )
        / 60
    )
    gap = gap if max_gap is None else F.when(gap <= max_gap, gap)
    offsets = F.sequence(F.lit(0), F.coalesce(F.col("_gap").cast("int") - 1, F.lit(0)))
    hours_df = counts_df.withColumn("_gap", gap).withColumn(
        "_offset", F.explode(offsets)
    )
    value_cols = [
        F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
        for name in counts_df.columns
        if name != hour_col
    ]
    return hours_df.select(
        (F.col(hour_col) + F.make_dt_interval(hours="_offset")).alias(hour_col),
        *value_cols,
    )
