"""Sessionisation: split each key's events wherever inactivity exceeds a given gap.

A full or partial session is a row with the key, `started_at`, `ended_at` and an `events` count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from studyclock.functions.times import epoch_micros


def build_partial_sessions(events_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Aggregate events into time buckets of width `gap`, which cannot contain a session boundary.

    Even a hot key is reduced to one row per bucket before the shuffle.
    """
    event_time = F.col("created_at")
    micros = epoch_micros(event_time)
    bucket = micros - F.pmod(micros, F.lit(gap // timedelta(microseconds=1)))
    event_sessions_df = events_df.withColumns(
        {"started_at": event_time, "ended_at": event_time, "events": F.lit(1)}
    )
    return _aggregate_sessions(event_sessions_df.groupBy(key, bucket.alias("_group")))


def merge_sessions(
    partial_sessions_df: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    expires_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    numbered_df = partial_sessions_df.withColumn(
        "_opens", F.col("started_at") > expires_at
    ).withColumn("_group", F.count_if("_opens").over(window))
    return _aggregate_sessions(numbered_df.groupBy(key, "_group"))


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    ).drop("_group")
