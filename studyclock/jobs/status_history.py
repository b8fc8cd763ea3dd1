"""Convert the status log into validity intervals (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.times import timestamp_ntz_literal
from studyclock.operators.timeline import Timeline
from studyclock.plans.facts import apply_over_status_histories
from studyclock.session import new_scratch_path
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources


def status_intervals(statuses_df: DataFrame) -> DataFrame:
    """Collapse consecutive rows with the same status into intervals, numbered per study by `seq`.

    Each interval ends where the next begins. A study's last interval has a null `valid_to`.
    """
    return apply_over_status_histories(statuses_df, _build_intervals)


def _build_intervals(history: Timeline) -> DataFrame:
    valid_to = F.when(F.col("next.status") != F.col("status"), F.col("next.created_at"))
    ends_interval = valid_to.isNotNull().cast("bigint")
    df = (
        history.with_next("status", "created_at")
        .with_running_sum("ended", ends_interval)
        .rows
    )
    seq = F.col("ended") - ends_interval + 1
    return df.groupBy("study_id", seq.alias("seq"), "status").agg(
        F.min("created_at").alias("valid_from"),
        F.max(valid_to).alias("valid_to"),
        F.min_by("by_user_fk", F.struct("created_at", "id")).alias("set_by"),
        F.count("*").alias("row_count"),
    )


def statuses_at(intervals_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each study's status interval in effect at `timestamp`."""
    as_of = timestamp_ntz_literal(timestamp)
    valid_to = F.col("valid_to")
    return intervals_df.filter(
        (F.col("valid_from") <= as_of) & (valid_to.isNull() | (as_of < valid_to))
    )


def study_status_intervals(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write the status intervals to a table for point-in-time lookups."""
    table = VersionedTable(
        spark, destination or new_scratch_path(spark, "status-intervals")
    )
    table.replace(status_intervals(Sources(spark, source)["study_statuses"]))
    return table.read()
