"""Open backlog across all months and backlog history, which the pending report does not cover."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.functions.times import duration_band, hour_start, timestamp_ntz_literal
from studyclock.operators.calendar import fill_missing_hours
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

AGE_BANDS = {
    "under_4h": timedelta(hours=4),
    "under_1d": timedelta(days=1),
    "under_7d": timedelta(days=7),
    "under_30d": timedelta(days=30),
}
OLDEST_BAND = "older"
NO_STATUS = "NONE"


def pending_ageing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count studies from any month still open at the end of `as_of`, by site, status and age band."""
    created_at = F.col("created_at")
    age = timestamp_ntz_literal(settings.cut) - created_at
    return (
        facts.studies_open_at(Sources(spark, source), settings.cut)
        .fillna(NO_STATUS, ["current_status"])
        .withColumn("age_band", duration_band(age, AGE_BANDS, OLDEST_BAND))
        .groupBy("client_id", "current_status", "age_band")
        .agg(
            F.count("*").alias("studies"),
            F.count_if(created_at < timestamp_ntz_literal(settings.month_start)).alias(
                "earlier_month"
            ),
            F.min(created_at).alias("oldest_at"),
        )
    )


def backlog_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count the studies opened and closed in each hour, and the backlog at the end of that hour."""
    hourly_counts = (
        _backlog_deltas(_open_intervals(Sources(spark, source)))
        .groupBy(hour_start("time").alias("hour_start"))
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.count_if(F.col("change") < 0).alias("closed"),
        )
    )
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.orderBy("hour_start")
    )
    return fill_missing_hours(hourly_counts, "hour_start").withColumn(
        "backlog", backlog
    )


def site_peak_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each site's peak number of concurrently open studies and when it was first reached.

    Uses a two-level prefix sum. Each (site, hour) partition is reduced to its net change and its
    peak relative to the start of the hour. Only these aggregates are then accumulated per site, so
    no task sorts all of a site's events.
    """
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    intervals = _open_intervals(Sources(spark, source)).filter(
        F.col("client_id").isNotNull() & (closed_at.isNull() | (closed_at > opened_at))
    )
    net_deltas = (
        _backlog_deltas(intervals)
        .groupBy("client_id", "time")
        .agg(F.sum("change").alias("change"))
    )

    # `depth` is the negated running sum, so min(struct) picks the peak, with ties to the earliest.
    hour_window = Window.partitionBy("client_id", "hour").orderBy("time")
    hourly_stats = (
        net_deltas.withColumn("hour", hour_start("time"))
        .withColumn("depth", -F.sum("change").over(hour_window))
        .groupBy("client_id", "hour")
        .agg(
            F.sum("change").alias("net"), F.min(F.struct("depth", "time")).alias("top")
        )
    )
    starting_backlog = F.sum("net").over(
        Window.partitionBy("client_id").orderBy("hour")
    ) - F.col("net")
    return (
        hourly_stats.withColumn("level", starting_backlog - F.col("top.depth"))
        .groupBy("client_id")
        .agg(
            F.max("level").alias("peak_open"),
            F.min_by("top.time", F.struct(-F.col("level"), "hour")).alias("peak_at"),
            F.sum("net").alias("still_open"),
        )
    )


def _open_intervals(tables: Sources) -> DataFrame:
    """Return each study's open interval. `closed_at` is clamped to `opened_at`, or null if open."""
    first_closed_at = F.col("first_closed_at")
    studies = facts.load_studies(tables)
    return studies.join(
        facts.first_closure_times(tables["study_statuses"]), "study_id", "left"
    ).select(
        "client_id",
        F.col("created_at").alias("opened_at"),
        F.when(
            first_closed_at.isNotNull(), F.greatest(first_closed_at, "created_at")
        ).alias("closed_at"),
    )


def _backlog_deltas(intervals: DataFrame) -> DataFrame:
    """Unpivot intervals into (`time`, `change`) rows: +1 when a study opens, -1 when it closes."""
    endpoints = F.stack(F.lit(2), "opened_at", F.lit(1), "closed_at", F.lit(-1))
    return intervals.select("client_id", endpoints.alias("time", "change")).filter(
        F.col("time").isNotNull()
    )
