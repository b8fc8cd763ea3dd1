"""Freshness, late-arriving data and primary key checks for the source tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.functions.times import (
    duration_band,
    timestamp_ntz_literal,
    whole_minutes_between,
)
from studyclock.operators.stack import union_by_name
from studyclock.operators.timeline import Timeline, apply_over_timelines
from studyclock.settings import SAMPLE_CLOCK
from studyclock.sources import Source, Sources
from studyclock.sources.schemas import KEYED_TABLES, LOG_TABLES, TIME_COLUMNS

LATENESS_BANDS = {
    "under_1h": timedelta(hours=1),
    "under_1d": timedelta(days=1),
    "under_7d": timedelta(days=7),
}


def source_freshness(
    spark: SparkSession, source: Source, clock: datetime = SAMPLE_CLOCK, weeks: int = 4
) -> DataFrame:
    """Measure the freshness of each timestamped source table.

    A refresh timestamps its reports even if a feed has stopped, which can hide stale data.
    The 24 hours up to `clock` are compared with the same window in the previous `weeks` weeks.
    `verdict` is 'silent' for no rows, 'thin' for under half the baseline, and 'ok' otherwise.
    """
    tables = Sources(spark, source)
    ts = F.col("time")
    now = timestamp_ntz_literal(clock)

    def count_trailing_24h(end: datetime) -> Column:
        return F.count_if(
            (ts > timestamp_ntz_literal(end - timedelta(days=1)))
            & (ts <= timestamp_ntz_literal(end))
        )

    prior_counts = [
        count_trailing_24h(clock - timedelta(weeks=n)) for n in range(1, weeks + 1)
    ]
    latest_ts = F.max(F.when(ts <= now, ts))
    metrics = [
        latest_ts.alias("newest_at"),
        whole_minutes_between(latest_ts, now).alias("lag_min"),
        count_trailing_24h(clock).alias("rows_24h"),
        (sum(prior_counts) / weeks).alias("usual_rows_24h"),
        F.count_if(ts > now).alias("future_rows"),
    ]
    recent = F.col("rows_24h")
    baseline = F.col("usual_rows_24h")
    verdict = (
        F.when(recent == 0, "silent")
        .when(2 * recent < baseline, "thin")
        .otherwise("ok")
    )
    return union_by_name(
        tables[table]
        .select(column)
        .toDF("time")
        .agg(F.lit(table).alias("table_name"), *metrics)
        for table, column in TIME_COLUMNS.items()
    ).withColumn("verdict", verdict)


def late_arrival_profile(
    spark: SparkSession, source: Source, clock: datetime | None = None
) -> DataFrame:
    """Profile late-arriving rows per table, showing how long historical data can still change.

    Ids are assigned in arrival order, so a row's lateness is how far its timestamp lags the
    high-water mark of all preceding rows. The mark only advances to a timestamp reached by two
    consecutive rows, since any single row may be misdated.

    Args:
        clock: The current time. Future-dated rows never advance the mark, however many there are.
    """
    tables = Sources(spark, source)
    arrivals_df = union_by_name(
        tables[table].select(F.lit(table).alias("table_name"), "id", "created_at")
        for table in KEYED_TABLES
        if table in TIME_COLUMNS
    )
    event_time = F.col("created_at")
    arrival_time = F.col("arrived_at")
    confirmed_ts = F.least(event_time, "next.created_at")
    confirmed_ts = (
        confirmed_ts
        if clock is None
        else F.when(confirmed_ts <= timestamp_ntz_literal(clock), confirmed_ts)
    )

    def with_high_water_mark(timeline: Timeline) -> DataFrame:
        return (
            timeline.with_next("created_at").with_running_max("mark", confirmed_ts).rows
        )

    bands_df = (
        apply_over_timelines(
            arrivals_df, ["table_name"], ["id"], with_high_water_mark, drop_copies=True
        )
        .withColumn("arrived_at", F.greatest(event_time, "mark"))
        .withColumn(
            "lateness",
            duration_band(arrival_time - event_time, LATENESS_BANDS, "later"),
        )
        .groupBy("table_name", "lateness")
        .agg(
            F.count("*").alias("row_count"),
            F.max(whole_minutes_between(event_time, arrival_time)).alias(
                "max_late_min"
            ),
        )
    )
    table_total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return bands_df.withColumn("share", F.col("row_count") / table_total)


def key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Check that `id` is a valid primary key in each keyed table, as all joins assume.

    A table is `sound` if no id is null or duplicated. Log tables may contain exact duplicate rows.
    """
    tables = Sources(spark, source)
    return union_by_name(
        _compute_key_metrics(table, tables[table]) for table in KEYED_TABLES
    )


def _compute_key_metrics(table: str, df: DataFrame) -> DataFrame:
    # Compare rows by hash to avoid shuffling long strings. xxhash64 skips nulls, hence the flags.
    row_hash = F.xxhash64(*df.columns, *[F.isnull(name) for name in df.columns])
    id_stats_df = df.groupBy("id").agg(
        F.count("*").alias("rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("differs"),
    )
    has_id = F.col("id").isNotNull()
    row_count = F.col("rows")
    metrics_df = id_stats_df.agg(
        F.lit(table).alias("table_name"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(~has_id, row_count))).alias("null_ids"),
        F.count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        F.count_if(has_id & F.col("differs")).alias("conflicting_ids"),
    )
    violation_count = F.col(
        "conflicting_ids" if table in LOG_TABLES else "repeated_ids"
    )
    return metrics_df.withColumn("sound", F.col("null_ids") + violation_count == 0)
