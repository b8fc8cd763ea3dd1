"""Reader shift coverage and the effect of study reassignment on turnaround."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.labels import is_automated
from studyclock.functions.times import hour_start, minutes_between
from studyclock.operators.calendar import fill_missing_hours
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources
from studyclock.vocabulary import ASSIGNED

HIGH_ASSIGNMENT_THRESHOLD = 4
HOURS_PER_WEEK = 7 * 24


def shift_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean demand and staffing per hour of the week, across all weeks, for shift planning.

    `weekday` is 1 for Monday. A human reader counts as on duty in any hour in which they report.
    Hours without activity are zero-filled, except in gaps longer than a week, which count as out of
    service. A row with a bad timestamp therefore adds only its own hour, not the whole gap.
    """
    tables = Sources(spark, source)
    hour_bucket = hour_start("created_at").alias("start")
    reader_id = F.col("rad_fk")
    automated = is_automated(reader_id, settings)
    demand = tables["studies"].groupBy(hour_bucket).agg(F.count("*").alias("arrivals"))
    supply = (
        tables["reports"]
        .groupBy(hour_bucket)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(automated).alias("automated_reports"),
            F.count_distinct(F.when(~automated, reader_id)).alias("readers"),
        )
    )
    hourly_counts = fill_missing_hours(
        demand.join(supply, "start", "full").fillna(0), "start", HOURS_PER_WEEK
    )
    hour_of_week = [
        (F.weekday("start") + 1).alias("weekday"),
        F.hour("start").alias("hour"),
    ]
    count_cols = ("arrivals", "reports", "automated_reports", "readers")
    return hourly_counts.groupBy(*hour_of_week).agg(
        F.count("*").alias("weeks"),
        *[F.avg(name).alias(f"mean_{name}") for name in count_cols],
        F.try_divide(F.sum("arrivals"), F.sum("readers")).alias("arrivals_per_reader"),
    )


def assignment_churn(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return breach rates by modality and assignment count, bucketed from '0' to '4+'.

    `mean_lost_min` is the mean time from a study's first assignment to its last.
    """
    tables = Sources(spark, source)
    assignments = (
        tables["study_statuses"]
        .filter(F.col("status") == ASSIGNED)
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            F.count_distinct("id").alias("times"),
            minutes_between(F.min("created_at"), F.max("created_at")).alias("lost_min"),
        )
    )
    assignment_count = F.zeroifnull("times")
    band = F.when(
        assignment_count >= HIGH_ASSIGNMENT_THRESHOLD, f"{HIGH_ASSIGNMENT_THRESHOLD}+"
    ).otherwise(assignment_count.cast("string"))
    return (
        facts.timed_studies(tables, settings)
        .join(assignments, "study_id", "left")
        .groupBy("modalities", band.alias("assignments"))
        .agg(
            F.count("*").alias("studies"),
            F.count("tat_min").alias("timed_studies"),
            F.count_if("breached").alias("breaches"),
            F.try_divide(F.count_if("breached"), F.count("tat_min")).alias(
                "breach_rate"
            ),
            F.avg("lost_min").alias("mean_lost_min"),
        )
    )
