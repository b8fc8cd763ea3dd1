"""Study volume analytics: hourly counts, daily anomalies and exam co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.functions import rules
from studyclock.functions.labels import timeframe
from studyclock.functions.text import normalize_text
from studyclock.functions.times import date_hour, hour_start
from studyclock.operators.calendar import fill_missing_days, fill_missing_hours
from studyclock.operators.pairs import find_frequent_pairs
from studyclock.plans import facts
from studyclock.sources import Source, Sources
from studyclock.vocabulary import MAIN_MODALITIES


def hourly_volume_by_modality(spark: SparkSession, source: Source) -> DataFrame:
    """Count incoming studies per hour, pivoted by main modality, including hours with none."""
    modalities = F.col("modalities")
    hourly_df = (
        Sources(spark, source)["studies"]
        .groupBy(hour_start("created_at").alias("hour"))
        .agg(
            *[
                F.count_if(modalities == code).alias(code.lower())
                for code in MAIN_MODALITIES
            ],
            (F.count("*") - F.count_if(modalities.isin(*MAIN_MODALITIES))).alias(
                "other"
            ),
            F.count("*").alias("total"),
        )
    )
    hour = F.col("hour")
    return (
        fill_missing_hours(hourly_df, "hour")
        .select(
            date_hour(hour).alias("date_hour"), timeframe(hour).alias("timeframe"), "*"
        )
        .drop("hour")
    )


def volume_anomalies(
    spark: SparkSession, source: Source, weeks: int = 4, deviations: float = 3
) -> DataFrame:
    """Detect days with abnormally high or low volume per site, such as surges and feed outages.

    The baseline is the mean of the same weekday over the previous `weeks` weeks. Counts are treated
    as roughly Poisson, with 1 added to the variance to avoid false positives at low-volume sites.
    Every site is checked through the table's latest date, so one that stops sending is detected.
    """
    tables = Sources(spark, source)
    max_date = tables["studies"].select(F.to_date(F.max("created_at"))).scalar()
    daily_df = fill_missing_days(facts.daily_site_volume(tables), "client_id", max_date)

    site_window = Window.partitionBy("client_id").orderBy("date")
    weekly_lags = [
        F.lag("studies", 7 * week).over(site_window) for week in range(1, weeks + 1)
    ]
    residual = F.col("studies") - F.col("expected")
    variance = F.col("expected") + 1
    return (
        daily_df.withColumn("expected", sum(weekly_lags) / weeks)
        .filter(residual * residual > deviations**2 * variance)
        .withColumn("direction", F.when(residual > 0, "surge").otherwise("drop"))
        .withColumn("score", residual / F.sqrt(variance))
    )


def exams_ordered_together(
    spark: SparkSession, source: Source, min_studies: int = 2
) -> DataFrame:
    """Find pairs of exams that are frequently ordered together.

    Multi-exam orders are ineligible for an automated read. Names are compared ignoring ASCII case
    and punctuation. `lift` is above 1 if two exams co-occur more often than expected by chance.
    """
    exam_names = rules.exam_names(rules.parse_order(F.col("rules")))
    orders_df = (
        Sources(spark, source)["studies"].groupBy(exam_names.alias("exams")).count()
    )
    normalized_names = F.array_remove(
        F.transform(F.array_compact("exams"), normalize_text), ""
    )
    baskets_df = orders_df.select(
        normalized_names.alias("items"), F.col("count").alias("weight")
    )
    return find_frequent_pairs(baskets_df, min_studies).toDF(
        "exam_a", "exam_b", "studies_both", "studies_a", "studies_b", "lift"
    )
