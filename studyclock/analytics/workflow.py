"""Study status transition analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.functions.times import minutes_between
from studyclock.operators.timeline import Timeline
from studyclock.plans import facts
from studyclock.sources import Source, Sources


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency, study count and duration of each status transition.

    `share` is the transition's fraction of all transitions with the same `from_status`.
    """
    statuses_df = Sources(spark, source)["study_statuses"].drop("by_user_fk")
    transitions_df = (
        facts.apply_over_status_histories(statuses_df, _aggregate_steps_per_study)
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("times").alias("transitions"),
            F.count("*").alias("studies"),
            (F.sum("total_min") / F.sum("times")).alias("mean_min"),
            F.max("max_min").alias("max_min"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return transitions_df.withColumn("share", F.col("transitions") / outgoing_total)


def _aggregate_steps_per_study(history: Timeline) -> DataFrame:
    transitions_df = history.with_next("status", "created_at").rows.filter(
        F.col("next").isNotNull()
    )
    status_cols = [
        F.col("status").alias("from_status"),
        F.col("next.status").alias("to_status"),
    ]
    duration_min = minutes_between(F.col("created_at"), F.col("next.created_at"))
    return transitions_df.groupBy("study_id", *status_cols).agg(
        F.count("*").alias("times"),
        F.sum(duration_min).alias("total_min"),
        F.max(duration_min).alias("max_min"),
    )
