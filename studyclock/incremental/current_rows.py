"""Current-state tables with one row per study, maintained by merging batches from source feeds.

Both store only min and max aggregates, so merges are idempotent and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.operators.latest import extremes
from studyclock.plans.facts import to_milestone_rows
from studyclock.session import cached_on_disk
from studyclock.sinks.keyed import KeyedTable

STORED_MILESTONES = (
    "first_status_at",
    "first_assigned_at",
    "first_closed_at",
    "last_completed_at",
    "last_reporter",
    "last_status",
)


class StatusMilestones:
    """Per-study milestones, materialized to avoid rescanning the status log."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, "study_id")

    def merge(self, statuses: DataFrame) -> None:
        """Merge a batch of `study_statuses` rows, reading it from its source only once."""
        with cached_on_disk(statuses.filter(F.col("study_fk").isNotNull())) as batch:
            updates = to_milestone_rows(batch).select("study_id", *STORED_MILESTONES)
            self.table.merge(updates, lambda df: extremes(df, "study_id"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "study_id",
            "first_status_at",
            "first_assigned_at",
            "last_completed_at",
            F.col("last_reporter.value").alias("last_reporter_id"),
            F.col("last_status.value").alias("current_status"),
            F.col("first_closed_at").isNotNull().alias("is_closed"),
        )


class CurrentTurnaround:
    """The turnaround feed deduplicated to one row per study, to prevent join fan-out in reports.

    Keeps the row with the latest `completed_datetime`, breaking ties by highest `tat_min`, then
    latest `created_datetime`. Nulls rank lowest. A late-arriving stale row never overwrites a
    newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, "study_id")

    def merge(self, metrics: DataFrame) -> None:
        """Merge a batch of `client_tat_metrics` rows."""
        self.table.merge(metrics, _build_current_rows)

    def read(self) -> DataFrame:
        """Return the current rows, a drop-in replacement for `client_tat_metrics` in any job."""
        return self.table.read()


def _build_current_rows(metrics: DataFrame) -> DataFrame:
    latest_row = F.max(F.struct("completed_datetime", "tat_min", "created_datetime"))
    latest_df = (
        metrics.groupBy("study_id")
        .agg(latest_row.alias("row"))
        .select("study_id", "row.*")
    )
    return latest_df.select(*metrics.columns)
