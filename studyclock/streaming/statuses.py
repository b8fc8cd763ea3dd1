"""Streaming jobs that read only the status feed: ingestion and hourly aggregation."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.functions.times import hour_start, month_start
from studyclock.session import cached
from studyclock.sinks.append_log import AppendLog, id_partition
from studyclock.sinks.table import VersionedTable
from studyclock.sources.schemas import SCHEMAS
from studyclock.streaming.job import StreamJob, Streams, batch_tags, is_batch_committed
from studyclock.vocabulary import KNOWN_STATUSES

ACCEPTED = "accepted"
NO_STUDY = "no_study"
BAD_STATUS = "bad_status"


class StatusIngest(StreamJob):
    """Deduplicate status events, store valid ones partitioned by date and quarantine the rest."""

    @cached_property
    def accepted(self) -> AppendLog:
        path = f"{self.destination}/accepted"
        date_partition = ("date", F.to_date("created_at"))
        return AppendLog(
            self.spark, path, SCHEMAS["study_statuses"], ["id"], date_partition
        )

    @cached_property
    def quarantine(self) -> AppendLog:
        path = f"{self.destination}/quarantine"
        month_partition = ("month", month_start("created_at"))
        schema = f"{SCHEMAS['study_statuses'].toDDL()}, outcome string"
        return AppendLog(self.spark, path, schema, ["id"], month_partition)

    def prepare(self, streams: Streams) -> DataFrame:
        outcome = (
            F.when(F.col("study_fk").isNull(), NO_STUDY)
            .when(F.col("status").isin(*KNOWN_STATUSES), ACCEPTED)
            .otherwise(BAD_STATUS)
        )
        return streams["study_statuses"].withColumn("outcome", outcome)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == ACCEPTED
        self.accepted.add(batch.filter(is_valid))
        self.quarantine.add(batch.filter(~is_valid))

    def read(self) -> DataFrame:
        """Return the count and ID range of the stored events per date and outcome."""
        accepted = self.accepted.read().withColumn("outcome", F.lit(ACCEPTED))
        return (
            accepted.unionByName(self.quarantine.read())
            .groupBy(F.to_date("created_at").alias("date"), "outcome")
            .agg(
                F.count("*").alias("events"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
        )


class HourlyActivity(StreamJob):
    """Count status events per hour and status. Late events update their event-time hour."""

    @cached_property
    def counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.destination}/counts",
            partition=month_start("hour_start"),
        )

    @cached_property
    def _seen(self) -> AppendLog:
        path = f"{self.destination}/seen"
        return AppendLog(
            self.spark, path, "id bigint", ["id"], ("block", id_partition("id"))
        )

    def prepare(self, streams: Streams) -> DataFrame:
        return streams["study_statuses"].drop("study_fk")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Record the IDs last: until the counts are committed, a retry must treat them as unseen.
        with cached(self._seen.unseen(batch)) as new_events:
            if not is_batch_committed(self.counts, batch_id):
                self.counts.merge(
                    self._as_counts(new_events),
                    _merge_hourly_counts,
                    batch_tags(batch_id),
                )
            self._seen.append(new_events.select("id"))

    def read(self) -> DataFrame:
        timeframe = labels.timeframe("hour_start").alias("timeframe")
        return self.counts.read().select(
            "hour_start", "status", timeframe, "events", "automated_events", "last_at"
        )

    def _as_counts(self, events: DataFrame) -> DataFrame:
        is_automated = labels.is_automated(F.col("by_user_fk"), self.settings)
        return events.select(
            hour_start("created_at").alias("hour_start"),
            "status",
            F.lit(1).alias("events"),
            is_automated.cast("int").alias("automated_events"),
            F.col("created_at").alias("last_at"),
        )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "status").agg(
        F.sum("events").alias("events"),
        F.sum("automated_events").alias("automated_events"),
        F.max("last_at").alias("last_at"),
    )
