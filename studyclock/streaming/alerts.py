"""Streaming alerts that enrich incoming rows with lookups against the static tables.

Lookups run per micro-batch because a stream-static join would scan the whole table on every
trigger. Each batch uses its own keys to prune the scan. A row whose study or report is not yet in
the static table is treated as unmatched, so load the static tables ahead of the stream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions.labels import tat_limit
from studyclock.operators.keyset import KeySet
from studyclock.operators.ranking import top_n_per_group
from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.plans import facts
from studyclock.session import cached
from studyclock.sinks.append_log import AppendLog, id_partition
from studyclock.sinks.keyed import KeyedTable
from studyclock.streaming.job import StreamJob, Streams


class BreachAlerts(StreamJob):
    """Records one permanent alert per study and turnaround time (TAT) that exceeds its limit."""

    @cached_property
    def alerts(self) -> AppendLog:
        return AppendLog(
            self.spark,
            f"{self.destination}/alerts",
            "study_id bigint, tat_min bigint, client_id bigint, client_name string, "
            "modalities string, limit_min bigint, minutes_over bigint",
            keys=["study_id", "tat_min"],
            partition=("block", id_partition("study_id")),
        )

    def prepare(self, streams: Streams) -> DataFrame:
        lowest_limit = min(minutes for _, minutes in self.settings.tat_limits)
        metrics_df = streams["client_tat_metrics"].select("study_id", "tat_min")
        return metrics_df.filter(F.col("tat_min") > lowest_limit)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = self.tables()
        limit = tat_limit(F.col("modalities"), self.settings)
        studies_df = (
            KeySet(batch_df, "study_id")
            .narrow(facts.load_studies(tables), "study_id")
            .join(facts.load_sites(tables), "client_id", "left")
            .withColumn("limit_min", limit)
        )
        new_metrics_df = self.alerts.unseen(batch_df)
        self.alerts.append(
            skew_join(
                new_metrics_df,
                studies_df,
                "study_id",
                crowded=find_hot_keys(batch_df, "study_id"),
            )
            .filter(F.col("tat_min") > F.col("limit_min"))
            .withColumn("minutes_over", F.col("tat_min") - F.col("limit_min"))
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class RepeatRejections(StreamJob):
    """Tracks studies that were rejected more than once, across one or more reports.

    Rejections are deduplicated and partitioned by study id block. Each micro-batch recomputes the
    counts only for the studies it affects.
    """

    @cached_property
    def listed(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.destination}/list", "study_id")

    @cached_property
    def _rejections(self) -> AppendLog:
        return AppendLog(
            self.spark,
            f"{self.destination}/rejections",
            "study_id bigint, id bigint, status string, created_at timestamp_ntz",
            keys=["study_id", "id"],
            partition=("block", id_partition("study_id")),
        )

    def prepare(self, streams: Streams) -> DataFrame:
        return (
            streams["report_qcs"]
            .filter(F.col("status").isin(*codes.REJECTIONS))
            .drop("name")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = KeySet(batch_df, "report_fk").narrow(
            self.tables()["reports"], "id"
        )
        with cached(
            facts.distinct_study_rejections(batch_df, reports_df)
        ) as incoming_df:
            self._rejections.add(incoming_df)
            affected_keys = KeySet(incoming_df, "study_id")
            rejections_df = self._rejections.rows_of(incoming_df, affected_keys)
            self.listed.upsert(
                affected_keys, _find_repeatedly_rejected_studies(rejections_df)
            )

    def read(self) -> DataFrame:
        return self.listed.read()


def _find_repeatedly_rejected_studies(rejections_df: DataFrame) -> DataFrame:
    second_rejections_df = (
        top_n_per_group(rejections_df, ["study_id"], ["created_at", "id"], 2)
        .filter(F.col("position") == 2)
        .select("study_id", F.col("created_at").alias("second_at"))
    )
    totals_df = rejections_df.groupBy("study_id").agg(
        F.count("*").alias("rejections"),
        F.count_if(F.col("status") == codes.EQC_REJECTED).alias("eqc_rejections"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return totals_df.join(second_rejections_df, "study_id").select(
        "study_id", "rejections", "eqc_rejections", "first_at", "second_at", "last_at"
    )
