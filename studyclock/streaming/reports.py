"""Streaming jobs on the report feed: latest report per study, reader sessions, model responses."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.functions.times import MICROS_PER_SECOND, micros_between, month_start
from studyclock.operators.keyset import KeySet
from studyclock.operators.latest import versioned_value
from studyclock.operators.sessions import merge_sessions, build_partial_sessions
from studyclock.operators.shuffle import KeyShuffle
from studyclock.operators.skew import skew_join
from studyclock.operators.stack import union_by_name
from studyclock.sinks.append_log import AppendLog, id_partition
from studyclock.sinks.keyed import KeyedTable
from studyclock.sinks.table import VersionedTable
from studyclock.streaming.job import StreamJob, Streams, batch_tags, is_batch_committed

SESSION_GAP = timedelta(minutes=30)
RESPONSE_DEADLINE = timedelta(minutes=15)


class LatestReport(StreamJob):
    """Track each study's latest report and last known reader, regardless of arrival order."""

    @cached_property
    def studies(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.destination}/studies", "study_id")

    def prepare(self, streams: Streams) -> DataFrame:
        reports = streams["reports"].filter(F.col("study_fk").isNotNull())
        return reports.select(
            F.col("study_fk").alias("study_id"),
            F.struct("created_at", "id").alias("report"),
            versioned_value(F.col("rad_fk")).alias("reader"),
            F.lit(1).alias("report_count"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def aggregate_by_study(df: DataFrame) -> DataFrame:
            return df.groupBy("study_id").agg(
                F.max("report").alias("report"),
                F.max("reader").alias("reader"),
                F.sum("report_count").alias("report_count"),
            )

        if not is_batch_committed(self.studies, batch_id):
            self.studies.merge(batch, aggregate_by_study, batch_tags(batch_id))

    def read(self) -> DataFrame:
        reader = F.col("reader.value")
        return self.studies.read().select(
            "study_id",
            F.col("report.id").alias("report_id"),
            F.col("report.created_at").alias("reported_at"),
            reader.alias("rad_id"),
            labels.reader_type(labels.is_automated(reader, self.settings)).alias(
                "out_report_type"
            ),
            "report_count",
        )


class ReaderSessions(StreamJob):
    """Sessionize each reader's reports, starting a new session after a gap of over 30 minutes.

    A late report can extend a stored session or merge two of them.
    """

    @cached_property
    def sessions(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.destination}/sessions",
            partition=month_start("ended_at"),
        )

    def prepare(self, streams: Streams) -> DataFrame:
        reports = streams["reports"].filter(F.col("rad_fk").isNotNull())
        return reports.select(F.col("rad_fk").alias("reader_id"), "created_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.sessions, batch_id):
            return
        partial_sessions = build_partial_sessions(batch, "reader_id", SESSION_GAP)
        months = self._months_in_reach(batch)
        if months:
            partial_sessions = partial_sessions.unionByName(self.sessions.read(months))
        sessions = merge_sessions(partial_sessions, "reader_id", SESSION_GAP)
        self.sessions.replace_partitions(sessions, months, batch_tags(batch_id))

    def read(self) -> DataFrame:
        return self.sessions.read().withColumnRenamed("events", "reports")

    def _months_in_reach(self, batch: DataFrame) -> list[str]:
        """Return the stored month partitions that may hold sessions affected by the batch."""
        min_month_expr = month_start(F.min("created_at") - F.lit(SESSION_GAP)).cast(
            "string"
        )
        (min_month,) = batch.select(min_month_expr).first()
        return [
            month
            for month in self.sessions.current().folders
            if min_month and month >= min_month
        ]


class ReportResponses(StreamJob):
    """Match each report to the model responses within 15 minutes of it. Either may arrive first.

    Responses are stored without their findings, partitioned by report ID range. Each batch
    recomputes the counts of every report ID it contains, from either stream.
    """

    @cached_property
    def matches(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.destination}/matches", "report_id")

    @cached_property
    def _answers(self) -> AppendLog:
        return AppendLog(
            self.spark,
            f"{self.destination}/answers",
            "report_id bigint, response_id bigint, answered_at timestamp_ntz",
            keys=["report_id", "response_id"],
            partition=("block", id_partition("report_id")),
        )

    def prepare(self, streams: Streams) -> DataFrame:
        reports = streams["reports"].select(
            F.col("id").alias("report_id"),
            F.col("study_fk").alias("study_id"),
            "created_at",
        )
        is_valid_response = (
            F.col("report_fk").isNotNull() & F.col("findings").isNotNull()
        )
        responses = (
            streams["ai_model_responses"]
            .filter(is_valid_response)
            .select(
                F.col("report_fk").alias("report_id"),
                F.col("id").alias("response_id"),
                F.col("created_at").alias("answered_at"),
            )
        )
        return union_by_name([reports, responses])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_response = F.col("response_id").isNotNull()
        self._answers.add(batch.filter(is_response))

        affected_keys = KeySet(batch, "report_id")
        new_reports = batch.filter(~is_response).select(
            "report_id", "study_id", "created_at"
        )
        stored_reports = self.matches.read_or_empty(
            new_reports.schema, affected_keys
        ).select(*new_reports.columns)
        responses = self._answers.rows_of(batch, affected_keys)
        shuffle = KeyShuffle("report_id", batch, responses)
        reports = shuffle.reduce(
            lambda df: df.dropDuplicates(["report_id"]),
            stored_reports.unionByName(new_reports),
        )
        self.matches.upsert(
            affected_keys, _count_on_time_responses(responses, reports, shuffle)
        )

    def read(self) -> DataFrame:
        delay = micros_between(F.col("created_at"), F.col("earliest.answered_at"))
        return self.matches.read().select(
            "report_id",
            "study_id",
            "responses",
            "earliest.response_id",
            F.floor(delay / MICROS_PER_SECOND).alias("delay_s"),
        )


def _count_on_time_responses(
    responses: DataFrame, reports: DataFrame, shuffle: KeyShuffle
) -> DataFrame:
    """Return each report with its on-time response count and earliest on-time response."""
    reported_at = F.col("created_at")
    is_on_time = F.col("answered_at").between(
        reported_at, reported_at + F.lit(RESPONSE_DEADLINE)
    )

    def aggregate_by_report(df: DataFrame) -> DataFrame:
        return df.groupBy("report_id").agg(
            F.first("study_id").alias("study_id"),
            F.first("created_at").alias("created_at"),
            F.count_if(is_on_time).alias("responses"),
            F.min(F.when(is_on_time, F.struct("answered_at", "response_id"))).alias(
                "earliest"
            ),
        )

    joined = skew_join(responses, reports, "report_id", "right", tasks=shuffle.tasks)
    return shuffle.reduce(aggregate_by_report, joined)
