"""Worklists of studies that need follow-up but are not flagged by the four standard reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions.findings import is_critical
from studyclock.functions.labels import tat_limit
from studyclock.functions.times import timestamp_ntz_literal, whole_minutes_between
from studyclock.operators.barrier import filter_without_pushdown
from studyclock.operators.keyset import KeySet
from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.operators.timeline import Timeline, apply_over_timelines
from studyclock.plans import facts
from studyclock.session import checkpoint
from studyclock.settings import DEFAULTS, SAMPLE_CLOCK, Settings
from studyclock.sources import Source, Sources

DUE_SOON_MIN = 30

# Study event types, in tie-break order for events with the same timestamp.
_REOPENS, _FLAGS, _CLOSES = range(3)


def pending_deadlines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    clock: datetime = SAMPLE_CLOCK,
) -> DataFrame:
    """Return the studies open at `clock` that have a turnaround limit, with the minutes remaining.

    The standard reports only flag a breach after completion; this gives advance warning. Deadlines
    are measured from the study's arrival.
    """
    minutes_left = F.col("minutes_left")
    urgency = F.when(minutes_left < 0, "overdue").when(
        minutes_left < DUE_SOON_MIN, "due_soon"
    )
    return (
        facts.studies_open_at(Sources(spark, source), clock)
        .withColumn("limit_min", tat_limit(F.col("modalities"), settings))
        .filter(F.col("limit_min").isNotNull())
        .withColumn(
            "deadline", F.col("created_at") + F.make_dt_interval(mins="limit_min")
        )
        .select("study_id", "client_id", "modalities", "current_status", "deadline")
        .withColumn(
            "minutes_left",
            whole_minutes_between(timestamp_ntz_literal(clock), F.col("deadline")),
        )
        .withColumn("urgency", urgency.otherwise("on_track"))
    )


def reopened_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the studies that were reopened after their latest closure.

    They need a reader again, but the pending report excludes any study that was ever closed.
    """
    tables = Sources(spark, source)
    event_time = F.col("created_at")
    is_reopen = F.col("status") == codes.REOPENED
    reopened = (
        tables["study_statuses"]
        .filter(F.col("status").isin(codes.REOPENED, *codes.CLOSING_STATUSES))
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            F.max(F.when(~is_reopen, event_time)).alias("closed_at"),
            F.max(F.when(is_reopen, event_time)).alias("reopened_at"),
        )
        .filter(F.col("reopened_at") > F.col("closed_at"))
    )
    studies = facts.load_studies(tables).select(
        "study_id", "client_id", "modalities", "created_at"
    )
    return studies.join(reopened, "study_id")


def critical_finding_delays(
    spark: SparkSession, source: Source, within_min: int = 30
) -> DataFrame:
    """Return studies the model classified as critical that were not closed within `within_min`.

    A wait starts at a critical model response on any report of an open or reopened study, and ends
    at the study's next closure. Each study appears once, with its first wait that exceeded the
    limit. `closed_at` and `wait_min` are null while that wait is ongoing.
    """
    tables = Sources(spark, source)
    responses = facts.parse_model_responses(tables["ai_model_responses"])
    critical_responses = filter_without_pushdown(
        responses, is_critical(F.col("label"))
    )["report_id", "created_at"]
    report_to_study = (
        facts.load_reports(tables).select("report_id", "study_id").dropna()
    )
    hot_keys = find_hot_keys(tables["ai_model_responses"], "report_fk")
    critical_flags = checkpoint(
        skew_join(
            critical_responses.distinct(),
            report_to_study,
            "report_id",
            crowded=hot_keys,
        )
    )

    status = F.col("status")
    transitions = KeySet(critical_flags, "study_id").narrow(
        tables["study_statuses"], "study_fk"
    )
    transitions = transitions.filter(
        status.isin(codes.REOPENED, *codes.CLOSING_STATUSES)
    ).select(
        "study_fk",
        "created_at",
        F.when(status == codes.REOPENED, _REOPENS).otherwise(_CLOSES),
    )
    events = critical_flags.select(
        "study_id", "created_at", F.lit(_FLAGS).alias("event")
    ).union(transitions)
    wait_boundaries = apply_over_timelines(
        events.distinct(), ["study_id"], ["created_at", "event"], _mark_wait_boundaries
    )

    flagged_at = F.col("flagged_at")
    closed_at = F.col("closed_at")
    is_delayed = closed_at.isNull() | (
        closed_at - flagged_at > F.lit(timedelta(minutes=within_min))
    )
    return (
        wait_boundaries.groupBy("study_id", "closings_before")
        .agg(F.min(flagged_at).alias("flagged_at"), F.min(closed_at).alias("closed_at"))
        .filter(flagged_at.isNotNull() & is_delayed)
        .groupBy("study_id")
        .agg(
            F.min(flagged_at).alias("flagged_at"),
            F.min_by(closed_at, flagged_at).alias("closed_at"),
        )
        .join(facts.load_studies(tables), "study_id")
        .select("study_id", "client_id", "flagged_at", "closed_at")
        .withColumn("wait_min", whole_minutes_between(flagged_at, closed_at))
    )


def _mark_wait_boundaries(events: Timeline) -> DataFrame:
    """Mark the events that start or end a wait. Events of the same wait share `closings_before`."""
    event_type = F.col("event")
    event_time = F.col("created_at")
    close_indicator = (event_type == _CLOSES).cast("int")
    transition = F.when(event_type != _FLAGS, F.struct(event_time, event_type))
    is_open = ~F.col("last_turn.event").eqNullSafe(_CLOSES)
    annotated = events.with_running_sum("closings", close_indicator).with_running_max(
        "last_turn", transition
    )
    return annotated.rows.select(
        "study_id",
        (F.col("closings") - close_indicator).alias("closings_before"),
        F.when((event_type == _FLAGS) & is_open, event_time).alias("flagged_at"),
        F.when(event_type == _CLOSES, event_time).alias("closed_at"),
    )
