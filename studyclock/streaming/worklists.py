"""Streaming worklists of studies that need attention, built from the study and status feeds.

The feeds are unioned and aggregated into one state row per study rather than joined, so either may
arrive first, and partial aggregation reduces a study's statuses to one row per task before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.functions.times import timestamp_ntz_literal
from studyclock.operators.keyset import KeySet
from studyclock.operators.latest import extremes
from studyclock.operators.stack import union_by_name
from studyclock.plans.facts import to_milestone_rows
from studyclock.session import cached, cached_on_disk
from studyclock.sinks.keyed import KeyedTable
from studyclock.streaming.job import StreamJob, Streams

ASSIGNMENT_DEADLINE = timedelta(minutes=30)

_STATE_VERSION = "state_version"


class _Worklist(StreamJob):
    """Base job that maintains a state row per study and a much smaller worklist derived from it."""

    @cached_property
    def listed(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.destination}/list", "study_id")

    @cached_property
    def _state(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.destination}/state", "study_id")

    def read(self) -> DataFrame:
        return self.listed.read()

    def _state_rows(self, streams: Streams, *milestones: str) -> DataFrame:
        studies = streams["studies"].select(
            F.col("id").alias("study_id"),
            F.col("client_fk").alias("client_id"),
            "created_at",
        )
        statuses = to_milestone_rows(streams["study_statuses"]).select(
            "study_id", *milestones
        )
        return union_by_name([studies, statuses])

    def _merge_state(self, df: DataFrame) -> DataFrame:
        return self._state.merge(df.filter(F.col("study_id").isNotNull()), self._fold)

    def _fold(self, df: DataFrame) -> DataFrame:
        return extremes(df, "study_id")


class PendingCases(_Worklist):
    """List the open studies across all sites and months, with their current status.

    A closed study never re-enters the worklist, regardless of later events.
    """

    def prepare(self, streams: Streams) -> DataFrame:
        return self._state_rows(
            streams, "first_status_at", "first_closed_at", "last_status"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        synced_version = int(self.listed.current().tags.get(_STATE_VERSION, 0))
        is_stale = synced_version != self._state.current().number
        changed_rows = self._merge_state(batch)
        if is_stale:
            # After a failure between the two writes, the state has this batch but the worklist does not.
            changed_rows = self._state.read(KeySet(batch, "study_id"))

        is_pending = F.col("created_at").isNotNull() & F.col("first_closed_at").isNull()
        with cached_on_disk(changed_rows):
            pending = changed_rows.filter(is_pending).select(
                "study_id",
                "client_id",
                "created_at",
                F.col("first_status_at").alias("activated_at"),
                F.col("last_status.value").alias("current_status"),
                F.col("last_status.created_at").alias("status_at"),
            )
            tags = {_STATE_VERSION: str(self._state.current().number)}
            self.listed.upsert(KeySet(changed_rows, "study_id"), pending, tags)

    def _fold(self, df: DataFrame) -> DataFrame:
        """Aggregate per study, nulling closed studies' details to save space (most are closed)."""
        is_open = F.col("first_closed_at").isNull()
        detail_cols = ("client_id", "created_at", "first_status_at", "last_status")
        return (
            super()
            ._fold(df)
            .withColumns({c: F.when(is_open, F.col(c)) for c in detail_cols})
        )


class UnassignedAlerts(_Worklist):
    """Alert on studies that were neither assigned nor closed within 30 minutes of arriving.

    The watermark (stored in the "clock" tag) is the maximum event time across both feeds, and an
    alert is raised once it passes the deadline. A late-arriving assignment or closure whose event
    time meets the deadline retracts the alert.
    """

    def prepare(self, streams: Streams) -> DataFrame:
        return self._state_rows(
            streams, "first_assigned_at", "first_closed_at", "last_status_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        prev_watermark = datetime.fromisoformat(
            self.listed.current().tags.get("clock", "0001-01-01")
        )
        (max_event_time,) = batch.select(
            F.max(F.greatest("created_at", "last_status_at"))
        ).first()
        watermark = max(prev_watermark, max_event_time or prev_watermark)

        deadline = F.col("created_at") + F.lit(ASSIGNMENT_DEADLINE)
        handled_at = F.least("first_assigned_at", "first_closed_at")
        is_overdue = (handled_at.isNull() | (handled_at > deadline)) & (
            deadline < timestamp_ntz_literal(watermark)
        )

        # Studies with no rows in this batch can also become overdue as the watermark advances.
        self._merge_state(batch.drop("last_status_at"))
        newly_overdue = self._state.read().filter(
            is_overdue & _not_overdue_at(prev_watermark)
        )
        with cached(
            union_by_name([batch, newly_overdue]).select("study_id").distinct()
        ) as study_ids:
            affected_keys = KeySet(study_ids, "study_id")
            alerts = (
                self._state.read(affected_keys)
                .filter(is_overdue)
                .select(
                    "study_id",
                    "client_id",
                    deadline.alias("deadline"),
                    F.col("first_assigned_at").alias("assigned_at"),
                )
            )
            self.listed.upsert(affected_keys, alerts, {"clock": watermark.isoformat()})


def _not_overdue_at(watermark: datetime) -> Column:
    """Return a predicate that is true if the deadline had not passed at `watermark`."""
    return F.col("created_at") >= timestamp_ntz_literal(watermark) - F.lit(
        ASSIGNMENT_DEADLINE
    )
