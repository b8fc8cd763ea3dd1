"""A persisted list of pending studies, updated incrementally at each cutoff, with a change log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.times import timestamp_ntz_literal
from studyclock.operators.keyset import KeySet
from studyclock.plans import facts
from studyclock.sinks.keyed import KeyedTable
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Sources

ADDED, REMOVED = "added", "removed"

_CHANGE_SCHEMA = (
    "cut_at timestamp_ntz, study_id bigint, client_id bigint, change_type string"
)


class PendingList:
    """Studies that were created but not closed before a cutoff, across all sites and months."""

    def __init__(self, spark: SparkSession, path: str):
        self._studies = KeyedTable(spark, f"{path}/studies", "study_id")
        self._changes = VersionedTable(spark, f"{path}/changes")

    @property
    def cut(self) -> datetime:
        """The current cutoff of the stored list."""
        return datetime.fromisoformat(self._studies.current().tags["cut"])

    def start(self, tables: Sources, cutoff: datetime) -> None:
        """Initialize the list as of `cutoff` from the full history."""
        before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)
        studies = (
            facts.load_studies(tables)
            .filter(before_cutoff)
            .select("study_id", "client_id")
        )
        closed = facts.first_closure_times(
            tables["study_statuses"].filter(before_cutoff)
        )
        pending = studies.join(closed, "study_id", "left_anti")
        self._studies.replace(pending, {"cut": cutoff.isoformat()})

    def advance(
        self,
        tables: Sources,
        cutoff: datetime,
        new_rows: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Insert the studies that are newly pending at `cutoff` and delete those that have closed.

        This is a no-op if the list has already reached `cutoff`. The change log is written first,
        with one partition per cutoff, so retrying an interrupted run is idempotent.

        Args:
            tables: The current source tables, including the new rows.
            new_rows: Rows received since the last run, by table name, regardless of event time.
                Older rows are safe to include. If omitted, the full history is scanned for
                late-arriving rows.
        """
        if cutoff <= self.cut:
            return
        self._changes.put_partition(
            cutoff.isoformat(), self._changes_at(tables, cutoff, new_rows)
        )
        changes = self._changes.read([cutoff.isoformat()])
        added = changes.filter(F.col("change_type") == ADDED).select(
            "study_id", "client_id"
        )
        self._studies.upsert(
            KeySet(changes, "study_id"), added, {"cut": cutoff.isoformat()}
        )

    def read(self) -> DataFrame:
        return self._studies.read()

    def changes(self) -> DataFrame:
        """Return the change log, with one row per study added or removed at each cutoff."""
        return self._changes.read_or_empty(_CHANGE_SCHEMA)

    def _changes_at(
        self,
        tables: Sources,
        cutoff: datetime,
        new_rows: Mapping[str, DataFrame] | None,
    ) -> DataFrame:
        before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)

        def get_unprocessed_rows(table_name: str) -> DataFrame:
            """Return a superset of the pre-cutoff rows not yet reflected in the stored list."""
            df = tables[table_name]
            if new_rows is not None:
                df = df.filter(F.col("created_at") >= timestamp_ntz_literal(self.cut))
                df = (
                    df.unionByName(new_rows[table_name])
                    if table_name in new_rows
                    else df
                )
            return df.filter(before_cutoff)

        new_studies = (
            get_unprocessed_rows("studies")
            .select("id", "client_fk")
            .toDF("study_id", "client_id")
        )
        candidates = new_studies.withColumn("listed", F.lit(False)).unionByName(
            self.read().withColumn("listed", F.lit(True))
        )
        statuses = get_unprocessed_rows("study_statuses")
        if new_rows is not None:
            # A closing status can arrive long before its study, so check the history too.
            status_log = tables["study_statuses"].filter(before_cutoff)
            statuses = statuses.unionByName(
                KeySet(new_studies, "study_id").narrow(status_log, "study_fk")
            )

        is_listed = F.col("listed")
        is_pending = F.col("first_closed_at").isNull()
        return (
            candidates.groupBy("study_id")
            .agg(
                F.max("client_id").alias("client_id"),
                F.bool_or("listed").alias("listed"),
            )
            .join(facts.first_closure_times(statuses), "study_id", "left")
            .filter(is_listed != is_pending)
            .select(
                timestamp_ntz_literal(cutoff).alias("cut_at"),
                "study_id",
                "client_id",
                F.when(is_pending, ADDED).otherwise(REMOVED).alias("change_type"),
            )
        )
