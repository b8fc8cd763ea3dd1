"""Archive closed, inactive studies so that the hourly reports scan only live rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.times import timestamp_ntz_literal
from studyclock.operators.bitset import BITS, BitSet, bitmask_agg, word_index
from studyclock.operators.latest import versioned_value
from studyclock.operators.stack import union_by_name
from studyclock.session import run_in_parallel, new_scratch_path, create_local_df
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources
from studyclock.vocabulary import CLOSING_STATUSES

LIVE, ARCHIVE = "live", "archive"

# Maps each archivable table to its join key and the parent table that the key references.
TABLE_OWNERS = {
    "studies": ("id", "studies"),
    "study_statuses": ("study_fk", "studies"),
    "reports": ("study_fk", "studies"),
    "report_qcs": ("report_fk", "reports"),
    "ai_model_responses": ("report_fk", "reports"),
    "ai_study_logs": ("study_fk", "studies"),
    "client_tat_metrics": ("study_id", "studies"),
}


class Archive:
    """A live and an archive table for each archivable source. Every row is in exactly one of them.

    A split first persists the IDs of the studies and reports to archive. For each table, their rows
    are added to an archive partition named after the cutoff, and only then removed from the live
    table. If a split is interrupted at any point, the next one resumes it from the persisted IDs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def table(self, store: str, name: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/{store}/{name}")

    def split(self, sources: Sources, cutoff: datetime) -> None:
        """Archive closed studies that have no row with a timestamp at or after `cutoff`.

        The first split reads `sources` without modifying them. Later splits read the live tables.
        """
        self._finish(sources)
        if cutoff.isoformat() <= _get_cutoff_tag(self.table("moving", "reports")):
            return
        live_dfs = {name: self._live_rows(sources, name) for name in TABLE_OWNERS}
        study_id_table = self.table("moving", "studies")
        report_id_table = self.table("moving", "reports")
        study_id_table.replace(_find_archivable_studies(live_dfs, cutoff))
        archivable_reports = live_dfs["reports"].join(
            study_id_table.read().toDF("study_fk"), "study_fk", "left_semi"
        )
        report_id_table.replace(
            archivable_reports.select("id"), {"cut": cutoff.isoformat()}
        )
        self._finish(sources)

    def _live_rows(self, sources: Sources, name: str) -> DataFrame:
        live_table = self.table(LIVE, name)
        return live_table.read() if live_table.exists() else sources[name]

    def _finish(self, sources: Sources) -> None:
        cutoff = _get_cutoff_tag(self.table("moving", "reports"))
        pending_tables = [
            name
            for name in TABLE_OWNERS
            if _get_cutoff_tag(self.table(LIVE, name)) != cutoff
        ]
        parent_tables = {TABLE_OWNERS[name][1] for name in pending_tables}
        ids_to_archive = {
            parent: BitSet(self.table("moving", parent).read(), "id")
            for parent in parent_tables
        }
        run_in_parallel(
            self._spark,
            partial(self._move, sources, cutoff, ids_to_archive),
            pending_tables,
        )

    def _move(
        self,
        sources: Sources,
        cutoff: str,
        ids_to_archive: dict[str, BitSet],
        name: str,
    ) -> None:
        """Split a table with one lookup and one write, so each row is shuffled at most once."""
        (join_key, parent), df = TABLE_OWNERS[name], self._live_rows(sources, name)
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        flagged = ids_to_archive[parent].flag(df, join_key, "moves")
        flagged.write.parquet(f"{self._path}/{staging_dir}", partitionBy="moves")
        self.table(ARCHIVE, name).adopt_partition(
            cutoff, f"../{staging_dir}/moves=true", df.schema
        )
        self.table(LIVE, name).adopt(
            f"../{staging_dir}/moves=false", df.schema, {"cut": cutoff}
        )


def archive_closed_studies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    cuts: Sequence[datetime] | None = None,
) -> DataFrame:
    """Split the archivable tables into live and archived rows, and return counts of the output.

    Args:
        cuts: Cutoffs to apply in order. Defaults to the start of the month before `as_of`, then
            the start of the `as_of` month.
    """
    archive = Archive(spark, destination or new_scratch_path(spark, "archive"))
    month_starts = (settings.a_month_earlier().month_start, settings.month_start)
    for cutoff in cuts or [datetime.combine(month, time.min) for month in month_starts]:
        archive.split(Sources(spark, source), cutoff)

    table_stores = [(name, store) for name in TABLE_OWNERS for store in (LIVE, ARCHIVE)]
    # Add a placeholder row per table so that empty tables still appear in the result.
    dfs = [create_local_df(spark, table_stores, "table_name string, store string")]
    for name, store in table_stores:
        df = archive.table(store, name).read()
        tagged_keys = df.select(F.lit(name), F.lit(store), F.lit(True), df.columns[0])
        dfs.append(tagged_keys.toDF("table_name", "store", "stored", "key"))
    # Count distinct keys with bitmasks, so that up to 64 keys are shuffled as one row.
    return (
        union_by_name(dfs)
        .groupBy("table_name", "store", word_index("key"))
        .agg(
            F.count("stored").alias("rows"),
            bitmask_agg("key"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
        .groupBy("table_name", "store")
        .agg(
            F.sum("rows").alias("row_count"),
            F.zeroifnull(F.sum(F.bit_count(BITS))).alias("key_count"),
            F.min("least").alias("least_key"),
            F.max("greatest").alias("greatest_key"),
        )
    )


def _get_cutoff_tag(table: VersionedTable) -> str:
    return table.current().tags.get("cut", "")


def _find_archivable_studies(
    live_dfs: dict[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return IDs of studies whose latest status is a closing one, with no activity since `cutoff`."""

    def get_recent_parent_ids(name: str) -> DataFrame:
        df = live_dfs[name]
        timestamp_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        recent_dfs = [
            df.filter(F.col(column) >= timestamp_ntz_literal(cutoff))
            for column in timestamp_columns
        ]
        return union_by_name(recent_dfs).select(
            F.col(TABLE_OWNERS[name][0]).alias("id")
        )

    def get_active_ids(parent: str) -> DataFrame:
        return union_by_name(
            get_recent_parent_ids(name)
            for name in TABLE_OWNERS
            if TABLE_OWNERS[name][1] == parent
        )

    active_reports = live_dfs["reports"].join(
        get_active_ids("reports").distinct(), "id", "left_semi"
    )
    active_study_ids = (
        get_active_ids("studies").union(active_reports.select("study_fk")).distinct()
    )
    is_closed = F.max(versioned_value(F.col("status").isin(*CLOSING_STATUSES)))[
        "value"
    ].alias("closes")
    closed = (
        live_dfs["study_statuses"].groupBy("study_fk").agg(is_closed).filter("closes")
    )
    closed_study_ids = (
        live_dfs["studies"]
        .select("id")
        .join(closed.toDF("id", "closes"), "id", "left_semi")
    )
    return closed_study_ids.join(active_study_ids, "id", "left_anti")
