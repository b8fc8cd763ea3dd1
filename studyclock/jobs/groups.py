"""Hourly refresh of all hospital groups in a single pass over the log tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyclock.functions.labels import NIGHT_SHIFT
from studyclock.jobs import publish
from studyclock.jobs.destination import (
    FAILED,
    LOG_TABLE,
    SKIPPED,
    LAST_UPDATED_FORMAT,
    UPDATED,
)
from studyclock.jobs.refresh import SUMMARIES
from studyclock.jobs.retry import RetryPolicy
from studyclock.operators.stack import union_by_name
from studyclock.plans import groups
from studyclock.plans.cases import Cases
from studyclock.session import cached, checkpoint, new_scratch_path
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.table import PARTITION_COLUMN, VersionedTable
from studyclock.sources import Source, Sources

log = logging.getLogger(__name__)

# SQL predicate per report that matches the rows needing attention.
FLAGGED_ROW_FILTERS = {
    publish.CASE_DETAIL: "reported_tat_breach = 1",
    publish.QC_REJECT: "rejected_reports > 0",
    publish.PENDING_CASES: f"timeframe = '{NIGHT_SHIFT}'",
    publish.IN_OUT: "`check` = 'True'",
}


class GroupTargets(VersionedTable):
    """One report for all groups, partitioned by `group_id` with one directory per group."""

    def of_group(self, group_id: int) -> DataFrame:
        return self.read([str(group_id)]).drop("group_id")

    def _deal_out(self, df: DataFrame) -> DataFrame:
        """Range-partition so that large groups and skewed studies span many tasks, in order."""
        return df.drop("group_id").repartitionByRange(
            PARTITION_COLUMN, *self._order, F.spark_partition_id()
        )

    def _open(self, paths: list[str], schema: StructType) -> DataFrame:
        partition_value = F.regexp_extract(
            "_metadata.file_path", rf"/{PARTITION_COLUMN}=(-?\d+)/[^/]+$", 1
        )
        return (
            super()
            ._open(paths, schema)
            .withColumn("group_id", partition_value.cast("bigint"))
        )


def get_group_targets(spark: SparkSession, destination: str, name: str) -> GroupTargets:
    """Return the group-partitioned table for a report, a summary or `<summary>_stamp`."""
    sort_columns = (
        [F.asc_nulls_last("client_name"), "study_id"] if name in publish.REPORTS else []
    )
    return GroupTargets(spark, f"{destination}/{name}", F.col("group_id"), sort_columns)


def refresh_all_groups(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish each group's four reports, using its own sites and limits, and refresh its summaries.

    Each report is computed once for the sites of all groups, then fanned out to the groups each
    site belongs to. A group with no rows keeps its existing partition, and so does every group if
    the report fails. Returns the run status and current table statistics per group and report.
    """
    clock = clock or settings.clock
    run = _GroupRefreshRun(
        Sources(spark, source),
        destination or new_scratch_path(spark, "groups"),
        clock,
        retry,
    )
    with Cases(run.tables, settings.on(clock.date()), groups.member_studies) as cases:
        status_df = union_by_name(
            [run.publish(report, cases) for report in publish.REPORTS]
        )
    timestamps_df = (
        union_by_name([run.summarise(name) for name in SUMMARIES])
        .groupBy("group_id", "stamp")
        .count()
    )
    return status_df.join(
        timestamps_df.filter(F.col("count") == len(SUMMARIES)), "group_id", "left"
    ).select(
        "group_id",
        "report",
        "status",
        "row_count",
        "study_count",
        "flagged_rows",
        "stamp",
    )


class _GroupRefreshRun:
    def __init__(
        self, tables: Sources, destination: str, clock: datetime, retry: RetryPolicy
    ):
        self.tables = tables
        self._destination = destination
        self._clock = clock
        self._retry = retry
        self._targets = partial(get_group_targets, tables.spark, destination)

    def publish(self, report: str, cases: Cases) -> DataFrame:
        """Overwrite the partitions that have new rows, then log and return each group's outcome."""
        replaced_groups, error = self._replace(
            report, partial(_expand_report_by_group, report, cases)
        )
        table = self._targets(report)
        df = groups.load_groups(self.tables).select("group_id")
        if table.exists():
            is_flagged = F.expr(FLAGGED_ROW_FILTERS[report]).alias("flagged")
            df = union_by_name(
                [df, table.read().select("group_id", "study_id", is_flagged)]
            )
        else:
            df = df.withColumns({"study_id": F.lit(None), "flagged": F.lit(False)})
        is_replaced = F.col("group_id").isin(list(map(int, replaced_groups)))
        status_df = df.groupBy("group_id").agg(
            F.lit(report).alias("report"),
            F.when(is_replaced, UPDATED)
            .otherwise(FAILED if error else SKIPPED)
            .alias("status"),
            F.count("study_id").alias("row_count"),
            F.count_distinct("study_id").alias("study_count"),
            F.count_if("flagged").alias("flagged_rows"),
        )
        status_df = checkpoint(status_df)
        status_df.select(
            F.lit(self._clock.date()).alias("as_of"),
            *("group_id", "report", "status"),
            F.when(is_replaced, F.col("row_count")).otherwise(0).alias("row_count"),
            F.lit(error).cast("string").alias("error"),
            F.current_timestamp().alias("logged_at"),
        ).write.mode("append").json(f"{self._destination}/{LOG_TABLE}")
        return status_df

    def summarise(self, name: str) -> DataFrame:
        """Rebuild a summary from its published report, then update and return its timestamps."""
        report, build_summary = SUMMARIES[name]
        report_table, error = self._targets(report), None
        if report_table.exists():
            _, error = self._replace(
                name, lambda: build_summary(report_table.read(), "group_id")
            )
        if not error:
            last_updated = F.lit(self._clock.strftime(LAST_UPDATED_FORMAT)).alias(
                "stamp"
            )
            timestamps_df = groups.load_groups(self.tables).select(
                "group_id", last_updated
            )
            self._replace(f"{name}_stamp", lambda: timestamps_df)
        return self._targets(f"{name}_stamp").read_or_empty(
            "group_id bigint, stamp string"
        )

    def _replace(
        self, name: str, build_df: Callable[[], DataFrame]
    ) -> tuple[list[str], str | None]:
        """Overwrite partitions and return (replaced group IDs, error). On error, none change."""

        def write() -> list[str]:
            with cached(build_df()) as df:
                return self._targets(name).replace_partitions(df)

        try:
            replaced_groups = self._retry.call(name, write)
        except Exception as error:
            log.error("%s: failed, keeping the old targets: %s", name, error)
            return [], str(error) or repr(error)
        log.info("%s: updated for %d groups", name, len(replaced_groups))
        return replaced_groups, None


def _expand_report_by_group(report: str, cases: Cases) -> DataFrame:
    report_df = publish.REPORTS[report](cases)
    expanded_df = report_df.join(
        groups.load_group_memberships(cases.tables), "client_id"
    )
    if report == publish.CASE_DETAIL:
        is_breach = F.col("tat_min") > groups.agreed_limit(
            F.col("modality"), cases.settings
        )
        expanded_df = expanded_df.withColumn(
            "reported_tat_breach", is_breach.eqNullSafe(True).cast("int")
        )
    return expanded_df.select("group_id", *report_df.columns)
