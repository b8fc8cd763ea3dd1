"""Export pending studies for follow-up, as a CSV sheet and as per-site lists."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.plans.cases import group_studies, month_to_date, filter_pending
from studyclock.plans.facts import load_sites
from studyclock.plans.reports import sort_by_site_and_study
from studyclock.session import new_scratch_path, shuffle_partitions
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.sheet import Sheet
from studyclock.sinks.table import PARTITION_COLUMN, VersionedTable
from studyclock.sources import Source, Sources

log = logging.getLogger(__name__)


def export_pending_sheet(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Export the group's pending studies as sorted CSV files and return the rows read back.

    Overwrites any previous export, unless there are no pending studies.
    """
    tables = Sources(spark, source)
    pending_df = filter_pending(group_studies(tables, settings), tables).select(
        "study_id", "client_name", "order_id", "patient_id", "patient_age", "created_at"
    )
    sheet = Sheet(spark, destination or new_scratch_path(spark, "pending-sheet"))
    log.info(
        "pending sheet: %d rows",
        sheet.replace_unless_empty(sort_by_site_and_study(pending_df)),
    )
    if not sheet.exists():
        return pending_df.filter("false").select(
            F.lit(0).cast("bigint").alias("sheet_row"), "*"
        )
    return sheet.read_numbered()


class SitePendingLists(VersionedTable):
    """Month-to-date pending studies for all known sites, with one partition per site."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition=F.col("client_id"), order=["study_id"])

    def publish(self, tables: Sources, settings: Settings) -> None:
        """Overwrite all site lists in one job. A site with no pending studies keeps its list."""
        studies_df = month_to_date(tables, settings).join(
            load_sites(tables), "client_id", "left_semi"
        )
        pending_df = filter_pending(studies_df, tables).select(
            "client_id",
            "study_id",
            "date",
            "order_id",
            F.lit(settings.as_of).alias("as_of"),
        )
        log.info("site lists: %d replaced", len(self.replace_partitions(pending_df)))

    def of_site(self, client_id: int) -> DataFrame:
        return self.read([str(client_id)])

    def _deal_out(self, df: DataFrame) -> DataFrame:
        """Split large sites across tasks and spread out small ones, whose files dominate cost."""
        return df.repartitionByRange(
            shuffle_partitions(self.spark), F.xxhash64(PARTITION_COLUMN), "study_id"
        )


def publish_site_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Publish every site's pending list as of each date in `days` and return the stored lists.

    Args:
        days: Defaults to `as_of`. A new destination is then first backfilled with the previous
            month-end lists, which a site sees until it has pending studies in the current month.
    """
    tables = Sources(spark, source)
    site_lists = SitePendingLists(
        spark, destination or new_scratch_path(spark, "site-lists")
    )
    backfill_days = [] if site_lists.exists() else [settings.previous_month_end]
    for day in days or [*backfill_days, settings.as_of]:
        site_lists.publish(tables, settings.on(day))
    return site_lists.read()
