"""Backfill the case detail report for all sites and months, which the hourly refresh does not cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.functions.findings import UNCLASSIFIED
from studyclock.functions.patients import PEDIATRIC
from studyclock.functions.times import month_start
from studyclock.plans.cases import AllCases, Cases, network_studies
from studyclock.plans.reports import case_detail
from studyclock.session import new_scratch_path
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources


class CaseHistory(VersionedTable):
    """Case detail rows partitioned by study creation month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition=month_start("date"))

    def build(self, tables: Sources, settings: Settings) -> None:
        """Write all months in one pass over the sources."""
        self.replace(case_detail(AllCases(tables, settings)))

    def rebuild_month(self, tables: Sources, settings: Settings, day: date) -> None:
        """Overwrite the month partition containing `day`, leaving other partitions untouched."""
        month_settings = settings.on(settings.on(day).month_end)
        with Cases(tables, month_settings, network_studies) as cases:
            self.replace_partitions(
                case_detail(cases), clear=[month_settings.month_start.isoformat()]
            )

    def _deal_out(self, df: DataFrame) -> DataFrame:
        """Skip repartitioning: months are few and large, so tasks write to each without a shuffle."""
        return df


def backfill_case_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Build the history table if it does not exist, and rebuild the month before `as_of`.

    That month can still change due to late completions and audits. Returns counts per month and
    site, computed from the written table.
    """
    tables = Sources(spark, source)
    history = CaseHistory(spark, destination or new_scratch_path(spark, "case-history"))
    if not history.exists():
        history.build(tables, settings)
    history.rebuild_month(tables, settings, settings.previous_month_end)
    return (
        history.read()
        .groupBy(month_start("date").alias("month"), "client_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("study_id").alias("study_count"),
            F.sum("reported_tat_breach").alias("breach_rows"),
            F.count_if(F.col("report_type") == labels.AUTOMATED).alias(
                "expected_auto_rows"
            ),
            F.count_if(F.col("reported_as") == labels.AUTOMATED).alias(
                "actual_auto_rows"
            ),
            F.count_if(F.col("patient_type") == PEDIATRIC).alias("pediatric_rows"),
            F.count_if(F.col("timeframe") == labels.NIGHT_SHIFT).alias("night_rows"),
            F.count_if(F.col("classification") == UNCLASSIFIED).alias(
                "unclassified_rows"
            ),
        )
    )
