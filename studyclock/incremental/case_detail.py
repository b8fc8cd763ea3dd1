"""Incremental maintenance of the month-to-date case detail table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.operators.stack import union_by_name
from studyclock.plans.cases import Cases, group_studies
from studyclock.plans.reports import case_detail
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.keyed import KeyedTable
from studyclock.sources import Sources
from studyclock.vocabulary import REPORTED


class CaseDetailTable:
    """The case detail report for one hospital group and period, keyed by `study_id`."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        self.table = KeyedTable(spark, path, "study_id")
        self._settings = settings

    def build(self, tables: Sources) -> None:
        """Recompute the full report and overwrite the table."""
        with Cases(tables, self._settings) as cases:
            self.table.replace(case_detail(cases))

    def merge(self, tables: Sources, new_rows: Mapping[str, DataFrame]) -> None:
        """Recompute the studies affected by new rows and atomically replace all their rows.

        Args:
            tables: The current source tables, including the new rows.
            new_rows: Rows received since the last merge, by table name. Older rows are safe to
                include.
        """
        affected_id_dfs = list(_get_affected_study_ids(tables, new_rows))
        if not affected_id_dfs:
            return
        affected_ids = union_by_name(
            df.toDF("study_id") for df in affected_id_dfs
        ).distinct()
        studies = group_studies(tables, self._settings).join(
            affected_ids, "study_id", "left_semi"
        )
        with Cases(tables, self._settings, lambda *_: studies) as cases:
            self.table.upsert(cases.study_ids, case_detail(cases))

    def read(self) -> DataFrame:
        return self.table.read()


def _get_affected_study_ids(
    tables: Sources, new_rows: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """For each table with new rows, yield the IDs of the studies whose report rows may change."""
    for table_name, df in new_rows.items():
        if table_name == "studies":
            yield df.select("id")
        elif table_name == "client_tat_metrics":
            yield df.select("study_id")
        elif table_name == "reports":
            yield df.select("study_fk")
        elif table_name == "study_statuses":
            yield df.filter(F.col("status") == REPORTED).select("study_fk")
        elif table_name == "ai_model_responses":
            report_ids = df.select(F.col("report_fk").alias("id")).distinct()
            yield tables["reports"].join(report_ids, "id", "left_semi").select(
                "study_fk"
            )
        elif table_name == "client_sites":
            site_ids = df.select(F.col("id").alias("client_fk"))
            yield tables["studies"].join(site_ids, "client_fk", "left_semi").select(
                "id"
            )


def describe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each study in the `after` snapshot as 'inserted', 'updated' or 'unchanged'.

    A study is unchanged if each of its distinct rows has the same count in both snapshots.
    """
    is_new = F.col("is_new")
    combined = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    row_counts = combined.groupBy(*after.columns).agg(
        F.count_if(~is_new).alias("had"), F.count_if(is_new).alias("has")
    )

    def max_in_after(column: str) -> Column:
        return F.max(F.when(F.col("has") > 0, F.col(column)))

    change_type = (
        F.when(F.sum("had") == 0, "inserted")
        .when(F.bool_and(F.col("had") == F.col("has")), "unchanged")
        .otherwise("updated")
    )
    study_changes = row_counts.groupBy("study_id").agg(
        change_type.alias("change_type"),
        F.sum("has").alias("row_count"),
        max_in_after("tat_min").alias("max_tat_min"),
        max_in_after("reported_as").alias("reported_as"),
        max_in_after("classification").alias("classification"),
    )
    return study_changes.filter(F.col("row_count") > 0)
