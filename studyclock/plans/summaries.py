"""Volume and rejection summaries that accompany the reports.

Each takes a DataFrame with its report's schema, so a refresh can derive it from the published
table. Additional grouping columns, such as the hospital group, can be passed as `within`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.plans import facts
from studyclock.plans.cases import Cases


def volume_summary_input(cases: Cases) -> DataFrame:
    """Build the case detail columns that `volume_summary` needs, without reading the logs."""
    is_breached = labels.breaches_tat_limit(
        F.col("modality"), F.col("tat_min"), cases.settings
    )
    return (
        cases.per_metrics_row(cases.studies)
        .withColumn("timeframe", labels.timeframe("created_datetime"))
        .withColumn("reported_tat_breach", is_breached.cast("int"))
    )


def volume_summary(case_rows: DataFrame, *within: str) -> DataFrame:
    """Aggregate volume, turnaround and breaches by site, day, modality and shift."""
    tat_count = F.count("tat_min")
    breach_count = F.sum("reported_tat_breach")
    group_cols = [*within, "client_id", "date", "modality", "timeframe", "client_name"]
    return case_rows.groupBy(*group_cols).agg(
        F.count("*").alias("case_rows"),
        F.count_distinct("study_id").alias("studies"),
        tat_count.alias("timed_rows"),
        F.avg("tat_min").alias("mean_tat_min"),
        F.max("tat_min").alias("max_tat_min"),
        breach_count.alias("breach_rows"),
        (1 - F.try_divide(breach_count, tat_count)).alias("within_limit_share"),
    )


def rejection_summary_input(cases: Cases) -> DataFrame:
    """Build the rejection report columns that `rejection_summary` needs."""
    checked_reports = facts.report_rejections(
        cases.rows_of_reports("report_qcs"), cases.reports
    )
    return facts.with_rejections(cases.studies, checked_reports)


def rejection_summary(case_rows: DataFrame, *within: str) -> DataFrame:
    """Aggregate rejections by site and modality, counting duplicate study rows once."""
    group_cols = [*within, "client_id", "modality", "client_name"]
    studies = case_rows.select(
        *group_cols, "study_id", "rejected_reports", "eqc_rejects", "rejection_time"
    ).distinct()
    rejected_count = F.count_if(F.col("rejected_reports") > 0)
    return studies.groupBy(*group_cols).agg(
        F.count("*").alias("studies"),
        rejected_count.alias("rejected_studies"),
        F.count_if("eqc_rejects").alias("eqc_rejected_studies"),
        F.sum("rejected_reports").alias("rejections"),
        (rejected_count / F.count("*")).alias("rejected_share"),
        F.max("rejection_time").alias("last_rejection_at"),
    )
