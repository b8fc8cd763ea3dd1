"""The four operational reports. Statuses, reports and QC checks are not filtered by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.functions.findings import fill_unclassified
from studyclock.functions.patients import patient_type
from studyclock.functions.text import last_word
from studyclock.functions.times import date_hour
from studyclock.plans import facts
from studyclock.plans.cases import Cases


def case_detail(cases: Cases) -> DataFrame:
    """Return every case with its turnaround, breach flag, reader type and model classification.

    Timestamps come from the turnaround feed, and the reader from the latest REPORTED status.
    """
    studies = cases.studies.join(cases.reporters, "study_id", "left").join(
        cases.labelled_reports, "study_id", "left"
    )
    is_automated_read = labels.is_automated(F.col("last_reporter_id"), cases.settings)
    is_breached = labels.breaches_tat_limit(
        F.col("modality"), F.col("tat_min"), cases.settings
    )
    return _with_activation_columns(
        cases.per_metrics_row(studies), F.col("created_datetime")
    ).select(
        "date",
        "order_id",
        "patient_id",
        "study_id",
        "client_id",
        "client_name",
        "patient_age",
        "study_name",
        "modality",
        "report_type",
        labels.reader_type(is_automated_read).alias("reported_as"),
        "hours",
        "activated_at",
        F.col("completed_datetime").alias("completed_at"),
        "tat_min",
        fill_unclassified("label").alias("classification"),
        F.lit(True).alias("tat_applicable"),
        "date_hour",
        is_breached.cast("int").alias("reported_tat_breach"),
        "timeframe",
        "study_link",
        patient_type(F.col("patient_age")).alias("patient_type"),
    )


def qc_reject(cases: Cases) -> DataFrame:
    """Return every case, rejected or not, with its rejections, rejected reader and latest reader.

    The activation time is the first assignment. Some columns are duplicated under several aliases
    because downstream spreadsheets depend on each of them.
    """
    readers = facts.load_reader_names(cases.tables)
    checked_reports = facts.report_rejections(
        cases.rows_of_reports("report_qcs"), cases.reports
    )
    studies = (
        facts.with_rejections(
            cases.studies, checked_reports.join(readers, "reader_id", "left")
        )
        .join(cases.milestones, "study_id", "left")
        .join(
            cases.labelled_reports.join(readers, "reader_id", "left"),
            "study_id",
            "left",
        )
    )
    return _with_activation_columns(
        cases.per_metrics_row(studies), F.col("first_assigned_at")
    ).select(
        "date",
        "order_id",
        "study_id",
        "patient_id",
        "client_id",
        "client_name",
        "study_name",
        "patient_age",
        "modality",
        "report_type",
        "hours",
        "timeframe",
        "activated_at",
        F.col("last_completed_at").alias("completed_at"),
        "tat_min",
        fill_unclassified("label").alias("classification"),
        "rejects_rad_name",
        "rejected_reports",
        "rejection_time",
        "qc_name",
        "eqc_rejects",
        F.col("reader_name").alias("last_completed_rad"),
        "total_eqc_rejected_times",
        "study_link",
        F.col("rejected_reports").alias("reject_count"),
        F.col("rejected_reports").alias("rejection_frequency"),
        F.col("last_completed_at").alias("last_reported_date"),
        "date_hour",
    )


def pending_cases(cases: Cases) -> DataFrame:
    """Return the cases that were never completed, merged or deleted.

    The activation time is the first status of any kind. Cases with no status also count as pending.
    """
    studies = cases.studies.join(cases.milestones, "study_id", "left")
    pending = studies.filter(F.col("first_closed_at").isNull())
    return _with_activation_columns(pending, F.col("first_status_at")).select(
        "date",
        "study_id",
        "client_id",
        "client_name",
        "order_id",
        "patient_id",
        "patient_age",
        "study_name",
        "modality",
        "report_type",
        "activated_at",
        F.lit("PENDING").alias("status"),
        "timeframe",
        "hours",
        "study_link",
        "date_hour",
    )


def in_out(cases: Cases) -> DataFrame:
    """Return cases eligible for automated reading, with the actual reader type and skip reason.

    This report uses the loose eligibility rule and takes the reader from the latest report.
    """
    skip_reasons = facts.latest_skip_reasons(cases.rows_of("ai_study_logs"))
    studies = (
        cases.studies.filter(labels.is_loosely_eligible(F.col("study_name")))
        .join(cases.milestones, "study_id", "left")
        .join(cases.latest_reports, "study_id", "left")
        .join(facts.with_reason(skip_reasons, cases.tables), "study_id", "left")
    )
    is_automated_read = labels.is_automated(F.col("reader_id"), cases.settings)
    return _with_activation_columns(
        cases.per_metrics_row(studies), F.col("first_assigned_at")
    ).select(
        "date",
        "hours",
        "order_id",
        "patient_id",
        "study_id",
        "client_id",
        "client_name",
        "patient_age",
        "study_name",
        "modality",
        last_word(F.col("study_name")).alias("organ"),
        F.lit(labels.AUTOMATED).alias("in_report_type"),
        labels.reader_type(is_automated_read).alias("out_report_type"),
        F.when(is_automated_read, "True").otherwise("False").alias("check"),
        "activated_at",
        F.col("last_completed_at").alias("completed_at"),
        "tat_min",
        F.col("study_id").alias("study_id_dup"),
        "reason_id",
        "study_link",
        "reason",
        "date_hour",
    )


def sort_by_site_and_study(df: DataFrame) -> DataFrame:
    """Sort by site name and study. The partition id key spreads a skewed study across tasks."""
    return df.orderBy(
        F.asc_nulls_last("client_name"), "study_id", F.spark_partition_id()
    )


def _with_activation_columns(df: DataFrame, activated_at: Column) -> DataFrame:
    return df.withColumns(
        {
            "activated_at": activated_at,
            "hours": F.hour(activated_at),
            "date_hour": date_hour(activated_at),
            "timeframe": labels.timeframe(activated_at),
        }
    )
