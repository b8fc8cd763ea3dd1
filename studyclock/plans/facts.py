"""Study-level and report-level facts derived from the source tables.

Large tables are reduced to one row per key using functions that support partial aggregation, so hot
keys are reduced map-side before any shuffle or join. Callers select the columns they need, and
Spark prunes the rest from the plan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions import labels, rules
from studyclock.functions.findings import model_label, parse_classification
from studyclock.functions.patients import patient_key
from studyclock.functions.times import month_start, timestamp_ntz_literal
from studyclock.operators.barrier import filter_without_pushdown
from studyclock.operators.keyset import KeySet
from studyclock.operators.latest import extremes, latest_non_null, versioned_value
from studyclock.operators.skew import find_hot_keys, skew_join
from studyclock.operators.timeline import Timeline, apply_over_timelines
from studyclock.session import checkpoint
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Sources


def load_studies(tables: Sources, *months: date) -> DataFrame:
    """Load studies with the reports' column names, adding their creation `date` and `month`.

    Args:
        months: Optional pruning hint. If given, studies from other months may be omitted.
    """
    return (
        (tables.studies_of(months) if months else tables["studies"])
        .withColumnsRenamed({"id": "study_id", "client_fk": "client_id"})
        .withColumns(
            {"date": F.to_date("created_at"), "month": month_start("created_at")}
        )
    )


def load_sites(tables: Sources) -> DataFrame:
    return tables["client_sites"].withColumnRenamed("id", "client_id")


def load_reports(tables: Sources) -> DataFrame:
    column_mapping = {"id": "report_id", "study_fk": "study_id", "rad_fk": "reader_id"}
    return tables["reports"].withColumnsRenamed(column_mapping)


def load_reader_names(tables: Sources) -> DataFrame:
    """Load each account's `reader_name`, which is null if the first or last name is missing."""
    name = F.concat("first_name", F.lit(" "), "last_name")
    return tables["ancillaries"].select(
        F.col("id").alias("reader_id"), name.alias("reader_name")
    )


def with_labels(studies: DataFrame) -> DataFrame:
    """Replace `rules` with labels parsed from it. Call before a shuffle: the JSON can be large."""
    rules_json = F.col("rules")
    is_eligible = labels.is_strictly_eligible(
        F.col("study_name"), F.col("several_exams")
    )
    return (
        studies.withColumn("study_name", rules.study_name(rules_json))
        .withColumn("study_count", rules.exam_count(rules.parse_order(rules_json)))
        .withColumn("several_exams", rules.has_multiple_exams(rules_json))
        .withColumn("modality", rules.modality(F.col("modalities"), rules_json))
        .withColumn("report_type", labels.reader_type(is_eligible))
        .drop("rules")
    )


def max_turnaround_per_study(metrics: DataFrame) -> DataFrame:
    """Return the maximum `tat_min` for each study that has a non-null value."""
    non_null_metrics = metrics.filter(F.col("tat_min").isNotNull())
    return non_null_metrics.groupBy("study_id").agg(F.max("tat_min").alias("tat_min"))


def with_turnaround(
    studies: DataFrame,
    tables: Sources,
    settings: Settings = DEFAULTS,
    ids: KeySet | None = None,
) -> DataFrame:
    """Add each study's maximum `tat_min`, its `limit_min` and a `breached` flag.

    Args:
        ids: The ids of `studies`, to prefilter the metrics when only a small subset is needed.
    """
    metrics = tables["client_tat_metrics"]
    max_tat = max_turnaround_per_study(
        ids.narrow(metrics, "study_id") if ids else metrics
    )
    modalities = F.col("modalities")
    return (
        studies.join(max_tat, "study_id", "left")
        .withColumn("limit_min", labels.tat_limit(modalities, settings))
        .withColumn(
            "breached",
            labels.breaches_tat_limit(modalities, F.col("tat_min"), settings),
        )
    )


def timed_studies(tables: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per study, with its turnaround time where available."""
    return with_turnaround(load_studies(tables), tables, settings)


def studies_with_known_patient(tables: Sources) -> DataFrame:
    """Return the studies with a non-null `patient` key."""
    key = patient_key(F.col("client_id"), F.col("patient_id"))
    studies = load_studies(tables).withColumn("patient", key)
    return filter_without_pushdown(studies, F.col("patient").isNotNull())


def daily_site_volume(tables: Sources) -> DataFrame:
    """Count `studies` per site and `date`. Days without studies are omitted."""
    studies = load_studies(tables).filter(F.col("client_id").isNotNull())
    return studies.groupBy("client_id", "date").agg(F.count("*").alias("studies"))


def to_milestone_rows(statuses: DataFrame) -> DataFrame:
    """Map each status row to candidate milestone values, ready to be aggregated per study."""
    status = F.col("status")
    event_time = F.col("created_at")
    return statuses.select(
        F.col("study_fk").alias("study_id"),
        event_time.alias("first_status_at"),
        F.when(status == codes.ASSIGNED, event_time).alias("first_assigned_at"),
        F.when(status == codes.REPORTED, event_time).alias("first_reported_at"),
        F.when(status == codes.COMPLETED, event_time).alias("first_completed_at"),
        F.when(status.isin(*codes.REMOVING_STATUSES), event_time).alias(
            "first_removed_at"
        ),
        F.when(status.isin(*codes.CLOSING_STATUSES), event_time).alias(
            "first_closed_at"
        ),
        event_time.alias("last_status_at"),
        F.when(status == codes.COMPLETED, event_time).alias("last_completed_at"),
        F.when(status == codes.REPORTED, versioned_value(F.col("by_user_fk"))).alias(
            "last_reporter"
        ),
        versioned_value(status).alias("last_status"),
    )


def status_milestones(statuses: DataFrame, *status_codes: str) -> DataFrame:
    """Compute each study's milestones in a single pass over the status log.

    Args:
        status_codes: The statuses that the required milestones depend on. The scan skips the rest.
    """
    if status_codes:
        statuses = statuses.filter(F.col("status").isin(*status_codes))
    return extremes(
        to_milestone_rows(statuses.filter(F.col("study_fk").isNotNull())), "study_id"
    )


def first_closure_times(statuses: DataFrame) -> DataFrame:
    """Return when each closed study was first completed, merged or deleted, even if reopened."""
    closed = status_milestones(statuses, *codes.CLOSING_STATUSES)
    return closed.select("study_id", "first_closed_at")


def studies_open_at(tables: Sources, cutoff: datetime) -> DataFrame:
    """Return studies created but not closed before `cutoff`, with `current_status` at that time."""
    before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)
    studies = load_studies(tables).filter(before_cutoff).drop("rules")
    statuses = tables["study_statuses"].filter(before_cutoff)
    open_studies = checkpoint(
        studies.join(first_closure_times(statuses), "study_id", "left_anti")
    )
    milestones = status_milestones(
        KeySet(open_studies, "study_id").narrow(statuses, "study_fk")
    )
    return open_studies.join(milestones, "study_id", "left").select(
        *studies.columns, F.col("last_status.value").alias("current_status")
    )


def last_reporters(statuses: DataFrame) -> DataFrame:
    """Return the latest non-null account among each reported study's REPORTED statuses."""
    reported = status_milestones(statuses, codes.REPORTED)
    return reported.select(
        "study_id", F.col("last_reporter.value").alias("last_reporter_id")
    )


def apply_over_status_histories(
    statuses: DataFrame, calculate: Callable[[Timeline], DataFrame]
) -> DataFrame:
    """Apply `calculate` to each study's ordered, deduplicated events with a non-null status."""
    valid_statuses = statuses.filter(
        F.col("study_fk").isNotNull() & F.col("status").isNotNull()
    )
    events = valid_statuses.withColumnRenamed("study_fk", "study_id")
    return apply_over_timelines(
        events, ["study_id"], ["created_at", "id"], calculate, drop_copies=True
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return each study's latest report and last non-null reader, possibly from an older report."""
    return (
        reports.filter(F.col("study_fk").isNotNull())
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(
            latest_non_null(F.col("id")).alias("report_id"),
            F.max("created_at").alias("reported_at"),
            latest_non_null(F.col("rad_fk")).alias("reader_id"),
        )
    )


def parse_model_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's large `findings` text into a `label`, skipping null findings."""
    return (
        responses.filter(F.col("report_fk").isNotNull() & F.col("findings").isNotNull())
        .withColumn("classification", parse_classification(F.col("findings")))
        .select(
            "id",
            "created_at",
            F.col("report_fk").alias("report_id"),
            model_label(F.col("classification")).alias("label"),
        )
    )


def report_labels(responses: DataFrame) -> DataFrame:
    """Return each report's latest model `label`, even if null, and whether its labels conflict."""
    return (
        parse_model_responses(responses)
        .groupBy("report_id")
        .agg(
            F.max(F.struct("created_at", "id", "label"))["label"].alias("label"),
            (F.min("label") != F.max("label")).alias("is_unstable"),
        )
    )


def report_verdicts(checks: DataFrame) -> DataFrame:
    """Return each report with a QC decision, flagged `rejected` if any check rejected it."""
    status = F.col("status")
    return (
        checks.filter(F.col("report_fk").isNotNull() & status.isin(*codes.DECISIONS))
        .groupBy(F.col("report_fk").alias("report_id"))
        .agg(F.bool_or(status.isin(*codes.REJECTIONS)).alias("rejected"))
    )


def join_checks_to_reports(
    checks: DataFrame, reports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate QC checks and add their report's `study_id`, `reader_id` and `reported_at`."""
    checks = checks.withColumnRenamed("report_fk", "report_id")
    reports = reports.select(
        F.col("id").alias("report_id"),
        F.col("study_fk").alias("study_id"),
        F.col("rad_fk").alias("reader_id"),
        F.col("created_at").alias("reported_at"),
    )
    hot_keys = find_hot_keys(checks, "report_id")
    return skew_join(checks.distinct(), reports, "report_id", how, hot_keys)


def distinct_study_rejections(checks: DataFrame, reports: DataFrame) -> DataFrame:
    """Return deduplicated rejections whose report exists and belongs to a study."""
    rejections = checks.filter(F.col("status").isin(*codes.REJECTIONS)).drop("name")
    return join_checks_to_reports(
        rejections, reports.filter(F.col("study_fk").isNotNull())
    )


def report_rejections(checks: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate rejections per checked report. Duplicate checks are counted each time."""
    is_rejected = F.col("status").isin(*codes.REJECTIONS)
    per_report = checks.groupBy(F.col("report_fk").alias("id")).agg(
        F.count_if(is_rejected).alias("rejections"),
        F.count_if(F.col("status") == codes.EQC_REJECTED).alias("eqc_rejections"),
        F.max(F.when(is_rejected, F.struct("created_at", "id"))).alias(
            "last_rejection"
        ),
        F.max("name").alias("qc_name"),
    )
    report_keys = reports.select(
        "id", F.col("study_fk").alias("study_id"), F.col("rad_fk").alias("reader_id")
    )
    return per_report.join(report_keys, "id")


def with_rejections(studies: DataFrame, checked_reports: DataFrame) -> DataFrame:
    """Add study-level rejection totals, aggregated from the output of `report_rejections`.

    If that output was joined with `load_reader_names`, also add the most recently rejected reader
    whose name is non-null.
    """
    aggregations = [
        F.sum("rejections").alias("rejected_reports"),
        F.sum("eqc_rejections").alias("total_eqc_rejected_times"),
        F.max("last_rejection.created_at").alias("rejection_time"),
        F.max("qc_name").alias("qc_name"),
    ]
    if "reader_name" in checked_reports.columns:
        sort_key = F.when(F.col("reader_name").isNotNull(), F.col("last_rejection"))
        aggregations.append(F.max_by("reader_name", sort_key).alias("rejects_rad_name"))
    return (
        studies.join(
            checked_reports.groupBy("study_id").agg(*aggregations), "study_id", "left"
        )
        .fillna(0, ["rejected_reports", "total_eqc_rejected_times"])
        .withColumn("eqc_rejects", F.col("total_eqc_rejected_times") > 0)
    )


def latest_skip_reasons(logs: DataFrame) -> DataFrame:
    """Return the latest `reason_fk` for each study whose automated read was ever skipped."""
    return (
        logs.filter(F.col("study_fk").isNotNull() & F.col("reason_fk").isNotNull())
        .groupBy(F.col("study_fk").alias("study_id"))
        .agg(latest_non_null(F.col("reason_fk")).alias("reason_fk"))
    )


def with_reason(df: DataFrame, tables: Sources) -> DataFrame:
    """Replace `reason_fk` with `reason_id` and `reason`, both null if the lookup has no match."""
    reasons = tables["ai_skip_reasons"].withColumnRenamed("id", "reason_id")
    return df.join(reasons, F.col("reason_fk") == F.col("reason_id"), "left").drop(
        "reason_fk"
    )
