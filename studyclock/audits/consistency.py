"""Checks for inconsistencies within and across source tables that distort the reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions import labels
from studyclock.functions.times import whole_minutes_between
from studyclock.operators.skew import skew_join
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources


def tat_reconciliation(
    spark: SparkSession, source: Source, tolerance_min: int = 30
) -> DataFrame:
    """Return studies whose recorded turnaround does not match the status log.

    The log-derived TAT runs from the first assignment to the last completion. `verdict` indicates
    which of the two values is missing, or that they differ by more than the tolerance.
    """
    tables = Sources(spark, source)
    milestones_df = facts.status_milestones(
        tables["study_statuses"], codes.ASSIGNED, codes.COMPLETED
    )
    log_tat = whole_minutes_between(
        F.col("first_assigned_at"), F.col("last_completed_at")
    )
    studies_df = (
        facts.with_turnaround(facts.load_studies(tables), tables)
        .join(milestones_df, "study_id", "left")
        .select(
            "study_id",
            F.col("tat_min").alias("recorded_min"),
            log_tat.alias("status_min"),
        )
    )
    recorded_tat = F.col("recorded_min")
    log_tat = F.col("status_min")
    verdict = (
        F.when(recorded_tat.isNull() & log_tat.isNotNull(), "no_metric")
        .when(log_tat.isNull() & recorded_tat.isNotNull(), "no_statuses")
        .when(
            ~recorded_tat.between(log_tat - tolerance_min, log_tat + tolerance_min),
            "differs",
        )
    )
    compared_df = studies_df.withColumns(
        {"gap_min": F.try_subtract(recorded_tat, log_tat), "verdict": verdict}
    )
    return compared_df.filter(F.col("verdict").isNotNull())


def status_order_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count status ordering violations per study and rule.

    Each rule compares a row with one of its study's milestones, so the log needs no sort. The
    milestones also prefilter to studies with a violation, so only their rows are checked.
    """
    tables = Sources(spark, source)
    milestones_df = facts.status_milestones(tables["study_statuses"])
    studies_df = facts.load_studies(tables).select(
        "study_id", F.col("created_at").alias("arrived_at")
    )
    study_checks = _timestamp_order_violations(
        earliest=F.col("first_status_at"),
        reported=F.col("first_reported_at"),
        completed=F.col("first_completed_at"),
        latest=F.col("last_status_at"),
    )
    invalid_studies_df = studies_df.join(milestones_df, "study_id").filter(
        reduce(or_, study_checks.values())
    )

    status = F.col("status")
    event_time = F.col("created_at")
    row_checks = _timestamp_order_violations(
        earliest=event_time,
        reported=F.when(status == codes.REPORTED, event_time),
        completed=F.when(status == codes.COMPLETED, event_time),
        latest=event_time,
    )
    violated_rule = F.explode(
        F.array(
            *[F.when(is_violated, rule) for rule, is_violated in row_checks.items()]
        )
    )
    statuses_df = tables["study_statuses"].withColumnRenamed("study_fk", "study_id")
    return (
        skew_join(statuses_df, invalid_studies_df, "study_id")
        .select("id", "study_id", "created_at", violated_rule.alias("rule"))
        .filter(F.col("rule").isNotNull())
        .distinct()
        .groupBy("study_id", "rule")
        .agg(F.count("*").alias("row_count"), F.min(event_time).alias("first_at"))
    )


def _timestamp_order_violations(
    earliest: Column, reported: Column, completed: Column, latest: Column
) -> dict[str, Column]:
    """Map each rule name to its violation predicate. Equal timestamps are not violations."""

    def lacks_prior_milestone(ts: Column, milestone_col: str) -> Column:
        return ts.isNotNull() & (
            F.col(milestone_col).isNull() | (ts < F.col(milestone_col))
        )

    return {
        "before_creation": earliest < F.col("arrived_at"),
        "reported_unassigned": lacks_prior_milestone(reported, "first_assigned_at"),
        "completed_unreported": lacks_prior_milestone(completed, "first_reported_at"),
        "after_removal": latest > F.col("first_removed_at"),
    }


def reader_attribution_mismatches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return studies attributed to an automated reader in one report and a human in another.

    The case detail report uses the latest REPORTED status; the in/out report, the latest report.
    """
    tables = Sources(spark, source)
    status_user = F.col("last_reporter_id")
    report_reader = F.col("reader_id")
    return (
        facts.load_studies(tables)
        .join(facts.last_reporters(tables["study_statuses"]), "study_id", "left")
        .join(facts.latest_reports(tables["reports"]), "study_id", "left")
        .select(
            "study_id",
            "client_id",
            status_user.alias("status_user_id"),
            report_reader.alias("report_reader_id"),
            labels.reader_type(labels.is_automated(status_user, settings)).alias(
                "reported_as"
            ),
            labels.reader_type(labels.is_automated(report_reader, settings)).alias(
                "out_report_type"
            ),
        )
        .filter(F.col("reported_as") != F.col("out_report_type"))
    )


def activation_time_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Count studies whose shift differs between reports, per month and site.

    The case detail report takes a study's activation time from the TAT feed, the rejection report
    from its first assignment and the pending report from its first status. All three treat a null
    timestamp as night shift, so studies with missing timestamps are counted too.
    """
    tables = Sources(spark, source)
    feed_by_study = tables["client_tat_metrics"].groupBy("study_id")
    feed_shift, assigned_shift, first_status_shift = map(
        labels.timeframe, ["fed_at", "first_assigned_at", "first_status_at"]
    )
    return (
        facts.load_studies(tables)
        .join(
            feed_by_study.agg(F.min("created_datetime").alias("fed_at")),
            "study_id",
            "left",
        )
        .join(facts.status_milestones(tables["study_statuses"]), "study_id", "left")
        .groupBy("month", "client_id")
        .agg(
            F.count("*").alias("studies"),
            F.count_if(feed_shift != assigned_shift).alias("feed_against_assignment"),
            F.count_if(first_status_shift != assigned_shift).alias(
                "first_status_against_assignment"
            ),
            F.count_if(F.isnull("fed_at")).alias("without_feed_time"),
            F.count_if(F.isnull("first_assigned_at")).alias("without_assignment"),
        )
    )


def changes_after_month_close(spark: SparkSession, source: Source) -> DataFrame:
    """Count studies still open, completed or rejected after month end, per month and site.

    These changes never appear in a month-to-date refresh.
    """
    tables = Sources(spark, source)
    milestones_df = facts.status_milestones(
        tables["study_statuses"], *codes.CLOSING_STATUSES
    )
    rejected_qcs_df = tables["report_qcs"].filter(
        F.col("status").isin(*codes.REJECTIONS)
    )
    rejections_df = facts.report_rejections(rejected_qcs_df, tables["reports"])

    month_close = F.add_months("month", 1).cast("timestamp_ntz")
    closed_at = F.col("first_closed_at")
    return (
        facts.with_rejections(facts.load_studies(tables), rejections_df)
        .join(milestones_df, "study_id", "left")
        .groupBy("month", "client_id")
        .agg(
            F.count("*").alias("studies"),
            F.count_if(closed_at.isNull() | (closed_at >= month_close)).alias(
                "open_at_close"
            ),
            F.count_if(F.col("last_completed_at") >= month_close).alias(
                "completed_late"
            ),
            F.count_if(F.col("rejection_time") >= month_close).alias("rejected_late"),
        )
    )
