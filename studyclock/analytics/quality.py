"""Metrics for report quality and the quality control (QC) review process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions import labels
from studyclock.functions.text import blank_to_null
from studyclock.functions.times import (
    minutes_between,
    month_start,
    whole_minutes_between,
)
from studyclock.operators.asof import join_next_event
from studyclock.operators.ranking import top_n_per_group
from studyclock.operators.skew import skew_join
from studyclock.operators.timeline import apply_over_timelines
from studyclock.plans import facts
from studyclock.session import checkpoint
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources


def reader_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reader's monthly volume and the rejection rate of their QC-checked reports."""
    tables = Sources(spark, source)
    reader_stats = (
        facts.load_reports(tables)
        .filter(F.col("reader_id").isNotNull())
        .join(facts.report_verdicts(tables["report_qcs"]), "report_id", "left")
        .groupBy("reader_id", month_start("created_at").alias("month"))
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("study_id").alias("studies"),
            F.count("rejected").alias("checked_reports"),
            F.count_if("rejected").alias("rejected_reports"),
        )
    )
    volume_window = Window.partitionBy("month").orderBy(F.desc("reports"))
    return reader_stats.join(
        facts.load_reader_names(tables), "reader_id", "left"
    ).select(
        "reader_id",
        "month",
        "reader_name",
        labels.is_automated(F.col("reader_id"), settings).alias("automated"),
        "reports",
        "studies",
        "checked_reports",
        "rejected_reports",
        F.try_divide("rejected_reports", "checked_reports").alias("rejection_rate"),
        F.rank().over(volume_window).alias("volume_rank"),
    )


def qc_reviewer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return workload, rejection rate and mean delay per reviewer and QC stage (internal/external).

    Reviewer names are trimmed and lowercased before grouping.
    """
    tables = Sources(spark, source)
    status = F.col("status")
    decisions = tables["report_qcs"].filter(status.isin(*codes.DECISIONS))
    stage = F.when(status.isin(*codes.EXTERNAL_DECISIONS), "external").otherwise(
        "internal"
    )
    normalized_name = F.lower(F.trim(blank_to_null(F.col("name"))))
    rejection_count = F.count_if(status.isin(*codes.REJECTIONS))
    delay = minutes_between(F.col("reported_at"), F.col("created_at"))
    return (
        facts.join_checks_to_reports(decisions, tables["reports"], "left")
        .groupBy(normalized_name.alias("reviewer"), stage.alias("stage"))
        .agg(
            F.count("*").alias("decisions"),
            rejection_count.alias("rejections"),
            (rejection_count / F.count("*")).alias("rejection_rate"),
            F.count_distinct("reader_id").alias("readers"),
            F.avg(delay).alias("mean_delay_min"),
        )
    )


def rework_after_rejection(spark: SparkSession, source: Source) -> DataFrame:
    """Match each rejection to the study's next report other than the rejected one, or to nulls.

    A report can be timestamped after its own rejection, in which case the as-of join matches the
    rejected report itself. Each report therefore includes its successor as a fallback.
    """
    tables = Sources(spark, source)
    rejections = checkpoint(
        facts.distinct_study_rejections(tables["report_qcs"], tables["reports"])
    )
    reports = tables["reports"].withColumnRenamed("study_fk", "study_id")
    rejected_studies = rejections.select("study_id").distinct()
    candidates = checkpoint(skew_join(reports, rejected_studies, "study_id"))

    reports_with_next = apply_over_timelines(
        candidates,
        keys=["study_id"],
        order=["created_at", "id"],
        calculate=lambda timeline: timeline.with_next(
            "id", "created_at", "rad_fk"
        ).rows,
    )
    joined = join_next_event(
        rejections, checkpoint(reports_with_next), "study_id", "later"
    )

    def next_report_field(column: str) -> Column:
        is_self_match = F.col("later.id") == F.col("report_id")
        return F.when(is_self_match, F.col("later.next")[column]).otherwise(
            F.col("later")[column]
        )

    return joined.select(
        F.col("id").alias("qc_id"),
        "study_id",
        "report_id",
        F.col("created_at").alias("rejected_at"),
        next_report_field("id").alias("next_report_id"),
        whole_minutes_between(
            F.col("created_at"), next_report_field("created_at")
        ).alias("rework_min"),
        (next_report_field("rad_fk") == F.col("reader_id")).alias("same_reader"),
    )


def qc_audit_sample(
    spark: SparkSession, source: Source, size: int = 5, seed: int = 7
) -> DataFrame:
    """Randomly sample up to `size` unchecked reports per reader and month for the next audit.

    Reports are ranked by a hash of the seed and report id, so the sample is deterministic for a
    given seed regardless of input order or partitioning.
    """
    tables = Sources(spark, source)
    group_cols = ["reader_id", "month"]
    checked_report_ids = (
        tables["report_qcs"].select(F.col("report_fk").alias("report_id")).distinct()
    )
    candidates = (
        facts.load_reports(tables)
        .filter(F.col("reader_id").isNotNull())
        .select("reader_id", month_start("created_at").alias("month"), "report_id")
        .join(checked_report_ids, "report_id", "left_anti")
    )
    sample_hash = F.xxhash64(F.lit(seed), "report_id")
    sampled = top_n_per_group(candidates, group_cols, [sample_hash, "report_id"], size)
    candidate_counts = candidates.groupBy(*group_cols).agg(
        F.count("*").alias("candidates")
    )
    return sampled.join(candidate_counts, group_cols).select(
        *group_cols, "position", "report_id", "candidates"
    )
