"""Performance metrics for automated reading and the classification model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.functions import labels
from studyclock.functions.findings import fill_unclassified
from studyclock.functions.text import last_word
from studyclock.operators.barrier import filter_without_pushdown
from studyclock.operators.latest import latest_non_null
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources


def automation_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count studies at each funnel stage, from eligible to automated final, per month and organ."""
    tables = Sources(spark, source)
    study_id = F.col("study_fk").alias("study_id")
    reader_id = F.col("rad_fk")
    study_name = F.col("study_name")
    studies = facts.with_labels(facts.load_studies(tables))
    eligible = filter_without_pushdown(
        studies, labels.is_loosely_eligible(study_name)
    ).select("study_id", "month", last_word(study_name).alias("organ"))
    attempts = (
        tables["ai_study_logs"]
        .groupBy(study_id)
        .agg(F.count("reason_fk").alias("skips"))
    )
    automation_flags = (
        tables["reports"]
        .groupBy(study_id)
        .agg(
            F.bool_or(labels.is_automated(reader_id, settings)).alias("drafted"),
            labels.is_automated(latest_non_null(reader_id), settings).alias("final"),
        )
    )
    return (
        eligible.join(attempts, "study_id", "left")
        .join(automation_flags, "study_id", "left")
        .groupBy("month", "organ")
        .agg(
            F.count("*").alias("eligible"),
            F.count("skips").alias("attempted"),
            F.count_if(F.col("skips") > 0).alias("skipped"),
            F.count_if("drafted").alias("auto_drafted"),
            F.count_if("final").alias("auto_final"),
            (F.count_if("final") / F.count("*")).alias("auto_share"),
        )
    )


def automation_time_savings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the turnaround minutes of automated and human reads for each eligible exam.

    Studies are stratified by site and shift, and each stratum is weighted by its automated study
    count. Minutes are averaged in log space so that outliers such as stuck studies do not dominate.
    """
    tables = Sources(spark, source)
    studies = facts.with_labels(facts.load_studies(tables))
    eligible = filter_without_pushdown(
        studies, F.col("report_type") == labels.AUTOMATED
    )
    is_automated = labels.is_automated(F.col("reader_id"), settings)
    log_tat = F.log1p("tat_min")
    weight = F.col("automated_studies")
    strata = (
        facts.with_turnaround(eligible, tables, settings)
        .join(facts.latest_reports(tables["reports"]), "study_id")
        .filter((F.col("tat_min") >= 0) & F.col("reader_id").isNotNull())
        .groupBy("study_name", "client_id", labels.timeframe("created_at"))
        .agg(
            F.count_if(is_automated).alias("automated_studies"),
            F.count_if(~is_automated).alias("human_studies"),
            F.avg(F.when(is_automated, log_tat)).alias("automated_log"),
            F.avg(F.when(~is_automated, log_tat)).alias("human_log"),
        )
        .filter((weight > 0) & (F.col("human_studies") > 0))
    )

    def weighted_geometric_mean(log_mean_col: str) -> Column:
        return F.expm1(F.sum(weight * F.col(log_mean_col)) / F.sum(weight))

    return strata.groupBy("study_name").agg(
        F.sum(weight).alias("automated_studies"),
        F.sum("human_studies").alias("human_studies"),
        weighted_geometric_mean("automated_log").alias("automated_min"),
        weighted_geometric_mean("human_log").alias("human_min"),
        (
            weighted_geometric_mean("human_log")
            - weighted_geometric_mean("automated_log")
        ).alias("saved_min"),
    )


def skip_reason_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each month's reasons for skipping an automated read by frequency, with their shares.

    Each study counts once, under its latest reason. Reasons missing from the lookup table are
    grouped under null.
    """
    tables = Sources(spark, source)
    skip_reasons = facts.latest_skip_reasons(tables["ai_study_logs"])
    studies = facts.load_studies(tables).join(skip_reasons, "study_id")
    reason_counts = (
        facts.with_reason(studies.groupBy("month", "reason_fk").count(), tables)
        .groupBy("month", "reason_id", "reason")
        .agg(F.sum("count").alias("studies"))
    )
    month_window = Window.partitionBy("month")
    rank_window = month_window.orderBy(F.desc("studies"), F.asc_nulls_last("reason_id"))
    monthly_total = F.sum("studies").over(month_window)
    return reason_counts.select(
        "month",
        F.row_number().over(rank_window).alias("position"),
        "reason_id",
        "reason",
        "studies",
        (F.col("studies") / monthly_total).alias("share"),
        (F.sum("studies").over(rank_window) / monthly_total).alias("cumulative_share"),
    )


def classification_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unstable model labels and QC rejections per classification and reader type."""
    tables = Sources(spark, source)
    reader_type = labels.reader_type(labels.is_automated(F.col("reader_id"), settings))
    checked_count = F.count("rejected")
    rejected_count = F.count_if("rejected")
    return (
        facts.load_reports(tables)
        .join(facts.report_labels(tables["ai_model_responses"]), "report_id", "left")
        .join(facts.report_verdicts(tables["report_qcs"]), "report_id", "left")
        .groupBy(
            fill_unclassified("label").alias("classification"),
            reader_type.alias("reader_type"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_if("is_unstable").alias("unstable"),
            checked_count.alias("checked"),
            rejected_count.alias("rejected"),
            F.try_divide(rejected_count, checked_count).alias("rejection_rate"),
        )
    )
