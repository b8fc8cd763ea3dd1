"""Study-level datasets underlying the reports, covering all studies and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import rules
from studyclock.functions.findings import fill_unclassified
from studyclock.functions.json_text import json_id
from studyclock.functions.text import words
from studyclock.plans import facts
from studyclock.sources import Source, Sources


def study_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each study's exam name, exam count, modality and expected reader type from `rules`."""
    studies = facts.with_labels(facts.load_studies(Sources(spark, source)))
    return studies.select(
        "study_id", "study_name", "study_count", "modality", "report_type"
    )


def study_latest_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each study's latest report, its model classification and the last non-null reader."""
    tables = Sources(spark, source)
    reports = (
        facts.latest_reports(tables["reports"])
        .join(facts.report_labels(tables["ai_model_responses"]), "report_id", "left")
        .join(facts.load_reader_names(tables), "reader_id", "left")
    )
    studies = facts.load_studies(tables).join(reports, "study_id", "left")
    return studies.select(
        "study_id",
        "report_id",
        "reported_at",
        F.col("reader_id").alias("rad_id"),
        F.col("reader_name").alias("last_completed_rad"),
        fill_unclassified("label").alias("classification"),
    )


def study_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate QC rejections across each study's reports: counts, latest time and reader."""
    tables = Sources(spark, source)
    checked_reports = facts.report_rejections(tables["report_qcs"], tables["reports"])
    reports_with_names = checked_reports.join(
        facts.load_reader_names(tables), "reader_id", "left"
    )
    return facts.with_rejections(facts.load_studies(tables), reports_with_names).select(
        "study_id",
        "rejected_reports",
        "total_eqc_rejected_times",
        "eqc_rejects",
        "rejection_time",
        "rejects_rad_name",
        "qc_name",
    )


def study_ordered_exams(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per exam in a study's valid `rules`, with the study's catalogue entry."""
    tables = Sources(spark, source)
    catalogue = tables["mod_studies"].select(
        F.col("id").alias("catalogue_id"), F.col("name").alias("catalogue_name")
    )
    exams = explode_ordered_exams(tables).join(catalogue, "catalogue_id", "left")
    return exams.select(
        "study_id",
        "position",
        "exam",
        words(F.col("exam")).alias("exam_words"),
        "catalogue_id",
        "catalogue_name",
    )


def explode_ordered_exams(tables: Sources) -> DataFrame:
    """Explode each study's exam names, with a 1-based `position` and the study's `catalogue_id`."""
    order = F.col("order")
    orders = (
        facts.load_studies(tables)
        .withColumn("order", rules.parse_order(F.col("rules")))
        .withColumn("catalogue_id", json_id(order["mod_study"]))
    )
    # Use posexplode_outer: for posexplode, Spark infers a filter that would parse the JSON again.
    exploded_exams = F.posexplode_outer(rules.exam_names(order)).alias(
        "position", "exam"
    )
    return (
        orders.select("study_id", "catalogue_id", exploded_exams)
        .filter(F.col("exam").isNotNull())
        .withColumn("position", F.col("position") + 1)
    )
