"""Audits of errors in the reports' labelling rules and the number of studies affected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import labels, patients, rules
from studyclock.functions.text import normalize_text
from studyclock.operators.barrier import filter_without_pushdown
from studyclock.plans import facts
from studyclock.plans.studies import explode_ordered_exams
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources


def eligibility_rule_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Return exam names eligible for an automated read by the loose rule but not the strict one.

    `cause` is 'several_exams' if the order lists more than one exam, else 'longer_name'.
    """
    name = F.col("study_name")
    is_multi_exam = F.col("several_exams")
    is_mismatch = labels.is_loosely_eligible(name) & ~labels.is_strictly_eligible(
        name, is_multi_exam
    )
    cause = F.when(is_multi_exam, "several_exams").otherwise("longer_name")
    studies_df = facts.with_labels(facts.load_studies(Sources(spark, source)))
    return (
        filter_without_pushdown(studies_df, is_mismatch)
        .groupBy("study_name", cause.alias("cause"))
        .agg(
            F.count("*").alias("studies"),
            F.count_distinct("client_id").alias("sites"),
            F.min("study_id").alias("first_study_id"),
        )
    )


def patient_age_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each age string's parsed age with the reports' label, which ignores units."""
    raw_age = F.col("patient_age")
    age_years = F.col("age_years")
    is_match = (age_years < patients.MIN_ADULT_AGE) == (
        F.col("patient_type") == patients.PEDIATRIC
    )
    verdict = (
        F.when(age_years.isNull(), "unreadable")
        .when(is_match, "agrees")
        .otherwise("mislabelled")
    )
    return (
        Sources(spark, source)["studies"]
        .groupBy(raw_age)
        .agg(F.count("*").alias("studies"))
        .withColumn("patient_type", patients.patient_type(raw_age))
        .withColumn("age_years", patients.age_in_years(raw_age))
        .withColumn("verdict", verdict)
    )


def exam_catalogue_match(
    spark: SparkSession, source: Source, max_distance: int = 8
) -> DataFrame:
    """Fuzzy-match each ordered exam name to the nearest catalogue name by Levenshtein distance.

    Ties are broken by lowest id. Names whose lengths differ by more than `max_distance` cannot
    match, so length is used as the blocking key for the join without losing any matches.
    """
    tables = Sources(spark, source)
    raw_name_counts_df = explode_ordered_exams(tables).groupBy("exam").count()
    exams_df = (
        raw_name_counts_df.groupBy(normalize_text(F.col("exam")).alias("exam"))
        .agg(F.sum("count").alias("orders"))
        .filter(F.col("exam") != "")
    )

    entry = F.col("entry")
    candidate_lengths = F.sequence(
        F.length(entry) - max_distance, F.length(entry) + max_distance
    )
    catalogue_df = (
        tables["mod_studies"]
        .withColumn("entry", normalize_text(F.col("name")))
        .filter(entry != "")
        .withColumn("length", F.explode(candidate_lengths))
    )

    match = F.when(F.col("distance") >= 0, F.struct("distance", "id", "name"))
    return (
        exams_df.join(catalogue_df, F.length("exam") == F.col("length"), "left")
        .withColumn("distance", F.levenshtein("exam", entry, max_distance))
        .groupBy("exam", "orders")
        .agg(F.min(match).alias("nearest"))
        .select(
            "exam",
            "orders",
            F.col("nearest.id").alias("catalogue_id"),
            F.col("nearest.name").alias("catalogue_name"),
            "nearest.distance",
        )
    )


def special_xray_limit_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count contrast x-rays flagged only because the general limit applies, per month and site.

    `cleared` counts those that exceed the general x-ray limit but are within the special limit.
    """
    tables = Sources(spark, source)
    is_special = rules.is_special_xray(F.col("modalities"), F.col("rules"))
    studies_df = facts.with_turnaround(
        facts.load_studies(tables).filter(is_special), tables, settings
    )
    general_breaches = F.count_if("breached")
    special_breaches = F.count_if(F.col("tat_min") > settings.special_xray_limit)
    return studies_df.groupBy("month", "client_id").agg(
        F.count("*").alias("special_studies"),
        F.count("tat_min").alias("timed_studies"),
        general_breaches.alias("flagged_at_60"),
        special_breaches.alias("flagged_at_180"),
        (general_breaches - special_breaches).alias("cleared"),
    )
