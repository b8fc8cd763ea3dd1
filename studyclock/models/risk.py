"""Score studies and reports from the month of `as_of` onwards, training on earlier data.

Each result includes the actual outcome where known, so that accuracy can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import labels, rules
from studyclock.functions.patients import patient_type
from studyclock.functions.times import minutes_between, timestamp_ntz_literal
from studyclock.models.linear import predict_probability, predict_value
from studyclock.operators.skew import skew_join
from studyclock.plans import facts
from studyclock.session import checkpoint
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

# Features available when a study arrives.
ARRIVAL_FEATURES = (
    "client_id",
    "modality",
    "exam_kind",
    "exams",
    "report_type",
    "priority",
    "patient_type",
    "timeframe",
)

# Features available before a report goes through QC.
REPORT_FEATURES = (
    "reader_id",
    "automated",
    "modality",
    "exams",
    "timeframe",
    "finding",
    "wait",
)

EXAM_COUNT_CAP = 4


def predict_tat_breach(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that a new study breaches its TAT limit, for prioritisation."""
    studies_df = _arrivals_with_turnaround(Sources(spark, source), settings).dropna(
        subset="limit_min"
    )
    labelled_df = studies_df.withColumn(
        "breached", (F.col("tat_min") > F.col("limit_min")).cast("int")
    )
    train_df, score_df = _split(labelled_df, "breached", settings)
    predictions_df = predict_probability(
        train_df, score_df, ARRIVAL_FEATURES, "breached"
    )
    return predictions_df.select("study_id", "breached", "probability")


def predict_tat_minutes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the typical turnaround time of a new study, in minutes.

    The model is fitted on a log scale so that the few studies that take weeks do not dominate.
    Negative recorded durations are treated as null.
    """
    valid_tat = F.when(F.col("tat_min") >= 0, F.col("tat_min"))
    studies_df = _arrivals_with_turnaround(Sources(spark, source), settings).withColumn(
        "tat_min", valid_tat
    )
    train_df, score_df = _split(
        studies_df.withColumn("log_tat", F.log1p("tat_min")), "log_tat", settings
    )
    predicted_minutes = F.greatest(F.expm1("prediction"), F.lit(0.0))
    predictions_df = predict_value(train_df, score_df, ARRIVAL_FEATURES, "log_tat")
    return predictions_df.select(
        "study_id", "tat_min", predicted_minutes.alias("predicted_min")
    )


def predict_qc_rejection(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that QC rejects a new report, to allocate limited QC capacity."""
    tables = Sources(spark, source)
    studies_df = _build_arrival_features(tables).select(
        "study_id", "modality", "exams", F.col("created_at").alias("arrived_at")
    )
    findings_df = facts.report_labels(tables["ai_model_responses"]).select(
        "report_id", F.lower(F.trim("label")).alias("finding")
    )
    wait_minutes = minutes_between(F.col("arrived_at"), F.col("created_at"))
    reports_df = (
        skew_join(facts.load_reports(tables), studies_df, "study_id", "left")
        .join(findings_df, "report_id", "left")
        .join(facts.report_verdicts(tables["report_qcs"]), "report_id", "left")
        .withColumns(
            {
                "rejected": F.col("rejected").cast("int"),
                "automated": labels.is_automated(F.col("reader_id"), settings),
                "timeframe": labels.timeframe("created_at"),
                "wait": F.floor(F.log2(wait_minutes + 1)),
            }
        )
    )
    train_df, score_df = _split(checkpoint(reports_df), "rejected", settings)
    predictions_df = predict_probability(
        train_df, score_df, REPORT_FEATURES, "rejected"
    )
    return predictions_df.select("report_id", "rejected", "probability")


def _build_arrival_features(tables: Sources) -> DataFrame:
    studies_df = facts.load_studies(tables).withColumn(
        "priority", rules.priority(F.col("rules"))
    )
    # The first word of the exam names gives the actual modality when `modalities` is dirty.
    return facts.with_labels(studies_df).withColumns(
        {
            "exam_kind": F.upper(F.substring_index("study_name", " ", 1)),
            "exams": F.least("study_count", F.lit(EXAM_COUNT_CAP)),
            "patient_type": patient_type(F.col("patient_age")),
            "timeframe": labels.timeframe("created_at"),
        }
    )


def _arrivals_with_turnaround(tables: Sources, settings: Settings) -> DataFrame:
    return facts.with_turnaround(_build_arrival_features(tables), tables, settings)


def _split(
    df: DataFrame, label: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled training rows before the `as_of` month and all later rows to score."""
    is_new = F.col("created_at") >= timestamp_ntz_literal(settings.month_start)
    return df.filter(~is_new & F.col(label).isNotNull()), df.filter(is_new)
