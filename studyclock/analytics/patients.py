"""Patient-level analytics: repeat imaging and record linkage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.patients import patient_key
from studyclock.functions.text import blank_to_null
from studyclock.functions.times import whole_minutes_between
from studyclock.operators.components import connected_components
from studyclock.operators.skew import skew_join
from studyclock.operators.timeline import apply_over_timelines
from studyclock.plans import facts
from studyclock.session import checkpoint
from studyclock.sources import Source, Sources


def repeat_imaging(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return studies that repeat a patient's imaging in the same modality within the given time.

    `same_order` flags studies with the same order id as the previous one, which were likely re-sent.
    """
    studies = (
        facts.studies_with_known_patient(Sources(spark, source))
        .filter(F.col("modalities").isNotNull())
        .select(
            "patient", "modalities", "created_at", "study_id", "client_id", "order_id"
        )
    )
    study_pairs = apply_over_timelines(
        studies,
        keys=["patient", "modalities"],
        order=["created_at", "study_id"],
        calculate=lambda timeline: timeline.with_next(
            "study_id", "created_at", "order_id"
        ).rows,
    )
    created_at = F.col("created_at")
    next_created_at = F.col("next.created_at")
    order_id = F.col("order_id")
    same_order = (order_id == F.col("next.order_id")) & (order_id != "")
    return study_pairs.filter(next_created_at - created_at <= F.lit(within)).select(
        "next.study_id",
        F.col("study_id").alias("previous_study_id"),
        "client_id",
        "modalities",
        whole_minutes_between(created_at, next_created_at).alias("gap_min"),
        same_order.eqNullSafe(True).alias("same_order"),
    )


def patient_record_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Link studies into one group per patient, transitively through shared patient or order ids.

    The group id is the group's smallest study id. Studies are first collapsed into graph nodes (the
    `file` column), keyed by patient if known, else by order, else by study. Only orders that span
    several nodes produce edges, so connected components runs on a small fraction of the table.
    """
    patient = patient_key(F.col("client_id"), F.col("patient_id"))
    order_id = blank_to_null(F.col("order_id"))
    node_key = F.coalesce(
        patient,
        F.concat(F.lit("order "), order_id),
        F.concat(F.lit("study "), F.col("study_id").cast("string")),
    )
    studies = facts.load_studies(Sources(spark, source)).select(
        "study_id",
        node_key.alias("file"),
        order_id.alias("order"),
        patient.isNotNull().alias("is_known"),
    )

    components = connected_components(
        _build_shared_order_edges(studies)
    ).withColumnRenamed("node", "file")
    nodes = checkpoint(
        studies.groupBy("file")
        .agg(
            F.min("study_id").alias("first_id"),
            F.count("*").alias("studies"),
            F.bool_or("is_known").alias("is_known"),
        )
        .join(components, "file", "left")
        .withColumn("component", F.coalesce("component", "file"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("first_id").alias("group_id"),
        F.sum("studies").alias("group_size"),
        F.count_if("is_known").alias("patient_numbers"),
    )
    node_groups = skew_join(nodes.select("file", "component"), groups, "component")
    return skew_join(studies.select("study_id", "file"), node_groups, "file").select(
        "study_id", "group_id", "group_size", "patient_numbers"
    )


def _build_shared_order_edges(studies: DataFrame) -> DataFrame:
    """Link each node of a shared order to its smallest node, forming a star instead of a clique."""
    order_nodes = studies.filter(F.col("order").isNotNull()).select("order", "file")
    shared_orders = (
        order_nodes.groupBy("order")
        .agg(F.min("file").alias("first_file"), F.max("file").alias("last_file"))
        .filter(F.col("first_file") != F.col("last_file"))
    )
    return skew_join(order_nodes, shared_orders, "order").select(
        F.col("file").alias("a"), F.col("first_file").alias("b")
    )
