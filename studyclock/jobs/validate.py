"""Validate incoming studies and quarantine invalid rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import rules
from studyclock.functions.text import blank_to_null
from studyclock.session import new_scratch_path
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources
from studyclock.vocabulary import KNOWN_MODALITIES

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def with_validation_errors(studies_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add `problems`, listing errors that would make reports mislabel or drop the study, or ''."""
    site_ids_df = sites_df.select(F.col("id").alias("site_id"))
    order = F.col("order")
    age = F.col("patient_age")
    modalities = F.col("modalities")
    error_conditions = {
        "unknown_site": F.col("site_id").isNull(),
        "no_order": blank_to_null(F.col("order_id")).isNull(),
        "bad_modality": modalities.isNull() | ~modalities.isin(*KNOWN_MODALITIES),
        "bad_rules": order.isNull(),
        "no_exams": order.isNotNull() & (rules.exam_count(order) == 0),
        "bad_age": age.isNull() | ~age.rlike("[0-9]"),
    }
    errors = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in error_conditions.items()]
    )
    return (
        studies_df.join(site_ids_df, F.col("client_fk") == F.col("site_id"), "left")
        .withColumn("order", rules.parse_order(F.col("rules")))
        .select(*studies_df.columns, errors.alias("problems"))
    )


def validate_studies(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write valid studies to `accepted`, and invalid ones with their errors to `quarantine`.

    Rows are stored unchanged. Returns each study's table and errors, read back from the output.
    """
    tables = Sources(spark, source)
    destination = destination or new_scratch_path(spark, "validated-studies")
    accepted = VersionedTable(spark, f"{destination}/{ACCEPTED}")
    quarantine = VersionedTable(spark, f"{destination}/{QUARANTINE}")

    # One partitioned write feeds both tables, so large text columns are not cached or parsed twice.
    validated_df = with_validation_errors(tables["studies"], tables["client_sites"])
    staging_dir = f"drafts/{uuid.uuid4().hex}"
    target = F.when(F.col("problems") == "", ACCEPTED).otherwise(QUARANTINE)
    validated_df.withColumn("to", target).write.parquet(
        f"{destination}/{staging_dir}", partitionBy="to"
    )
    accepted.adopt(f"{staging_dir}/to={ACCEPTED}", tables["studies"].schema)
    quarantine.adopt(f"{staging_dir}/to={QUARANTINE}", validated_df.schema)

    valid_df = accepted.read().withColumns(
        {"problems": F.lit(""), "destination": F.lit(ACCEPTED)}
    )
    stored_df = valid_df.unionByName(
        quarantine.read().withColumn("destination", F.lit(QUARANTINE))
    )
    return stored_df.select(F.col("id").alias("study_id"), "destination", "problems")
