"""Export de-identified cases for external analysts, using tokenization and k-anonymity."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions import rules
from studyclock.functions.findings import fill_unclassified
from studyclock.functions.patients import patient_key, patient_type
from studyclock.plans import facts
from studyclock.session import checkpoint, new_scratch_path
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources

# For sample data only. This key is not secret, so the CLI requires an explicit one.
SAMPLE_HMAC_KEY = "sample-secret"

# Patient attributes an outsider might know. Studies that match on all of them form an
# equivalence class (a "cell").
QUASI_IDENTIFIERS = ("client_id", "month", "modality", "patient_type")

# The SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK, _INNER_PAD, _OUTER_PAD = 64, 0x36, 0x5C


def export_deidentified_cases(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    key: str = SAMPLE_HMAC_KEY,
    min_patients: int = 5,
) -> DataFrame:
    """Export cases with identifiers replaced by HMAC tokens, and return the written table.

    `client_id` is masked in equivalence classes with fewer than `min_patients` patients. Studies
    whose class is still too small are suppressed, and their IDs are written to `withheld`, next to
    `export`. The key is not written to any output, but it does appear in Spark's query plans, so
    protect this job's event logs as you would the key itself.
    """
    destination = destination or new_scratch_path(spark, "deidentified")
    cases = checkpoint(_tokenize_cases(Sources(spark, source), key))
    masked_client_id = F.when(F.col("is_safe"), F.col("client_id"))
    generalized = (
        _with_k_anonymity_flag(cases, min_patients)
        .withColumn("client_id", masked_client_id)
        .drop("is_safe")
    )
    flagged = checkpoint(_with_k_anonymity_flag(generalized, min_patients))

    VersionedTable(spark, f"{destination}/withheld").replace(
        flagged.filter("NOT is_safe").select("study_id")
    )
    export_table = VersionedTable(spark, f"{destination}/export")
    # Sort by token so that row order does not leak the order of the study IDs.
    export_table.replace(
        flagged.filter("is_safe").drop("study_id", "is_safe").orderBy("study_token")
    )
    return export_table.read()


def hmac_sha256(key: str, text: Column) -> Column:
    """Return the HMAC-SHA256 of `text` as lowercase hex, or null if `text` is null."""
    key_bytes = key.encode()
    key_bytes = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > _BLOCK else key_bytes
    )
    key_bytes = key_bytes.ljust(_BLOCK, b"\0")

    def hash_with_pad(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in key_bytes)), message), 256
        )

    return hash_with_pad(
        _OUTER_PAD, F.unhex(hash_with_pad(_INNER_PAD, text.cast("binary")))
    )


def _tokenize_cases(tables: Sources, key: str) -> DataFrame:
    def tokenize(entity_type: str, identifier: Column) -> Column:
        return hmac_sha256(key, F.concat(F.lit(f"{entity_type}:"), identifier)).alias(
            f"{entity_type}_token"
        )

    studies = facts.load_studies(tables).withColumns(
        {
            "modality": rules.modality(F.col("modalities"), F.col("rules")),
            "patient_type": patient_type(F.col("patient_age")),
        }
    )
    labels = facts.report_labels(tables["ai_model_responses"])
    reports = facts.latest_reports(tables["reports"]).join(labels, "report_id")
    return (
        facts.with_turnaround(studies, tables)
        .join(reports, "study_id", "left")
        .select(
            "study_id",
            tokenize("study", F.col("study_id").cast("string")),
            tokenize("patient", patient_key(F.col("client_id"), F.col("patient_id"))),
            *QUASI_IDENTIFIERS,
            fill_unclassified("label").alias("classification"),
            "tat_min",
        )
    )


def _with_k_anonymity_flag(cases: DataFrame, min_patients: int) -> DataFrame:
    cases = cases.withColumn("cell", F.struct(*QUASI_IDENTIFIERS))
    is_safe = (F.count_distinct("patient_token") >= min_patients).alias("is_safe")
    return cases.join(cases.groupBy("cell").agg(is_safe), "cell").drop("cell")
