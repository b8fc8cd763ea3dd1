"""Parse the model's JSON responses into typed tables and quarantine invalid responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.json_text import (
    json_array,
    json_number,
    parse_json_object,
    json_string,
)
from studyclock.operators.barrier import optimizer_barrier
from studyclock.operators.stack import union_by_name
from studyclock.session import checkpoint, new_scratch_path
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources

LOADED = "loaded"
_RESPONSE_SCHEMA = "model: variant, findings: variant"


def load_model_findings(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load model responses into the `responses`, `observations` and `quarantine` tables.

    The reports show an invalid response as unclassified; here it is quarantined unchanged, with the
    reason. Values that are missing or have the wrong JSON type become null. Returns one row per
    observation, read back from the tables, plus a row with position 0 for each response with none.
    """
    destination = destination or new_scratch_path(spark, "model-findings")
    responses, observations, quarantine = (
        VersionedTable(spark, f"{destination}/{name}")
        for name in ("responses", "observations", "quarantine")
    )
    raw_df = Sources(spark, source)["ai_model_responses"]
    parsed_df = checkpoint(_parse_responses(raw_df).dropDuplicates(["id"]))

    column_renames = {"id": "response_id", "report_fk": "report_id"}
    loaded_df = parsed_df.filter(F.col("outcome") == LOADED).withColumnsRenamed(
        column_renames
    )
    responses.replace(loaded_df.drop("findings", "outcome", "observations"))
    exploded_df = loaded_df.select("response_id", F.posexplode("observations"))
    observations.replace(
        exploded_df.select("response_id", (F.col("pos") + 1).alias("position"), "col.*")
    )
    quarantine.replace(
        parsed_df.filter(F.col("outcome") != LOADED).select(*raw_df.columns, "outcome")
    )

    valid_df = responses.read().join(observations.read(), "response_id", "left")
    invalid_df = quarantine.read().withColumnsRenamed(column_renames)
    return (
        union_by_name([valid_df.withColumn("outcome", F.lit(LOADED)), invalid_df])
        .fillna(0, ["position"])
        .select(
            *("response_id", "position", "report_id", "outcome"),
            *("model", "classification", "confidence", "sign", "side", "score"),
        )
    )


def _parse_responses(raw_df: DataFrame) -> DataFrame:
    """Extract typed columns from each response. Only invalid rows keep the large raw JSON text."""

    def get_field(value: Column, path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(value, f"${path}", data_type)

    def parse_observation(element: Column) -> Column:
        string_fields = (
            json_string(get_field(element, f".{name}")).alias(name)
            for name in ("sign", "side")
        )
        return F.struct(
            *string_fields, json_number(get_field(element, ".score")).alias("score")
        )

    raw_json = F.col("findings")
    findings = F.col("answer.findings")
    outcome = (
        F.when(raw_json.isNull() | (raw_json == ""), "empty")
        .when(F.col("answer").isNull(), "bad_json")
        .when(get_field(findings, "", "map<string, variant>").isNull(), "no_findings")
        .otherwise(LOADED)
    )
    return (
        raw_df.withColumn(
            "answer", optimizer_barrier(parse_json_object(raw_json, _RESPONSE_SCHEMA))
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "findings": F.when(F.col("outcome") != LOADED, raw_json),
                "model": json_string(F.col("answer.model")),
                "classification": json_string(
                    get_field(findings, ".case_type.classification")
                ),
                "confidence": json_number(get_field(findings, ".case_type.confidence")),
                "observations": F.transform(
                    json_array(get_field(findings, ".observations")), parse_observation
                ),
            }
        )
        .drop("answer")
    )
