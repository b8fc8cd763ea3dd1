"""Estimate site and reader effects on turnaround time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.plans import facts
from studyclock.session import checkpoint
from studyclock.sources import Source, Sources

# Shrinkage prior: this many zero-effect pseudo-observations are added to each site and reader.
PRIOR_STUDIES = 10


def site_reader_tat_effects(
    spark: SparkSession, source: Source, n_iterations: int = 10
) -> DataFrame:
    """Estimate each site's and reader's multiplicative effect on turnaround, all else being equal.

    Log turnaround, centered on the modality mean, is decomposed into site and reader effects by
    backfitting: each iteration fits the sites given the readers, then the readers given the sites.
    Studies are scanned once. The iterations run on aggregates per site and reader, so even the
    busiest site has at most one row per reader.
    """
    pair_stats = _aggregate_by_site_and_reader(Sources(spark, source)).withColumn(
        "reader_effect", F.lit(0.0)
    )
    for _ in range(n_iterations):
        pair_stats = pair_stats.withColumn(
            "site_effect", _estimate_effect("client_id", given="reader_effect")
        )
        pair_stats = pair_stats.withColumn(
            "reader_effect", _estimate_effect("reader_id", given="site_effect")
        )

    site_cols = [F.lit("site"), "client_id", "site_effect"]
    reader_cols = [F.lit("reader"), "reader_id", "reader_effect"]
    unpivoted_effects = F.stack(F.lit(2), *site_cols, *reader_cols).alias(
        "kind", "entity_id", "effect"
    )
    return (
        pair_stats.select(unpivoted_effects, "studies")
        .groupBy("kind", "entity_id")
        .agg(
            F.sum("studies").alias("studies"),
            F.exp(F.max("effect")).alias("tat_factor"),
        )
    )


def _aggregate_by_site_and_reader(tables: Sources) -> DataFrame:
    """Count `studies` and sum `excess` log turnaround over the modality mean, by site and reader."""
    by_modality = checkpoint(
        facts.timed_studies(tables)
        .join(facts.latest_reports(tables["reports"]), "study_id")
        .filter(F.col("client_id").isNotNull() & F.col("reader_id").isNotNull())
        .filter(F.col("tat_min") >= 0)
        .groupBy("client_id", "reader_id", "modalities")
        .agg(F.count("*").alias("studies"), F.sum(F.log1p("tat_min")).alias("total"))
    )
    modality_means = by_modality.groupBy(F.col("modalities").alias("modality")).agg(
        (F.sum("total") / F.sum("studies")).alias("mean")
    )
    excess = F.col("total") - F.col("studies") * F.col("mean")
    return (
        by_modality.join(
            modality_means, F.col("modalities").eqNullSafe(F.col("modality"))
        )
        .groupBy("client_id", "reader_id")
        .agg(F.sum("studies").alias("studies"), F.sum(excess).alias("excess"))
    )


def _estimate_effect(key: str, given: str) -> Column:
    """Estimate each `key`'s effect as its shrunken mean residual after the `given` effects."""
    window = Window.partitionBy(key)
    residual_sum = F.sum(F.col("excess") - F.col("studies") * F.col(given)).over(window)
    return residual_sum / (F.sum("studies").over(window) + PRIOR_STUDIES)
