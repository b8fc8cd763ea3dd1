"""Approximate aggregates from mergeable sketches, cheap enough to run on every hourly refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.analytics.turnaround import PERCENTILES
from studyclock.operators.calendar import explode_date_range
from studyclock.plans import facts
from studyclock.session import new_scratch_path
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The error of an estimated count is at most about 3.5 * total rows / MAX_TRACKED_KEYS.
MAX_TRACKED_KEYS = 4_096

_HOT_KEY_COLUMNS = {"study": "study_fk", "user": "by_user_fk"}


def approx_tat_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate turnaround percentiles per modality, by month and overall (null month)."""
    timed_studies = facts.timed_studies(Sources(spark, source)).filter(
        F.col("tat_min").isNotNull()
    )
    estimates = F.percentile_approx(
        "tat_min", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return timed_studies.groupingSets(
        [["modalities", "month"], ["modalities"]], "modalities", "month"
    ).agg(
        F.count("*").alias("timed_studies"),
        *[estimates[i].alias(f"p{p}_min") for i, p in enumerate(PERCENTILES)],
    )


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per site, by month and overall (null month)."""
    group_cols = ["client_id", "month"]
    monthly_sketches = patient_sketches(Sources(spark, source), *group_cols)
    return monthly_sketches.groupingSets([group_cols, ["client_id"]], *group_cols).agg(
        F.sum("studies").alias("studies"),
        _estimate_distinct_patients().alias("patients"),
    )


def approx_rolling_patients(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Store daily patient sketches and estimate rolling 28-day distinct patients from them alone."""
    sketch_table = VersionedTable(
        spark, destination or new_scratch_path(spark, "daily-patients")
    )
    sketch_table.replace(patient_sketches(Sources(spark, source), "date"))
    return rolling_patients(sketch_table.read(), days=28)


def patient_sketches(tables: Sources, *group_cols: str) -> DataFrame:
    """Return each group's `studies` count and a HyperLogLog `sketch` with no raw patient ids."""
    return (
        facts.studies_with_known_patient(tables)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("studies"),
            F.hll_sketch_agg(F.xxhash64("patient"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def rolling_patients(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Return study and distinct patient counts over the trailing `days` for each date in range."""
    date = F.col("date")
    max_date = daily_sketches.select(F.max(date)).scalar()
    return (
        daily_sketches.withColumn(
            "date", explode_date_range(date, F.date_add(date, days - 1))
        )
        .unionByName(_build_date_spine(daily_sketches), allowMissingColumns=True)
        .filter(date <= max_date)
        .groupBy(date)
        .agg(
            F.sum("studies").alias(f"studies_{days}d"),
            _estimate_distinct_patients().alias(f"patients_{days}d"),
        )
    )


def _build_date_spine(daily_sketches: DataFrame) -> DataFrame:
    date_bounds = daily_sketches.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    dates = explode_date_range(F.col("first"), F.col("last"))
    return date_bounds.select(dates.alias("date"), F.lit(0).alias("studies"))


def _estimate_distinct_patients() -> Column:
    """Merge a group's sketches and estimate its distinct patients, capped at its study count."""
    return F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("studies"))


def approx_busiest_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find hot study and user keys with at least `share` of status log rows, duplicates included.

    A single scan builds one frequent-items sketch per key column, so the log is not shuffled. The
    cutoff is 75% of `share` to allow for the sketch's estimation error.
    """
    share_threshold = 0.75 * share
    top_k = int(1 / share_threshold) + 1
    max_tracked = max(MAX_TRACKED_KEYS, 16 * top_k)
    sketches = [
        F.call_function(
            "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_tracked)
        ).alias(kind)
        for kind, column in _HOT_KEY_COLUMNS.items()
    ]
    return (
        Sources(spark, source)["study_statuses"]
        .agg(F.count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(_HOT_KEY_COLUMNS), "kind", "busiest")
        .select(
            "kind", F.inline("busiest").alias("key_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("key_id").isNotNull())
        .filter(F.col("estimated_rows") >= share_threshold * F.col("total_rows"))
    )
