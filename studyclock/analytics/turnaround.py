"""Turnaround time (TAT) analytics against the SLA, across all sites and months.

Unlike in the reports, studies are deduplicated here, keeping the longest recorded turnaround.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.functions.labels import timeframe
from studyclock.functions.times import (
    minutes_between,
    in_date_range,
    timestamp_ntz_literal,
    whole_minutes_between,
)
from studyclock.operators.calendar import fill_missing_days, trailing_days_window
from studyclock.operators.keyset import KeySet
from studyclock.operators.ranking import top_n_per_group
from studyclock.operators.stack import union_by_name
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

PERCENTILES = (50, 90, 99)
COMPLETION_MINUTES = (30, 60, 180, 240, 1440, 10080)


def volume_tat_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up volume, breaches and mean TAT by month, site and modality, with a grand total.

    `level` is the number of grouping columns, which distinguishes a null value from a subtotal.
    """
    group_cols = ["month", "client_id", "modalities"]
    base_agg_df = (
        facts.timed_studies(Sources(spark, source), settings)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("studies"),
            F.count("tat_min").alias("timed_studies"),
            F.count_if("breached").alias("breaches"),
            F.sum(F.col("tat_min").cast("double")).alias("minutes"),
        )
    )
    count_cols = ["studies", "timed_studies", "breaches"]
    agg_exprs = [
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols],
        F.try_divide(F.sum("minutes"), F.sum("timed_studies")).alias("mean_tat_min"),
    ]
    level = len(group_cols) - F.bit_count(F.grouping_id())
    grouped = base_agg_df.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    )
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    grand_total_df = base_agg_df.agg(F.lit(0).alias("level"), *agg_exprs)
    rollup_df = union_by_name(
        [grouped.agg(level.alias("level"), *agg_exprs), grand_total_df]
    )
    return rollup_df.select("level", *group_cols, *count_cols, "mean_tat_min")


def tat_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact nearest-rank TAT percentiles per month, site and modality.

    Percentiles are derived from a histogram, whose size scales with the number of distinct minute
    values in a group rather than its number of studies.
    """
    group_cols = ["month", "client_id", "modalities"]
    timed_df = facts.timed_studies(Sources(spark, source)).filter(
        F.col("tat_min").isNotNull()
    )
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        timed_df.groupBy(*group_cols, "tat_min")
        .count()
        .withColumn("rank", F.sum("count").over(group_window.orderBy("tat_min")))
        .withColumn("size", F.sum("count").over(group_window))
    )

    def percentile(p: int) -> Column:
        reaches_percentile = 100 * F.col("rank") >= p * F.col("size")
        return F.min(F.when(reaches_percentile, F.col("tat_min"))).alias(f"p{p}_min")

    return histogram_df.groupBy(*group_cols).agg(
        F.sum("count").alias("timed_studies"),
        *map(percentile, PERCENTILES),
        F.max("tat_min").alias("max_min"),
    )


def breach_rate_rolling(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each site's rolling 7-day breach rate for every day from its first to its last."""
    daily_df = (
        facts.timed_studies(Sources(spark, source), settings)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "date")
        .agg(
            F.count("*").alias("studies"),
            F.count("tat_min").alias("timed"),
            F.count_if("breached").alias("breaches"),
        )
    )
    window_7d = trailing_days_window(7, "client_id")
    timed_7d = F.sum("timed").over(window_7d)
    breaches_7d = F.sum("breaches").over(window_7d)
    return fill_missing_days(daily_df, "client_id").select(
        "client_id",
        "date",
        "studies",
        timed_7d.alias("timed_7d"),
        breaches_7d.alias("breaches_7d"),
        F.try_divide(breaches_7d, timed_7d).alias("breach_rate_7d"),
    )


def month_to_date_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each known site's month to date with the same days of the previous month.

    Sites are ranked by the increase in study volume.
    """
    tables = Sources(spark, source)
    prior_settings = settings.a_month_earlier()
    is_current = in_date_range(
        F.col("created_at"), settings.month_start, settings.as_of
    )
    is_prior = in_date_range(
        F.col("created_at"), prior_settings.month_start, prior_settings.as_of
    )
    months = prior_settings.month_start, settings.month_start
    studies_df = facts.load_studies(tables, *months).filter(is_current | is_prior)
    counts_df = (
        facts.with_turnaround(
            studies_df, tables, settings, KeySet(studies_df, "study_id")
        )
        .groupBy("client_id")
        .agg(
            F.count_if(is_current).alias("studies_now"),
            F.count_if(is_prior).alias("studies_before"),
            F.count_if(is_current & F.col("breached")).alias("breaches_now"),
            F.count_if(is_prior & F.col("breached")).alias("breaches_before"),
        )
    )
    volume_delta = F.col("studies_now") - F.col("studies_before")
    site_rank_window = Window.orderBy(volume_delta.desc())
    return (
        facts.load_sites(tables)
        .join(counts_df, "client_id")
        .withColumn("growth", F.try_divide(volume_delta, "studies_before"))
        .withColumn("gain_rank", F.rank().over(site_rank_window))
    )


def worst_breaches_per_site(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, count: int = 10
) -> DataFrame:
    """Return the top `count` studies by minutes over their TAT limit, per site and month."""
    breaches_df = (
        facts.timed_studies(Sources(spark, source), settings)
        .withColumn("minutes_over", F.col("tat_min") - F.col("limit_min"))
        .filter(
            F.col("client_id").isNotNull() & (F.col("tat_min") > F.col("limit_min"))
        )
    )
    order_by = [F.desc("minutes_over"), "study_id"]
    return top_n_per_group(breaches_df, ["client_id", "month"], order_by, count).select(
        "client_id",
        "month",
        "position",
        "study_id",
        "modalities",
        "tat_min",
        "limit_min",
        "minutes_over",
    )


def site_breach_outliers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    deviations: float = 3,
) -> DataFrame:
    """Compare each site's monthly breaches with the number expected for its case mix.

    A study's expected breach rate is the network-wide rate for the same month, limit and shift.
    `verdict` is 'worse' or 'better' if the z-score is beyond +/- `deviations`, else 'as_expected'.
    """
    strata_cols = ["month", "limit_min", "timeframe"]
    studies, rate = F.col("studies"), F.col("rate")
    site_strata_df = (
        facts.timed_studies(Sources(spark, source), settings)
        .dropna(subset=["client_id", "tat_min", "limit_min"])
        .withColumn("timeframe", timeframe("created_at"))
        .groupBy(*strata_cols, "client_id")
        .agg(F.count("*").alias("studies"), F.count_if("breached").alias("breaches"))
    )
    stratum_window = Window.partitionBy(*strata_cols)
    residual = F.sum(F.col("breaches") - studies * rate)
    sites_df = (
        site_strata_df.withColumn(
            "rate",
            F.sum("breaches").over(stratum_window)
            / F.sum(studies).over(stratum_window),
        )
        .groupBy("month", "client_id")
        .agg(
            F.sum(studies).alias("timed_studies"),
            F.sum("breaches").alias("breaches"),
            F.sum(studies * rate).alias("expected_breaches"),
            F.try_divide(residual, F.sqrt(F.sum(studies * rate * (1 - rate)))).alias(
                "z_score"
            ),
        )
    )
    z_score = F.col("z_score")
    verdict = F.when(z_score > deviations, "worse").when(
        z_score < -deviations, "better"
    )
    return sites_df.withColumn("verdict", verdict.otherwise("as_expected"))


def tat_stage_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean wait, read and sign-off minutes by modality and assignment shift.

    Only studies that went through all three stages in order are included.
    """
    tables = Sources(spark, source)
    milestones_df = facts.status_milestones(
        tables["study_statuses"], codes.ASSIGNED, codes.REPORTED, codes.COMPLETED
    )
    created = F.col("created_at")
    assigned = F.col("first_assigned_at")
    reported = F.col("first_reported_at")
    completed = F.col("last_completed_at")
    return (
        facts.load_studies(tables)
        .join(milestones_df, "study_id")
        .filter(
            (created <= assigned) & (assigned <= reported) & (reported <= completed)
        )
        .groupBy("modalities", timeframe(assigned).alias("timeframe"))
        .agg(
            F.count("*").alias("studies"),
            F.avg(minutes_between(created, assigned)).alias("mean_wait_min"),
            F.avg(minutes_between(assigned, reported)).alias("mean_read_min"),
            F.avg(minutes_between(reported, completed)).alias("mean_signoff_min"),
            F.avg(minutes_between(created, completed)).alias("mean_total_min"),
        )
    )


def completion_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    within_min: Sequence[int] = COMPLETION_MINUTES,
) -> DataFrame:
    """Estimate the Kaplan-Meier completion rate per modality at each `within_min` threshold.

    Studies that were merged, deleted or still open at the end of `as_of` are right-censored.
    Durations beyond the largest threshold share one bucket, which bounds the life table's size.
    """
    tables = Sources(spark, source)
    cutoff = timestamp_ntz_literal(settings.cut)
    is_before_cutoff = F.col("created_at") < cutoff
    statuses_df = tables["study_statuses"].filter(is_before_cutoff)
    milestones_df = facts.status_milestones(statuses_df, *codes.CLOSING_STATUSES)
    end_time = F.coalesce("first_closed_at", cutoff)
    duration_min = F.greatest(
        whole_minutes_between(F.col("created_at"), end_time), F.lit(0)
    )

    life_table_df = (
        facts.load_studies(tables)
        .filter(is_before_cutoff)
        .join(milestones_df, "study_id", "left")
        .groupBy(
            "modalities",
            F.least(duration_min, F.lit(max(within_min) + 1)).alias("duration"),
        )
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("first_completed_at") == end_time).alias("events"),
        )
    )
    at_risk_window = Window.partitionBy("modalities").orderBy(F.desc("duration"))
    events = F.when(
        F.col("duration") <= F.col("within_min"), F.col("events")
    ).otherwise(0)
    return (
        life_table_df.withColumn("at_risk", F.sum("ended").over(at_risk_window))
        .withColumn("within_min", F.explode(F.lit(list(within_min))))
        .groupBy("modalities", "within_min")
        .agg(
            F.sum("ended").alias("studies"),
            F.sum(events).alias("events"),
            (1 - F.product(1 - events / F.col("at_risk"))).alias("completed_share"),
        )
    )
