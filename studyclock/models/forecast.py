"""Daily study volume forecast per site."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyclock.operators.calendar import fill_missing_days
from studyclock.plans import facts
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

# Half-life of the exponential decay that weights past days in a site's level.
HALF_LIFE_DAYS = 10

# Smoothing prior: at this many studies, a site's own weekday pattern gets 50% weight.
PRIOR_STUDIES = 20


def forecast_site_volume(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, days: int = 14
) -> DataFrame:
    """Forecast each site's daily study count for the `days` ending on `as_of`, from earlier data.

    With a past `as_of`, `actual` can be used for backtesting; for future dates it is 0.

    The forecast is the product of the site's recent level, the network-wide weekday seasonality and
    a site-specific weekday adjustment. The level of an inactive site decays to 0.
    """
    forecast_start = settings.as_of - timedelta(days=days - 1)
    daily_df = facts.daily_site_volume(Sources(spark, source))
    is_past = F.col("date") < F.lit(forecast_start)
    calendar_df = (
        fill_missing_days(
            daily_df.filter(F.col("date") <= settings.as_of),
            "client_id",
            F.lit(settings.as_of),
        )
        .withColumn("weekday", F.weekday("date"))
        .join(_weekday_seasonality(daily_df, forecast_start), "weekday", "left")
        .fillna(1.0, ["pattern"])
    )

    site_window = Window.partitionBy("client_id")
    weekday_window = Window.partitionBy("client_id", "weekday")
    observed = F.when(is_past, F.col("studies"))
    seasonality = F.when(is_past, F.col("pattern"))
    weight = F.pow(0.5, F.datediff(F.lit(forecast_start), "date") / HALF_LIFE_DAYS)
    level = F.try_divide(
        F.sum(weight * observed).over(site_window),
        F.sum(weight * seasonality).over(site_window),
    )
    mean_level = F.try_divide(
        F.sum(observed).over(site_window), F.sum(seasonality).over(site_window)
    )
    site_adjustment = (F.sum(observed).over(weekday_window) + PRIOR_STUDIES) / (
        F.sum(seasonality).over(weekday_window) * mean_level + PRIOR_STUDIES
    )
    forecast = level * F.col("pattern") * F.coalesce(site_adjustment, F.lit(1.0))
    return (
        calendar_df.withColumn("forecast", forecast)
        .filter(~is_past & F.col("forecast").isNotNull())
        .select("client_id", "date", F.col("studies").alias("actual"), "forecast")
    )


def _weekday_seasonality(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Divide each weekday's median volume by the mean of the medians. Medians resist spikes."""
    totals_df = (
        daily_df.filter(F.col("date") < cutoff)
        .groupBy("date")
        .agg(F.sum("studies").alias("all"))
    )
    medians_df = totals_df.groupBy(F.weekday("date").alias("weekday")).agg(
        F.median("all").alias("all")
    )
    baseline = medians_df.select(F.avg("all")).scalar()
    return medians_df.select("weekday", (F.col("all") / baseline).alias("pattern"))
