"""A monthly ledger of each hospital group's turnaround times against its SLA limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.times import timestamp_ntz_literal
from studyclock.plans import facts, groups
from studyclock.session import new_scratch_path
from studyclock.settings import DEFAULTS, Settings
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources

METRIC_COLUMNS = ("studies", "timed_studies", "breaches", "minutes_over")


class Ledger(VersionedTable):
    """An append-only ledger with one immutable partition per monthly close.

    Issued statements are never modified. Late completions are posted as adjustments, so a
    month's entries always sum to its totals as of the latest close.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition=F.col("closed_on"))

    def close(
        self, tables: Sources, closed_on: date, settings: Settings = DEFAULTS
    ) -> None:
        """Atomically post entries for all ended months. No-op on or before the last close date."""
        if closed_on.isoformat() <= self.current().tags.get("closed_on", ""):
            return
        metrics_df = _compute_study_metrics(tables, settings.on(closed_on))
        if self.exists():
            reversals_df = self.read().select(
                "group_id", "month", *(-F.col(name) for name in METRIC_COLUMNS)
            )
            metrics_df = metrics_df.union(reversals_df)
        deltas_df = metrics_df.groupBy("group_id", "month").agg(
            *(F.sum(c).alias(c) for c in METRIC_COLUMNS)
        )
        is_closing_month = F.col("month") == settings.on(
            closed_on
        ).previous_month_end.replace(day=1)
        entries_df = deltas_df.filter(
            " OR ".join(f"{name} != 0" for name in METRIC_COLUMNS)
        ).select(
            F.lit(closed_on).alias("closed_on"),
            "group_id",
            "month",
            F.when(is_closing_month, "statement")
            .otherwise("adjustment")
            .alias("entry"),
            *METRIC_COLUMNS,
        )
        self.replace_partitions(entries_df, tags={"closed_on": closed_on.isoformat()})


def close_group_statements(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
    months: int = 4,
) -> DataFrame:
    """Run the monthly close for all groups, backfilling missed closes, and return the ledger.

    Args:
        clock: The latest close is dated the first day of this timestamp's month. If omitted, the
            month of `as_of` is treated as ended.
        months: Number of consecutive closes to run, up to the latest. Posted ones are skipped.
    """
    tables = Sources(spark, source)
    ledger = Ledger(spark, destination or new_scratch_path(spark, "ledger"))
    close_dates = [
        settings.on(clock.date()).month_start if clock else settings.next_month_start
    ]
    while len(close_dates) < months:
        close_dates.insert(0, settings.on(close_dates[0]).a_month_earlier().as_of)
    for closed_on in close_dates:
        ledger.close(tables, closed_on, settings)
    return ledger.read()


def _compute_study_metrics(tables: Sources, settings: Settings) -> DataFrame:
    """Return SLA metrics per study and group for ended months, as of the start of `as_of`."""
    is_completed = F.col("completed_datetime") < timestamp_ntz_literal(settings.as_of)
    max_tat_df = facts.max_turnaround_per_study(
        tables["client_tat_metrics"].filter(is_completed)
    )
    sla_limit = groups.agreed_limit(F.col("modalities"), settings)
    minutes_over = F.when(F.col("tat_min") > sla_limit, F.col("tat_min") - sla_limit)
    return (
        facts.load_studies(tables)
        .filter(F.col("created_at") < timestamp_ntz_literal(settings.month_start))
        .join(max_tat_df, "study_id", "left")
        .join(groups.load_group_memberships(tables), "client_id")
        .select(
            "group_id",
            "month",
            F.lit(1).cast("bigint").alias("studies"),
            F.col("tat_min").isNotNull().cast("bigint").alias("timed_studies"),
            minutes_over.isNotNull().cast("bigint").alias("breaches"),
            F.zeroifnull(minutes_over).alias("minutes_over"),
        )
    )
