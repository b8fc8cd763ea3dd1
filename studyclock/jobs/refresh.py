"""Hourly refresh: publish the four reports, then rebuild and timestamp the two summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.jobs import publish
from studyclock.jobs.destination import Destination, RefreshOutcome
from studyclock.jobs.retry import RetryPolicy
from studyclock.operators.stack import union_by_name
from studyclock.plans import summaries
from studyclock.plans.cases import Cases
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

# Maps each summary to its source report and aggregation function.
SUMMARIES = {
    publish.VOLUME_SUMMARY: (publish.CASE_DETAIL, summaries.volume_summary),
    publish.REJECTION_SUMMARY: (publish.QC_REJECT, summaries.rejection_summary),
}


def refresh(
    source: Source,
    destination: Destination,
    clock: datetime,
    settings: Settings = DEFAULTS,
    retry: RetryPolicy = RetryPolicy(),
) -> list[RefreshOutcome]:
    """Refresh a hospital group's reports and summaries as of the date of `clock`.

    Each target is overwritten atomically, and one failure does not block the remaining targets,
    so an interrupted run can safely be rerun. The last-updated timestamps are written last, so
    they show when a run last finished.

    Returns:
        The report outcomes followed by the summary outcomes. Each is logged as it occurs.
    """
    settings = settings.on(clock.date())
    with Cases(Sources(destination.spark, source), settings) as cases:
        outcomes = [
            publish.publish(name, cases, destination, retry) for name in publish.REPORTS
        ]
    return outcomes + [
        _refresh_summary(name, destination, clock, retry) for name in SUMMARIES
    ]


def _refresh_summary(
    name: str, destination: Destination, clock: datetime, retry: RetryPolicy
) -> RefreshOutcome:
    """Rebuild and timestamp a summary from its published report, so the two stay consistent."""
    report, build_summary = SUMMARIES[name]

    def write() -> None:
        table = destination.table(report)
        destination.write_summary(
            name, build_summary(table.read()) if table.exists() else None, clock
        )

    return publish.update(name, write, destination, clock.date(), retry)


def receipt(destination: Destination, outcomes: Sequence[RefreshOutcome]) -> DataFrame:
    """Return each report's run status, current table statistics and the summaries' timestamp.

    `stamp` is null unless both summaries have the same last-updated timestamp.
    """
    statuses = {outcome.report: outcome.status for outcome in outcomes}
    timestamps = {destination.stamp(name) for name in SUMMARIES}
    last_updated = F.lit(timestamps.pop() if len(timestamps) == 1 else None).cast(
        "string"
    )
    return union_by_name(
        destination.contents(report).withColumns(
            {
                "position": F.lit(position),
                "status": F.lit(statuses[report]),
                "stamp": last_updated,
            }
        )
        for position, report in enumerate(publish.REPORTS, start=1)
    )


def refresh_all_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Run the hourly refresh and return each report's status and resulting table statistics.

    Args:
        clock: The run time, which determines the reporting date. Defaults to a time on `as_of`.
    """
    target = Destination(spark, destination)
    status_df = receipt(
        target, refresh(source, target, clock or settings.clock, settings)
    )
    return status_df.select(
        "report", "position", "status", "row_count", "study_count", "stamp"
    )


def refresh_month_rollover(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run the refresh for several dates in sequence and return table statistics after each run.

    A new month fully overwrites the previous one, but only once it has rows.

    Args:
        days: Defaults to the previous month end, month start and next month start for `as_of`.
    """
    target = Destination(spark, destination)
    days = days or (
        settings.previous_month_end,
        settings.month_start,
        settings.next_month_start,
    )
    status_dfs = []
    for day in days:
        outcomes = refresh(source, target, datetime.combine(day, time.max), settings)
        status_dfs.append(receipt(target, outcomes).withColumn("as_of", F.lit(day)))
    return union_by_name(status_dfs).select(
        "as_of", "report", "status", "row_count", "first_date", "last_date"
    )
