"""Publish a single month-to-date report or summary for a hospital group."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from studyclock.jobs.destination import (
    FAILED,
    SKIPPED,
    UPDATED,
    Destination,
    RefreshOutcome,
)
from studyclock.jobs.retry import RetryPolicy
from studyclock.plans import reports, summaries
from studyclock.plans.cases import Cases
from studyclock.session import cached
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

log = logging.getLogger(__name__)

CASE_DETAIL = "report_case_detail"
QC_REJECT = "report_qc_reject"
PENDING_CASES = "report_pending_cases"
IN_OUT = "report_in_out"
VOLUME_SUMMARY = "summary_volume_tat"
REJECTION_SUMMARY = "summary_qc_reject"

# Maps each report to the function that builds it, in publish order.
REPORTS = {
    CASE_DETAIL: reports.case_detail,
    QC_REJECT: reports.qc_reject,
    PENDING_CASES: reports.pending_cases,
    IN_OUT: reports.in_out,
}


class ReportPublishError(RuntimeError):
    """A report could not be built or written. Its table is left unchanged."""


def publish(
    report: str, cases: Cases, destination: Destination, retry: RetryPolicy
) -> RefreshOutcome:
    """Overwrite a report's table and log the outcome. Keep the old table if empty or on failure."""

    def write() -> int:
        # Cache because the sort samples its input, which would otherwise run the final joins twice.
        with cached(REPORTS[report](cases)) as df:
            return destination.table(report).replace_unless_empty(
                reports.sort_by_site_and_study(df)
            )

    return update(report, write, destination, cases.settings.as_of, retry)


def update(
    name: str,
    write: Callable[[], int | None],
    destination: Destination,
    as_of: date,
    retry: RetryPolicy,
) -> RefreshOutcome:
    """Run an atomic table write with retries, sync its sheet and views, and log the outcome.

    Args:
        write: Returns the row count, None if it does not count rows, or 0 if it skipped the write.
    """
    try:
        row_count = retry.call(name, write)
    except Exception as error:
        log.error("%s: failed, keeping the old table: %s", name, error)
        outcome = RefreshOutcome(name, FAILED, error=str(error))
    else:
        outcome = RefreshOutcome(
            name, SKIPPED if row_count == 0 else UPDATED, row_count
        )
    try:
        if outcome.status == SKIPPED:
            log.warning("%s: no rows as of %s, keeping the old table", name, as_of)
        elif outcome.status == UPDATED:
            log.info("%s: updated%s", name, f", {row_count} rows" if row_count else "")
            retry.call(name, lambda: destination.expose(name))
    except Exception as error:
        log.error("%s: the table is new, but its sheet or view is not: %s", name, error)
        outcome = replace(outcome, error=str(error))
    finally:
        destination.record(as_of, [outcome])
    return outcome


def publish_report(
    report: str,
    tables: Sources,
    settings: Settings,
    destination: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish one report, log the outcome and return the table's resulting contents.

    Raises:
        ReportPublishError: If the report cannot be built or written. The failure is logged first.
    """
    target = Destination(tables.spark, destination)
    with Cases(tables, settings) as cases:
        outcome = publish(report, cases, target, retry)
        if outcome.status == FAILED:
            raise ReportPublishError(f"{report}: {outcome.error}")
        table = target.table(report)
        return (
            table.read() if table.exists() else REPORTS[report](cases).filter("false")
        )


def report_case_detail(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Publish the group's cases with turnaround, breach flag, reader type and classification."""
    return publish_report(CASE_DETAIL, Sources(spark, source), settings, destination)


def report_qc_reject(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Publish the group's cases with their QC rejections and the readers involved."""
    return publish_report(QC_REJECT, Sources(spark, source), settings, destination)


def report_pending_cases(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Publish the group's cases that are not yet completed, merged or deleted."""
    return publish_report(PENDING_CASES, Sources(spark, source), settings, destination)


def report_in_out(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
) -> DataFrame:
    """Publish the group's cases eligible for an automated reader, and whether one read them."""
    return publish_report(IN_OUT, Sources(spark, source), settings, destination)


def summary_volume_tat(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Publish the group's volume and turnaround by site, day, modality and shift, timestamped."""
    target = Destination(spark, destination)
    with Cases(Sources(spark, source), settings) as cases:
        summary_df = summaries.volume_summary(summaries.volume_summary_input(cases))
        target.write_summary(VOLUME_SUMMARY, summary_df, clock or settings.clock)
    return target.table(VOLUME_SUMMARY).read()


def summary_qc_reject(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Publish the group's rejections by site and modality, with a last-updated timestamp."""
    target = Destination(spark, destination)
    with Cases(Sources(spark, source), settings) as cases:
        summary_df = summaries.rejection_summary(
            summaries.rejection_summary_input(cases)
        )
        target.write_summary(REJECTION_SUMMARY, summary_df, clock or settings.clock)
    return target.table(REJECTION_SUMMARY).read()
