"""Publish reports and summaries at stable paths and view names for CSV and SQL consumers."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.jobs.destination import Destination
from studyclock.jobs.publish import REPORTS
from studyclock.jobs.refresh import SUMMARIES, refresh
from studyclock.session import run_in_parallel, new_scratch_path, create_local_df
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source

LAST_DAILY_RUN_TIME = time(23)

_READBACK_SCHEMA = (
    "as_of date, sheet string, csv_path string, csv_rows bigint, sql_rows bigint, "
    "site_count bigint, csv_stamp string, sql_stamp string"
)


def publish_workbook(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    destination: str | None = None,
    clock: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh all six sheets and return statistics for their CSV files and views after each run.

    A new destination is first backfilled with the previous month's final run, which consumers see
    until the current month has rows.

    Args:
        database: Database for the views, created if missing. The default name is derived from the
            destination path, so view names are stable across runs.
    """
    path = destination or new_scratch_path(spark, "workbook")
    database = database or f"workbook_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    location = f"{path}/database".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    target = Destination(spark, path, as_sheets=True, database=database)

    run_times = [clock or settings.clock]
    if not any(map(target.stamp, SUMMARIES)):
        previous_month_end = settings.on(run_times[0].date()).previous_month_end
        run_times.insert(0, datetime.combine(previous_month_end, LAST_DAILY_RUN_TIME))
    results = []
    for run_time in run_times:
        refresh(source, target, run_time, settings)
        sheet_stats = run_in_parallel(
            spark, lambda name: _read_back_sheet(target, name), [*REPORTS, *SUMMARIES]
        )
        results += [(run_time.date(), *stats) for stats in sheet_stats]
    return create_local_df(spark, results, _READBACK_SCHEMA)


def _read_back_sheet(target: Destination, name: str) -> Sequence:
    """Return a sheet's counts and timestamps, read only through its CSV path and SQL views."""
    spark = target.spark
    view = f"{target.database}.{name}"
    csv_last_updated, csv_df = target.workbook.read(name, stamped=name in SUMMARIES)
    count_exprs = F.count("*"), F.count_distinct("client_id")
    csv_rows, site_count = (
        (0, 0) if csv_df is None else csv_df.agg(*count_exprs).first()
    )
    sql_rows = spark.table(view).count() if spark.catalog.tableExists(view) else 0
    sql_last_updated = (
        spark.table(f"{view}_stamp").first().stamp if name in SUMMARIES else None
    )
    return (
        name,
        target.workbook.address(name),
        csv_rows,
        sql_rows,
        site_count,
        csv_last_updated,
        sql_last_updated,
    )
