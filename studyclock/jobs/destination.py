"""The output directory for a hospital group's published reports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.plans.reports import sort_by_site_and_study
from studyclock.session import new_scratch_path
from studyclock.sinks.files import Folder
from studyclock.sinks.sheet import Workbook
from studyclock.sinks.table import VersionedTable

UPDATED = "updated"
SKIPPED = "skipped"
FAILED = "failed"

LAST_UPDATED_FORMAT = "Last Updated: %Y-%m-%d %H:%M:%S"
LOG_TABLE = "refresh_log"

_STAMP_NAME = "stamp"
_LOG_SCHEMA = (
    "as_of date, group_id bigint, report string, status string, row_count bigint, error string, "
    "logged_at timestamp"
)


@dataclass(frozen=True)
class RefreshOutcome:
    """The result of refreshing one target table.

    A `failed` table is left unchanged. An `updated` table has an `error` only if its CSV sheet or
    view could not be refreshed.
    """

    report: str
    status: str
    row_count: int | None = None
    error: str | None = None


class Destination:
    """Stores one table per report and summary, plus a log of refresh outcomes.

    Args:
        path: Output directory. Defaults to a new one under the session's shared directory.
        as_sheets: Whether to also export each table as CSV to the stable path `sheets/<name>`.
        database: Catalog database in which to create a view named after each table, and a
            `<name>_stamp` view for each summary's last-updated timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        as_sheets: bool = False,
        database: str | None = None,
    ):
        if database and not spark.catalog.databaseExists(database):
            raise ValueError(f"there is no database {database} to keep the views in")
        self.spark = spark
        self.path = path or new_scratch_path(spark, "reports")
        self.workbook = Workbook(spark, self.path) if as_sheets else None
        self.database = database

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def write_summary(self, name: str, df: DataFrame | None, clock: datetime) -> None:
        """Atomically overwrite a summary and its timestamp (only the timestamp if `df` is None)."""
        tags = {_STAMP_NAME: clock.strftime(LAST_UPDATED_FORMAT)}
        if df is None:
            self.table(name).tag(tags)
        else:
            self.table(name).replace(df, tags)

    def expose(self, name: str) -> None:
        """Sync a table's CSV sheet and views with its current data and last-updated timestamp."""
        if not (self.workbook or self.database):
            return
        table = self.table(name)
        last_updated = self.stamp(name)
        if self.workbook and last_updated:
            self.workbook.put_summary(
                name, table.read() if table.exists() else None, last_updated
            )
        elif self.workbook:
            self.workbook.put_report(name, sort_by_site_and_study(table.read()))
        if self.database and table.exists():
            table.point_view(f"{self.database}.{name}")
        if self.database and last_updated:
            view = f"{self.database}.{name}_{_STAMP_NAME}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT '{last_updated}' AS {_STAMP_NAME}"
            )

    def stamp(self, name: str) -> str | None:
        """Return a summary's 'Last Updated' text."""
        return self.table(name).current().tags.get(_STAMP_NAME)

    def contents(self, report: str) -> DataFrame:
        """Return one row of statistics for a report's table, pinned to its current version."""
        df = self.table(report).read_or_empty("study_id bigint, date date")
        return df.agg(
            F.lit(report).alias("report"),
            F.count("*").alias("row_count"),
            F.count_distinct("study_id").alias("study_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    def record(self, as_of: date, outcomes: Sequence[RefreshOutcome]) -> None:
        """Append outcomes to the log. Runs no Spark job, so it works even when jobs are failing."""
        time_fields = {
            "as_of": as_of.isoformat(),
            "logged_at": datetime.now(UTC).isoformat(),
        }
        lines = "".join(
            f"{json.dumps(asdict(outcome) | time_fields)}\n" for outcome in outcomes
        )
        Folder(self.spark, f"{self.path}/{LOG_TABLE}").create(
            f"{uuid.uuid4().hex}.json", lines
        )

    def history(self) -> DataFrame:
        """Read the refresh log, one row per run and target. All-group runs also set `group_id`."""
        return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/{LOG_TABLE}")
