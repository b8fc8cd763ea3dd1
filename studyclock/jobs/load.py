"""Load the source extracts into working tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.times import month_start
from studyclock.operators.skew import find_hot_keys
from studyclock.operators.stack import union_by_name
from studyclock.session import run_in_parallel, new_scratch_path, create_local_df
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Source, Sources
from studyclock.sources.schemas import LOG_TABLES, SCHEMAS, TIME_COLUMNS
from studyclock.sources.tables import MonthlySource

# Sort key for each growing table: the column the reports filter on, then one that splits skewed
# values. Each file covers one key range, so reports can skip the files of other months.
SORT_COLUMNS = {
    "studies": ["created_at", "id"],
    "study_statuses": ["study_fk", "id"],
    "reports": ["study_fk", "id"],
    "report_qcs": ["report_fk", "id"],
    "ai_model_responses": ["report_fk", "id"],
    "ai_study_logs": ["study_fk", "id"],
    "client_tat_metrics": ["study_id", "created_datetime"],
}


class _RangePartitionedTable(VersionedTable):
    def _deal_out(self, df: DataFrame) -> DataFrame:
        """Skip repartitioning, as the input is already range-partitioned."""
        return df


class WorkingTables(MonthlySource):
    """A directory of loaded tables, usable as a source for other jobs. Tables are opened lazily."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path

    def table(self, name: str) -> VersionedTable:
        partition = month_start("created_at") if name == "studies" else None
        return _RangePartitionedTable(
            self._spark, f"{self._folder}/{name}", partition, SORT_COLUMNS.get(name, ())
        )

    def studies_of(self, months: Iterable[date]) -> DataFrame:
        return self.table("studies").read(month.isoformat() for month in months)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def load_source_tables(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write each extract to a working table, deduplicating redelivered log rows.

    Values are not modified. Returns the rows read, rows stored and timestamp range per table.

    Raises:
        SchemaMismatch: Raised before any write, so a schema error never leaves a partial load.
    """
    working_tables = WorkingTables(
        spark, destination or new_scratch_path(spark, "working-tables")
    )
    extracts = Sources(spark, source)
    run_in_parallel(spark, extracts.__getitem__, SCHEMAS)
    run_in_parallel(
        spark,
        lambda name: working_tables.table(name).replace(
            _range_partition(extracts, name)
        ),
        SCHEMAS,
    )
    return _reconcile_row_counts(extracts, working_tables)


def _range_partition(extracts: Sources, table: str) -> DataFrame:
    """Range-partition a table by its sort key, deduplicating log tables in the same shuffle."""
    df = extracts[table]
    sort_columns = SORT_COLUMNS.get(table)
    if table not in LOG_TABLES:
        return (
            df.repartitionByRange(*sort_columns, F.spark_partition_id())
            if sort_columns
            else df
        )
    # Duplicates of a row all land in one partition, so deduplicate first if there are hot keys.
    df = df.dropDuplicates(["id"]) if find_hot_keys(df, "id") else df
    return df.repartitionByRange(*sort_columns).dropDuplicates(sort_columns)


def _reconcile_row_counts(
    extracts: Sources, working_tables: WorkingTables
) -> DataFrame:
    # Add a placeholder row per table so that empty tables still appear in the result.
    dfs = [
        create_local_df(
            extracts.spark, [[table] for table in SCHEMAS], "table_name string"
        )
    ]
    for table, stored_df in working_tables.items():
        table_name = F.lit(table).alias("table_name")
        time_columns = (
            [F.col(TIME_COLUMNS[table]).alias("time")] if table in TIME_COLUMNS else []
        )
        dfs.append(extracts[table].select(table_name, F.lit(True).alias("read")))
        dfs.append(
            stored_df.select(table_name, F.lit(True).alias("stored"), *time_columns)
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name")
        .agg(
            F.count("read").alias("rows_read"),
            F.count("stored").alias("rows_stored"),
            (F.count("read") - F.count("stored")).alias("repeats_dropped"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
    )
