"""Load the source tables from a folder of Parquet extracts, a catalog or DataFrames."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from studyclock.sinks.files import Folder
from studyclock.sources.schemas import ALL_SCHEMAS, validate_schema

# Either a folder containing `<table>.parquet` for each table, or a mapping from table name to a
# DataFrame or a catalog identifier such as "metrics.client_tat_metrics".
Source = str | Mapping[str, DataFrame | str]

# The size and modification time of each extract when it last passed validation. Streaming jobs
# reload their tables on every micro-batch, so this avoids rereading unchanged Parquet footers.
_VALIDATION_CACHE: dict[str, tuple[int, int]] = {}


class MonthlySource(Mapping[str, DataFrame]):
    """A source whose studies are partitioned by creation month.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so callers prune by month explicitly.
    """

    @abstractmethod
    def studies_of(self, months: Iterable[date]) -> DataFrame:
        """Return the studies created in `months`, each given as the first day of the month."""


class Sources:
    """The source tables for one run, looked up by name.

    Tables are loaded and validated lazily, so an invalid table raises `SchemaMismatch` only in the
    jobs that use it. Each table is loaded once, so all steps of a job see the same files.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def studies_of(self, months: Iterable[date]) -> DataFrame:
        """Return at least the studies created in `months`, each given as the first day of the month."""
        if isinstance(self._source, MonthlySource):
            return self._source.studies_of(months)
        return self["studies"]

    def _open(self, table: str) -> DataFrame:
        if not isinstance(self._source, Mapping):
            self._check_files(table)
            return self.spark.read.schema(ALL_SCHEMAS[table]).parquet(self._path(table))
        df_or_name = self._source[table]
        df = self.spark.table(df_or_name) if isinstance(df_or_name, str) else df_or_name
        validate_schema(table, df.schema)
        return df.select(*ALL_SCHEMAS[table].names)

    def _check_files(self, table: str) -> None:
        """Validate the file schemas, since an explicit read schema fills missing columns with nulls.

        A column renamed in only some files appears as an extra column in the merged schema, so for
        each extra column, one file that contains it is validated separately.
        """
        folder = Folder(self.spark, self._source)
        entry = f"{table}.parquet"
        fingerprint = folder.has(entry) and (
            folder.size(entry),
            folder.changed_at(entry),
        )
        if _VALIDATION_CACHE.get(folder / entry) == fingerprint:
            return
        df = self.spark.read.option("mergeSchema", True).parquet(self._path(table))
        validate_schema(table, df.schema)
        for index, name in enumerate(df.columns):
            if name not in ALL_SCHEMAS[table].names:
                file_paths_df = df.filter(df[index].isNotNull()).select(
                    "_metadata.file_path"
                )
                for (file_path,) in file_paths_df.take(1):
                    validate_schema(
                        table, self.spark.read.parquet(unquote(file_path)).schema
                    )
        if fingerprint:
            _VALIDATION_CACHE[folder / entry] = fingerprint

    def _path(self, table: str) -> str:
        return f"{self._source}/{table}.parquet"
