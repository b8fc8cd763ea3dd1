"""Streaming file sources for the source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studyclock.sources.schemas import SCHEMAS

# By default, Spark ignores files that are more than a week older than the latest file.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Feeds:
    """A landing folder where new Parquet files for each table arrive under `<table>/`.

    Files must be written atomically. Files and their rows may arrive arbitrarily late. The
    trade-off is that the query tracks every ingested path, at about 300 bytes of memory per file.

    Attributes:
        files_per_batch: The maximum number of files per table in a micro-batch. Remaining files are
            deferred to later batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return reader.options(maxFilesPerTrigger=self.files_per_batch).parquet(
            self.path(table)
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"
