"""Spreadsheet-compatible CSV tables that can be read back losslessly."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyclock.sinks.files import Folder
from studyclock.sinks.table import VersionedTable

HEADER_ROWS = 1
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them and preserve leading and trailing whitespace. Null is written as an
# empty field and '' as a quoted empty field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Sheet(VersionedTable):
    """A versioned CSV table that preserves row order when its files are read in name order.

    Each file has a header and is small enough to open in a spreadsheet.
    """

    def read_numbered(self) -> DataFrame:
        """Read the rows with `sheet_row`, their row number in the files combined under one header."""
        stored_df = self.read()
        df = stored_df.withColumn("_file", F.col("_metadata.file_name"))

        # File names hold a task index and a per-task file index. Sort them numerically because
        # they can outgrow their zero padding.
        task_index = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("int")
        file_index = F.regexp_extract("_file", r"-c(\d+)\.", 1).cast("int")
        row_offset = F.sum("count").over(
            Window.orderBy(task_index, file_index)
        ) - F.col("count")
        offsets_df = (
            df.groupBy("_file").count().select("_file", row_offset.alias("_above"))
        )

        row_number_in_file = F.row_number().over(
            Window.partitionBy("_file").orderBy("_line")
        )
        return (
            df.withColumn("_line", F.monotonically_increasing_id())
            .withColumn("_line", row_number_in_file)
            .join(offsets_df, "_file")
            .withColumn("sheet_row", HEADER_ROWS + F.col("_above") + F.col("_line"))
            .select("sheet_row", *stored_df.columns)
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)

    def _open(self, paths: list[str], schema: StructType) -> DataFrame:
        # By default the reader also parses a quoted '' as null. Setting `nullValue` to a sentinel
        # that appears in no file ensures that only unquoted empty fields are read as null.
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
        )
        return reader.options(multiLine=True, mode="FAILFAST").csv(paths)


class Workbook:
    """Sheets published at stable paths, as files numbered from `sheets/<name>/00001.csv`.

    A sheet is written to a staging folder and then renamed into place, so readers never see partial
    output or a mix of old and new rows. The previous version is archived under `earlier_sheets`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @staticmethod
    def address(name: str) -> str:
        return f"sheets/{name}"

    def put_report(self, name: str, rows: DataFrame) -> None:
        """Publish `rows` in their current order, with a header in each file."""
        staging = f"drafts/{uuid.uuid4().hex}"
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            self._folder / staging
        )
        self._put_in_place(name, staging)

    def put_summary(self, name: str, rows: DataFrame | None, stamp: str) -> None:
        """Publish a summary (a few rows per site and day) as one file with `stamp` in its first cell."""
        staging = f"drafts/{uuid.uuid4().hex}"
        header = stamp if rows is None else f"{stamp}\n{','.join(rows.columns)}"
        df = self._spark.range(1).select(
            F.lit(False).alias("is_row"), F.lit(header).alias("line")
        )
        if rows is not None:
            df = df.union(
                rows.select(F.lit(True), F.to_csv(F.struct("*"), _CSV_OPTIONS))
            )
        sorted_df = df.repartition(1).sortWithinPartitions("is_row", "line")
        sorted_df.select("line").write.text(self._folder / staging)
        self._put_in_place(name, staging)

    def read(
        self, name: str, stamped: bool = False
    ) -> tuple[str | None, DataFrame | None]:
        """Read a published sheet as plain CSV and return its stamp and its rows as strings."""
        if not self._folder.has(self.address(name)):
            return None, None
        path = self._folder / self.address(name)
        reader = self._spark.read.options(escape=_CSV_OPTIONS["escape"], multiLine=True)
        if not stamped:
            return None, reader.csv(path, header=True)
        stamp, *header = (line for (line,) in self._spark.read.text(path).take(2))
        if not header:
            return stamp, None
        schema = ", ".join(f"`{column}` string" for column in header[0].split(","))
        return stamp, reader.csv(path, schema).offset(1 + HEADER_ROWS)

    def _put_in_place(self, name: str, staging: str) -> None:
        def sort_key(file_name: str) -> list[int]:
            return list(
                map(int, re.match(r"part-(\d+).*-c(\d+)\.", file_name).groups())
            )

        parts = sorted(
            (f for f in self._folder.names(staging) if f.startswith("part-")),
            key=sort_key,
        )
        for number, part in enumerate(parts, start=1):
            self._folder.move(f"{staging}/{part}", f"{staging}/{number:05}.csv")
        if self._folder.has(self.address(name)):
            self._folder.move(
                self.address(name), f"earlier_sheets/{name}/{uuid.uuid4().hex}"
            )
        self._folder.move(staging, self.address(name))
