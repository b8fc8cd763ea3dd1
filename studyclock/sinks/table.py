"""A versioned Parquet table whose readers never see truncated or partially written data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyclock.session import create_local_df
from studyclock.sinks.files import Folder

PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

Tags = Mapping[str, str]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, each partition's folder, and the tags committed with the data."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table with atomic, versioned commits.

    Spark's overwrite mode deletes the target first, so a failed write loses the existing data.
    Here, each write goes to a new folder under `data/` and becomes visible only when a numbered
    manifest under `versions/` references it. Files are never modified or deleted, so a DataFrame
    from `read` stays valid after later commits. Concurrent writers are not supported.

    Args:
        partition: A partition expression that evaluates to a non-null date or integer. Partitions
            can be read and replaced individually and are named by their value as a string. They are
            listed in memory, so use a low-cardinality value such as month, site or group.
        order: The columns to sort each file by, which enables data skipping for filters on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        order: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition = partition
        self._order = list(order)

    def current(self) -> TableVersion:
        number = self._latest_number()
        if not number:
            return TableVersion()
        return TableVersion(**json.loads(self.folder.read(_version_file(number))))

    def exists(self) -> bool:
        return self.current().schema is not None

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        version = self._written()
        names = (
            version.folders
            if partitions is None
            else set(partitions) & set(version.folders)
        )
        folders = [version.folders[name] for name in sorted(names)]
        return self._load(folders, StructType.fromJson(version.schema))

    def read_or_empty(
        self, schema: StructType | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read(partitions)
            if self.exists()
            else create_local_df(self.spark, [], schema)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that `rows` map to."""
        df = rows.select(self._partition.alias(PARTITION_COLUMN)).distinct()
        return sorted(
            name
            for (name,) in df.select(F.col(PARTITION_COLUMN).cast("string")).collect()
        )

    def replace(self, rows: DataFrame, tags: Tags | None = None) -> None:
        """Create the table or overwrite all its rows."""
        base = self.current()
        self._commit(base, rows.schema.jsonValue(), self._stage(rows), tags)

    def replace_unless_empty(self, rows: DataFrame) -> int:
        """Overwrite the table unless `rows` is empty, and return the number of rows written."""
        base = self.current()
        staged, count = self._stage_counting(rows)
        if count:
            self._commit(base, rows.schema.jsonValue(), staged, None)
        return count

    def replace_partitions(
        self, rows: DataFrame, clear: Iterable[str] = (), tags: Tags | None = None
    ) -> list[str]:
        """Overwrite the partitions present in `rows` and return their names.

        Partitions listed in `clear` are truncated even if they receive no rows. All other
        partitions keep their existing files.
        """
        base = self.current()
        staged = self._stage(rows)
        cleared = set(clear)
        retained = {
            name: folder for name, folder in base.folders.items() if name not in cleared
        }
        self._commit(base, rows.schema.jsonValue(), retained | staged, tags)
        return sorted(staged)

    def adopt(
        self, source_dir: str, schema: StructType, tags: Tags | None = None
    ) -> None:
        """Overwrite the table by moving in a sibling folder, or truncate it if that is missing."""
        self._commit(
            self.current(),
            schema.jsonValue(),
            self._take_in(_UNPARTITIONED, source_dir),
            tags,
        )

    def adopt_partition(self, name: str, source_dir: str, schema: StructType) -> None:
        """Like `adopt`, but overwrite only the partition with the caller-assigned `name`."""
        base = self.current()
        retained = {
            other: folder for other, folder in base.folders.items() if other != name
        }
        self._commit(
            base, schema.jsonValue(), retained | self._take_in(name, source_dir), None
        )

    def put_partition(self, name: str, rows: DataFrame) -> None:
        """Add or overwrite one partition of a table with caller-assigned partition names."""
        base = self.current()
        folders = base.folders | {name: self._stage(rows)[_UNPARTITIONED]}
        self._commit(base, rows.schema.jsonValue(), folders, None)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        tags: Tags | None = None,
    ) -> None:
        """Merge `changes_df` into the table.

        `combine` receives the union of the changes and the stored rows of the affected partitions,
        all with the same columns, and returns the rows to write.
        """
        affected_partitions = self.partitions_of(changes_df) if self.exists() else []
        df = (
            self.read(affected_partitions).unionByName(changes_df)
            if affected_partitions
            else changes_df
        )
        self.replace_partitions(combine(df), affected_partitions, tags)

    def tag(self, tags: Tags) -> None:
        """Commit metadata tags without changing the data."""
        base = self.current()
        self._commit(base, base.schema, base.folders, tags)

    def point_view(self, view: str) -> None:
        """Point a catalog view at the current version of an unpartitioned table, for SQL clients."""
        (path,) = (folder.replace("`", "``") for folder in self.current_folders())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`"
        )

    def current_folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return sorted(
            self.folder / folder for folder in self.current().folders.values()
        )

    def obsolete_folders(self) -> list[str]:
        """Return data folders not referenced by the current version, for a retention job to expire."""
        referenced = set(self.current().folders.values())
        obsolete = []
        for data_folder in (f"data/{name}" for name in self.folder.names("data")):
            partition_folders = set(self._partitions_in(data_folder).values())
            if referenced & partition_folders:
                obsolete += sorted(partition_folders - referenced)
            elif data_folder not in referenced:
                obsolete.append(data_folder)
        return [self.folder / folder for folder in obsolete]

    def _written(self) -> TableVersion:
        version = self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return version

    def _take_in(self, name: str, source_dir: str) -> dict[str, str]:
        if not self.folder.has(f"../{source_dir}"):
            return {}
        folder = _new_data_folder()
        self.folder.move(f"../{source_dir}", folder)
        return {name: folder}

    def _stage_counting(self, rows: DataFrame) -> tuple[dict[str, str], int]:
        observation = Observation()
        staged = self._stage(rows.observe(observation, F.count("*").alias("rows")))
        return staged, observation.get["rows"]

    def _stage(self, rows: DataFrame) -> dict[str, str]:
        folder = _new_data_folder()
        if self._partition is None:
            sorted_df = rows.sortWithinPartitions(self._order) if self._order else rows
            self._save(sorted_df, self.folder / folder)
            return {_UNPARTITIONED: folder}
        rebalanced_df = self._deal_out(
            rows.withColumn(PARTITION_COLUMN, self._partition)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, *self._order)
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(self.folder / folder)
        return self._partitions_in(folder)

    def _deal_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance so each small partition goes to one task and skewed ones are split."""
        return rows.hint("rebalance", F.col(PARTITION_COLUMN))

    def _partitions_in(self, folder: str) -> dict[str, str]:
        subdirs = [
            name
            for name in self.folder.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in subdirs
        }

    def _commit(
        self,
        base: TableVersion,
        schema: dict | None,
        folders: dict[str, str],
        tags: Tags | None,
    ) -> None:
        version = TableVersion(
            base.number + 1, schema, folders, base.tags | dict(tags or {})
        )
        self.folder.create(_version_file(version.number), json.dumps(asdict(version)))

    def _load(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.folder / folder for folder in folders]
        return (
            self._open(paths, schema)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _open(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so a few existence checks replace an ever-growing listing.
        """
        number, step = 0, 1
        while step:
            if self.folder.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"
