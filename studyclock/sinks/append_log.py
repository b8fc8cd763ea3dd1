"""An append-only Parquet table that deduplicates rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyclock.operators.keyset import KeySet
from studyclock.session import create_local_df
from studyclock.sinks.files import Folder

# These constants determine each row's partition. Changing either requires rebuilding the logs.
BLOCK_BITS = 20
PARTITIONS = 4_096


def id_partition(key: str) -> Column:
    """Map an id to a partition, assigning contiguous id blocks to partitions round-robin.

    Ids are issued roughly in time order, so a batch reads only a few recent blocks, whereas hash
    partitioning would require a full scan. Sparse ids still yield at most `PARTITIONS` partitions.
    """
    return F.pmod(F.shiftright(key, BLOCK_BITS), F.lit(PARTITIONS))


class AppendLog:
    """A partitioned Parquet directory that deduplicates new rows against its stored keys.

    A duplicate maps to the same partition as the original, so it is detected by reading only the
    keys of the affected partitions, no matter how late it arrives. This also makes `add`
    idempotent: a retry skips any rows that were written before the failure.

    Args:
        schema: The schema of the stored rows.
        keys: The non-null columns that uniquely identify a row. The first must be an id.
        partition: The name and expression of the partition column. It must evaluate to a non-null
            date or integer that is the same for all duplicates of a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: tuple[str, Column],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._partition_name, self._partition = partition

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the stored rows, optionally restricted to the given partition values."""
        prefix = f"{self._partition_name}="
        if partitions is None:
            names = [name for name in self.folder.names() if name.startswith(prefix)]
        else:
            names = [
                name
                for value in partitions
                if self.folder.has(name := f"{prefix}{value}")
            ]
        if not names:
            return create_local_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *[self.folder / name for name in names]
        )

    def rows_of(self, batch_df: DataFrame, ids: KeySet) -> DataFrame:
        """Return the stored rows for a batch's `ids`. The log must be partitioned by that id."""
        partitions = batch_df.select(self._partition).distinct().collect()
        return ids.matching(self.read(value for (value,) in partitions), self._keys[0])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key and return the rows whose keys are not yet stored."""
        key = F.col(self._keys[0])
        key_ranges = df.groupBy(self._partition).agg(F.min(key), F.max(key)).collect()
        if not key_ranges:
            return df
        partitions, min_keys, max_keys = zip(*key_ranges, strict=True)
        existing_df = self.read(partitions).filter(
            key.between(min(min_keys), max(max_keys))
        )
        deduplicated_df = df.dropDuplicates(self._keys)
        return deduplicated_df.join(existing_df, self._keys, "left_anti").select(
            *df.columns
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys `unseen` returned, sorted by key to enable data skipping."""
        partition_name = self._partition_name
        (
            df.select(*self._schema.names, self._partition.alias(partition_name))
            .hint("rebalance", F.col(partition_name))
            .sortWithinPartitions(partition_name, *self._keys)
            .write.mode("append")
            .partitionBy(partition_name)
            .parquet(self.folder.path)
        )

    def add(self, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows that are not yet stored."""
        self.append(self.unseen(df.select(*self._schema.names)))
