"""Merge-on-read tables that are updated incrementally from batches of changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from studyclock.operators.keyset import KeySet
from studyclock.operators.shuffle import KeyShuffle
from studyclock.operators.skew import skew_join
from studyclock.session import cached, cached_on_disk
from studyclock.sinks.table import VersionedTable, Tags

MAX_LAYERS = 8
_BATCH = "_batch"
_DELETED = "_deleted"


class KeyedTable(VersionedTable):
    """A merge-on-read table keyed by a non-null id, where each batch appends only changed rows.

    Late-arriving rows span the whole id range, so with any partitioning scheme each batch would
    rewrite most of the table. Instead, changed rows are appended as Parquet with a batch number and
    a tombstone flag, and reads resolve each key to its latest batch. Once the table exceeds
    `MAX_LAYERS` folders, a Spark job compacts it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, order=[key])
        self._key = key

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given keys."""
        version = self._written()
        latest_df = self._newest(list(version.folders.values()), version.schema, keys)
        return latest_df.filter(~F.col(_DELETED)).drop(_DELETED, _BATCH)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        tags: Tags | None = None,
    ) -> DataFrame:
        """Merge `changes_df` into a table with one row per key and return the rows that changed.

        `combine` receives the union of the changes and the stored rows for at least their keys, all
        with the same columns. It must reduce them to one row per key and leave a stored row
        unchanged if it is the only one for its key. Key statistics are computed on `changes_df`
        first, so cache it if it is expensive to recompute.
        """
        version, key = self.current(), self._key
        if not version.folders:
            return self._append(
                KeyShuffle(key, changes_df).reduce(combine, changes_df), tags
            )
        history_df = self._history(list(version.folders.values()), version.schema)
        history_df = KeySet(changes_df, key).narrow(history_df, key)
        shuffle = KeyShuffle(key, changes_df, uncrowded=history_df)

        # Each key has at most one row per folder here, so a single sort finds the latest.
        latest_batch = F.max(_BATCH).over(Window.partitionBy(key))
        stored_df = (
            shuffle.deal(history_df)
            .withColumn("_newest", latest_batch)
            .filter((F.col(_BATCH) == F.col("_newest")) & ~F.col(_DELETED))
            .drop("_newest", _BATCH, _DELETED)
        )
        # The stored rows are used twice. Small inputs are cached before the shuffle because Spark
        # does not coalesce small cached partitions. Materializing the cache first exposes its
        # partitioning to the planner.
        with cached_on_disk(stored_df if shuffle.tasks else history_df) as cached_df:
            cached_df.count()
            merged_df = shuffle.reduce(combine, changes_df, onto=stored_df)
            return self._append(_filter_changed_rows(merged_df, stored_df, key), tags)

    def upsert(self, keys: KeySet, rows: DataFrame, tags: Tags | None = None) -> None:
        """Atomically replace all rows for `keys` with `rows`, which must contain only those keys."""
        version, key = self.current(), self._key
        if not version.folders:
            self._append(rows, tags)
            return

        def find_changed_keys(signed_df: DataFrame) -> DataFrame:
            """Return keys whose old and new rows differ, flagging as deleted any with no new rows."""
            row_diff_df = signed_df.groupBy(*rows.columns).agg(
                (F.sum("_sign") != 0).alias("_differs"),
                (F.max("_sign") < 0).alias(_DELETED),
            )
            key_diff_df = row_diff_df.groupBy(key).agg(
                F.bool_or("_differs").alias("_differs"),
                F.bool_and(_DELETED).alias(_DELETED),
            )
            return key_diff_df.filter("_differs").drop("_differs")

        with cached(rows):
            history_df = self._history(list(version.folders.values()), version.schema)
            shuffle = KeyShuffle(key, keys.narrow(history_df, key), rows)
            old_df = self.read(keys).withColumn("_sign", F.lit(-1))
            combined_df = old_df.unionByName(rows.withColumn("_sign", F.lit(1)))
            changed_keys_df = shuffle.reduce(find_changed_keys, combined_df)
            batch_df = skew_join(
                rows, changed_keys_df, key, "right", tasks=shuffle.tasks
            )
            self._append(batch_df.select(*rows.columns, _DELETED), tags)

    def _append(self, rows: DataFrame, tags: Tags | None) -> DataFrame:
        """Commit `rows` as the next batch and return them, read back from the written files."""
        base = self.current()
        schema = rows.drop(_DELETED).schema.jsonValue()
        batch_number = F.lit(base.number + 1).cast("long")
        flagged_df = (
            rows
            if _DELETED in rows.columns
            else rows.withColumn(_DELETED, F.lit(False))
        )
        staged, count = self._stage_counting(
            flagged_df.withColumn(_BATCH, batch_number)
        )
        folders = [*base.folders.values(), *(staged.values() if count else [])]
        if len(folders) > MAX_LAYERS:
            folders = self._rewrite(folders, schema, batch_number)
        self._commit(
            base, schema, {str(i): folder for i, folder in enumerate(folders)}, tags
        )
        return self._load(staged.values() if count else [], StructType.fromJson(schema))

    def _rewrite(
        self, folders: list[str], schema: dict, batch_number: Column
    ) -> list[str]:
        """Compact the table, or only its deltas if they have fewer rows than the base folder."""
        base, deltas = folders[:1], folders[1:]
        if self._history(deltas, schema).count() < self._history(base, schema).count():
            retained = base
            latest_df = self._newest(deltas, schema)
        else:
            retained = []
            latest_df = self._newest(folders, schema).filter(~F.col(_DELETED))
        staged = self._stage(
            latest_df.withColumn(_BATCH, batch_number).repartitionByRange(self._key)
        )
        return [*retained, *staged.values()]

    def _newest(
        self, folders: list[str], schema: dict, keys: KeySet | None = None
    ) -> DataFrame:
        """Return the rows from each key's latest batch, including tombstones.

        The base folder never supersedes other rows, so only the delta folders are aggregated.
        """
        base_df = self._history(folders[:1], schema)
        delta_df = self._history(folders[1:], schema)
        df = self._history(folders, schema)
        if keys:
            df = keys.matching(df, self._key)
            delta_df = keys.within_ranges(delta_df, self._key)
        if len(folders) <= 1:
            return df

        def get_latest_batches(batches_df: DataFrame) -> DataFrame:
            return batches_df.groupBy(self._key).agg(F.max(_BATCH).alias("_newest"))

        shuffle = KeyShuffle(
            self._key, keys.narrow(base_df, self._key) if keys else base_df, delta_df
        )
        latest_batches_df = shuffle.deal(shuffle.reduce(get_latest_batches, delta_df))
        is_latest = F.col(_BATCH) == F.coalesce("_newest", _BATCH)
        return (
            df.join(latest_batches_df, self._key, "left")
            .filter(is_latest)
            .select(*df.columns)
        )

    def _history(self, folders: list[str], schema: dict) -> DataFrame:
        """Read all stored row versions.

        Rows without a batch number, such as those from `replace`, rank oldest, in folder order.
        """
        file_schema = (
            StructType.fromJson(schema)
            .add(_DELETED, BooleanType())
            .add(_BATCH, LongType())
        )
        fallback_batches = [
            F.when(F.col("_metadata.file_path").contains(folder), batch_number)
            for batch_number, folder in enumerate(folders, -len(folders))
        ]
        df = self._load(folders, file_schema).withColumn(
            _BATCH, F.coalesce(_BATCH, *fallback_batches)
        )
        return df.fillna({_DELETED: False})


def _filter_changed_rows(rows: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that are new or differ from the stored row with the same key."""
    row = F.struct(*rows.columns)
    old_df = stored_df.select(F.col(key).alias("_key"), row.alias("_row"))
    # Use `between` because a row equality would become part of the join key and add a shuffle.
    is_unchanged = (F.col(key) == F.col("_key")) & row.between(
        F.col("_row"), F.col("_row")
    )
    return rows.join(old_df, is_unchanged, "left_anti")
