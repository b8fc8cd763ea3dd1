"""Repartition by key, scaling the partition count with the row count to bound task size."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.operators.skew import find_hot_keys
from studyclock.operators.stack import union_by_name
from studyclock.session import shuffle_partitions

ROWS_PER_TASK = 250_000


class KeyShuffle:
    """Sizes the shuffles by `key` for an operation over `inputs`, which are counted on first use.

    The session's shuffle partition count is fixed, and AQE only coalesces it, based on compressed
    sizes that poorly predict sort memory. Repartitioning one side of a join is enough: Spark either
    broadcasts or gives the other side the same number of partitions.

    Args:
        uncrowded: An additional input with few rows per key, excluded from hot key detection.
    """

    def __init__(
        self, key: str, *inputs: DataFrame, uncrowded: DataFrame | None = None
    ):
        self._key = key
        self._keys = union_by_name(rows.select(key) for rows in inputs)
        self._counted = (
            self._keys if uncrowded is None else self._keys.union(uncrowded.select(key))
        )

    @cached_property
    def tasks(self) -> int | None:
        """The number of shuffle partitions, or None if all rows fit in a single task.

        The count grows by doubling, so that operations of similar size share their partitioning.
        """
        row_count = self._counted.count()
        spark = self._keys.sparkSession
        if row_count <= ROWS_PER_TASK:
            return None
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        while num_partitions * ROWS_PER_TASK < row_count:
            num_partitions *= 2
        return num_partitions

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by the key, if needed, ahead of a join, window or aggregation."""
        return rows.repartition(self.tasks, self._key) if self.tasks else rows

    def reduce(
        self,
        agg_fn: Callable[[DataFrame], DataFrame],
        *dfs: DataFrame,
        onto: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `agg_fn`, a per-key aggregation, to the union of `dfs`.

        Hot keys skip the repartition, so they are still partially aggregated before their shuffle.

        Args:
            onto: A previous result of `agg_fn` to merge in. Hot keys are then pre-aggregated and
                unioned with the other rows, so `onto` need not be split into hot and non-hot keys.
        """
        if self.tasks and self._crowded:
            in_hot_keys = F.col(self._key).isin(
                [key for key in self._crowded if key is not None]
            )
            is_hot = F.col(self._key).isNull() | in_hot_keys
            non_hot_dfs = [rows.filter(~is_hot) for rows in dfs]
            hot_agg_df = agg_fn(union_by_name(dfs).filter(is_hot))
            if onto is None:
                return agg_fn(self._together(*non_hot_dfs)).unionByName(hot_agg_df)
            return agg_fn(
                self._together(onto, union_by_name([*non_hot_dfs, hot_agg_df]))
            )
        return agg_fn(
            self._together(*dfs) if onto is None else self._together(onto, *dfs)
        )

    def _together(self, *dfs: DataFrame) -> DataFrame:
        return self.deal(union_by_name(map(self.deal, dfs)))

    @cached_property
    def _crowded(self) -> list:
        return find_hot_keys(self._keys, self._key)
