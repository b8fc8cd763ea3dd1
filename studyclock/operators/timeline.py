"""Skew-safe ordered window calculations that split hot keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from studyclock.operators.barrier import optimizer_barrier

SLICE_ROWS = 50_000
MAX_SPLIT_POINTS = 16_000

_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Aggregate = Callable[[Column], Column]
Combine = Callable[[Column, Column], Column]


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    calculate: Callable[[Timeline], DataFrame],
    drop_copies: bool = False,
) -> DataFrame:
    """Apply `calculate` to each key's rows sorted by `order`, matching a regular window's results.

    Regular keys are shuffled once, and any grouping by key in `calculate` reuses that partitioning.
    A regular window would sort a hot key in a single task, so hot keys are split into slices and
    passed to `calculate` separately. Sampling only affects partitioning: every row is processed.

    Args:
        order: Non-null sort columns that uniquely identify a row within its key.
        drop_copies: Whether to remove exact duplicate rows. Duplicates are identified by the
            last column of `order`, which must then be an id.
    """
    splits = _SplitPoints.draw(rows, keys, order)
    regular = Timeline(rows.filter(~splits.is_crowded) if splits else rows, keys, order)
    result = calculate(regular.without_copies() if drop_copies else regular)
    if not splits:
        return result

    # Deduplicate hot keys before the window shuffle, since split points cannot separate duplicates.
    hot_key_rows = rows.filter(splits.is_crowded)
    sliced = splits.with_slice(hot_key_rows.distinct() if drop_copies else hot_key_rows)
    return result.unionByName(
        calculate(_SlicedTimeline(sliced, keys, order, splits)).drop(_SLICE)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Methods return new timelines that share a single shuffle."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def without_copies(self) -> Timeline:
        row_id = F.col(self.order[-1])
        is_new = ~row_id.eqNullSafe(F.lag(row_id).over(self._window()))
        return replace(
            self, rows=self.rows.withColumn("_new", is_new).filter("_new").drop("_new")
        )

    def with_next(self, *columns: str) -> Timeline:
        """Add a `next` struct of the next row's input `columns`, null for the key's last row."""
        return replace(self, rows=self.rows.withColumn("next", self._next(columns)))

    def with_running_sum(self, name: str, value: Column) -> Timeline:
        """Add the running sum of a non-null `value` per key, including the current row."""
        return replace(self, rows=self._running(name, value, F.sum, _add_carryover))

    def with_running_max(self, name: str, value: Column) -> Timeline:
        """Add the running maximum of `value` per key, including the current row."""
        return replace(self, rows=self._running(name, value, F.max, F.greatest))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _next(self, columns: Sequence[str]) -> Column:
        return F.lead(F.struct(*columns)).over(self._window())

    def _running(
        self, name: str, value: Column, agg_fn: Aggregate, combine: Combine
    ) -> DataFrame:
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.rows.withColumn(name, agg_fn(value).over(running_window))


@dataclass(frozen=True)
class _SlicedTimeline(Timeline):
    """A timeline that evaluates windows per slice, then carries values across slice boundaries."""

    cuts: _SplitPoints

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _next(self, columns: Sequence[str]) -> Column:
        # The split point that ends a slice is the first row of the next slice.
        boundary = F.get(self.cuts.rows, F.col(_SLICE))
        same_key = _select_struct_fields(boundary, self.keys) == F.struct(*self.keys)
        return F.coalesce(
            super()._next(columns),
            F.when(same_key, _select_struct_fields(boundary, columns)),
        )

    def _running(
        self, name: str, value: Column, agg_fn: Aggregate, combine: Combine
    ) -> DataFrame:
        # Every hot key has split points, so the broadcast has fewer than 2 * MAX_SPLIT_POINTS rows.
        key = F.struct(*self.keys)
        subtotals = self.rows.groupBy(key.alias("_key"), _SLICE).agg(
            agg_fn(value).alias("_part")
        )
        carryover = subtotals.select(
            "_key",
            (F.col(_SLICE) + 1).alias("_into"),
            agg_fn(F.col("_part"))
            .over(Window.partitionBy("_key").orderBy(_SLICE))
            .alias("_past"),
        )
        join_condition = (F.col("_into") == F.col(_SLICE)) & (F.col("_key") == key)
        within_slice = super()._running(name, value, agg_fn, combine)
        return (
            within_slice.join(F.broadcast(carryover), join_condition, "left")
            .withColumn(name, combine(F.col(name), F.col("_past")))
            .drop(*carryover.columns)
        )


@dataclass(frozen=True)
class _SplitPoints:
    """Sampled rows of the hot keys, each marking the start of a new slice.

    Sampling from the data splits bursts and tied timestamps as well as uniformly spread events.
    The split points are embedded as a literal, so retried tasks assign the same slices.

    Attributes:
        rows: The split points as a sorted array of structs.
        this_row: The current row as a struct with the same schema.
    """

    count: int
    rows: Column
    this_row: Column
    is_crowded: Column

    @classmethod
    def draw(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> _SplitPoints | None:
        """Sample one row in `SLICE_ROWS`, up to `MAX_SPLIT_POINTS`. Keys sampled twice are hot."""
        sample = (
            rows.sample(1 / SLICE_ROWS, seed=0)
            .orderBy(F.rand(seed=1))
            .limit(MAX_SPLIT_POINTS)
        )
        samples_per_key = F.count("*").over(Window.partitionBy(*keys))
        splits = sample.withColumn("_draws", samples_per_key).filter(
            F.col("_draws") > 1
        )

        row = F.struct(*dict.fromkeys([*keys, *order, *rows.columns]))
        key_hash = F.xxhash64(*keys)
        sorted_splits = F.sort_array(F.collect_set(row))
        count, splits_json, key_hashes = splits.agg(
            F.size(sorted_splits),
            F.to_json(sorted_splits, _MICROSECOND_TIMESTAMP_OPTIONS),
            F.collect_set(key_hash),
        ).first()
        if not count:
            return None
        array_type = ArrayType(rows.select(row).schema[0].dataType)
        literal = F.from_json(
            F.lit(splits_json), array_type, _MICROSECOND_TIMESTAMP_OPTIONS
        )
        return cls(count, literal, row, key_hash.isin(key_hashes))

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice index (number of split points at or before each row) using binary search.

        Each step is a separate projection, which supports codegen, unlike a fold over an array.
        Each step references the previous one three times, so the optimiser must not inline them
        into a single expression.
        """
        slice_index = F.col(_SLICE)
        rows = rows.withColumn(_SLICE, F.lit(0))
        for power in reversed(range(self.count.bit_length())):
            candidate = slice_index + 2**power
            can_advance = F.get(self.rows, candidate - 1) <= self.this_row
            rows = rows.withColumn(
                _SLICE, F.when(can_advance, candidate).otherwise(slice_index)
            )
        return rows.withColumn(_SLICE, optimizer_barrier(slice_index))


def _select_struct_fields(struct: Column, field_names: Sequence[str]) -> Column:
    return F.struct(*[struct[name].alias(name) for name in field_names])


def _add_carryover(own: Column, earlier: Column) -> Column:
    return own + F.zeroifnull(earlier)
