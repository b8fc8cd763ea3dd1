"""Run NumPy code over the Arrow batches of a DataFrame, in chunks of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
_IMPORT_ROOT = str(Path(__file__).parents[2])


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields tuples of columns (Arrow or NumPy arrays, or lists)."""
    _add_worker_import_path(rows)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `max_bytes` of a text column. Oversized rows stay whole."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch[column])
        for row_slice in iter_run_slices(offsets[:-1] // max_bytes):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_rows`. The last one may be smaller."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Batches, column: str, rows: int = 2000
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `rows` rows without splitting a group. Input must be sorted by `column`."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            combined = pa.concat_batches([*buffered, batch.slice(start, rows)])
            last_group_start = int(
                np.flatnonzero(changes(combined[column].to_numpy()))[-1]
            )
            buffered = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from buffered


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    run_starts = np.flatnonzero(changes(*columns)).tolist()
    return map(slice, run_starts, [*run_starts[1:], len(columns[0])])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _add_worker_import_path(rows: DataFrame) -> None:
    """Let local workers import an uninstalled checkout. On a cluster, ship it with `--py-files`."""
    environment = rows.sparkSession.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
