"""Compare Spark results with expected rows or with the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from studyclock.sources.schemas import ALL_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class Result(NamedTuple):
    """The schema and collected rows of a DataFrame."""

    columns: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.dtypes, df.collect())


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in `source_dir`."""
    conn = duckdb.connect()
    for table in ALL_SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return conn


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = sorted(map(tuple, actual), key=_key)
    expected = sorted(map(tuple, expected), key=_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    actual: DataFrame | Result, query: str, source_dir: str | Path
) -> None:
    """Assert that the schema and rows match those of `query` run on the tables in `source_dir`."""
    result = actual if isinstance(actual, Result) else Result.of(actual)
    with connect_duckdb(source_dir) as conn:
        expected = conn.sql(query)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        columns = list(zip(expected.columns, types, strict=True))
        assert result.columns == columns, f"{result.columns} != {columns}"
        assert_same_rows(result.rows, expected.fetchall())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict from the unique `key` to the column's value, or a tuple for several columns."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return values


def _key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
