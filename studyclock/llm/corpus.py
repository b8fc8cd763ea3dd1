"""Helpers for reading corpus tables and building the row keys used by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<id long, digest long>"


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{table}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key shared by rows with the same `doc_id` and `text`.

    The key is cast to the type returned by Python workers, since an implicit cast in a join would
    cause an extra shuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select each row's `key` and its `text` as UTF-8 bytes. Null text becomes empty bytes."""
    text = text_or_empty().cast("binary")
    return documents.select(document_key().alias("key"), text.alias("text"))


def source_key() -> Column:
    """Return `source` as a non-null key that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `columns` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )
