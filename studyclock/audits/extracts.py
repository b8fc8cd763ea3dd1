"""Profiling and integrity checks for the source tables, to run before a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from studyclock.functions.times import epoch_micros
from studyclock.operators.stack import union_by_name
from studyclock.session import create_local_df
from studyclock.sources import Source, Sources
from studyclock.sources.schemas import FOREIGN_KEYS, SCHEMAS, TEXT, TIME, TIME_COLUMNS

DIGEST_BYTES = 32


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column of the timestamped tables: nulls, blanks, cardinality and max length.

    Each table is scanned once. Values are pre-aggregated before the shuffle, and every metric is
    derived from those value counts. Distinct counts are exact.
    """
    tables = Sources(spark, source)
    fields = [(table, field) for table in TIME_COLUMNS for field in SCHEMAS[table]]
    columns_df = create_local_df(
        spark,
        [
            (i, table, field.name, field.dataType == TEXT)
            for i, (table, field) in enumerate(fields)
        ],
        "column int, table_name string, column_name string, is_text boolean",
    )

    def unpivot_table(table: str) -> DataFrame:
        structs = [
            _normalize_value(i, field)
            for i, (field_table, field) in enumerate(fields)
            if field_table == table
        ]
        return tables[table].select(F.inline(F.array(*structs)))

    number = F.col("number")
    row_count = F.col("count")
    unpivoted_df = union_by_name(map(unpivot_table, TIME_COLUMNS))
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    metrics_df = value_counts_df.groupBy("column").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(number.isNull(), row_count)).alias("null_count"),
        F.sum(F.when(F.col("is_blank"), row_count)).alias("blank_count"),
        F.count(number).alias("distinct_count"),
        F.max(number).alias("max_length"),
    )
    return (
        columns_df.join(metrics_df, "column", "left")
        .fillna(0, ["row_count", "null_count", "blank_count", "distinct_count"])
        .withColumn("blank_count", F.when(F.col("is_text"), F.col("blank_count")))
        .withColumn(
            "max_length", F.when(F.col("is_text"), F.col("max_length")).cast("int")
        )
        .drop("column", "is_text")
    )


def _normalize_value(column_index: int, field: StructField) -> Column:
    """Encode a value of any source type as a compact struct with a common schema.

    Non-text values are stored in `number`. For text, `number` holds the length and `content` the
    bytes. Long text is replaced by its SHA-256 digest to avoid shuffling it.
    """
    value = F.col(field.name)
    content = F.lit(None).cast("binary")
    is_blank = F.lit(False)
    if field.dataType == TEXT:
        number = F.length(value).cast("bigint")
        is_blank = F.trim(value) == ""
        digest = F.unhex(F.sha2(value, 8 * DIGEST_BYTES))
        content = F.when(number > DIGEST_BYTES, digest).otherwise(value.cast("binary"))
    else:
        number = epoch_micros(value) if field.dataType == TIME else value
    return F.struct(
        F.lit(column_index).alias("column"),
        number.alias("number"),
        content.alias("content"),
        is_blank.alias("is_blank"),
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values per foreign key, which cause missing data in joins."""
    tables = Sources(spark, source)
    return union_by_name(
        _count_orphans(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _count_orphans(
    tables: Sources, table: str, fk_column: str, parent_table: str
) -> DataFrame:
    key, row_count = F.col("key"), F.col("count")
    key_counts_df = tables[table].groupBy(F.col(fk_column).alias("key")).count()
    is_orphan = key.isNotNull() & F.col("id").isNull()
    metrics_df = key_counts_df.join(
        tables[parent_table].select("id"), key == F.col("id"), "left"
    ).agg(
        F.lit(f"{table}.{fk_column}").alias("reference"),
        F.lit(parent_table).alias("parent"),
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(key.isNull(), row_count)).alias("null_rows"),
        F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.min(F.when(is_orphan, key)).alias("least_orphan"),
    )
    return metrics_df.fillna(0, ["row_count", "null_rows", "orphan_rows"])


def duplicate_tat_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return studies with multiple turnaround rows, which appear as duplicates in the reports.

    `kind` is 'copies' if the rows are exact duplicates, 'conflict' if their `tat_min` values
    differ, and 'partial' if only their timestamps differ or `tat_min` is missing.
    """
    tat_metrics_df = Sources(spark, source)["client_tat_metrics"]
    versions_df = tat_metrics_df.groupBy(*tat_metrics_df.columns).count()
    studies_df = versions_df.groupBy("study_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("tat_min").alias("min_tat"),
        F.max("tat_min").alias("max_tat"),
    )
    duplicate_kind = (
        F.when(F.col("version_count") == 1, "copies")
        .when(F.col("min_tat") != F.col("max_tat"), "conflict")
        .otherwise("partial")
    )
    return studies_df.filter(F.col("row_count") > 1).withColumn("kind", duplicate_kind)
