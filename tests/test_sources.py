"""Tests for reading source tables and resolving the checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from studyclock import session
from studyclock.sources import Sources
from studyclock.sources.schemas import SCHEMAS, SchemaMismatch
from tests.rows import GROUP_SITE, make_table_df


def test_sample_tables_match_declared_schemas(spark, data_dir):
    tables = Sources(spark, str(data_dir / "sf0.001"))
    assert all(tables[table].schema == schema for table, schema in SCHEMAS.items())


def test_reads_catalog_table_and_drops_extra_columns(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS warehouse")
    sites_df = make_table_df(spark, "client_sites", [GROUP_SITE]).withColumn(
        "region", F.lit("north")
    )
    sites_df.write.saveAsTable("warehouse.clients")
    result_df = Sources(spark, {"client_sites": "warehouse.clients"})["client_sites"]
    assert [row.asDict() for row in result_df.collect()] == [GROUP_SITE]


def test_schema_mismatch_lists_all_errors(spark):
    sites_df = spark.range(1).select(F.col("id").cast("string"))
    message = (
        "client_sites: column id is string, not bigint; column client_name is missing"
    )
    with pytest.raises(SchemaMismatch, match=message):
        Sources(spark, {"client_sites": sites_df})["client_sites"]


def test_rejects_column_renamed_in_only_some_files(spark, tmp_path):
    source_dir = f"{tmp_path}/new extracts"
    sites_df = make_table_df(spark, "client_sites", [GROUP_SITE])
    path = f"{source_dir}/client_sites.parquet"
    sites_df.withColumn("region", F.lit("north")).write.parquet(path)
    assert Sources(spark, source_dir)["client_sites"].count() == 1
    sites_df.toDF("id", "site_name").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="client_name is missing"):
        Sources(spark, source_dir)["client_sites"]


def _cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = _cluster_session(
        {session.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert session.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(_cluster_session({}))
