"""Tests that table writes are atomic and that data round-trips unchanged."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from studyclock.operators.keyset import KeySet
from studyclock.session import create_local_df
from studyclock.sinks import keyed, sheet
from studyclock.sinks.append_log import BLOCK_BITS, AppendLog, id_partition
from studyclock.sinks.files import Folder
from studyclock.sinks.keyed import KeyedTable
from studyclock.sinks.table import VersionedTable
from tests.compare import assert_same_rows, collect_by_key

ROW_SCHEMA = "id bigint, text string"
ID_BLOCK_SIZE = 1 << BLOCK_BITS


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, ROW_SCHEMA)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(rows((3, "c")))
    assert collect_by_key(table.read(), "id", "text") == {3: "c"}
    assert collect_by_key(snapshot_df, "id", "text") == {1: "a", 2: "b"}


def test_failed_or_empty_write_preserves_existing_rows(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.replace_unless_empty(rows()) == 0
    assert not table.exists()
    assert table.replace_unless_empty(rows((1, "a"))) == 1

    fail_on_last_row = F.when(F.col("id") < 99, "b").otherwise(
        F.raise_error("lost the connection")
    )
    with pytest.raises(Exception, match="lost the connection"):
        table.replace(spark.range(100).withColumn("text", fail_on_last_row))
    assert table.replace_unless_empty(rows()) == 0
    assert collect_by_key(table.read(), "id", "text") == {1: "a"}


def test_replace_partitions_leaves_other_partitions_unchanged(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition=F.col("id"))
    table.replace(rows((1, "a"), (2, "b"), (-3, "c")))
    original_files = table.read(["1"]).inputFiles()

    assert table.replace_partitions(rows((2, "B"), (4, "d")), clear=["-3"]) == [
        "2",
        "4",
    ]
    assert collect_by_key(table.read(), "id", "text") == {1: "a", 2: "B", 4: "d"}
    assert table.read(["1"]).inputFiles() == original_files
    assert sorted(Path(folder).name for folder in table.obsolete_folders()) == [
        "part=-3",
        "part=2",
    ]


def test_tags_persist_across_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.tag({"first": "kept"})
    for version in range(2, 20):
        table.tag({"last": str(version)})
        assert table.current().number == version
    assert table.current().tags == {"first": "kept", "last": "19"}


def test_create_fails_if_file_already_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("versions/1", "first")
    with pytest.raises(OSError, match="another run"):
        folder.create("versions/1", "second")
    assert folder.read("versions/1") == "first"


def test_upsert_replaces_all_rows_for_its_keys_without_rewriting_files(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id")
    initial_df = rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (ID_BLOCK_SIZE, "far"))
    table.upsert(KeySet(initial_df, "id"), initial_df)
    original_files = table.read().inputFiles()

    table.upsert(KeySet(rows((1, None), (2, None)), "id"), rows((1, "a")))
    assert collect_by_key(table.read(), "id", "text") == {
        1: "a",
        3: "c",
        ID_BLOCK_SIZE: "far",
    }
    assert set(original_files) < set(table.read().inputFiles())


def test_minor_compaction_skips_base_layer_and_preserves_deletes(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(5_000).withColumn("text", F.lit("old")))
    (base_layer,) = table.current_folders()
    for id, new_rows in ((1, []), (2, [(2, "new")]), (3, [])):
        table.upsert(KeySet(rows((id, None)), "id"), rows(*new_rows))
    assert collect_by_key(table.read().filter("id < 5"), "id", "text") == {
        0: "old",
        2: "new",
        4: "old",
    }
    assert base_layer in table.current_folders() and len(table.current_folders()) == 2


def test_batch_numbers_are_stored_in_parquet_and_read_with_single_join(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id")
    for id, new_rows in ((1, [(1, "a")]), (2, [(2, "b")]), (1, []), (2, [(2, "c")])):
        table.upsert(KeySet(rows((id, None)), "id"), rows(*new_rows))
    assert_same_rows(table.read().collect(), [(2, "c")])
    assert (
        table.read()._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    )
    stored_df = spark.read.parquet(*table.current_folders()).select(
        "_batch", "id", "_deleted"
    )
    assert_same_rows(
        stored_df.collect(), [(1, 1, False), (2, 2, False), (3, 1, True), (4, 2, False)]
    )


def test_full_compaction_keeps_only_current_rows(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    for id, new_rows in ((1, []), (2, 2 * [(2, "B")])):
        table.upsert(KeySet(rows((id, None)), "id"), rows(*new_rows))
    (folder,) = table.current_folders()
    stored_df = spark.read.parquet(folder).select("id", "text")
    assert_same_rows(stored_df.collect(), [(2, "B"), (2, "B"), (3, "c")])

    table.upsert(KeySet(rows((1, None), (2, None)), "id"), rows((1, "back")))
    assert_same_rows(table.read().collect(), [(1, "back"), (3, "c")])


def test_append_log_deduplicates_by_key(spark, rows, tmp_path):
    log = AppendLog(
        spark, str(tmp_path), ROW_SCHEMA, ["id"], ("block", id_partition("id"))
    )
    log.add(rows())
    assert log.read().isEmpty()
    log.add(rows((1, "a"), (1, "a"), (ID_BLOCK_SIZE, "far")))
    log.add(rows((ID_BLOCK_SIZE, "far"), (-2, None), (1, "a")))
    assert collect_by_key(log.read(), "id", "text") == {
        1: "a",
        -2: None,
        ID_BLOCK_SIZE: "far",
    }
    assert collect_by_key(log.read([1, 7]), "id", "text") == {ID_BLOCK_SIZE: "far"}


def test_sheet_preserves_row_order_and_special_characters_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheet, "ROWS_PER_FILE", 3)
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
        "007",
    ]
    texts += [
        "\\",
        'a\\"',
        "#a",
        "null",
        "\\N",
        "=1+1",
        "é🦴",
        "\ufeffa",
        "a\x00b",
        "text",
    ]
    time = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    input_rows = [(text, id, time) for id, text in enumerate(texts)]
    df = create_local_df(
        spark, input_rows, "text string, id bigint, time timestamp_ntz"
    )

    table = sheet.Sheet(spark, str(tmp_path))
    table.replace(df.repartitionByRange(3, "id").sortWithinPartitions("id"))
    assert_same_rows(
        table.read_numbered().collect(), [(row[1] + 2, *row) for row in input_rows]
    )
    files = list(tmp_path.rglob("*.csv"))
    assert len(files) > 3
    assert all(file.read_bytes().startswith(b"text,id,time\n") for file in files)


def test_large_upsert_updates_and_deletes_hot_keys(
    spark, rows, tmp_path, rows_per_task
):
    table = KeyedTable(spark, str(tmp_path), "id")
    regular_rows = [(id, None) for id in range(rows_per_task + 20)]
    hot_key_rows = [(id, str(index)) for id in (-1, -2) for index in range(30)]
    table.replace(rows(*regular_rows, *hot_key_rows))
    new_rows = [*regular_rows[2:], (1, "new"), *hot_key_rows[:30], hot_key_rows[0]]
    table.upsert(KeySet(rows(*regular_rows, *hot_key_rows), "id"), rows(*new_rows))
    assert_same_rows(table.read().collect(), new_rows)


def test_layers_without_batch_numbers_are_ordered_by_age(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(rows((1, "old"), (2, "old"), (3, "old")))
    table.put_partition("1", rows((2, "newer"), (3, "newer")))
    table.upsert(KeySet(rows((3, None)), "id"), rows((3, None)))
    assert collect_by_key(table.read(), "id", "text") == {1: "old", 2: "newer", 3: None}
