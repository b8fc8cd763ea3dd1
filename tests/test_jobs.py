"""Tests for the persisted output of batch jobs. `test_definitions` checks results against SQL."""

from datetime import date, datetime

import pytest

from studyclock import audits, jobs
from studyclock.jobs.backfill import CaseHistory
from studyclock.jobs.load import WorkingTables
from studyclock.jobs.pending_lists import SitePendingLists
from studyclock.jobs.status_history import status_intervals, statuses_at
from studyclock.settings import DEFAULTS
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Sources
from studyclock.sources.schemas import LOG_TABLES, SCHEMAS, SchemaMismatch
from tests.compare import assert_same_rows, collect_by_key
from tests.rows import GROUP_SITE, at, make_tat_metric, read_rows, status, make_study

FEBRUARY = datetime(2024, 2, 10)


def test_repeated_load_preserves_values_and_deduplicates_log_rows(
    spark, messy, tmp_path
):
    for _ in range(2):
        jobs.load_source_tables(spark, messy, str(tmp_path))
    for table, stored_df in WorkingTables(spark, str(tmp_path)).items():
        source_rows = [tuple(row.values()) for row in read_rows(messy, table)]
        assert_same_rows(
            stored_df.collect(),
            set(source_rows) if table in LOG_TABLES else source_rows,
        )


def test_schema_mismatch_aborts_load_before_any_write(spark, make_source, tmp_path):
    source = make_source()
    spark.range(1).write.mode("overwrite").parquet(f"{source}/mod_studies.parquet")
    with pytest.raises(SchemaMismatch, match="mod_studies: column name is missing"):
        jobs.load_source_tables(spark, source, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_validation_routes_each_study_unchanged_to_accepted_or_quarantine(
    spark, messy, tmp_path
):
    jobs.validate_studies(spark, messy, str(tmp_path))
    accepted_df = VersionedTable(spark, f"{tmp_path}/accepted").read()
    quarantined_df = VersionedTable(spark, f"{tmp_path}/quarantine").read()
    assert accepted_df.schema == SCHEMAS["studies"]
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("problems")).collect(),
        [row.values() for row in read_rows(messy, "studies")],
    )


def test_rebuild_month_does_not_rewrite_other_partitions(spark, make_source, tmp_path):
    studies = [make_study(1, datetime(2024, 2, 29, 23, 59)), make_study(2)]
    history = CaseHistory(spark, str(tmp_path))
    history.build(Sources(spark, make_source(studies=studies)), DEFAULTS)
    march_files = history.read(["2024-03-01"]).inputFiles()

    source_with_tat = make_source(
        studies=studies,
        client_tat_metrics=[make_tat_metric(1, 5), make_tat_metric(2, 6)],
    )
    history.rebuild_month(Sources(spark, source_with_tat), DEFAULTS, date(2024, 2, 3))
    assert collect_by_key(history.read(), "study_id", "tat_min") == {1: 5, 2: None}
    assert history.read(["2024-03-01"]).inputFiles() == march_files != []


def test_site_pending_list_is_retained_until_replaced(spark, make_source, tmp_path):
    source = make_source(
        client_sites=[GROUP_SITE, GROUP_SITE | {"id": 2}],
        studies=[
            make_study(1, FEBRUARY),
            make_study(2),
            make_study(3, FEBRUARY, client_fk=2),
            make_study(4, client_fk=9),
        ],
    )
    jobs.publish_site_reports(spark, source, destination=str(tmp_path))
    pending_lists = SitePendingLists(spark, str(tmp_path))
    assert collect_by_key(pending_lists.of_site(1), "study_id", "as_of") == {
        2: date(2024, 3, 24)
    }
    assert collect_by_key(pending_lists.of_site(2), "study_id", "as_of") == {
        3: date(2024, 2, 29)
    }
    assert pending_lists.of_site(9).isEmpty()


def test_empty_export_does_not_overwrite_previous_export(
    spark, make_source, empty, tmp_path
):
    source = make_source(
        client_sites=[GROUP_SITE], studies=[make_study(7), make_study(5)]
    )
    jobs.export_pending_sheet(spark, source, destination=str(tmp_path))
    sheet_df = jobs.export_pending_sheet(spark, empty, destination=str(tmp_path))
    assert collect_by_key(sheet_df, "study_id", "sheet_row") == {5: 2, 7: 3}


def test_status_intervals_support_point_in_time_lookup(spark, make_source):
    status_log = [
        status(1, 1, "ACTIVE"),
        status(2, 1, "ON_HOLD", at(5)),
        status(3, 1, "ASSIGNED", at(5)),
    ]
    intervals_df = jobs.study_status_intervals(
        spark, make_source(study_statuses=status_log)
    )
    snapshots = [
        collect_by_key(statuses_at(intervals_df, at(m)), "study_id", "status")
        for m in (-1, 0, 5, 99)
    ]
    assert snapshots == [{}, {1: "ACTIVE"}, {1: "ASSIGNED"}, {1: "ASSIGNED"}]


def test_key_audit_distinguishes_violations_from_redelivered_log_rows(
    spark, make_source
):
    source = make_source(
        studies=2 * [make_study(1)],
        study_statuses=2 * [status(1, 1, "ACTIVE")],
        ancillaries=[
            {"id": 1, "first_name": "Ash"},
            {"id": 1, "last_name": "Ash"},
            {"id": None},
        ],
    )
    columns = ["null_ids", "repeated_ids", "conflicting_ids", "sound"]
    by_table = collect_by_key(
        audits.key_violations(spark, source), "table_name", *columns
    )
    assert by_table["studies"] == (0, 1, 0, False)
    assert by_table["study_statuses"] == (0, 1, 0, True)
    assert by_table["ancillaries"] == (1, 1, 1, False)


def test_status_intervals_use_single_shuffle_for_typical_studies(spark, sample, capsys):
    status_intervals(Sources(spark, sample)["study_statuses"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_future_dated_row_does_not_mark_subsequent_rows_late(spark, make_source):
    timestamp_overrides = {0: at(days=90), 5: at(days=90), 9: at(days=-2)}
    source = make_source(
        studies=[
            make_study(id, timestamp_overrides.get(id, at(id))) for id in range(20)
        ]
    )
    profile_df = audits.late_arrival_profile(spark, source)
    assert collect_by_key(profile_df, "lateness", "row_count") == {
        "under_1h": 19,
        "under_7d": 1,
    }
