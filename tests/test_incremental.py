"""Tests that incremental merges match a full recompute, even with reordered or replayed batches."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from studyclock.definitions import load_definition
from studyclock.incremental import (
    CaseDetailTable,
    CurrentTurnaround,
    PendingList,
    StatusMilestones,
    describe_changes,
)
from studyclock.sinks.keyed import KeyedTable
from studyclock.sources import Sources
from tests.compare import assert_matches_sql, assert_same_rows, collect_by_key
from tests.rows import (
    GROUP_SITE,
    at,
    findings_json,
    make_table_df,
    make_tat_metric,
    report,
    make_model_response,
    status,
    make_study,
)
from tests.tally import ScanRowCounter

ORDERS = [(0, 1, 1), (1, 0)]


@pytest.mark.parametrize("order", ORDERS)
def test_milestones_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            status(1, 1, "ASSIGNED", at(1)),
            status(2, 1, "REPORTED", at(2), 7),
            status(3, None, "X"),
        ],
        [
            status(4, 1, "REPORTED", at(2), None),
            status(5, 1, "MERGED", at(2)),
            status(6, -9, None),
        ],
    ]
    milestones = StatusMilestones(spark, str(tmp_path))
    for batch_index in order:
        milestones.merge(make_table_df(spark, "study_statuses", batches[batch_index]))
    assert_same_rows(
        milestones.read().collect(),
        [
            (1, at(1), at(1), None, 7, "MERGED", True),
            (-9, at(), None, None, None, None, False),
        ],
    )


@pytest.mark.parametrize("order", ORDERS)
def test_stale_turnaround_row_does_not_overwrite_newer_row(spark, tmp_path, order):
    batches = [
        [make_tat_metric(1, -5, None, at(9)), make_tat_metric(2, None, at(3))],
        [
            make_tat_metric(1, 99, at(0), at(8)),
            make_tat_metric(1, 999),
            make_tat_metric(2, 1, at(0)),
        ],
    ]
    turnaround = CurrentTurnaround(spark, str(tmp_path))
    for batch_index in order:
        turnaround.merge(
            make_table_df(spark, "client_tat_metrics", batches[batch_index])
        )
    assert_same_rows(
        turnaround.read().collect(), [(1, -5, None, at(9)), (2, 1, at(0), None)]
    )


def test_pending_list_logs_changes_once_after_failure_or_replay(
    spark, make_source, tmp_path
):
    first_cutoff = datetime(2024, 3, 6)
    next_cutoff = datetime(2024, 3, 7)
    next_day = at(days=1)
    source = make_source(
        studies=[
            make_study(1),
            make_study(2),
            make_study(3, first_cutoff),
            make_study(4, next_day),
            make_study(5, next_cutoff),
        ],
        study_statuses=[
            status(1, 1, "COMPLETED", next_day),
            status(2, 2, "COMPLETED", next_cutoff),
            status(3, 4, "DELETED", at(days=-30)),
        ],
    )
    tables = Sources(spark, source)
    pending = PendingList(spark, str(tmp_path))
    pending.start(tables, first_cutoff)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        pending.advance(tables, next_cutoff)
    assert pending.cut == first_cutoff

    for _ in range(2):
        pending.advance(tables, next_cutoff)
        assert collect_by_key(pending.changes(), "study_id", "change_type") == {
            1: "removed",
            3: "added",
        }
        assert sorted(row.study_id for row in pending.read().collect()) == [2, 3]


@pytest.mark.parametrize("announced", [True, False])
def test_pending_list_applies_rows_arriving_75_days_late(
    spark, make_source, tmp_path, announced
):
    event_time = at(days=-75)
    existing_rows = {
        "studies": [make_study(1, event_time)],
        "study_statuses": [status(1, 3, "MERGED", event_time)],
    }
    late_rows = {
        "studies": [make_study(2, event_time), make_study(3, event_time)],
        "study_statuses": [status(2, 1, "COMPLETED", event_time)],
    }
    pending = PendingList(spark, str(tmp_path))
    pending.start(Sources(spark, make_source(**existing_rows)), at())
    current_tables = Sources(
        spark,
        make_source(
            **{
                table: existing_rows[table] + late_rows[table]
                for table in existing_rows
            }
        ),
    )
    late_dfs = {
        table: make_table_df(spark, table, rows) for table, rows in late_rows.items()
    }
    pending.advance(current_tables, at(days=1), late_dfs if announced else None)
    assert [row.study_id for row in pending.read().collect()] == [2]


def test_merge_writes_only_changed_rows(spark, tmp_path):
    def merge_and_count_written_rows(batch: list[dict]) -> int:
        existing_files = set(tmp_path.rglob("*.parquet"))
        StatusMilestones(spark, str(tmp_path)).merge(
            make_table_df(spark, "study_statuses", batch)
        )
        return sum(
            pq.read_metadata(f).num_rows
            for f in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    ids = [block * 2**21 + offset for block in range(20) for offset in range(50)]
    updates = [status(-id - 1, id, "COMPLETED", at(1)) for id in ids[::50]]
    assert (
        merge_and_count_written_rows([status(id, id, "ACTIVE") for id in ids]) == 1000
    )
    assert (
        merge_and_count_written_rows([*updates, status(ids[1], ids[1], "ACTIVE")]) == 20
    )
    assert merge_and_count_written_rows(updates) == 0


def test_incremental_case_detail_matches_full_recompute(
    spark, make_source, messy, messy_rows, tmp_path
):
    initial_source = make_source(
        **{table: rows[::2] for table, rows in messy_rows.items()}
    )
    late_dfs = {
        table: make_table_df(spark, table, rows[1::2])
        for table, rows in messy_rows.items()
    }
    case_detail = CaseDetailTable(spark, str(tmp_path))
    case_detail.build(Sources(spark, initial_source))
    for _ in range(2):
        case_detail.merge(Sources(spark, messy), late_dfs)
        assert_matches_sql(
            case_detail.read(), load_definition("report_case_detail"), messy
        )


def test_merge_recomputes_only_studies_affected_by_new_rows(
    spark, make_source, tmp_path
):
    existing_rows = {
        "client_sites": [GROUP_SITE],
        "studies": [make_study(1), make_study(2)],
        "reports": [report(9, 1)],
    }
    batch_rows = {
        "studies": [make_study(3)],
        "ai_model_responses": [make_model_response(1, 9, findings_json("Normal"))],
    }
    rows_outside_batch = {"client_tat_metrics": [make_tat_metric(2, 50)]}
    all_rows = (
        existing_rows
        | batch_rows
        | rows_outside_batch
        | {"studies": existing_rows["studies"] + batch_rows["studies"]}
    )

    case_detail = CaseDetailTable(spark, str(tmp_path))
    case_detail.build(Sources(spark, make_source(**existing_rows)))
    before_df = case_detail.read()
    batch_dfs = {
        table: make_table_df(spark, table, rows) for table, rows in batch_rows.items()
    }
    case_detail.merge(Sources(spark, make_source(**all_rows)), batch_dfs)
    changes = collect_by_key(
        describe_changes(before_df, case_detail.read()), "study_id", "change_type"
    )
    assert changes == {1: "updated", 2: "unchanged", 3: "inserted"}


def test_large_batch_is_merged_in_tasks_of_bounded_size(spark, tmp_path, rows_per_task):
    ids = range(500)
    assigned = [status(id, id, "ASSIGNED", at(1)) for id in ids]
    completed = [status(1000 + id, id, "COMPLETED", at(2)) for id in ids if id != 7]
    hot_key_rows = [status(2000 + i, 3, "REPORTED", at(3), i) for i in range(50)]
    milestones = StatusMilestones(spark, str(tmp_path))
    for batch in (assigned, completed + hot_key_rows, assigned):
        milestones.merge(make_table_df(spark, "study_statuses", batch))

    expected = {id: (id, at(1), at(1), at(2), None, "COMPLETED", True) for id in ids}
    expected[3] = (3, at(1), at(1), at(2), 49, "REPORTED", True)
    expected[7] = (7, at(1), at(1), None, None, "ASSIGNED", False)
    assert_same_rows(milestones.read().collect(), expected.values())
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(rows_per_file) == len(assigned + completed)
        and max(rows_per_file) <= rows_per_task
    )


@pytest.mark.parametrize(("studies", "crowd"), [(10, 0), (60, 0), (60, 30), (120, 30)])
def test_merge_scans_batch_once_and_stored_rows_only_to_count_and_combine(
    spark, make_source, tmp_path, monkeypatch, rows_per_task, studies, crowd
):
    ids = range(studies)
    milestones = StatusMilestones(spark, str(tmp_path))
    milestones.merge(
        make_table_df(spark, "study_statuses", [status(id, id, "ACTIVE") for id in ids])
    )
    updates = [status(1000 + id, id, "COMPLETED", at(1)) for id in ids]
    source = Sources(spark, make_source(study_statuses=updates + crowd * updates[:1]))

    batch_counter = ScanRowCounter(spark)
    stored_counter = ScanRowCounter(spark)
    original_open = KeyedTable._open
    monkeypatch.setattr(
        KeyedTable,
        "_open",
        lambda *args: stored_counter.watch(original_open(*args), "first_status_at"),
    )
    milestones.merge(batch_counter.watch(source["study_statuses"], "id"))
    assert batch_counter.rows == studies + crowd
    assert stored_counter.rows == 2 * studies
    assert collect_by_key(milestones.read(), "study_id", "is_closed") == dict.fromkeys(
        ids, True
    )


def test_milestones_handle_empty_batches_duplicates_and_nulls(spark, tmp_path):
    null_status = status(1, 1, None, at(2), None)
    null_study = status(2, None, "COMPLETED")
    null_timestamp = status(3, 1, "", None)
    milestones = StatusMilestones(spark, str(tmp_path))
    for batch in (
        [],
        [null_status, null_status, null_study],
        [null_study],
        [],
        [null_timestamp, null_status],
    ):
        milestones.merge(make_table_df(spark, "study_statuses", batch))
    assert milestones.read().collect() == [(1, at(2), None, None, None, "", False)]
