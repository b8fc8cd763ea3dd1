"""Test that streaming jobs handle late and duplicate rows and recover from mid-batch failures."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studyclock import streaming
from studyclock.sinks import keyed
from studyclock.sinks.append_log import AppendLog
from studyclock.sources import Feeds
from tests.compare import assert_same_rows
from tests.faults import inject_commit_failure
from tests.rows import (
    AUTOMATED_READER,
    GROUP_SITE,
    HUMAN_READER,
    at,
    make_qc_check,
    write_feed_file,
    make_tat_metric,
    report,
    make_model_response,
    status,
    make_study,
)
from tests.tally import ScanRowCounter

LARGE_ID = 5_000_000_000


class StreamHarness:
    """Run a streaming job on a landing folder, restarting from its checkpoint at each step."""

    def __init__(self, spark, base_dir, job, source=None):
        self._landing = base_dir / "landing"
        self._feeds = Feeds(spark, str(self._landing))
        self._new_job = lambda: job(spark, str(base_dir / "tables"), source)

    def take(self, **rows_by_table):
        """Write the input rows, process all available data and return the job's output."""
        job = self._new_job()
        self._catch_up(job, rows_by_table)
        return job.read().collect()

    def take_twice(self, **rows_by_table):
        """Like `take`, but fail after the job's writes so Spark replays the batch on restart."""
        job = self._new_job()
        original_apply = job.apply

        def apply_then_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise RuntimeError("machine lost")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="machine lost"):
            self._catch_up(job, rows_by_table)
        return self.take()

    def _catch_up(self, job, rows_by_table):
        for table, rows in rows_by_table.items():
            write_feed_file(self._landing, table, rows)
        job.start(self._feeds).awaitTermination()


@pytest.fixture
def start(spark, tmp_path):
    return lambda job, source=None: StreamHarness(spark, tmp_path, job, source)


def test_ingests_file_with_month_old_modification_time(start, tmp_path):
    harness = start(streaming.LatestReport)
    harness.take(reports=[report(1, 1)])
    write_feed_file(tmp_path / "held", "reports", [report(2, 2)])
    (file,) = (tmp_path / "held/reports").iterdir()
    os.utime(file, 2 * (file.stat().st_mtime - timedelta(days=30).total_seconds(),))
    file.rename(tmp_path / "landing/reports" / file.name)
    assert sorted(row.study_id for row in harness.take()) == [1, 2]


def test_status_ingest_deduplicates_and_quarantines_invalid_rows(start):
    harness = start(streaming.StatusIngest)
    first_status = status(1, 1, "ACTIVE")
    harness.take(study_statuses=[first_status, first_status, status(2, None, None)])
    second_batch = [
        first_status,
        status(2, None, None),
        status(3, 1, "active"),
        status(4, 1, "OPENED"),
    ]
    day = date(2024, 3, 5)
    assert_same_rows(
        harness.take_twice(study_statuses=second_batch),
        [
            (day, "accepted", 2, 1, 4),
            (day, "no_study", 1, 2, 2),
            (day, "bad_status", 1, 3, 3),
        ],
    )


def test_hourly_activity_counts_late_status_exactly_once(start):
    harness = start(streaming.HourlyActivity)
    first_status = status(1, 1, None, at(59))
    harness.take(study_statuses=[first_status, status(2, 1, "OPENED", at(days=40))])
    late_status = status(3, None, None, at(1), AUTOMATED_READER)
    assert_same_rows(
        harness.take_twice(study_statuses=[first_status, late_status, late_status]),
        [
            (at(), None, "8AM - 8PM", 2, 1, at(59)),
            (at(days=40), "OPENED", "8AM - 8PM", 1, 0, at(days=40)),
        ],
    )


def test_hourly_activity_does_not_double_count_after_failure_between_writes(start):
    harness = start(streaming.HourlyActivity)
    event = status(1, 1, "ACTIVE")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(AppendLog, "append")
        harness.take(study_statuses=[event])
    assert [row.events for row in harness.take(study_statuses=[event])] == [1]


def test_pending_cases_handles_status_before_study_and_never_reopens(start):
    harness = start(streaming.PendingCases)
    early_statuses = [
        status(1, LARGE_ID, "ASSIGNED", at(2)),
        status(2, 3, "DELETED"),
        status(3, 99, "ACTIVE"),
    ]
    assert harness.take(studies=[make_study(1)], study_statuses=early_statuses) == [
        (1, 1, at(), None, None, None)
    ]

    late_statuses = [
        status(4, 1, "COMPLETED"),
        status(5, LARGE_ID, None, at(1)),
        status(6, 3, "REOPENED", at(9)),
    ]
    pending = harness.take_twice(
        studies=[make_study(LARGE_ID), make_study(3)], study_statuses=late_statuses
    )
    assert pending == [(LARGE_ID, 1, at(), at(1), "ASSIGNED", at(2))]


def test_pending_cases_rereads_only_changed_state_rows(start, monkeypatch, spark):
    harness = start(streaming.PendingCases)
    ids = range(10)
    active_statuses = [status(id, id, "ACTIVE") for id in ids]
    harness.take(studies=[make_study(id) for id in ids], study_statuses=active_statuses)
    scan_counter = ScanRowCounter(spark)
    original_open = keyed.KeyedTable._open

    def open_and_count_state_rows(table, paths, schema):
        df = original_open(table, paths, schema)
        return (
            scan_counter.watch(df, "client_id")
            if table.folder.path.endswith("state")
            else df
        )

    monkeypatch.setattr(keyed.KeyedTable, "_open", open_and_count_state_rows)
    pending = harness.take(
        study_statuses=[*active_statuses, status(10, 0, "COMPLETED")]
    )
    assert sorted(row.study_id for row in pending) == list(ids[1:])
    rows_read_by_merge = 2 * len(ids)
    assert scan_counter.rows == rows_read_by_merge + 1


@pytest.mark.parametrize("table", ["state", "list"])
def test_pending_cases_recovers_from_commit_failure_in_either_table(
    start, monkeypatch, table
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 1)
    harness = start(streaming.PendingCases)
    harness.take(studies=[make_study(1)], study_statuses=[])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, table, OSError())
        harness.take(studies=[make_study(2)], study_statuses=[status(1, 1, "MERGED")])
    assert harness.take() == [(2, 1, at(), None, None, None)]


def test_pending_cases_handles_duplicates_and_null_study_ids(start):
    harness = start(streaming.PendingCases)
    orphan_status = status(1, None, "COMPLETED")
    assert harness.take(studies=[], study_statuses=[orphan_status]) == []
    study_without_site = make_study(1, client_fk=None)
    null_status = status(2, 1, None, at(1))
    for _ in range(2):
        pending = harness.take(
            studies=[study_without_site, study_without_site],
            study_statuses=[orphan_status, null_status, null_status],
        )
        assert pending == [(1, None, at(), at(1), None, None)]


def test_unassigned_alert_is_raised_on_event_time_and_retracted_by_late_status(start):
    harness = start(streaming.UnassignedAlerts)
    assert (
        harness.take(
            studies=[make_study(1)],
            study_statuses=[status(1, LARGE_ID, "ACTIVE", at(30))],
        )
        == []
    )
    alerts = harness.take_twice(
        study_statuses=[status(2, None, "ACTIVE", at(30, seconds=1))]
    )
    assert alerts == [(1, 1, at(30), None)]
    assert harness.take(study_statuses=[status(3, 1, "ASSIGNED", at(31))]) == [
        (1, 1, at(30), at(31))
    ]
    assert harness.take(study_statuses=[status(4, 1, "MERGED", at(30))]) == []


def test_latest_report_uses_event_time_not_arrival_order(start):
    harness = start(streaming.LatestReport)
    harness.take(reports=[report(5, 1, None, at(9)), report(6, None)])
    older_reports = [
        report(7, 1, HUMAN_READER, at(1)),
        report(8, 1, AUTOMATED_READER, at(1)),
    ]
    assert harness.take_twice(reports=older_reports) == [
        (1, 5, at(9), AUTOMATED_READER, "BIONIC", 3)
    ]


def test_late_report_merges_sessions_across_month_boundary(start):
    harness = start(streaming.ReaderSessions)
    before_midnight, midnight, after_midnight = (
        datetime(2024, 3, 1) + timedelta(minutes=m) for m in (-30, 0, 30)
    )
    assert (
        len(
            harness.take(
                reports=[
                    report(1, 1, 7, before_midnight),
                    report(2, 1, 7, after_midnight),
                ]
            )
        )
        == 2
    )
    late_reports = [report(3, 1, 7, midnight), report(4, 1, None)]
    assert harness.take_twice(reports=late_reports) == [
        (7, before_midnight, after_midnight, 3)
    ]


def test_responses_join_to_reports_regardless_of_arrival_order(start):
    harness = start(streaming.ReportResponses)
    response = make_model_response(5, LARGE_ID, "{}", at(15))
    other_responses = [
        make_model_response(6, LARGE_ID, None),
        make_model_response(7, LARGE_ID, "{}", at(15, seconds=1)),
    ]
    assert harness.take(
        reports=[report(1, None)], ai_model_responses=[response, *other_responses]
    ) == [(1, None, 0, None, None)]
    late_responses = [
        response,
        make_model_response(9, 1, "", at(seconds=1.9)),
        make_model_response(8, 1, "", at(seconds=1.9)),
    ]
    assert_same_rows(
        harness.take_twice(
            reports=[report(LARGE_ID, 2)], ai_model_responses=late_responses
        ),
        [(1, None, 2, 8, 1), (LARGE_ID, 2, 1, 5, 900)],
    )


def test_breach_raises_one_alert_per_distinct_turnaround_time(start, make_source):
    studies = [make_study(1), make_study(2, modalities="US")]
    harness = start(
        streaming.BreachAlerts, make_source(studies=studies, client_sites=[GROUP_SITE])
    )
    harness.take(
        client_tat_metrics=[
            make_tat_metric(1, 180),
            make_tat_metric(1, 181),
            make_tat_metric(2, 999),
            make_tat_metric(3, 999),
        ]
    )
    alerts = harness.take_twice(
        client_tat_metrics=[make_tat_metric(1, 181, at(5)), make_tat_metric(1, 200)]
    )
    site_values = GROUP_SITE.values()
    assert_same_rows(
        alerts,
        [(1, 181, *site_values, "CT", 180, 1), (1, 200, *site_values, "CT", 180, 20)],
    )


def test_repeat_rejections_lists_study_after_second_distinct_rejection(
    start, make_source
):
    harness = start(
        streaming.RepeatRejections, make_source(reports=[report(1, 7), report(2, 7)])
    )
    assert harness.take(report_qcs=[make_qc_check(9, 1, "APPROVED")]) == []
    first_rejection = make_qc_check(1, 1, "REJECTED", at(5))
    assert (
        harness.take(
            report_qcs=[
                first_rejection,
                first_rejection,
                make_qc_check(2, 99, "REJECTED"),
            ]
        )
        == []
    )
    late_rejections = [
        first_rejection,
        make_qc_check(3, 2, "EQC_REJECTED", at(1)),
        make_qc_check(4, 2, "REJECTED", at(9)),
    ]
    assert harness.take_twice(report_qcs=late_rejections) == [
        (7, 3, 1, at(1), at(5), at(9))
    ]


def test_response_join_limits_rows_per_task(spark, tmp_path, rows_per_task):
    ids = range(500)
    harness = StreamHarness(spark, tmp_path, streaming.ReportResponses)
    skewed_responses = [
        make_model_response(1000 + i, 3, "{}", at(2)) for i in range(50)
    ]
    harness.take(
        reports=[report(id, id or None) for id in ids],
        ai_model_responses=skewed_responses,
    )
    responses = [
        make_model_response(id, id, "{}", at(16 if id == 7 else 1)) for id in ids
    ]

    expected = {id: (id, id or None, 1, id, 60) for id in ids}
    expected |= {3: (3, 3, 51, 3, 60), 7: (7, 7, 0, None, None)}
    assert_same_rows(harness.take(ai_model_responses=responses), expected.values())
    files = (tmp_path / "tables" / "matches").rglob("*.parquet")
    rows_per_file = [pq.read_metadata(file).num_rows for file in files]
    assert (
        sum(rows_per_file) == 2 * len(ids) - 1 and max(rows_per_file) <= rows_per_task
    )
