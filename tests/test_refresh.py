"""Test the hourly refresh: month rollover, failure handling and recovery after interruption."""

import logging
from datetime import date, datetime

import pytest

from studyclock import jobs
from studyclock.jobs import retry as retrying
from studyclock.jobs.destination import Destination
from studyclock.jobs.publish import (
    REPORTS,
    VOLUME_SUMMARY,
    ReportPublishError,
    publish_report,
)
from studyclock.jobs.refresh import SUMMARIES, refresh
from studyclock.jobs.retry import RetryPolicy
from studyclock.settings import DEFAULTS
from studyclock.sources import Sources
from studyclock.sources.schemas import SCHEMAS, SchemaMismatch
from tests.compare import assert_same_rows, collect_by_key
from tests.faults import inject_commit_failure
from tests.rows import GROUP_SITE, make_table_df, make_study

FEBRUARY = datetime(2024, 2, 29, 23)
MARCH = datetime(2024, 3, 24, 18)
FEBRUARY_IDS, MARCH_IDS = [1, 2], [3]
NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)


@pytest.fixture(scope="module")
def source(make_source):
    study_dates = {
        1: datetime(2024, 2, 3),
        2: datetime(2024, 2, 29),
        3: datetime(2024, 3, 1, 9),
    }
    return make_source(
        client_sites=[GROUP_SITE],
        studies=[make_study(*item) for item in study_dates.items()],
    )


@pytest.fixture
def destination(spark, source, tmp_path):
    """Return a destination with February's reports already published."""
    destination = Destination(spark, str(tmp_path))
    refresh(source, destination, FEBRUARY)
    return destination


def published_ids(destination):
    return [
        [r.study_id for r in destination.table(name).read().collect()]
        for name in REPORTS
    ]


def last_updated_times(destination):
    return [
        destination.stamp(name).removeprefix("Last Updated: ") for name in SUMMARIES
    ]


def test_month_rollover_overwrites_only_when_new_month_has_rows(spark, source, caplog):
    with caplog.at_level(logging.WARNING):
        results = jobs.refresh_month_rollover(spark, source).collect()
    march_stats = (1, date(2024, 3, 1), date(2024, 3, 1))
    expected_runs = {
        date(2024, 2, 29): ("updated", 2, date(2024, 2, 3), date(2024, 2, 29)),
        date(2024, 3, 1): ("updated", *march_stats),
        date(2024, 4, 1): ("skipped", *march_stats),
    }
    assert_same_rows(
        results,
        [(day, name, *run) for day, run in expected_runs.items() for name in REPORTS],
    )
    assert caplog.text.count("no rows as of 2024-04-01") == len(REPORTS)


def test_failed_report_or_timestamp_write_keeps_previous_table_and_does_not_block_others(
    spark, source, destination, monkeypatch
):
    tables = Sources(spark, source)
    broken_source = {table: tables[table] for table in SCHEMAS} | {
        "report_qcs": "dropped_table"
    }
    inject_commit_failure(monkeypatch, VOLUME_SUMMARY, OSError("disk full"))
    refresh(broken_source, destination, MARCH, retry=NO_DELAY_RETRY)

    assert published_ids(destination) == [MARCH_IDS, FEBRUARY_IDS, MARCH_IDS, MARCH_IDS]
    assert last_updated_times(destination) == [str(FEBRUARY), str(MARCH)]
    errors = collect_by_key(
        destination.history().filter("status = 'failed'"), "report", "error"
    )
    assert errors.pop(VOLUME_SUMMARY) == "disk full"
    assert "dropped_table" in errors.pop("report_qc_reject")
    assert not errors


def test_interrupted_run_leaves_no_partial_tables_and_can_be_rerun(source, destination):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        inject_commit_failure(patch, "report_pending_cases", SystemExit())
        refresh(source, destination, MARCH)
    assert published_ids(destination) == [
        MARCH_IDS,
        MARCH_IDS,
        FEBRUARY_IDS,
        FEBRUARY_IDS,
    ]
    assert last_updated_times(destination) == 2 * [str(FEBRUARY)]
    statuses = collect_by_key(
        destination.history().filter(f"as_of = '{MARCH.date()}'"), "report", "status"
    )
    assert statuses == {"report_case_detail": "updated", "report_qc_reject": "updated"}

    refresh(source, destination, MARCH)
    assert published_ids(destination) == 4 * [MARCH_IDS]
    assert last_updated_times(destination) == 2 * [str(MARCH)]


def test_source_schema_mismatch_does_not_overwrite_reports(
    spark, make_source, destination
):
    broken_source = make_source(client_sites=[GROUP_SITE], studies=[make_study(3)])
    renamed_df = make_table_df(spark, "study_statuses", []).withColumnRenamed(
        "status", "state"
    )
    renamed_df.write.mode("overwrite").parquet(
        f"{broken_source}/study_statuses.parquet"
    )
    outcomes = refresh(broken_source, destination, MARCH)[:4]
    assert {(o.status, o.error) for o in outcomes} == {
        ("failed", "study_statuses: column status is missing")
    }
    assert published_ids(destination) == 4 * [FEBRUARY_IDS]


def test_view_update_failure_does_not_fail_table_publish(spark, source, tmp_path):
    with pytest.raises(ValueError, match="no database"):
        Destination(spark, str(tmp_path), database="short_lived")
    spark.sql("CREATE DATABASE short_lived")
    destination = Destination(spark, str(tmp_path), database="short_lived")
    spark.sql("DROP DATABASE short_lived")
    outcomes = refresh(source, destination, MARCH, retry=NO_DELAY_RETRY)
    assert all(o.status == "updated" and "short_lived" in o.error for o in outcomes)
    assert {destination.table(name).current().number for name in REPORTS} == {1}


def test_refresh_defaults_to_as_of_date_from_settings(spark, source):
    results = jobs.refresh_all_reports(
        spark, source, DEFAULTS.on(date(2024, 2, 29))
    ).collect()
    assert {row[-2:] for row in results} == {(2, "Last Updated: 2024-02-29 18:00:00")}


def test_publish_report_logs_failure_then_raises(spark, tmp_path):
    with pytest.raises(ReportPublishError, match="PATH_NOT_FOUND"):
        tables = Sources(spark, str(tmp_path / "nowhere"))
        publish_report("report_in_out", tables, DEFAULTS, str(tmp_path), NO_DELAY_RETRY)
    history_df = Destination(spark, str(tmp_path)).history()
    assert collect_by_key(history_df, "report", "status") == {"report_in_out": "failed"}


def test_refreshed_summaries_match_standalone_jobs(spark, messy, tmp_path):
    destination = Destination(spark, str(tmp_path), as_sheets=True)
    refresh(messy, destination, MARCH)
    for name in SUMMARIES:
        standalone_df = getattr(jobs, name)(spark, messy)
        assert_same_rows(
            destination.table(name).read().collect(), standalone_df.collect()
        )


@pytest.mark.parametrize(
    ("errors", "pauses", "succeeds"),
    [
        (2 * [OSError], [10, 10], True),
        (3 * [OSError], [10, 10], False),
        ([SchemaMismatch], [], False),
    ],
)
def test_retries_transient_errors_twice_with_ten_second_delay(
    monkeypatch, errors, pauses, succeeds
):
    sleep_calls, pending_errors = [], list(errors)
    monkeypatch.setattr(retrying, "sleep", sleep_calls.append)

    def flaky_step():
        if pending_errors:
            raise pending_errors.pop()
        return "done"

    if succeeds:
        assert RetryPolicy().call("step", flaky_step) == "done"
    else:
        with pytest.raises(errors[0]):
            RetryPolicy().call("step", flaky_step)
    assert sleep_calls == pauses
