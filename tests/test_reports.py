"""Tests for the four reports' error-prone business rules and their query plans."""

from datetime import date, datetime

import pytest

from studyclock import jobs
from studyclock.jobs.destination import Destination
from studyclock.plans import facts, reports
from studyclock.plans.cases import Cases, group_studies
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Sources
from tests.compare import collect_by_key
from tests.rows import (
    AUTOMATED_READER,
    GROUP_SITE,
    HUMAN_READER,
    at,
    make_ai_study_log,
    make_qc_check,
    findings_json,
    make_tat_metric,
    report,
    make_model_response,
    rules_json,
    status,
    make_study,
)


@pytest.fixture
def build(spark, make_source):
    """Return a function that builds a report and collects the given columns by study ID."""

    def run_report(report_fn, columns, **tables):
        source = Sources(spark, make_source(client_sites=[GROUP_SITE], **tables))
        with Cases(source, DEFAULTS) as cases:
            return collect_by_key(report_fn(cases), "study_id", *columns)

    return run_report


def test_pending_cases_include_only_studies_never_closed(build):
    statuses = [
        status(1, None, "COMPLETED"),
        status(2, 2, None, at(5)),
        status(3, 2, "completed", at(9)),
        status(4, 3, "COMPLETED", at(days=60)),
        status(5, 3, "REOPENED", at(days=61)),
    ]
    studies = [make_study(1), make_study(2), make_study(3)]
    columns = ["activated_at", "timeframe"]
    pending = build(
        reports.pending_cases, columns, studies=studies, study_statuses=statuses
    )
    assert pending == {1: (None, "8PM - 8AM"), 2: (at(5), "8AM - 8PM")}


def test_classification_uses_latest_model_response_for_latest_report(build):
    report_rows = [report(10, 1), report(11, 1), report(20, 2), report(30, 3)]
    responses = [
        make_model_response(1, 10, findings_json("Critical"), at(99)),
        make_model_response(2, 20, findings_json("Normal"), at(1)),
        make_model_response(3, 20, None, at(2)),
        make_model_response(4, 30, findings_json("Normal"), at(1)),
        make_model_response(5, 30, "{}", at(2)),
    ]
    actual = build(
        reports.case_detail,
        ["classification"],
        studies=[make_study(1), make_study(2), make_study(3)],
        reports=report_rows,
        ai_model_responses=responses,
    )
    assert actual == {
        1: "No Classification Found",
        2: "Normal",
        3: "No Classification Found",
    }


def test_qc_reject_counts_duplicates_and_uses_latest_non_null_reader_name(build):
    rejection = make_qc_check(1, 10, "REJECTED", at(1), name="Zed")
    actual = build(
        reports.qc_reject,
        [
            "rejected_reports",
            "eqc_rejects",
            "rejection_time",
            "rejects_rad_name",
            "qc_name",
        ],
        studies=[make_study(1), make_study(2)],
        reports=[report(10, 1, HUMAN_READER), report(11, 1, 999, at(5))],
        report_qcs=[
            rejection,
            rejection,
            make_qc_check(2, 11, "EQC_REJECTED", at(9), name="Élan"),
        ],
        ancillaries=[{"id": HUMAN_READER, "first_name": "Ada ", "last_name": "Fir"}],
    )
    assert actual == {
        1: (3, True, at(9), "Ada  Fir", "Élan"),
        2: (0, False, None, None, None),
    }


def test_in_out_skips_null_reader_or_reason(build):
    actual = build(
        reports.in_out,
        ["organ", "check", "reason_id"],
        studies=[
            make_study(1),
            make_study(2, rules=rules_json("CT PNS", "CT Neck")),
            make_study(3, rules=rules_json("US")),
        ],
        reports=[report(1, 1, AUTOMATED_READER), report(2, 1, None, at(5))],
        ai_study_logs=[
            make_ai_study_log(1, 1, 7),
            make_ai_study_log(2, 1, None),
            make_ai_study_log(3, 2, 7),
            make_ai_study_log(4, 2, 8),
        ],
        ai_skip_reasons=[{"id": 7, "reason": "Poor image"}],
    )
    assert actual == {1: ("Brain", "True", 7), 2: ("Neck", "False", None)}


def test_report_filters_by_client_group_and_inclusive_dates_and_is_sorted(
    spark, make_source, tmp_path
):
    site_names = {1: "b Elm", 2: "Z ELM", 3: "Élan elm", 4: "Oak"}
    times = [
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(2024, 2, 10, 23, 59, 59, 999_999),
        datetime(2024, 2, 11),
    ]
    source = make_source(
        client_sites=[
            {"id": id, "client_name": name} for id, name in site_names.items()
        ],
        studies=[
            make_study(10 * s - n, t, client_fk=s)
            for s in site_names
            for n, t in enumerate(times)
        ],
        client_tat_metrics=[make_tat_metric(9, 10), make_tat_metric(9, 10)],
    )
    settings = Settings(as_of=date(2024, 2, 10), client_text="Elm")
    published_df = jobs.report_case_detail(spark, source, settings, str(tmp_path))

    assert [row.study_id for row in published_df.collect()] == [18, 19, 8, 9, 9, 28, 29]
    history_df = Destination(spark, str(tmp_path)).history()
    assert collect_by_key(history_df, "report", "status", "row_count") == {
        "report_case_detail": ("updated", 7)
    }


def test_date_and_status_filters_are_pushed_down(spark, sample, capsys):
    tables = Sources(spark, sample)
    group_studies(tables, DEFAULTS).select("study_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created_at,2024-03-01T00:00)" in plan
    assert "rules" not in plan

    facts.last_reporters(tables["study_statuses"]).explain("formatted")
    assert "EqualTo(status,REPORTED)" in capsys.readouterr().out


def test_status_log_is_partially_aggregated_before_single_shuffle(
    spark, sample, capsys
):
    facts.first_closure_times(Sources(spark, sample)["study_statuses"]).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "HashAggregate" in before_shuffle and "partial_min" in before_shuffle
