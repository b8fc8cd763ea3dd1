"""Tests for follow-up lists, staffing metrics and source audits, using hand-computed results."""

from datetime import date, datetime

import pytest

from studyclock import analytics, audits
from studyclock.operators import timeline
from tests.compare import assert_same_rows, collect_by_key
from tests.rows import (
    AUTOMATED_READER,
    at,
    findings_json,
    make_tat_metric,
    report,
    make_model_response,
    status,
    make_study,
)

MARCH = date(2024, 3, 1)


def make_status_rows(*rows: tuple) -> list[dict]:
    return [status(id, *row) for id, row in enumerate(rows)]


def test_critical_finding_delay_ends_at_next_closing_status(spark, make_source):
    critical_flags = [(id, at()) for id in range(1, 7)] + [
        (6, at(100)),
        (None, at()),
        (99, at()),
    ]
    source = make_source(
        studies=[make_study(id) for id in range(1, 7)],
        reports=[report(id, id) for id in range(1, 7)],
        ai_model_responses=[
            make_model_response(id, report_id, findings_json(" critical"), flagged_at)
            for id, (report_id, flagged_at) in enumerate(critical_flags)
        ],
        study_statuses=make_status_rows(
            (1, "COMPLETED", at(30)),
            (2, "COMPLETED", at(30, seconds=1)),
            (3, "COMPLETED", at(-9)),
            (4, "COMPLETED", at(-9)),
            (4, "REOPENED", at(-5)),
            (5, "completed", at(1)),
            (6, "COMPLETED", at(5)),
            (6, "REOPENED", at(100)),
            (6, "MERGED", at(200)),
        ),
    )
    delays_df = analytics.critical_finding_delays(spark, source)
    assert collect_by_key(
        delays_df, "study_id", "flagged_at", "closed_at", "wait_min"
    ) == {
        2: (at(), at(30, seconds=1), 30),
        4: (at(), None, None),
        5: (at(), None, None),
        6: (at(100), at(200), 100),
    }


def test_outlier_timestamp_does_not_dilute_shift_coverage_averages(spark, make_source):
    weekly_studies = [make_study(week, at(weeks=week)) for week in range(3)]
    source = make_source(
        studies=[
            *weekly_studies,
            make_study(8, at(60)),
            make_study(9, datetime(1970, 1, 1)),
        ],
        reports=[
            report(1, 0),
            report(2, 0),
            report(3, 0, AUTOMATED_READER),
            report(4, 0, None),
        ],
    )
    tuesday_df = (
        analytics.shift_coverage(spark, source).filter("weekday = 2").drop("weekday")
    )
    by_hour = collect_by_key(tuesday_df, *tuesday_df.columns)
    assert by_hour[12] == pytest.approx((3, 1, 4 / 3, 1 / 3, 1 / 3, 3))
    assert (by_hour[13], by_hour[14]) == (
        (2, 0.5, 0, 0, 0, None),
        (2, 0, 0, 0, 0, None),
    )


@pytest.mark.parametrize("spacing", [1, 100_000])
def test_late_arrival_profile_counts_all_consecutive_late_rows(
    spark, make_source, monkeypatch, spacing
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 15)
    timestamps = [at(n, days=-10 if 20 <= n < 120 else 0) for n in range(140)]
    timestamps[5:7] = 2 * [at(days=900)]
    source = make_source(
        studies=[make_study(n * spacing, ts) for n, ts in enumerate(timestamps)]
    )
    profile_df = audits.late_arrival_profile(spark, source, clock=at(days=1))
    assert collect_by_key(profile_df, "lateness", "row_count") == {
        "under_1h": 40,
        "later": 100,
    }


def test_deadline_urgency_changes_below_30_and_0_minutes_left(spark, make_source):
    age_minutes = {1: 150, 2: 151, 3: 180, 4: 180.5, 5: 500, 6: 0}
    source = make_source(
        studies=[make_study(id, at(-age)) for id, age in age_minutes.items()]
        + [make_study(7, at(-9), modalities="ct")],
        study_statuses=make_status_rows(
            (1, "OPENED", at(-2)),
            (1, None, at(-1)),
            (2, "DELETED", at()),
            (5, "MERGED", at(-1)),
        ),
    )
    deadlines_df = analytics.pending_deadlines(spark, source, clock=at())
    assert collect_by_key(
        deadlines_df, "study_id", "current_status", "minutes_left", "urgency"
    ) == {
        1: ("OPENED", 30, "on_track"),
        2: (None, 29, "due_soon"),
        3: (None, 0, "due_soon"),
        4: (None, -1, "overdue"),
    }


def test_lists_only_cases_reopened_after_last_closing_status(spark, make_source):
    source = make_source(
        studies=[make_study(id) for id in (1, 2, 3, 4)],
        study_statuses=make_status_rows(
            *((id, "COMPLETED", at()) for id in (1, 2, 3, 99, None)),
            *((id, "REOPENED", at(5)) for id in (1, 2, 4, 99, None)),
            (2, "DELETED", at(5)),
            (3, "REOPENED ", at(5)),
        ),
    )
    assert analytics.reopened_cases(spark, source).collect() == [
        (1, 1, "CT", at(), at(), at(5))
    ]


def test_assignment_churn_deduplicates_events_and_buckets_four_or_more(
    spark, make_source
):
    assignments = [
        (id, "ASSIGNED", at(n)) for id, count in ((1, 3), (2, 4)) for n in range(count)
    ]
    source = make_source(
        studies=[make_study(id) for id in (1, 2, 3)],
        study_statuses=2 * make_status_rows(*assignments, (3, "assigned")),
        client_tat_metrics=[
            make_tat_metric(1, 180),
            make_tat_metric(2, 181),
            make_tat_metric(3, None),
        ],
    )
    assert_same_rows(
        analytics.assignment_churn(spark, source).drop("modalities").collect(),
        [
            ("3", 1, 1, 0, 0.0, 2.0),
            ("4+", 1, 1, 1, 1.0, 3.0),
            ("0", 1, 0, 0, None, None),
        ],
    )


def test_automated_reads_are_compared_only_within_their_site_and_shift(
    spark, make_source
):
    reads = {
        1: (101, 1),
        2: (107, 7),
        3: (108, 15),
        4: (300, -5),
        5: (None, 9),
        6: (300, 999),
    }
    source = make_source(
        studies=[make_study(id, at(hours=8 if id == 6 else 7)) for id in reads],
        reports=[report(id, id, reader) for id, (reader, _) in reads.items()],
        client_tat_metrics=[
            make_tat_metric(id, minutes) for id, (_, minutes) in reads.items()
        ],
    )
    savings_df = analytics.automation_time_savings(spark, source)
    assert_same_rows(savings_df.collect(), [("CT Brain", 2, 1, 3.0, 15.0, 12.0)])


def test_site_is_outlier_only_beyond_three_standard_deviations(spark, make_source):
    cases = (
        16 * [(1, 181), (2, 180)] + 9 * [(3, 181), (4, 0)] + [(None, 999), (1, None)]
    )
    source = make_source(
        studies=[make_study(id, client_fk=site) for id, (site, _) in enumerate(cases)],
        client_tat_metrics=[
            make_tat_metric(id, minutes) for id, (_, minutes) in enumerate(cases)
        ],
    )
    sites_df = analytics.site_breach_outliers(spark, source)
    assert collect_by_key(
        sites_df, "client_id", "breaches", "expected_breaches", "z_score", "verdict"
    ) == {
        1: (16, 8, 4, "worse"),
        2: (0, 8, -4, "better"),
        3: (9, 4.5, 3, "as_expected"),
        4: (0, 4.5, -3, "as_expected"),
    }


def test_activation_times_across_shift_boundary_count_as_shift_mismatch(
    spark, make_source
):
    night_shift_ts = at(hours=8)
    day_shift_ts = at(hours=8, seconds=-1)
    source = make_source(
        studies=[make_study(id) for id in (1, 2, 3)],
        study_statuses=make_status_rows(
            (1, None, day_shift_ts),
            (1, "ASSIGNED", night_shift_ts),
            (2, "ASSIGNED", day_shift_ts),
        ),
        client_tat_metrics=[
            make_tat_metric(1, 5, night_shift_ts),
            make_tat_metric(1, 5, day_shift_ts),
            make_tat_metric(2, 5, None),
        ],
    )
    result_df = audits.activation_time_disagreements(spark, source)
    assert result_df.collect() == [(MARCH, 1, 3, 2, 1, 2, 1)]


def test_source_freshness_flags_daily_volume_below_half_of_baseline(spark, make_source):
    baseline = 4 * [at(weeks=-1)]
    source = make_source(
        studies=[
            make_study(id, ts) for id, ts in enumerate([*baseline, at(), at(-5), at(1)])
        ],
        reports=[
            report(id, 1, 1, ts)
            for id, ts in enumerate([*baseline, at(-5), at(days=-1)])
        ],
        client_tat_metrics=[make_tat_metric(1, 5, None)],
    )
    freshness_df = audits.source_freshness(spark, source, clock=at(), weeks=1)
    by_table = collect_by_key(
        freshness_df, "table_name", "lag_min", "rows_24h", "future_rows", "verdict"
    )
    assert by_table["studies"] == (0, 2, 1, "ok")
    assert by_table["reports"] == (5, 1, 0, "thin")
    assert by_table["client_tat_metrics"] == (None, 0, 0, "silent")
