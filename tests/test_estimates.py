"""Estimates stay within their error bounds, and the audit sample is unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from studyclock import analytics
from studyclock.definitions import expand_references
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Sources
from tests.compare import connect_duckdb
from tests.rows import read_rows, report, status


@pytest.fixture(params=["messy", "large_sample", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_values(
    folder: str, query: str, n_key_columns: int
) -> dict[tuple, tuple]:
    with connect_duckdb(folder) as conn:
        rows = conn.sql(expand_references(query)).fetchall()
    return {row[:n_key_columns]: row[n_key_columns:] for row in rows}


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    query = """
        SELECT modalities, month, list(tat_min ORDER BY tat_min) FROM $timed_studies
        WHERE tat_min IS NOT NULL GROUP BY modalities, ROLLUP (month)"""
    groups = query_exact_values(folder, query, 2)
    for row in analytics.approx_tat_percentiles(spark, folder).collect():
        (values,) = groups.pop(row[:2])
        assert (
            row.timed_studies == len(values)
            and row.p50_min <= row.p90_min <= row.p99_min
        )
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def test_distinct_patients_per_site_are_within_five_percent(spark, folder):
    query = """
        SELECT client_fk, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*),
            count(DISTINCT patient)
        FROM $patient_studies GROUP BY client_fk, ROLLUP (month)"""
    groups = query_exact_values(folder, query, 2)
    for row in analytics.approx_distinct_patients(spark, folder).collect():
        studies, patients = groups.pop(row[:2])
        assert 1 <= row.patients <= row.studies == studies
        assert is_close_count(row.patients, patients)
    assert not groups


def test_rolling_patient_counts_use_compact_sketches_without_patient_ids(
    spark, folder, tmp_path
):
    query = """
        WITH known AS (SELECT patient, CAST(created_at AS DATE) AS date FROM $patient_studies),
        days AS (
            SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
            FROM known
        )
        SELECT day, count(patient), count(DISTINCT patient)
        FROM days LEFT JOIN known ON date BETWEEN day - 27 AND day GROUP BY day"""
    counts_by_day = query_exact_values(folder, query, 1)
    for row in analytics.approx_rolling_patients(
        spark, folder, str(tmp_path)
    ).collect():
        studies, patients = counts_by_day.pop(row[:1])
        assert row.studies_28d == studies and is_close_count(row.patients_28d, patients)
    assert not counts_by_day

    sketches_df = VersionedTable(spark, str(tmp_path)).read()
    assert sketches_df.columns == ["date", "studies", "sketch"]
    assert sketches_df.filter("length(sketch) > 17000").isEmpty()


def assert_finds_heavy_hitters(spark, folder):
    rows = read_rows(folder, "study_statuses")
    counts = Counter(
        ("study", row["study_fk"]) for row in rows if row["study_fk"] is not None
    )
    counts += Counter(
        ("user", row["by_user_fk"]) for row in rows if row["by_user_fk"] is not None
    )
    for row in analytics.approx_busiest_keys(spark, folder).collect():
        count = counts.pop(row[:2])
        assert row.total_rows == len(rows) and count >= 0.005 * len(rows)
        assert abs(row.estimated_rows - count) <= 0.005 * len(rows)
    assert all(count < 0.01 * len(rows) for count in counts.values())


def test_heavy_hitters_include_every_key_with_at_least_one_percent_of_rows(
    spark, folder
):
    assert_finds_heavy_hitters(spark, folder)


def test_heavy_hitters_include_all_keys_at_exactly_one_percent(spark, make_source):
    events = [status(id, id % 100, "ACTIVE", by_user_fk=id) for id in range(20_000)]
    assert_finds_heavy_hitters(spark, make_source(study_statuses=events))


def test_audit_sample_deterministically_selects_up_to_five_unchecked_reports(
    spark, messy
):
    query = """
        SELECT rad_fk, CAST(date_trunc('month', created_at) AS DATE), list(id)
        FROM reports ANTI JOIN report_qcs ON report_fk = reports.id
        WHERE rad_fk IS NOT NULL GROUP BY ALL"""
    sampled = sorted(analytics.qc_audit_sample(spark, messy).collect())
    groups = query_exact_values(messy, query, 2)
    assert {row[:2] for row in sampled} == groups.keys()
    for group, (candidates,) in groups.items():
        rows = [row for row in sampled if row[:2] == group]
        assert [row.position for row in rows] == list(
            range(1, min(len(candidates), 5) + 1)
        )
        assert len({row.report_id for row in rows} & set(candidates)) == len(rows)
        assert {row.candidates for row in rows} == {len(candidates)}

    tables = Sources(spark, messy)
    repartitioned = {
        name: tables[name].repartition(7) for name in ("reports", "report_qcs")
    }
    assert sorted(analytics.qc_audit_sample(spark, repartitioned).collect()) == sampled
    assert sorted(analytics.qc_audit_sample(spark, messy, seed=8).collect()) != sampled


def test_audit_sample_is_not_biased_towards_low_ids(spark, make_source):
    source = make_source(
        reports=[report(id, id, rad_fk=id // 10) for id in range(20_000)]
    )
    sampled = analytics.qc_audit_sample(spark, source).collect()
    offset_counts = Counter(row.report_id % 10 for row in sampled)
    assert all(900 < offset_counts[offset] < 1_100 for offset in range(10))
