"""Tests for data skipping, scan reuse and parallelism, using query plans and task metrics."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from studyclock import analytics, jobs
from studyclock.jobs.load import WorkingTables
from studyclock.jobs.publish import REPORTS
from studyclock.models import explain
from studyclock.operators.pairs import find_frequent_pairs
from studyclock.plans.cases import Cases, month_to_date
from studyclock.plans.reports import case_detail, in_out, qc_reject
from studyclock.settings import DEFAULTS
from studyclock.sources import Sources
from studyclock.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows
from tests.rows import (
    GROUP_SITE,
    make_tat_metric,
    report,
    rules_json,
    status,
    make_study,
)
from tests.tally import ScanRowCounter

STUDIES_PER_MONTH = 200


@pytest.fixture(scope="module")
def history(make_source):
    """Create 15 months of studies, through March 2024, with IDs in chronological order."""
    months = [datetime(2023 + offset // 12, 1 + offset % 12, 2) for offset in range(15)]
    times = [month for month in months for _ in range(STUDIES_PER_MONTH)]
    return make_source(
        client_sites=[GROUP_SITE],
        studies=[make_study(id, time) for id, time in enumerate(times)],
        reports=[report(id, id) for id in range(len(times))],
        study_statuses=[
            status(id, id, "ACTIVE", time) for id, time in enumerate(times)
        ],
    )


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE so that Spark does not coalesce small test data into one partition."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def find_parquet_scans(df) -> list:
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return [node for node in nodes if node.nodeName().startswith("Scan parquet")]


def get_scan_table_name(scan) -> str:
    return (
        scan.relation().location().rootPaths().head().getName().removesuffix(".parquet")
    )


def count_scanned_rows(df) -> int:
    df.collect()
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in find_parquet_scans(df)
    )


def test_report_skips_loaded_files_from_earlier_months(
    spark, history, fixed_plans, tmp_path
):
    jobs.load_source_tables(spark, history, str(tmp_path))
    files = (
        pq.read_table(file) for file in (tmp_path / "study_statuses").rglob("*.parquet")
    )
    ids_per_file = sorted(file["study_fk"].to_pylist() for file in files)
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == list(
        range(15 * STUDIES_PER_MONTH)
    )

    tables = Sources(spark, WorkingTables(spark, str(tmp_path)))
    with Cases(tables, DEFAULTS) as cases:
        assert (
            count_scanned_rows(cases.rows_of("study_statuses")) < 5 * STUDIES_PER_MONTH
        )
    assert count_scanned_rows(month_to_date(tables, DEFAULTS)) == STUDIES_PER_MONTH


def test_two_month_queries_push_down_id_range_filter(spark, history, fixed_plans):
    id_lower_bound = f",{13 * STUDIES_PER_MONTH})"
    comparison_df = analytics.month_to_date_comparison(spark, history)
    aggregated_df = explain._aggregate_by_dimensions(Sources(spark, history), DEFAULTS)
    for df, extra_tables in ((comparison_df, []), (aggregated_df, ["reports"])):
        pushed_filters = {
            get_scan_table_name(scan): scan.metadata().apply("PushedFilters")
            for scan in find_parquet_scans(df)
        }
        assert all(
            id_lower_bound in pushed_filters[table]
            for table in ["client_tat_metrics", *extra_tables]
        )


def test_reports_reuse_cached_studies_statuses_and_reports(spark, history, fixed_plans):
    with Cases(Sources(spark, history), DEFAULTS) as cases:
        uncached = {
            get_scan_table_name(scan)
            for build in REPORTS.values()
            for scan in find_parquet_scans(build(cases))
        }
    assert "report_qcs" in uncached and not uncached & {
        "studies",
        "study_statuses",
        "reports",
    }


def test_reports_scan_tat_metrics_once_and_preserve_duplicates_and_nulls(
    spark, make_source
):
    metrics = [
        make_tat_metric(1, 5),
        make_tat_metric(1, 5),
        make_tat_metric(1, None),
        make_tat_metric(3, 7),
    ]
    studies = [
        make_study(id, rules=rules_json("XRAY Radiograph Chest")) for id in (1, 2, 3)
    ]
    source = make_source(
        client_sites=[GROUP_SITE],
        studies=studies,
        client_tat_metrics=[*metrics, make_tat_metric(None, 9)],
    )
    tables = {table: Sources(spark, source)[table] for table in SCHEMAS}
    scan_counter = ScanRowCounter(spark)
    tables["client_tat_metrics"] = scan_counter.watch(
        tables["client_tat_metrics"], "tat_min"
    )
    with Cases(Sources(spark, tables), DEFAULTS) as cases:
        for build in (case_detail, qc_reject, in_out):
            actual = build(cases).select("study_id", "tat_min").collect()
            assert_same_rows(actual, [(1, 5), (1, 5), (1, None), (2, None), (3, 7)])
    assert scan_counter.rows == len(metrics)


def test_pair_generation_for_large_basket_is_split_across_tasks(spark, fixed_plans):
    basket_df = spark.sql("SELECT sequence(1, 450) AS items, 1 AS weight")
    pairs_df = find_frequent_pairs(basket_df, 1)
    assert pairs_df.count() == 450 * 449 // 2
    after_shuffle, _, before_shuffle = (
        pairs_df._jdf.queryExecution().executedPlan().toString().partition("BY_NUM")
    )
    assert (
        "explode(slice(items" in after_shuffle
        and "lane" in after_shuffle.splitlines()[-1]
    )
    assert "explode(slice(items" not in before_shuffle
