"""Tests for hospital group reports and monthly statements."""

from datetime import date, datetime

import pyarrow.parquet as pq

from studyclock import jobs
from studyclock.definitions import load_definition
from studyclock.jobs.destination import Destination
from studyclock.jobs.groups import get_group_targets
from studyclock.jobs.publish import CASE_DETAIL, QC_REJECT, REPORTS
from studyclock.jobs.statements import Ledger
from studyclock.sources import Sources
from tests.compare import assert_matches_sql, assert_same_rows, collect_by_key
from tests.rows import GROUP_SITE, make_tat_metric, make_study

FEBRUARY = datetime(2024, 2, 10)
LAST_UPDATED_TEXT = "Last Updated: 2024-03-24 18:00:00"
GROUP_TABLES = {
    "client_sites": [
        GROUP_SITE,
        {"id": 2, "client_name": None},
        {"id": 3, "client_name": "Alder"},
    ],
    "hospital_groups": [{"id": 1, "ct_limit_min": 10}, {"id": 2}, {"id": 3}, {"id": 4}],
    "group_sites": [
        {"group_fk": group, "client_fk": site}
        for group, site in [
            (1, 1),
            (1, 1),
            (1, 2),
            (2, 1),
            (3, 3),
            (4, 99),
            (4, None),
            (9, 1),
        ]
    ],
}


def test_group_reports_use_group_sites_and_tat_limits(spark, messy, tmp_path):
    jobs.refresh_all_groups(spark, messy, destination=str(tmp_path))
    for report in REPORTS:
        all_sites_sql = load_definition(report).replace(
            "client_name ILIKE '%ondravel%'", "true"
        )
        breach_expr = "CAST(coalesce(tat_min > limit_min, false) AS INTEGER) AS reported_tat_breach"
        expected_sql = f"""
            SELECT group_id, shared.* {f"REPLACE ({breach_expr})" if report == CASE_DETAIL else ""}
            FROM ({all_sites_sql}) AS shared JOIN ({load_definition("group_limits")}) USING (study_id)
        """
        assert_matches_sql(
            get_group_targets(spark, str(tmp_path), report).read(), expected_sql, messy
        )


def test_group_target_is_preserved_when_report_is_empty_or_fails(
    spark, make_source, tmp_path
):
    studies = [
        make_study(1, FEBRUARY, client_fk=3),
        make_study(2, client_fk=2),
        make_study(4),
        make_study(3),
    ]
    source = make_source(
        **GROUP_TABLES, studies=studies, client_tat_metrics=[make_tat_metric(3, 11)]
    )
    jobs.refresh_all_groups(spark, source, destination=str(tmp_path), clock=FEBRUARY)
    spark.range(1).write.mode("overwrite").parquet(f"{source}/report_qcs.parquet")
    result_df = jobs.refresh_all_groups(spark, source, destination=str(tmp_path))

    def collect_outcomes(report: str) -> dict:
        report_df = result_df.filter(result_df.report == report)
        return collect_by_key(
            report_df, "group_id", "status", "row_count", "flagged_rows", "stamp"
        )

    assert collect_outcomes(CASE_DETAIL) == {
        1: ("updated", 3, 1, LAST_UPDATED_TEXT),
        2: ("updated", 2, 0, LAST_UPDATED_TEXT),
        3: ("skipped", 1, 0, LAST_UPDATED_TEXT),
        4: ("skipped", 0, 0, LAST_UPDATED_TEXT),
    }
    assert collect_outcomes(QC_REJECT) == {
        id: ("failed", int(id == 3), 0, LAST_UPDATED_TEXT) for id in (1, 2, 3, 4)
    }
    assert (
        Destination(spark, str(tmp_path)).history().dropna(subset="group_id").count()
        == 2 * 16
    )

    partition_dirs = get_group_targets(
        spark, str(tmp_path), CASE_DETAIL
    ).current_folders()
    (arrow_table,) = (
        pq.read_table(path) for path in partition_dirs if path.endswith("=1")
    )
    assert (arrow_table["study_id"].to_pylist(), arrow_table.num_columns) == (
        [3, 4, 2],
        22,
    )


def test_later_completion_is_recorded_as_adjustment_exactly_once(
    spark, make_source, tmp_path
):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    metrics = [
        make_tat_metric(1, 10, completed=FEBRUARY),
        make_tat_metric(1, 200, completed=datetime(2024, 3, 1)),
    ]
    source = make_source(
        **GROUP_TABLES,
        studies=[make_study(1, FEBRUARY)],
        client_tat_metrics=2 * metrics,
    )
    ledger = Ledger(spark, str(tmp_path))
    for closed_on in (march, march, april, march, date(2024, 5, 1)):
        ledger.close(Sources(spark, source), closed_on)
    assert_same_rows(
        ledger.read().drop("month").collect(),
        [
            (march, 1, "statement", 1, 1, 0, 0),
            (march, 2, "statement", 1, 1, 0, 0),
            (april, 1, "adjustment", 0, 0, 1, 190),
            (april, 2, "adjustment", 0, 0, 1, 20),
        ],
    )
