"""Tests for workbook publishing, archiving, the de-identified export and model findings loading.

The HMAC keys and malformed JSON in this module are synthetic test data.
"""

import csv
import hmac
import json
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from studyclock import jobs
from studyclock.definitions import load_definition
from studyclock.jobs.archive import ARCHIVE, LIVE, TABLE_OWNERS, Archive
from studyclock.jobs.deidentify import hmac_sha256
from studyclock.jobs.publish import REPORTS
from studyclock.jobs.refresh import SUMMARIES
from studyclock.operators import keyset
from studyclock.sinks.table import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows, collect_by_key
from tests.faults import inject_commit_failure
from tests.rows import (
    findings_json,
    make_tat_metric,
    read_rows,
    report,
    make_model_response,
    status,
    make_study,
)

SPECIAL_CHARS_SITE_NAME = 'the Ondravel "Annex",\nfloor 2'


def hmac_token(key: str, text: str) -> str:
    return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


def test_workbook_publishes_latest_rows_and_timestamp_to_stable_locations(
    spark, make_source, tmp_path
):
    source = make_source(
        client_sites=[
            {"id": 1, "client_name": SPECIAL_CHARS_SITE_NAME},
            {"id": 2, "client_name": "Ondravel"},
        ],
        studies=[
            make_study(1, datetime(2024, 2, 3)),
            make_study(3),
            make_study(2),
            make_study(4, client_fk=2),
        ],
    )
    result_df = jobs.publish_workbook(
        spark, source, destination=str(tmp_path), database="book"
    )
    feb_updated = "Last Updated: 2024-02-29 23:00:00"
    mar_updated = "Last Updated: 2024-03-24 18:00:00"
    february = date(2024, 2, 29)
    march = date(2024, 3, 24)
    assert_same_rows(
        result_df.drop("csv_path").collect(),
        [(february, name, 1, 1, 1, None, None) for name in REPORTS]
        + [(february, name, 1, 1, 1, feb_updated, feb_updated) for name in SUMMARIES]
        + [(march, name, 3, 3, 2, None, None) for name in REPORTS]
        + [(march, name, 2, 2, 2, mar_updated, mar_updated) for name in SUMMARIES],
    )

    def read_sheet(name: str) -> list[list[str]]:
        (csv_path,) = (tmp_path / "sheets" / name).glob("*.csv")
        assert csv_path.name == "00001.csv"
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            return list(csv.reader(csv_file))

    assert [row[1] for row in read_sheet("report_pending_cases")] == [
        "study_id",
        "4",
        "2",
        "3",
    ]
    timestamp_row, header, *rows = read_sheet("summary_qc_reject")
    assert (timestamp_row, header) == (
        [mar_updated],
        spark.table("book.summary_qc_reject").columns,
    )
    assert [row[2] for row in rows] == [SPECIAL_CHARS_SITE_NAME, "Ondravel"]
    assert spark.table("book.summary_qc_reject_stamp").collect() == [(mar_updated,)]


def test_empty_workbook_still_has_last_updated_timestamp(spark, empty):
    result_rows = jobs.publish_workbook(spark, empty).collect()
    assert {row[3:6] for row in result_rows} == {(0, 0, 0)}
    assert {row.sheet for row in result_rows if row.csv_stamp and row.sql_stamp} == set(
        SUMMARIES
    )


def test_archive_retry_after_failure_does_not_lose_or_duplicate_rows(
    spark, messy, tmp_path
):
    cutoffs = [datetime(2024, 2, 1)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch, "live/report_qcs", OSError())
        jobs.archive_closed_studies(
            spark, messy, destination=str(tmp_path), cuts=cutoffs
        )
    for _ in range(2):
        counts_df = jobs.archive_closed_studies(spark, messy, destination=str(tmp_path))
    assert_matches_sql(counts_df, load_definition("archive_closed_studies"), messy)

    archive = Archive(spark, str(tmp_path))
    for name in TABLE_OWNERS:
        stored_df = (
            archive.table(LIVE, name).read().union(archive.table(ARCHIVE, name).read())
        )
        assert_same_rows(
            stored_df.collect(), [row.values() for row in read_rows(messy, name)]
        )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the columns and physical plan of each Parquet write, with auto-broadcast disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        df = writer._df
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(("max_words", "shuffles"), [(100, 0), (0, 1)])
def test_archive_shuffles_table_at_most_once_for_any_id_range(
    spark, make_source, written_plans, monkeypatch, max_words, shuffles
):
    monkeypatch.setattr(keyset, "MAX_BROADCAST_KEYS", max_words)
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1]
    old_ts = datetime(2024, 1, 5)
    source = make_source(
        studies=[make_study(id, old_ts) for id in ids],
        study_statuses=[status(id, id, "COMPLETED", old_ts) for id in ids[::2]],
        reports=[report(id, id, created_at=old_ts) for id in ids],
        ai_model_responses=[
            *(make_model_response(id, id, "", old_ts) for id in 2 * ids),
            make_model_response(7, None, ""),
        ],
    )
    counts_df = jobs.archive_closed_studies(spark, source, cuts=[datetime(2024, 3, 1)])
    assert_matches_sql(counts_df, load_definition("archive_closed_studies"), source)
    plans = [plan for columns, plan in written_plans if "findings" in columns]
    assert (
        plans and sum("Exchange hashpartitioning" in plan for plan in plans) == shuffles
    )


@pytest.mark.parametrize("key", ["", "made-up-é", "long" * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    tokens = (
        hmac_sha256(key, F.lit(text).cast("string")) for text in ("", "study:é", None)
    )
    assert spark.range(1).select(*tokens).first() == (
        hmac_token(key, ""),
        hmac_token(key, "study:é"),
        None,
    )


def test_small_cell_suppression_masks_site_then_withholds_cases(
    spark, make_source, tmp_path
):
    unmasked = [
        make_study(1, patient_id=" p1"),
        make_study(2),
        make_study(3, patient_id="NA"),
    ]
    site_masked = [
        make_study(4, client_fk=2),
        make_study(5, client_fk=3),
        make_study(6, client_fk=None),
    ]
    withheld = [make_study(id, modalities=None, patient_id="same") for id in (7, 8)]
    source = make_source(
        studies=unmasked + site_masked + withheld,
        client_tat_metrics=[
            make_tat_metric(1, 5),
            make_tat_metric(1, 9),
            make_tat_metric(1, None),
        ],
        reports=[report(1, 1)],
        ai_model_responses=[make_model_response(1, 1, findings_json("Normal"))],
    )
    export_df = jobs.export_deidentified_cases(
        spark, source, str(tmp_path), "made-up", min_patients=2
    )
    rows_by_token = collect_by_key(export_df, *export_df.columns)
    expected_sites = {
        hmac_token("made-up", f"study:{id}"): 1 if id < 4 else None
        for id in range(1, 7)
    }
    assert {
        study_token: row[1] for study_token, row in rows_by_token.items()
    } == expected_sites
    expected_row = (
        hmac_token("made-up", "patient:1:P1"),
        1,
        date(2024, 3, 1),
        "CT",
        "Elder",
        "Normal",
        9,
    )
    assert rows_by_token[hmac_token("made-up", "study:1")] == expected_row
    assert rows_by_token[hmac_token("made-up", "study:3")][0] is None
    assert sorted(VersionedTable(spark, f"{tmp_path}/withheld").read().collect()) == [
        (7,),
        (8,),
    ]


def test_parses_valid_findings_and_quarantines_invalid_ones_unchanged(
    spark, make_source, tmp_path
):
    observation = {"sign": "é \n", "side": "", "score": 1}
    complete = {
        "case_type": {"classification": "Normal", "confidence": 0.25},
        "observations": [
            observation,
            observation,
            {"sign": 3, "score": "1"},
            None,
            {"score": 1e-30},
        ],
    }
    wrong_types = {"case_type": [1], "observations": {"sign": "a"}}
    payloads = list(
        map(
            json.dumps,
            [
                {"model": "m", "findings": complete},
                {"model": 4, "findings": wrong_types},
            ],
        )
    )
    invalid = {
        None: "empty",
        "": "empty",
        " ": "bad_json",
        "[]": "bad_json",
        "null": "bad_json",
    }
    invalid |= {
        payloads[0] + "}": "bad_json",
        '{"model":"m","findings":"{}"}': "no_findings",
    }
    invalid |= {'{"findings":null}': "no_findings", "{}": "no_findings"}
    responses = [
        make_model_response(id, None, payload)
        for id, payload in enumerate([*payloads, *invalid])
    ]
    source = make_source(ai_model_responses=2 * responses)

    common_fields = ("loaded", "m", "Normal", 0.25)
    assert_same_rows(
        jobs.load_model_findings(spark, source, str(tmp_path))
        .drop("report_id")
        .collect(),
        [(0, position, *common_fields, "é \n", "", 1.0) for position in (1, 2)]
        + [(0, position, *common_fields, None, None, None) for position in (3, 4)]
        + [(0, 5, *common_fields, None, None, 1e-30)]
        + [
            (id, 0, outcome, *6 * [None])
            for id, outcome in enumerate(["loaded", *invalid.values()], 1)
        ],
    )
    assert (
        collect_by_key(
            VersionedTable(spark, f"{tmp_path}/quarantine").read(),
            "findings",
            "outcome",
        )
        == invalid
    )


def flatten_response(response: dict) -> list[tuple]:
    def get_field(value: object, *path: str, types: tuple = (str,)) -> object:
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) in types else None

    def get_float(value: object, *path: str) -> float | None:
        number = get_field(value, *path, types=(int, float))
        return None if number is None else float(number)

    try:
        document = json.loads(response["findings"] or "")
    except ValueError:
        document = None
    findings = get_field(document, "findings", types=(dict,))
    if findings is None:
        outcome = "no_findings" if isinstance(document, dict) else "bad_json"
        outcome = outcome if response["findings"] else "empty"
        return [(response["id"], 0, response["report_fk"], outcome, *6 * [None])]
    case_type = get_field(findings, "case_type", "classification"), get_float(
        findings, "case_type", "confidence"
    )
    common_fields = (
        response["report_fk"],
        "loaded",
        get_field(document, "model"),
        *case_type,
    )
    observations = list(
        enumerate(get_field(findings, "observations", types=(list,)) or [], 1)
    ) or [(0, None)]
    return [
        (
            response["id"],
            position,
            *common_fields,
            get_field(obs, "sign"),
            get_field(obs, "side"),
            get_float(obs, "score"),
        )
        for position, obs in observations
    ]


def test_sample_findings_match_reference_parser(spark, sample):
    responses = {row["id"]: row for row in read_rows(sample, "ai_model_responses")}
    expected = [
        row for response in responses.values() for row in flatten_response(response)
    ]
    assert_same_rows(jobs.load_model_findings(spark, sample).collect(), expected)
