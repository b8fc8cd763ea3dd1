"""Helpers for building source rows. All names and record numbers in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from studyclock.sources.schemas import ALL_SCHEMAS

NOON = datetime(2024, 3, 5, 12)
GROUP_SITE = {"id": 1, "client_name": "Ondravel North"}
AUTOMATED_READER, HUMAN_READER = 101, 300


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from `NOON`, which falls in the default reporting month."""
    return NOON + timedelta(minutes=minutes, **kwargs)


def rules_json(*exams: object, code: object = 1) -> str:
    """Serialise an order in the sites' usual format: JSON with backslash-escaped quotes."""
    text = json.dumps(
        {"list": exams, "mod_study": code}, separators=(",", ":"), ensure_ascii=False
    )
    return text.replace('"', '\\"')


def make_study(id: int, created_at: datetime = NOON, **overrides: object) -> dict:
    defaults = {
        "order_id": f"O-{id}",
        "patient_id": f"P-{id}",
        "client_fk": GROUP_SITE["id"],
        "patient_age": "40Y",
        "rules": rules_json("CT Brain"),
        "modalities": "CT",
    }
    return {"id": id, "created_at": created_at, **defaults, **overrides}


def status(id, study_fk, status, created_at=NOON, by_user_fk=HUMAN_READER) -> dict:
    return _make_row("study_statuses", id, study_fk, status, by_user_fk, created_at)


def report(id, study_fk, rad_fk=HUMAN_READER, created_at=NOON) -> dict:
    return _make_row("reports", id, study_fk, rad_fk, created_at)


def make_qc_check(id, report_fk, status, created_at=NOON, name="Quill") -> dict:
    return _make_row("report_qcs", id, report_fk, status, name, created_at)


def findings_json(classification: object) -> str:
    return json.dumps({"findings": {"case_type": {"classification": classification}}})


def make_model_response(id, report_fk, findings, created_at=NOON) -> dict:
    return _make_row("ai_model_responses", id, report_fk, findings, created_at)


def make_ai_study_log(id, study_fk, reason_fk, created_at=NOON) -> dict:
    return _make_row("ai_study_logs", id, study_fk, reason_fk, created_at)


def make_tat_metric(study_id, tat_min, started=NOON, completed=None) -> dict:
    return _make_row("client_tat_metrics", study_id, tat_min, started, completed)


def make_table_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), ALL_SCHEMAS[table])


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table in ALL_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_feed_file(landing_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Write the rows as a new Parquet file in the table's landing directory."""
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        landing_dir / table / f"{uuid.uuid4().hex}.parquet",
    )


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _make_row(table: str, *values: object) -> dict:
    return dict(zip(ALL_SCHEMAS[table].names, values, strict=True))


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(ALL_SCHEMAS[table]))
