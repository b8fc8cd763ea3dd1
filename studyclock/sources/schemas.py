"""Declared schemas of the source tables. Timestamps are wall-clock times in a single time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NUMBER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "studies": _schema(
        id=NUMBER,
        created_at=TIME,
        order_id=TEXT,
        patient_id=TEXT,
        client_fk=NUMBER,
        patient_age=TEXT,
        rules=TEXT,
        modalities=TEXT,
    ),
    "study_statuses": _schema(
        id=NUMBER, study_fk=NUMBER, status=TEXT, by_user_fk=NUMBER, created_at=TIME
    ),
    "reports": _schema(id=NUMBER, study_fk=NUMBER, rad_fk=NUMBER, created_at=TIME),
    "report_qcs": _schema(
        id=NUMBER, report_fk=NUMBER, status=TEXT, name=TEXT, created_at=TIME
    ),
    "ai_model_responses": _schema(
        id=NUMBER, report_fk=NUMBER, findings=TEXT, created_at=TIME
    ),
    "ai_study_logs": _schema(
        id=NUMBER, study_fk=NUMBER, reason_fk=NUMBER, created_at=TIME
    ),
    "client_tat_metrics": _schema(
        study_id=NUMBER, tat_min=NUMBER, created_datetime=TIME, completed_datetime=TIME
    ),
    "client_sites": _schema(id=NUMBER, client_name=TEXT),
    "ancillaries": _schema(id=NUMBER, first_name=TEXT, last_name=TEXT),
    "ai_skip_reasons": _schema(id=NUMBER, reason=TEXT),
    "mod_studies": _schema(id=NUMBER, name=TEXT, modality=TEXT),
}

# Each hospital group's SLA limits and sites. Required only by the jobs that run for all groups.
GROUP_SCHEMAS = {
    "hospital_groups": _schema(
        id=NUMBER,
        group_name=TEXT,
        xray_limit_min=NUMBER,
        ct_limit_min=NUMBER,
        mri_limit_min=NUMBER,
        nm_limit_min=NUMBER,
    ),
    "group_sites": _schema(group_fk=NUMBER, client_fk=NUMBER),
}
ALL_SCHEMAS = SCHEMAS | GROUP_SCHEMAS

KEYED_TABLES = tuple(table for table, schema in SCHEMAS.items() if "id" in schema.names)

# Append-only tables with at-least-once delivery: rows with the same id are exact duplicates.
LOG_TABLES = ("study_statuses", "report_qcs", "ai_model_responses", "ai_study_logs")

# The event-time column of each fact table.
TIME_COLUMNS = {
    "studies": "created_at",
    "study_statuses": "created_at",
    "reports": "created_at",
    "report_qcs": "created_at",
    "ai_model_responses": "created_at",
    "ai_study_logs": "created_at",
    "client_tat_metrics": "created_datetime",
}

# Foreign keys as (table, column, referenced table).
FOREIGN_KEYS = (
    ("studies", "client_fk", "client_sites"),
    ("study_statuses", "study_fk", "studies"),
    ("study_statuses", "by_user_fk", "ancillaries"),
    ("reports", "study_fk", "studies"),
    ("reports", "rad_fk", "ancillaries"),
    ("report_qcs", "report_fk", "reports"),
    ("ai_model_responses", "report_fk", "reports"),
    ("ai_study_logs", "study_fk", "studies"),
    ("ai_study_logs", "reason_fk", "ai_skip_reasons"),
    ("client_tat_metrics", "study_id", "studies"),
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in ALL_SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
