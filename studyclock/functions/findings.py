"""Column functions that extract a report's classification from the model's `findings` JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyclock.functions.json_text import parse_json_object, json_string

UNCLASSIFIED = "No Classification Found"

_FINDINGS_SCHEMA = "findings: struct<case_type: struct<classification: variant>>"


def parse_classification(findings: Column) -> Column:
    """Return findings.case_type.classification as a variant, or null if it is missing."""
    return parse_json_object(findings, _FINDINGS_SCHEMA)["findings"]["case_type"][
        "classification"
    ]


def model_label(classification: Column) -> Column:
    """Return a parsed classification as a string, or null if it is missing, '' or not a string."""
    return F.nullif(json_string(classification), F.lit(""))


def fill_unclassified(label: Column | str) -> Column:
    return F.coalesce(label, F.lit(UNCLASSIFIED))


def is_critical(label: Column) -> Column:
    """Check whether the label is 'Critical', ignoring case and surrounding spaces."""
    return label.rlike(r"(?i)\A *critical *\z")
