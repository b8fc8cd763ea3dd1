"""Derived report columns: reader type, shift, turnaround time (TAT) breach and study link."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyclock.settings import Settings

AUTOMATED, HUMAN = "BIONIC", "NON-BIONIC"
DAY_SHIFT, NIGHT_SHIFT = "8AM - 8PM", "8PM - 8AM"
FIRST_DAY_HOUR, LAST_DAY_HOUR = 8, 19

# Exams supported by the automated readers, in addition to all spine exams.
AUTOMATED_EXAMS = (
    "CT Brain",
    "CT PNS",
    "XRAY Radiograph Chest",
    "XRAY Radiograph Knee",
    "XRAY Radiograph Ankle",
    "XRAY Radiograph Elbow",
    "XRAY Radiograph Shoulder",
    "XRAY Radiograph Heel",
    "XRAY Radiograph Foot",
    "XRAY Radiograph Leg",
)
SPINE = "Spine"
SPINE_XRAY_PATTERN = "(?i)XRAY Radiograph Spine"


def _is_spine_exam(study_name: Column) -> Column:
    return study_name.contains(SPINE) | study_name.rlike(SPINE_XRAY_PATTERN)


def is_strictly_eligible(study_name: Column, has_multiple_exams: Column) -> Column:
    """Check whether an automated read is expected: a single exam, spine or an exact name match."""
    return (
        study_name.isin(*AUTOMATED_EXAMS) | _is_spine_exam(study_name)
    ) & ~has_multiple_exams


def is_loosely_eligible(study_name: Column) -> Column:
    """Check whether an automated read is possible: the name contains a supported exam."""
    return reduce(or_, map(study_name.contains, AUTOMATED_EXAMS)) | _is_spine_exam(
        study_name
    )


def is_automated(account_id: Column, settings: Settings) -> Column:
    """Check whether `account_id` belongs to an automated reader; false for null."""
    return F.coalesce(account_id.isin(*settings.automated_readers), F.lit(False))


def reader_type(automated: Column) -> Column:
    return F.when(automated, AUTOMATED).otherwise(HUMAN)


def in_day_shift(time: Column | str) -> Column:
    return F.hour(time).between(FIRST_DAY_HOUR, LAST_DAY_HOUR)


def timeframe(time: Column | str) -> Column:
    """Return the shift label for `time`. Null maps to the night shift."""
    return F.when(in_day_shift(time), DAY_SHIFT).otherwise(NIGHT_SHIFT)


def tat_limit(modality: Column, settings: Settings) -> Column:
    """Return the lowest TAT limit among the codes contained in `modality`, or null if none match.

    'XRAY Special' contains XRAY, so the general x-ray limit also applies to contrast x-rays.
    """
    sorted_limits = sorted(settings.tat_limits, key=lambda entry: entry[1])
    limits = [
        F.when(modality.contains(code), minutes) for code, minutes in sorted_limits
    ]
    return F.coalesce(*limits).cast("bigint")


def breaches_tat_limit(modality: Column, tat_min: Column, settings: Settings) -> Column:
    """Check whether the turnaround time exceeds the limit; false if either is null."""
    return F.coalesce(tat_min > tat_limit(modality, settings), F.lit(False))


def study_link(study_id: Column, settings: Settings) -> Column:
    return F.concat(F.lit(settings.link_base), study_id.cast("string"))
