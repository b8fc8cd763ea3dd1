"""Column functions that derive patient keys and ages from free text entered by sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PEDIATRIC, ADULT = "Pediatric", "Elder"
MIN_ADULT_AGE = 15

# Values that sites enter when the medical record number is missing.
PLACEHOLDER_PATIENT_IDS = ("", "NA", "0")

UNITS_PER_YEAR = {"": 1, "Y": 1, "YRS": 1, "YEARS": 1, "M": 12, "W": 52, "D": 365}

_NUMBER_WITH_UNIT_PATTERN = rf"(?i)\A([0-9]{{1,3}})({'|'.join(UNITS_PER_YEAR)})\z"
_YEARS_AND_MONTHS_PATTERN = r"(?i)\A([0-9]{1,3})Y([0-9]{1,2})M\z"


def patient_key(site: Column, patient_id: Column) -> Column:
    """Build a composite patient key, or null if unknown. Patient IDs are only unique per site."""
    normalized_id = F.upper(F.trim(patient_id))
    key = F.concat(site.cast("string"), F.lit(":"), normalized_id)
    return F.when(~normalized_id.isin(*PLACEHOLDER_PATIENT_IDS), key)


def patient_type(age: Column) -> Column:
    """Return the age group used in reports. Non-digits are stripped, so '18M' is treated as 18.

    Text without a parseable number is treated as age 0, but a null age is treated as an adult.
    """
    numeric_age = F.coalesce(
        F.regexp_replace(age, "[^0-9]", "").try_cast("int"), F.lit(0)
    )
    return F.when(age.isNotNull() & (numeric_age < MIN_ADULT_AGE), PEDIATRIC).otherwise(
        ADULT
    )


def age_in_years(age: Column) -> Column:
    """Convert an age string to years according to its unit, or null if it cannot be parsed."""
    text = F.replace(age, F.lit(" "))

    def extract_number(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).try_cast("double")

    units_per_year = F.create_map(
        *[F.lit(item) for entry in UNITS_PER_YEAR.items() for item in entry]
    )
    unit = F.upper(F.regexp_extract(text, _NUMBER_WITH_UNIT_PATTERN, 2))
    return F.coalesce(
        extract_number(_NUMBER_WITH_UNIT_PATTERN, 1) / units_per_year[unit],
        extract_number(_YEARS_AND_MONTHS_PATTERN, 1)
        + extract_number(_YEARS_AND_MONTHS_PATTERN, 2) / UNITS_PER_YEAR["M"],
    )
