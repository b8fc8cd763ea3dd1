"""Date and time arithmetic on timezone-naive (`timestamp_ntz`) columns.

`date_trunc`, `date_format` and `datetime` literals apply a time zone conversion, which shifts
timestamps that fall in a DST gap. These functions do not depend on the session or system time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether `time` is in the inclusive date range. Supports predicate pushdown."""
    return (time >= timestamp_ntz_literal(start_date)) & (
        time < timestamp_ntz_literal(end_date + timedelta(days=1))
    )


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def hour_start(time: Column | str) -> Column:
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def date_hour(time: Column) -> Column:
    """Format `time` as 'yyyy-MM-dd HH:00:00'."""
    return F.concat(F.substring_index(time.cast("string"), ":", 1), F.lit(":00:00"))


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.lit(timedelta(microseconds=1)))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_ntz_literal(date(1970, 1, 1)), time)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed fractional minutes, negative if `end` is before `start`."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes, rounded toward negative infinity."""
    return F.floor(minutes_between(start, end))


def duration_band(
    duration: Column, upper_bounds: Mapping[str, timedelta], overflow_label: str
) -> Column:
    """Bucket `duration` by ascending, exclusive `upper_bounds`, defaulting to `overflow_label`."""
    bands = [
        F.when(duration < F.lit(bound), label) for label, bound in upper_bounds.items()
    ]
    return F.coalesce(*bands, F.lit(overflow_label))
