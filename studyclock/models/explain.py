"""Attribute the month-over-month change in breach rate to segments of studies."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from studyclock.functions.labels import timeframe
from studyclock.functions.text import normalize_text
from studyclock.functions.times import in_date_range
from studyclock.operators.keyset import KeySet
from studyclock.plans import facts
from studyclock.session import checkpoint, create_local_df
from studyclock.settings import DEFAULTS, Settings
from studyclock.sources import Source, Sources

DIMENSIONS = ("client_id", "modality", "exam", "timeframe", "reader_id")
MAX_CONDITIONS = 3
REMAINDER_LABEL = "all other studies"

# Complexity penalty: each extra condition must add this much to a segment's squared z-score.
CONDITION_PENALTY = 4.0

_COUNT_COLUMNS = ("studies_before", "breaches_before", "studies_now", "breaches_now")

Segment = dict[str, object]


def explain_breach_change(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_segments: int = 5,
) -> DataFrame:
    """Return the segments that best explain the change in breach rate since the previous month.

    A segment filters on up to three of site, modality, exam, shift and reader. Its `contribution`
    to the network-wide change splits into `rate_effect`, from the change in its own rate, and
    `mix_effect`, from the change in its share of studies. Segments are selected greedily by their
    significance (`z_score`) in the direction of the change, and each excludes studies covered by
    earlier ones. A final row covers all other studies, so the contributions sum to `total_change`.

    Thousands of segments are tested, so z-scores of 3 to 4 are expected by chance alone.
    """
    cells = checkpoint(_aggregate_by_dimensions(Sources(spark, source), settings))
    change = _BreachRateChange(cells.agg(*_sum_counts()).first())

    segments: list[Segment] = []
    remaining = cells
    while change.total and len(segments) < max_segments:
        segment = _find_best_segment(remaining, change)
        if segment is None:
            break
        segments.append(segment)
        remaining = remaining.filter(~_matches_segment(segment))

    position_cases = [
        F.when(_matches_segment(segment), rank)
        for rank, segment in enumerate(segments, start=1)
    ]
    position = F.coalesce(*position_cases, F.lit(len(segments) + 1)).alias("position")
    counts = cells.groupBy(position).agg(*_sum_counts())
    labeled_counts = _describe_segments(segments, cells).join(counts, "position")
    return change.with_effects(labeled_counts).orderBy("position")


class _BreachRateChange:
    """Network-wide change in breach rate, attributable to any row that has `_COUNT_COLUMNS`."""

    def __init__(self, totals: Row):
        self._before = totals.studies_before or None
        self._now = totals.studies_now or None
        self._base = totals.breaches_before / self._before if self._before else None
        has_both_months = self._before and self._now
        self.total = (
            totals.breaches_now / self._now - self._base if has_both_months else None
        )

    def contribution(self) -> Column:
        """Return the change in breaches above the network's previous rate, per network study."""
        base_rate = self._number(self._base)
        excess_rate_now = (
            F.col("breaches_now") - base_rate * F.col("studies_now")
        ) / self._number(self._now)
        excess_before = F.col("breaches_before") - base_rate * F.col("studies_before")
        return excess_rate_now - excess_before / self._number(self._before)

    def z_score(self) -> Column:
        """Return the contribution's z-score, assuming studies are randomly assigned to months.

        The per-study variance is floored at the network's. Otherwise a small segment with no
        breaches would have near-zero variance and outrank segments that matter.
        """
        base_rate = self._number(self._base)
        breaches = F.col("breaches_before") + F.col("breaches_now")
        studies = F.col("studies_before") + F.col("studies_now")
        observed_sum_squares = (
            breaches * (1 - base_rate) ** 2 + (studies - breaches) * base_rate**2
        )
        sum_squares = F.greatest(
            observed_sum_squares, studies * base_rate * (1 - base_rate)
        )
        variance = sum_squares / self._number(self._before) / self._number(self._now)
        return F.try_divide(self.contribution(), F.sqrt(variance))

    def with_effects(self, df: DataFrame) -> DataFrame:
        rate_before = F.try_divide("breaches_before", "studies_before")
        rate_now = F.try_divide("breaches_now", "studies_now")
        share_now = F.col("studies_now") / self._number(self._now)
        rate_effect = share_now * F.coalesce(rate_now - rate_before, F.lit(0.0))
        return df.withColumns(
            {
                "rate_before": rate_before,
                "rate_now": rate_now,
                "rate_effect": rate_effect,
                "mix_effect": self.contribution() - rate_effect,
                "contribution": self.contribution(),
                "z_score": self.z_score(),
                "total_change": self._number(self.total),
            }
        )

    @staticmethod
    def _number(value: float | None) -> Column:
        return F.lit(value).cast("double")


def _aggregate_by_dimensions(tables: Sources, settings: Settings) -> DataFrame:
    """Count both months' studies and breaches by dimension, skipping null turnarounds and limits."""
    first_day = settings.previous_month_end.replace(day=1)
    in_period = in_date_range(F.col("created_at"), first_day, settings.as_of)
    studies = facts.load_studies(tables, first_day, settings.month_start).filter(
        in_period
    )
    labeled_studies = facts.with_labels(studies).withColumns(
        {
            "exam": normalize_text(F.col("study_name")),
            "timeframe": timeframe("created_at"),
        }
    )
    is_current_month = F.col("month") == settings.month_start
    breached = F.col("breached")
    study_ids = KeySet(studies, "study_id")
    return (
        facts.with_turnaround(labeled_studies, tables, settings, study_ids)
        .filter(F.col("tat_min").isNotNull() & F.col("limit_min").isNotNull())
        .join(
            facts.latest_reports(study_ids.narrow(tables["reports"], "study_fk")),
            "study_id",
            "left",
        )
        .groupBy(*DIMENSIONS)
        .agg(
            F.count_if(~is_current_month).alias("studies_before"),
            F.count_if(~is_current_month & breached).alias("breaches_before"),
            F.count_if(is_current_month).alias("studies_now"),
            F.count_if(is_current_month & breached).alias("breaches_now"),
        )
    )


def _find_best_segment(cells: DataFrame, change: _BreachRateChange) -> Segment | None:
    """Exhaustively search for the best segment. Return None if no segment adds to the change.

    Each cell is counted under every `shape`, a bitmask of the dimensions a segment filters on.
    Using this many grouping sets instead would generate a method too large for the JVM to compile.
    """
    dimension_bits = {name: 1 << i for i, name in enumerate(DIMENSIONS)}
    bitmasks = [
        bitmask
        for bitmask in range(1, 1 << len(dimension_bits))
        if bitmask.bit_count() <= MAX_CONDITIONS
    ]
    bitmask = F.col("shape")
    masked_dimensions = {
        name: F.when(bitmask.bitwiseAND(bit) > 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    score = change.z_score() ** 2 - CONDITION_PENALTY * F.bit_count(bitmask)
    best_row = (
        cells.withColumn("shape", F.explode(F.lit(bitmasks)))
        .withColumns(masked_dimensions)
        .groupBy(bitmask, *DIMENSIONS)
        .agg(*_sum_counts())
        .filter(change.contribution() * change.total > 0)
        .orderBy(score.desc(), bitmask, *DIMENSIONS)
        .first()
    )
    return best_row and {
        name: best_row[name]
        for name, bit in dimension_bits.items()
        if best_row["shape"] & bit
    }


def _describe_segments(segments: list[Segment], cells: DataFrame) -> DataFrame:
    """Build one row per segment, plus a remainder row, with its conditions as text and columns."""
    rows = []
    for position, segment in enumerate([*segments, {}], start=1):
        conditions = [
            f"{name} = {'unknown' if v is None else repr(v)}"
            for name, v in segment.items()
        ]
        rows.append(
            (
                position,
                " and ".join(conditions) or REMAINDER_LABEL,
                *map(segment.get, DIMENSIONS),
            )
        )
    dimension_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in cells.select(*DIMENSIONS).dtypes
    )
    return create_local_df(
        cells.sparkSession, rows, f"position int, segment string, {dimension_schema}"
    )


def _matches_segment(segment: Segment) -> Column:
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in segment.items())
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
