"""Filter a large table to a set of keys without shuffling it."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.operators.shuffle import KeyShuffle

# About 50 MB as a broadcast hash table of bigints.
MAX_BROADCAST_KEYS = 1_000_000

# A gap in the key range is only worth filtering out if it can span a few Parquet pages.
MIN_GAP = 100_000
MAX_GAPS = 8
_NUM_BUCKETS = 4_096


class KeySet:
    """A set of bigint keys whose statistics are computed once and reused to filter several tables.

    Reports cover one month, while their logs cover the full history. A shuffled semi join would
    move every log row and send each hot key to a single task. Instead, the log is filtered by key
    range, which enables Parquet data skipping, and by exact key only if the keys are few enough to
    broadcast. Any false positives are pre-aggregated and then dropped by the caller's join.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._keys = rows.select(F.col(column).alias("key")).filter(
            F.col("key").isNotNull()
        )
        self.size, self._least, self._greatest = self._keys.agg(
            F.count("key"), F.min("key"), F.max("key")
        ).first()
        self._gaps = self._widest_gaps() if self.size else []

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Return all rows whose `column` is in the key set, possibly with false positives."""
        if self.size > MAX_BROADCAST_KEYS:
            return self.within_ranges(rows, column)
        return self.matching(rows, column)

    def matching(self, rows: DataFrame, column: str) -> DataFrame:
        """Semi join `rows` to the keys on `column`, shuffling if they are too many to broadcast."""
        keys_df = self._keys.select(F.col("key").alias(column))
        in_range_df = self.within_ranges(rows, column)
        if self.size > MAX_BROADCAST_KEYS:
            shuffle = KeyShuffle(column, keys_df, in_range_df)
            keys_df = shuffle.deal(shuffle.reduce(lambda df: df.distinct(), keys_df))
        else:
            keys_df = F.broadcast(keys_df)
        return in_range_df.join(keys_df, column, "left_semi")[rows.columns]

    def within_ranges(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter `rows` to the key ranges, using predicates that are pushed down to the scan."""
        if self.size == 0:
            return rows.filter(F.lit(False))
        key = F.col(column)
        in_range_df = rows.filter(key.between(self._least, self._greatest))
        for gap_start, gap_end in self._gaps:
            in_range_df = in_range_df.filter((key <= gap_start) | (key >= gap_end))
        return in_range_df

    def _widest_gaps(self) -> list[tuple[int, int]]:
        """Return the pairs of keys that bound the widest gaps in the key range.

        A single outlier key would otherwise extend the range over the full history. Gaps are found
        using a histogram with a fixed number of buckets.
        """
        span = self._greatest - self._least
        if span < MIN_GAP:
            return []
        bucket = F.shiftright("key", (span // _NUM_BUCKETS).bit_length())
        buckets_df = self._keys.groupBy(bucket).agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        )
        gaps = [(a.high, b.low) for a, b in pairwise(sorted(buckets_df.collect()))]
        widest = nlargest(MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
        return [
            (gap_start, gap_end)
            for gap_start, gap_end in widest
            if gap_end - gap_start >= MIN_GAP
        ]
