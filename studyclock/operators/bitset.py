"""Bitsets of bigint ids in 64-bit words: exact for any ids, and compact for dense ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.operators import keyset
from studyclock.session import checkpoint

WORD, BITS = "_word", "_bits"


def word_index(column: str) -> Column:
    """Return the index of the word that holds an id, for use as a grouping key."""
    return F.shiftright(column, 6).alias(WORD)


def bitmask_agg(column: str) -> Column:
    """Aggregate the ids in a word into a bitmask with one bit set per distinct id."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _bit_offset(column))
    ).alias(BITS)


class BitSet:
    """A bitset built once from an id column and reused for membership tests on several tables.

    The words are broadcast if they fit the broadcast limit. Otherwise each lookup costs a shuffle.
    """

    def __init__(self, rows: DataFrame, column: str):
        words_df = checkpoint(rows.groupBy(word_index(column)).agg(bitmask_agg(column)))
        self._words = (
            F.broadcast(words_df)
            if words_df.count() <= keyset.MAX_BROADCAST_KEYS
            else words_df
        )

    def flag(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean `output_col` to `rows` indicating whether `column` is in the set."""
        joined_df = rows.withColumn(WORD, word_index(column)).join(
            self._words, WORD, "left"
        )
        return joined_df.select(
            *rows.columns,
            F.bit_get(BITS, _bit_offset(column)).eqNullSafe(1).alias(output_col),
        )


def _bit_offset(column: str) -> Column:
    return F.col(column).bitwiseAND(63).cast("int")
