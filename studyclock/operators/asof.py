"""Forward as-of join: match each row to the next event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyclock.functions.times import epoch_micros
from studyclock.operators.stack import union_by_name
from studyclock.operators.timeline import Timeline, apply_over_timelines


def join_next_event(
    probes_df: DataFrame, events_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the earliest strictly later event of each probe row's key as the struct `output_col`.

    Both sides need `key`, `created_at` and a unique `id`; ties between events go to the lowest id.
    The inputs are unioned into one reverse-chronological timeline, which avoids a range join.
    """

    def to_reverse_timeline(
        df: DataFrame, is_event: bool, payload_col: str
    ) -> DataFrame:
        return df.select(
            key,
            (-epoch_micros(F.col("created_at"))).alias("countdown"),
            F.lit(is_event).alias("is_event"),
            F.bitwise_not("id").alias("tie"),
            F.struct(*df.columns).alias(payload_col),
        )

    def match_next_event(timeline: Timeline) -> DataFrame:
        candidate = F.when(F.col("is_event"), F.struct("countdown", "tie", "event"))
        matched_df = timeline.with_running_max("nearest", candidate).rows
        return matched_df.filter(~F.col("is_event")).select(
            "probe.*", F.col("nearest.event").alias(output_col)
        )

    combined_df = union_by_name(
        [
            to_reverse_timeline(probes_df, False, "probe"),
            to_reverse_timeline(events_df, True, "event"),
        ]
    )
    return apply_over_timelines(
        combined_df, [key], ["countdown", "is_event", "tie"], match_next_event
    )
