"""Outcome probabilities for open studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock import vocabulary as codes
from studyclock.operators.markov import compute_expected_rewards
from studyclock.operators.timeline import Timeline
from studyclock.plans import facts
from studyclock.sources import Source, Sources


def status_outcome_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome probabilities and expected remaining steps for each open status.

    The outcomes are completed, removed and stalled. The transitions of all studies up to their
    first closing status are pooled into a Markov chain. A study without a closing status gets one
    extra transition, into the stalled state.
    """
    statuses_df = Sources(spark, source)["study_statuses"].drop("by_user_fk")
    transitions_df = (
        facts.apply_over_status_histories(statuses_df, _open_state_transitions)
        .groupBy("state", "target")
        .count()
    )
    target = F.col("target")
    rewards = {
        "p_completed": target.eqNullSafe(codes.COMPLETED),
        "p_removed": target.isin(*codes.REMOVING_STATUSES).eqNullSafe(True),
        "p_stalled": target.isNull(),
        "expected_steps": F.lit(1),
    }
    outcomes_df = compute_expected_rewards(transitions_df, rewards)
    return outcomes_df.withColumnsRenamed({"state": "status", "count": "transitions"})


def _open_state_transitions(history: Timeline) -> DataFrame:
    """Return each study's transitions until it first closes. A null `target` means stalled."""
    is_closing = F.col("status").isin(*codes.CLOSING_STATUSES)
    history_df = (
        history.with_next("status").with_running_max("is_closed", is_closing).rows
    )
    return history_df.filter(~F.col("is_closed")).select(
        F.col("status").alias("state"), F.col("next.status").alias("target")
    )
