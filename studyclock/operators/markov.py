"""Expected total rewards of an absorbing Markov chain, computed by state elimination."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.session import checkpoint, create_local_df

# The remaining states are solved on the driver, as a dense system of at most 250,000 entries.
MAX_LOCAL_STATES = 500


def compute_expected_rewards(
    transitions_df: DataFrame,
    rewards: Mapping[str, Column],
    max_local_states: int = MAX_LOCAL_STATES,
) -> DataFrame:
    """Return the outgoing `count` and expected total rewards until absorption for each `state`.

    The totals x satisfy x = r + Q x, where r is the mean one-step reward and Q holds the transition
    probabilities between states. The system is solved by Gaussian elimination: each iteration
    substitutes the equations of many low-degree states into the rest. Nothing is approximated, so
    the result is exact for any number of states and however low a cycle's exit probability is.

    Args:
        transitions_df: One row per `state` and `target`, with its `count`. A target that never
            appears as a state is absorbing, and every state must be able to reach one.
        rewards: Per-transition reward expressions, keyed by output column name.
    """
    transitions_df = checkpoint(transitions_df)
    reward_cols = list(rewards)
    count = F.col("count")
    states_df = transitions_df.groupBy("state").agg(F.sum(count).alias("count"))
    next_states_df = states_df.select(
        F.col("state").alias("target"), F.col("state").alias("next")
    )
    weighted_rewards = [
        (count * reward.cast("double")).alias(name) for name, reward in rewards.items()
    ]
    terms_df = transitions_df.join(next_states_df, "target", "left")
    terms_df = terms_df.select("state", "next", count.alias("share"), *weighted_rewards)
    terms_df = _eliminate_self_loops(terms_df, reward_cols)

    eliminated = []
    while terms_df.select("state").distinct().count() > max_local_states:
        eliminated.append(
            checkpoint(
                terms_df.join(_find_deferred_states(terms_df), "state", "left_anti")
            )
        )
        remaining_df = terms_df.join(eliminated[-1], "state", "left_anti")
        terms_df = _eliminate_self_loops(
            _substitute_equations(remaining_df, eliminated[-1], reward_cols),
            reward_cols,
        )

    solved_df = _solve_locally(terms_df, reward_cols)
    for batch_df in reversed(eliminated):
        solved_df = checkpoint(
            solved_df.unionByName(
                _aggregate_terms(
                    _substitute_equations(batch_df, solved_df, reward_cols), reward_cols
                )
            )
        )
    return states_df.join(solved_df, "state").select("state", "count", *reward_cols)


def _aggregate_terms(terms_df: DataFrame, reward_cols: list[str]) -> DataFrame:
    """Sum `share` and the rewards per (`state`, `next`) pair.

    A state's total is the sum, over its terms, of the reward plus `share` times `next`'s total.
    """
    sums = (F.sum(name).alias(name) for name in ["share", *reward_cols])
    return terms_df.groupBy("state", "next").agg(*sums)


def _eliminate_self_loops(terms_df: DataFrame, reward_cols: list[str]) -> DataFrame:
    """Solve each equation for its own state.

    The exit probability is a sum of outgoing shares, not 1 minus the self-loop probability.
    """
    is_exit = ~F.col("next").eqNullSafe(F.col("state"))
    share = F.when(is_exit, F.col("share")).otherwise(0.0)
    terms_df = terms_df.withColumns(
        {"next": F.when(is_exit, F.col("next")), "share": share}
    )
    terms_df = _aggregate_terms(terms_df, reward_cols)
    exit_shares_df = terms_df.groupBy("state").agg(F.sum("share").alias("leaving"))
    normalised_cols = (
        (F.zeroifnull(name) / F.col("leaving")).alias(name)
        for name in ["share", *reward_cols]
    )
    return checkpoint(
        terms_df.join(exit_shares_df, "state").select("state", "next", *normalised_cols)
    )


def _find_deferred_states(terms_df: DataFrame) -> DataFrame:
    """Return the states with a lower-degree neighbour. The rest can be eliminated in one batch."""
    edges_df = terms_df.select("state", "next").dropna()
    edges_df = edges_df.union(edges_df.select("next", "state"))
    ranks_df = edges_df.groupBy("state").agg(
        F.struct(F.count("*"), F.xxhash64("state"), "state")
    )
    ranked_edges_df = edges_df.join(ranks_df.toDF("state", "own"), "state")
    ranked_edges_df = ranked_edges_df.join(ranks_df.toDF("next", "other"), "next")
    return ranked_edges_df.filter("other < own").select("state").distinct()


def _substitute_equations(
    terms_df: DataFrame, equations_df: DataFrame, reward_cols: list[str]
) -> DataFrame:
    """Replace each term whose `next` state is in `equations_df` with that state's own terms."""
    substitutions_df = equations_df.select(
        "state", F.struct("next", "share", *reward_cols)
    ).toDF("next", "inner")
    share = F.col("share")
    is_substituted = F.col("inner").isNotNull()
    expanded_df = terms_df.join(substitutions_df, "next", "left").select(
        "state",
        F.when(is_substituted, F.col("inner.next"))
        .otherwise(F.col("next"))
        .alias("next"),
        (share * F.coalesce("inner.share", F.lit(1.0))).alias("share"),
        *((share * F.col("inner")[name]).alias(name) for name in reward_cols),
    )
    return expanded_df.unionByName(
        terms_df.withColumns({"next": F.lit(None), "share": F.lit(0.0)})
    )


def _solve_locally(terms_df: DataFrame, reward_cols: list[str]) -> DataFrame:
    rows = terms_df.collect()
    state_index = {
        state: index for index, state in enumerate({row.state for row in rows})
    }
    coefficients = np.eye(len(state_index))
    step_rewards = np.zeros((len(state_index), len(reward_cols)))
    for state, next_state, share, *rewards in rows:
        step_rewards[state_index[state]] += rewards
        if next_state is not None:
            coefficients[state_index[state], state_index[next_state]] -= share
    totals = np.linalg.solve(coefficients, step_rewards).tolist()
    solved_rows = [
        (state, None, 1.0, *total)
        for state, total in zip(state_index, totals, strict=True)
    ]
    return create_local_df(terms_df.sparkSession, solved_rows, terms_df.schema)
