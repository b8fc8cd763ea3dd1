"""Mix sources to target weights by capped water-filling, on built-in functions alone.

A budget of words is shared out by weight. A source that would be read more than `max_epochs` times
is clamped there, and its excess goes to the others in proportion to their weights, until every
target is feasible. A source then gives all its documents once for each whole epoch, and the first
documents of a seeded shuffle once more for the fraction that is left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyclock.llm.corpus import source_key, text_or_empty, wrap_in_struct
from studyclock.llm.steps import (
    fits_broadcast,
    hash_range_bucket,
    checkpoint_and_free_shuffles,
    with_running_total,
)
from studyclock.operators.skew import skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """What to mix.

    Attributes:
        weights: Rows of `source` and `weight`. Null is a source like any other, and several rows
            of one source add up. A source without a positive, finite weight is left out.
        budget: The words to take, repeats counted. By default as many as the corpus has. If the
            sources cannot give that many, each gives `max_epochs`.
    """

    weights: DataFrame
    max_epochs: float = 3.0
    budget: float | None = None
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError("max_epochs must be positive, and the budget not negative")


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Weights that run through `cycle` over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(source_key())) - 1
    weight = F.get(F.lit([float(weight) for weight in cycle]), place % len(cycle))
    return documents.select("source").distinct().withColumn("weight", weight)


def count_repetitions(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For each row: `doc_id`, `source`, `size`, `source_size`, `target` and its `repetitions`.

    Sizes are in words, and a null or empty text has none. A source's words times repetitions miss
    its target by at most half a document. Rows equal in id, text and source are repeated equally
    often. Other columns are ignored, and an empty table gives no rows.
    """
    sized = checkpoint_and_free_shuffles(
        _compute_document_sizes(documents, mixture.seed)
    )
    return _with_repetitions(sized, _build_sampling_plan(sized, mixture)).select(
        "doc_id", "source", "size", "source_size", "target", "repetitions"
    )


def mix_sources(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each row with all its columns, as often as `count_repetitions` says. Ids repeat with it."""
    plan = _build_sampling_plan(
        checkpoint_and_free_shuffles(_compute_document_sizes(documents, mixture.seed)),
        mixture,
    )
    rows = wrap_in_struct(
        documents, group=source_key(), draw=_sampling_hash(mixture.seed)
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repetitions").cast("int")))
    return _with_repetitions(rows, plan).select("row", copies).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    return documents.select(
        "doc_id",
        "source",
        source_key().alias("group"),
        _sampling_hash(seed).alias("draw"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )


def _build_sampling_plan(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """For each source its target, its whole `epochs` and the `last_draw` that is taken again."""
    targets = _targets(sized, mixture)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    rest = (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")

    draws = sized.groupBy("group", "draw").agg(F.sum("size").alias("size"))
    draws = draws.withColumn(
        "cell", hash_range_bucket(sized.sparkSession, F.col("draw"))
    )
    shuffled = with_running_total(draws, F.col("size"), ["draw"], ["group"])
    taken = _join_sources(shuffled, targets.select("group", rest)).filter(
        F.col("before") + F.col("size") / 2 < F.col("rest")
    )
    cuts = taken.groupBy("group").agg(F.max("draw").alias("last_draw"))
    return checkpoint_and_free_shuffles(targets.join(cuts, "group", "left"))


def _targets(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources below their cap absorb the budget."""
    weight = F.col("weight").cast("double")
    weights = mixture.weights.filter((weight > 0) & (weight < math.inf))
    weights = weights.groupBy(source_key().alias("group")).agg(
        F.sum(weight).alias("weight")
    )
    sizes = sized.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_and_free_shuffles(sizes.join(weights, "group", "left"))

    budget = mixture.budget
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while level < math.inf:
        clamped = weight * level >= cap
        clamped_size, open_weight = sources.agg(
            F.sum(F.when(clamped, F.col("source_size"))),
            F.sum(F.when(~clamped, weight)),
        ).first()
        left = budget - mixture.max_epochs * (clamped_size or 0)
        raised = left / open_weight if open_weight else math.inf
        if raised <= level:
            break
        level = raised

    target = F.when(weight.isNotNull(), F.least(weight * level, cap)).otherwise(0.0)
    return sources.select("group", "source_size", target.alias("target"))


def _with_repetitions(rows: DataFrame, plan: DataFrame) -> DataFrame:
    again = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return _join_sources(rows, plan).withColumn("repetitions", F.col("epochs") + again)


def _join_sources(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    if fits_broadcast(per_source, F.octet_length("group") + 64):
        return rows.join(F.broadcast(per_source), "group")
    return skew_join(rows, per_source, "group")
