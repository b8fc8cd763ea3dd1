"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds in toxic versus clean text, under a Dirichlet prior centered on
the word's stem. A linear scan finds all maximal segments, so a short insult in a long text is not
averaged away. Clean text of n words has about K n exp(-lambda s) segments scoring at least s
(Karlin and Altschul, PNAS 1990), so the maximum score follows a Gumbel distribution. This gives a
significance test for any text length. The negative log E-values of the significant segments are
summed and converted to a probability by logistic regression.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.llm.batches import Batches, split_batches_by_bytes, map_batches
from studyclock.llm.corpus import KEY_TYPE, document_key, text_or_empty, wrap_in_struct
from studyclock.llm.segments import Segment, find_maximal_segments
from studyclock.llm.steps import fits_broadcast, checkpoint_and_free_shuffles

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTH = 4
_MAX_WORD_LENGTH = 100
_MAX_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: Maximum size of the seeded sample of labeled documents used for training.
        prior: Strength of the Dirichlet prior, in pseudo-counts.
        min_log_odds: Words and stems with lower log-odds are pooled into the background score.
        max_entries: Maximum lexicon size, applied separately to words and stems.
        significance: Maximum p-value, relative to clean text, at which a passage is significant.
    """

    max_examples: int = 20_000
    prior: float = 1.0
    min_log_odds: float = 2.5
    max_entries: int = 100_000
    significance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds lookup by word, falling back to the stem and then to the negative `background`."""

    words: dict[str, float]
    stems: dict[str, float]
    background: float

    def segments(self, text: str) -> tuple[int, list[Segment]]:
        """Return the word count and the maximal-scoring segments of the text."""
        words = _words(text)
        stems = [word[:STEM_LENGTH] for word in words]
        stem_scores = map(self.stems.get, stems, repeat(self.background))
        scores = np.fromiter(map(self.words.get, words, stem_scores), float, len(words))
        return len(words), find_maximal_segments(scores)


@dataclass(frozen=True)
class GumbelParams:
    """Gumbel distribution of segment scores in clean text: `decay` is lambda, `log_rate` is log K."""

    decay: float
    log_rate: float
    significance: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log of the E-value, the expected count of such segments in clean text."""
        return self.decay * score - self.log_rate - math.log(n_words)

    def p_value(self, score: float, n_words: int) -> float:
        return -math.expm1(-math.exp(min(-self.surprise(score, n_words), 50.0)))

    def is_significant(self, score: float, n_words: int) -> bool:
        return self.p_value(score, n_words) <= self.significance

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Return log1p of the summed negative log E-values of the significant segments."""
        significant_scores = (
            score for score in scores if self.is_significant(score, n_words)
        )
        return math.log1p(
            sum(max(0.0, self.surprise(score, n_words)) for score in significant_scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity classifier. `floor` is the probability when no passage is significant."""

    lexicon: Lexicon
    extremes: GumbelParams
    floor: float
    intercept: float
    slope: float

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return the probability that the text is toxic, and its significant passages."""
        n_words, segments = self.lexicon.segments(text)
        segments = [
            segment
            for segment in segments
            if self.extremes.is_significant(segment.score, n_words)
        ]
        if not segments:
            return self.floor, []
        word_spans = [
            match.span()
            for match in WORD_PATTERN.finditer(_lower_preserving_length(text))
        ]
        passages = [
            (
                word_spans[start][0],
                word_spans[end - 1][1],
                score,
                self.extremes.p_value(score, n_words),
            )
            for start, end, score in segments
        ]
        evidence = self.extremes.evidence(
            [segment.score for segment in segments], n_words
        )
        probability = float(_sigmoid(self.intercept + self.slope * evidence))
        return min(1.0, self.floor + (1 - self.floor) * probability), passages


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Label rows containing a null are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no examples, no passages are detected and every text scores the smoothed
    fraction of toxic examples.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64(F.lit(config.seed), "doc_id")).limit(
        config.max_examples
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = checkpoint_and_free_shuffles(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )

    lexicon = _fit_lexicon(examples, config)
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score_segments(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            word_counts, doc_segments = zip(
                *map(broadcast_lexicon.value.segments, batch["text"].to_pylist())
            )
            yield batch["toxic"], word_counts, [
                [segment.score for segment in segments] for segments in doc_segments
            ]

    scored_examples = map_batches(
        examples, score_segments, "toxic boolean, n_words long, scores array<double>"
    )
    scored_examples = sorted(scored_examples.collect())
    gumbel = _fit_gumbel([row for row in scored_examples if not row.toxic], config)
    evidence = np.array(
        [gumbel.evidence(row.scores, row.n_words) for row in scored_examples]
    )
    is_toxic = np.array([row.toxic for row in scored_examples], bool)
    has_evidence = evidence > 0
    floor = float(is_toxic[~has_evidence].sum() + 0.5) / (
        np.count_nonzero(~has_evidence) + 10
    )
    return ToxicityModel(
        lexicon,
        gumbel,
        floor,
        *_fit_logistic(evidence[has_evidence], is_toxic[has_evidence]),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the significant `passages` for each row.

    Each passage has `start` and exclusive `end` offsets in code points, `log_odds` and `p_value`.
    The score depends only on the row's full text. Null and empty texts score as clean text.
    Duplicate rows and null ids are scored like any other row, and other columns are ignored.
    """
    return _score_documents(documents, model).select(
        F.col("key.id").alias("doc_id"), "score", "passages"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    toxic_keys = checkpoint_and_free_shuffles(
        _score_documents(documents, model)
        .filter(F.col("score") >= threshold)
        .select("key")
    )
    toxic_keys = (
        F.broadcast(toxic_keys)
        if fits_broadcast(toxic_keys, F.lit(64))
        else toxic_keys.distinct()
    )
    return (
        wrap_in_struct(documents, key=document_key())
        .join(toxic_keys, "key", "left_anti")
        .select("row.*")
    )


def _score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            yield batch["key"], *zip(
                *map(broadcast_model.value.judge, batch["text"].to_pylist())
            )

    return map_batches(
        documents.select(document_key().alias("key"), text_or_empty().alias("text")),
        score_partition,
        f"key {KEY_TYPE}, score double,"
        " passages array<struct<start long, end long, log_odds double, p_value double>>",
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase text, preserving length. Only the dotted capital I would become two code points."""
    return text.replace("İ", "i").lower()


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(_lower_preserving_length(text))


def _extract_word_contexts(batches: Batches) -> Iterator[tuple]:
    """Yield each text's distinct words, each with a hash of its last occurrence's neighbors."""
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_BYTES):
        batch_words, context_hashes, labels = [], [], []
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = _words(text)
            neighbors = dict(zip(words, zip(["", *words], [*words[1:], ""])))
            batch_words += neighbors
            context_hashes += (
                zlib.crc32(" ".join(pair).encode()) for pair in neighbors.values()
            )
            labels += [is_toxic] * len(neighbors)
        yield batch_words, context_hashes, labels


def _fit_lexicon(examples: DataFrame, config: TrainingConfig) -> Lexicon:
    """Build a lexicon of the words and stems strongly and significantly associated with toxic text.

    Word occurrences are deduplicated per document and per context, so neither a long toxic document
    nor many near-duplicates of it can make its harmless words look toxic.
    """
    occurrences = map_batches(
        examples, _extract_word_contexts, "word string, context long, toxic boolean"
    )
    occurrences = occurrences.filter(F.length("word") <= _MAX_WORD_LENGTH).distinct()
    count_aggs = F.count_if("toxic").alias("bad"), F.count("*").alias("n")
    words = checkpoint_and_free_shuffles(occurrences.groupBy("word").agg(*count_aggs))
    vocab_size, n_toxic, n_total = words.agg(
        F.count("*"), F.sum("bad"), F.sum("n")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return Lexicon({}, {}, -1.0)

    base_rate = n_toxic / n_total
    toxic_count = F.col("bad")
    count = F.col("n")
    log_odds = F.log(F.col("share") / (1 - F.col("share"))) - math.log(
        base_rate / (1 - base_rate)
    )
    log_likelihood_ratio = _deviance(toxic_count, count * base_rate) + _deviance(
        count - toxic_count, count * (1 - base_rate)
    )
    is_informative = (log_odds >= config.min_log_odds) & (
        log_likelihood_ratio >= math.log(vocab_size)
    )

    def with_smoothed_share(counts: DataFrame, prior_mean: Column) -> DataFrame:
        return counts.withColumn(
            "share", (toxic_count + config.prior * prior_mean) / (count + config.prior)
        )

    def keep_most_frequent(counts: DataFrame, term_col: str) -> DataFrame:
        return counts.orderBy(F.desc("n"), term_col).limit(config.max_entries)

    words = words.withColumn("stem", F.substring("word", 1, STEM_LENGTH))
    stems = words.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    stems = checkpoint_and_free_shuffles(
        keep_most_frequent(
            with_smoothed_share(stems, F.lit(base_rate)).filter(is_informative), "stem"
        )
    )
    stem_priors = F.broadcast(stems.select("stem", F.col("share").alias("centre")))
    words = with_smoothed_share(
        words.join(stem_priors, "stem", "left"), F.coalesce("centre", F.lit(base_rate))
    )
    words = keep_most_frequent(
        words.filter(is_informative | F.col("centre").isNotNull()), "word"
    )
    word_rows = words.select("word", log_odds.alias("log_odds"), "bad", "n").collect()

    toxic_oov_rate = 1 - (sum(row.bad for row in word_rows) + 1) / (n_toxic + 2)
    clean_oov_rate = 1 - sum(row.n - row.bad for row in word_rows) / (
        n_total - n_toxic + 1
    )
    return Lexicon(
        {row.word: row.log_odds for row in word_rows},
        dict(stems.select("stem", log_odds).collect()),
        min(math.log(toxic_oov_rate / clean_oov_rate), -1 / n_total),
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _fit_gumbel(clean_rows: list, config: TrainingConfig) -> GumbelParams:
    """Fit the Gumbel parameters to clean texts using the peaks-over-threshold method.

    A pseudo-observation with an excess of 1 is added, since exact log-odds have a decay of 1.
    """
    threshold = config.min_log_odds
    excesses = [
        1.0,
        *(
            score - threshold
            for row in clean_rows
            for score in row.scores
            if score >= threshold
        ),
    ]
    decay = len(excesses) / sum(excesses)
    rate = len(excesses) / (sum(row.n_words for row in clean_rows) + 1)
    return GumbelParams(decay, math.log(rate) + decay * threshold, config.significance)


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the logistic regression intercept and slope using Newton's method.

    A weak Gaussian prior keeps them finite when the classes are separable. The prior treats a
    single barely significant passage as noise, and a negative log E-value of ten as toxic.
    """
    prior_mean = np.array([-12.0, 6.0])
    prior_precision = 0.1
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = prior_mean.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (probabilities - is_toxic) + prior_precision * (
            weights - prior_mean
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + prior_precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(value):
    return np.exp(-np.logaddexp(0.0, -value))
