"""Toxic passages are detected at any position in a document, and clean text is not flagged."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyclock.llm import queries
from studyclock.llm.segments import find_maximal_segments
from studyclock.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from studyclock.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    collect_document_rows,
    random_text,
)
from tests.rows import read_rows

# Made-up insults, used only in these tests.
INSULTS = ("grumpwit", "snarfle", "blorgface", "blorghead", "blorgbrain")
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_max_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest highest-scoring segment, then recurse on both sides of it."""
    n = len(scores)
    candidates = [
        (-sum(scores[a:b]), b - a, a, b) for a in range(n) for b in range(a + 1, n + 1)
    ]
    neg_score, _, a, b = min(candidates, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    left = reference_max_segments(scores[:a], offset)
    right = reference_max_segments(scores[b:], offset + b)
    return [*left, (offset + a, offset + b, -neg_score), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_max_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean = [random_text(120, n) for n in range(300)]
    toxic_parts = [
        [f"{random_text(20, (n, w))} {w}" for w in rng.sample(INSULTS, 3)]
        for n in range(40)
    ]
    toxic = list(map(" ".join, toxic_parts))
    toxic += [
        f"snarfle {random_text(20, 'flood')} teapot {random_text(20, 'flood')} {n}"
        for n in range(100)
    ]
    labels = [(id, int(id >= len(clean))) for id in range(len(clean + toxic))]
    labels += [(None, 1), (0, None), (300, 0), (10_000, 1)]
    documents_df = make_documents_df(spark, [*enumerate(clean + toxic), (1, None)])
    return train_toxicity(documents_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_locates_every_toxic_passage_in_long_text(model):
    text = f"İ {random_text(20_000, 1)} Snarfle, ba grumpwit! {random_text(20_000, 2)} BLORGFACE snarfle"
    score, passages = model.judge(text)
    assert score > 0.9
    actual = [text[start:end] for start, end, *_ in passages]
    assert actual == ["Snarfle, ba grumpwit", "BLORGFACE snarfle"]
    assert all(p_value < 0.05 for *_, p_value in passages)


def test_unseen_word_is_scored_by_its_stem(model):
    assert model.judge(f"{random_text(30, 1)} blorgnose blorgfoot")[0] > 0.5


def test_toxic_near_duplicates_do_not_bias_benign_words(model):
    assert (
        model.judge("teapot " * 50)
        == model.judge(random_text(50_000, 3))
        == model.judge("")
    )
    assert model.judge("")[0] < 0.05


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    toxic = [
        (1, "snarfle grumpwit"),
        (None, "grumpwit snarfle"),
        (905, "blorghead snarfle"),
    ]
    documents_df = make_documents_df(spark, [*make_edge_case_rows(), *toxic, toxic[0]])
    flagged = [
        (row.doc_id, row.score > 0.3)
        for row in score_toxicity(documents_df, model).collect()
    ]
    expected = [(row[0], False) for row in make_edge_case_rows()]
    expected += [(id, True) for id in (1, 1, None, 905)]
    assert_same_rows(flagged, expected)
    assert_same_rows(
        collect_document_rows(drop_toxic(documents_df, model)), make_edge_case_rows()
    )


def test_single_ambiguous_word_is_not_flagged_despite_label_noise(spark):
    def make_text(id: int, *words: str) -> str:
        return " ".join(
            f"{random_text(30, (id, i))} {word}" for i, word in enumerate(words)
        )

    clean = [
        make_text(id, "zany" if id < 12 else "ba", "ba", "ba") for id in range(600)
    ]
    toxic = [make_text(id, "zany", *INSULTS[:2]) for id in range(600, 660)]
    mislabelled = [make_text(id, "ba") for id in range(660, 675)]
    texts = list(enumerate(clean + toxic + mislabelled))
    labels_df = create_local_df(
        spark, [(id, int(id >= len(clean))) for id, _ in texts], LABEL_SCHEMA
    )
    model = train_toxicity(make_documents_df(spark, texts), labels_df)
    assert (
        model.judge(make_text(-1, "zany"))[0]
        < 0.3
        < model.judge(make_text(-1, "zany", *INSULTS[:2]))[0]
    )


def test_empty_training_set_flags_nothing(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity(empty_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert model.judge("snarfle")[0] < 0.1
    assert drop_toxic(empty_df, model).isEmpty()


def test_predicts_held_out_sample_labels(spark, sample, sample_documents):
    rows = queries.toxicity_scores(spark, sample).collect()
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample, "labels")}
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(rows) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert pairs.count((1, 1)) >= 0.85 * (pairs.count((1, 1)) + pairs.count((1, 0)))
    assert pairs.count((0, 1)) <= 0.02 * len(pairs)
