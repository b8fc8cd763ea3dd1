"""Test that source mixing reaches each source's capped target using full and partial epochs."""

from collections import Counter

import pytest

from studyclock.llm import queries, steps
from studyclock.llm.mixing import (
    MixtureConfig,
    count_repetitions,
    cyclic_weights,
    mix_sources,
)
from studyclock.operators import skew
from studyclock.session import create_local_df
from tests.llm.texts import (
    assert_no_python_udfs,
    make_edge_case_rows,
    make_documents_df,
    collect_document_rows,
    random_text,
)


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, cap each source at `max_epochs` and redistribute the excess."""
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        s: max_epochs * sizes[s]
        for s, share in shares.items()
        if share > max_epochs * sizes[s]
    }
    if not capped:
        return shares
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | reference_allocation(
        sizes, uncapped_weights, budget - sum(capped.values()), max_epochs
    )


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def make_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def test_sample_sources_are_within_half_a_document_of_target(
    spark, sample, sample_documents
):
    result = queries.source_mixture(spark, sample)
    rows = sorted(result.collect())
    sizes = sum_by_key((source, size(text)) for _, text, source in sample_documents)
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    targets = reference_allocation(sizes, weights, sizes.total(), 3)
    for source, target in targets.items():
        source_rows = [
            (row, d[1])
            for row, d in zip(rows, sample_documents, strict=True)
            if d[2] == source
        ]
        assert all(
            r[1:4] == (size(text), sizes[source], pytest.approx(target))
            for r, text in source_rows
        )
        assert (
            abs(sum(r.taken for r, _ in source_rows) - target)
            <= max(r.size for r, _ in source_rows) / 2
        )
        assert {r.repetitions - target // sizes[source] for r, _ in source_rows} <= {
            0,
            1,
        }
    assert_no_python_udfs(result)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 10, "small": 110, "large": 880, "unweighted": 100}
    rows = [
        (source, 10) for source, n_words in sizes.items() for _ in range(n_words // 10)
    ]
    df = make_documents_df(
        spark,
        [
            (doc_id, random_text(n, doc_id), source)
            for doc_id, (source, n) in enumerate(rows)
        ],
    )
    weights = make_weights_df(
        spark, tiny=5, small=1, large=1, unweighted=float("nan"), absent=9
    )

    def count_sampled_words(**options) -> Counter:
        repetition_rows = count_repetitions(
            df, MixtureConfig(weights, **options)
        ).collect()
        return sum_by_key(
            (row.source, row.size * row.repetitions) for row in repetition_rows
        )

    assert count_sampled_words() == Counter(tiny=30, small=330, large=740)
    assert count_sampled_words(budget=1e9, max_epochs=2) == Counter(
        tiny=20, small=220, large=1760
    )


def test_edge_case_mixture_matches_counts_across_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rows = make_edge_case_rows() + [
        (doc_id, random_text(doc_id, doc_id), "a") for doc_id in range(200)
    ]
    df = make_documents_df(spark, rows)
    weights = cyclic_weights(df)
    assert dict(weights.collect()) == {"": 1, "a": 2, "b": 3, "é": 1, None: 2}
    repetition_rows = count_repetitions(df, MixtureConfig(weights)).collect()
    assert len(repetition_rows) == len(rows)
    assert {
        row.repetitions for row in repetition_rows if row.source in (None, "b", "é")
    } == {3}

    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    mixed = collect_document_rows(
        mix_sources(
            make_documents_df(spark, rows[::-1], partitions=5), MixtureConfig(weights)
        )
    )
    assert set(mixed) <= set(rows)
    assert Counter(row[0] for row in mixed) == sum_by_key(
        (r.doc_id, r.repetitions) for r in repetition_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(
        make_documents_df(spark, []), MixtureConfig(make_weights_df(spark, a=1))
    ).isEmpty()
