"""Test that decontamination flags exactly the words covered by a benchmark n-gram."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from studyclock.llm import queries, steps
from studyclock.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from studyclock.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    assert_no_python_udfs,
    make_edge_case_rows,
    make_documents_df,
    collect_document_rows,
    sha256,
)
from tests.rows import read_rows

BENCHMARK_ITEMS = [
    (10, "What is the capital of Oz?"),
    (9, "is the capital of"),
    (3, "ÉCLAIR Day"),
]
BENCHMARK_ITEMS += [(3, "ÉCLAIR Day"), (None, "nameless"), (4, None), (5, "?!")]
CONTAMINATED_DOCS = [
    (1, "So: WHAT is\nthe capital... of Oz, then?", "a"),
    (2, "the capital of", "a"),
    (3, "éclair day, but Éclair DAY", "a"),
    (None, "a nameless one", "a"),
    (905, "is the capital of is the capital of", "a"),
    (903, f"{make_edge_case_rows()[3][1]} the capital of oz", "a"),
]


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_overlaps(rows: list[tuple], items: list[tuple], n: int) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - n + 1, bool(item_words))):
            ngram_index[item_words[start : start + n]].add(item_id)
    lengths, overlaps = set(map(len, ngram_index)), []
    for doc_id, text, _ in rows:
        doc_words = words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if doc_words[start : start + length] in ngram_index:
                    positions.update(range(start, start + length))
                    item_ids |= ngram_index[doc_words[start : start + length]]
        overlaps.append(
            (doc_id, len(doc_words), sorted(positions), sorted(item_ids - {None}))
        )
    return overlaps


@pytest.fixture
def benchmark(spark):
    return create_local_df(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).withColumn("words", F.lit(0))


@pytest.mark.parametrize(
    "limit", [steps.MAX_BROADCAST_BYTES, 200], ids=["at once", "in parts"]
)
def test_edge_cases_match_brute_force(spark, benchmark, monkeypatch, limit):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", limit)
    rows = make_edge_case_rows() + CONTAMINATED_DOCS + CONTAMINATED_DOCS[:1]
    result = find_contamination(make_documents_df(spark, rows), benchmark, 4)
    assert_same_rows(result.collect(), reference_overlaps(rows, BENCHMARK_ITEMS, 4))


def test_splits_words_only_on_non_alphanumeric_ascii(spark, benchmark):
    rows = [
        (code, f"is the{chr(code)}capital of", "a") for code in (*range(0x180), 0x1F9B4)
    ]
    result = find_contamination(make_documents_df(spark, rows), benchmark, 4)
    assert_same_rows(result.collect(), reference_overlaps(rows, BENCHMARK_ITEMS, 4))


def test_matches_variable_length_items_with_shared_prefix_at_end_of_text(spark):
    prefixes = [" ".join("abcdefghijkl"[:length]) for length in range(1, 13)]
    items = list(enumerate(prefixes[1::2]))
    rows = [(doc_id, f"x a {text}", "a") for doc_id, text in enumerate(prefixes)]
    benchmark = create_local_df(spark, items, "item_id long, text string")
    result = find_contamination(make_documents_df(spark, rows), benchmark)
    assert_same_rows(result.collect(), reference_overlaps(rows, items, 10))


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    df = make_documents_df(spark, make_edge_case_rows() + CONTAMINATED_DOCS[:5])
    clean_df = drop_contaminated(df, benchmark, 4)
    assert_same_rows(
        collect_document_rows(clean_df), make_edge_case_rows() + CONTAMINATED_DOCS[1:2]
    )
    expected_texts = ["So: then?", "the capital of", "éclair day, but ", "a one", ""]
    assert_same_rows(
        collect_document_rows(remove_contaminated_spans(df, benchmark, 4)),
        make_edge_case_rows()
        + [(row[0], text, "a") for row, text in zip(CONTAMINATED_DOCS, expected_texts)],
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    clean_df = drop_contaminated(
        make_documents_df(spark, CONTAMINATED_DOCS), benchmark.filter("false")
    )
    assert clean_df.count() == len(CONTAMINATED_DOCS)


def test_sample_matches_brute_force(spark, sample, sample_documents):
    items = [(row["item_id"], row["text"]) for row in read_rows(sample, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in reference_overlaps(
            sample_documents, items, 10
        )
    ]
    result = queries.benchmark_overlap(spark, sample)
    assert any(row[-1] for row in expected)
    assert_same_rows(result.collect(), expected)
    assert_no_python_udfs(result)
