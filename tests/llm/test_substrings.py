"""Substring deduplication removes exactly the bytes covered by a substring that occurred earlier."""

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studyclock.llm import queries, substrings
from studyclock.llm.batches import to_byte_buffer
from studyclock.llm.minimizers import compute_window_spans
from studyclock.llm.suffix_array import compute_lcp_array, suffix_array
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows, make_documents_df, random_text, sha256

REPETITIVE_BYTES = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(bytes)


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (id, size, removed spans, kept bytes) per row, using a set of all substrings seen."""
    seen, results = set(), {}
    for id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept = bytes(byte for byte, removed in zip(data, mask) if not removed)
        results[id, text] = (
            id,
            len(data),
            [match.span() for match in re.finditer(b"x+", mask)],
            kept,
        )
    return [results[row[:2]] for row in rows]


def run_substring_dedup(spark, rows: list[tuple], length: int) -> list[tuple]:
    results = substrings.remove_repeated_substrings(
        make_documents_df(spark, rows), length
    ).collect()
    return [
        (id, size, list(map(tuple, spans)), bytes(kept))
        for id, size, spans, kept in results
    ]


@settings(deadline=None, max_examples=300)
@given(st.binary(max_size=120) | REPETITIVE_BYTES, st.sampled_from([1, 5, 12, 200]))
def test_two_stage_sort_orders_all_suffixes(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(text, order, depth).tolist() == expected_lcp


@settings(deadline=None, max_examples=200)
@given(
    st.lists(REPETITIVE_BYTES, max_size=5),
    st.sampled_from([(1, 1), (6, 2), (14, 9), (20, 20)]),
)
def test_each_window_is_in_one_span_and_equal_windows_share_an_anchor(texts, lengths):
    length, texts = lengths[0], [text * 2 for text in texts]
    positions, anchors = [], {}
    spans = compute_window_spans(
        *to_byte_buffer(pa.array(texts, pa.binary())), *lengths
    )
    for row, start, count, anchor, periodic in zip(*spans):
        windows = [
            texts[row][pos : pos + length] for pos in range(start, start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert periodic or len(set(windows)) == count
        positions += [(row, pos) for pos in range(start, start + count)]
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


def test_overlaps_boundaries_and_edge_cases_match_brute_force(spark):
    passage = " ".join(f"item{number}" for number in range(40))
    rows = make_edge_case_rows() + [
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[:100]}]"),
        (4, passage[:60]),
        (5, passage[60:120]),
        (6, "a" * 40_000),
        (7, "xé" * 40),
        (8, f"ä{passage[5:110]}ö, ¤{passage[5:110]}ü"),
        (1000, make_edge_case_rows()[3][1][100_000:200_000]),
        (None, passage),
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows, 100), reference_substring_dedup(rows, 100)
    )


def test_splitting_skewed_anchors_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(substrings, "GROUP_SIZE", 6)
    boilerplate = "all rights reserved here"
    duplicate = random_text(30, "copy")
    rows = [
        (
            id,
            (
                f"{random_text(8, id)} {boilerplate} {random_text(8, -id)}"
                if id % 3
                else duplicate
            ),
        )
        for id in range(300)
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows, 30), reference_substring_dedup(rows, 30)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 100) == []


def test_sample_matches_brute_force(spark, sample, sample_documents):
    expected = [
        (id, size, size - len(kept), len(spans), sha256(kept))
        for id, size, spans, kept in reference_substring_dedup(sample_documents, 100)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample).collect(), expected)
