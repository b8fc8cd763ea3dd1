"""Test SimHash fingerprints and clusters against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from studyclock.llm import bk_tree, queries, simhash, steps, union_find
from studyclock.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    reference_components,
    collect_document_rows,
    random_text,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def close(a: int, b: int, radius: int = 2) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= radius


def assert_same_components(roots: dict, edges: list[tuple]) -> None:
    nodes = {node for edge in edges for node in edge}
    assert reference_components(roots, roots.items()) == reference_components(
        nodes, edges
    )


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=1), st.integers(0, 4)
)
def test_bk_tree_search_finds_all_values_within_radius_in_same_tree(trees, radius):
    values = np.array([value for tree in trees for value in tree])
    bounds = np.cumsum([0, *map(len, trees)])
    roots = np.repeat(bounds[:-1], np.diff(bounds))
    matches = bk_tree.search(
        values, *bk_tree.build_trees(values, bounds), values + 1, roots, radius
    )
    expected = [
        (a + 1, b)
        for tree in trees
        for a in tree
        for b in tree
        if close(a + 1, b, radius)
    ]
    assert_same_rows(
        (pair for a, b in matches for pair in zip(a.tolist(), b.tolist())), expected
    )


def test_merges_long_chain_across_tasks_into_one_component(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 100)
    edges = [(n, n + 1) for n in range(400) if n != 300] + [
        (-1, -n) for n in range(2, 100)
    ]
    forests = create_local_df(
        spark,
        [(node, a) for a, b in edges for node in (a, b)],
        union_find.FOREST_SCHEMA,
    )
    assert_same_components(dict(union_find.merge_forests(forests).collect()), edges)


@pytest.mark.parametrize(
    ("radius", "limit"), [(1, 2**20), (3, 0)], ids=["broadcast", "shuffled"]
)
def test_finds_edges_across_trees_of_skewed_shard(spark, monkeypatch, radius, limit):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << n for n in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(600)
    ]
    values = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    df = create_local_df(spark, [[value] for value in values], "fingerprint long")
    edges = [pair for pair in combinations(values, 2) if close(*pair, radius)]
    assert_same_components(
        dict(simhash.cluster_fingerprints(df, radius).collect()), edges
    )


def test_deduplicates_edge_cases_to_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    rows += [(None, rows[3][1] + " and more", "x"), (7, "ONE\n", "x")]
    clusters = simhash.cluster_by_simhash(make_documents_df(spark, rows))[
        "doc_id", "component_id"
    ]
    component_ids = [
        900,
        900,
        900,
        903,
        904,
        905,
        905,
        905,
        None,
        900,
        -(2**63),
        903,
        -(2**63),
    ]
    assert_same_rows(
        clusters.collect(),
        [(row[0], component_id) for row, component_id in zip(rows, component_ids)],
    )
    deduplicated = collect_document_rows(
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert_same_rows(deduplicated, [rows[i] for i in (0, 3, 4, 5, 7, 8, 10)])


def test_handles_skew_when_one_third_of_rows_are_identical(spark):
    rows = [
        (doc_id, random_text(20, doc_id if doc_id % 3 else 0)) for doc_id in range(900)
    ]
    clusters = simhash.cluster_by_simhash(make_documents_df(spark, rows))[
        "doc_id", "component_id"
    ]
    assert_same_rows(
        clusters.collect(),
        [(doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(900)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(9, 1), "a")]], ids=["no rows", "no links"]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        collect_document_rows(
            simhash.drop_near_duplicates(make_documents_df(spark, rows))
        )
        == rows
    )


def test_sample_clusters_match_brute_force(spark, sample, sample_documents):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text, _ in sample_documents
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    ]
    assert_same_rows(queries.simhash_components(spark, sample).collect(), expected)
