"""Test embedding similarity edges and clusters against a brute-force all-pairs comparison."""

import math

import numpy as np
from pyspark.sql import functions as F

from studyclock.llm import embeddings, queries
from studyclock.llm.embeddings import SimilaritySearchConfig, cluster_embeddings
from studyclock.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import reference_components
from tests.rows import read_rows


def table(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>, label int")
    conflicting_cols = ("node", "root", "content", "space", "copies", "n_links")
    return df.withColumns(dict.fromkeys(conflicting_cols, F.lit("clash"))).repartition(
        3
    )


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, n - 1, components[vec_id])
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def random_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_finds_borderline_pairs_chains_and_clusters_larger_than_window(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 100)
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(1500, 32)))
    vectors += [
        random_vector_with_cosine(rng, vectors[n], 0.9801 if n % 2 else 0.9799)
        for n in range(400)
    ]
    vectors += [
        random_vector_with_cosine(rng, vectors[500], rng.uniform(0.985, 1))
        for _ in range(450)
    ]
    vectors += 200 * [vectors[-1]] + [vectors[600]]
    for _ in range(30):
        vectors.append(3 * random_vector_with_cosine(rng, vectors[-1], 0.985))
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 11 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    result = cluster_embeddings(table(spark, rows), SimilaritySearchConfig(window=16))
    assert_same_rows(result.collect(), brute_force_duplicates(rows))


def test_finds_sparse_edges_in_loose_cluster_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIZE", 200)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    vectors = [random_vector_with_cosine(rng, centre, 0.982) for _ in range(3000)]
    vectors += [random_vector_with_cosine(rng, vectors[0], 0.999) for _ in range(500)]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 11 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    assert_same_rows(
        cluster_embeddings(table(spark, rows)).collect(), brute_force_duplicates(rows)
    )


def test_invalid_vectors_and_mismatched_labels_or_dimensions_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    singletons += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
    ]
    duplicates = [
        (31, [1, 2], 1),
        (31, [1, 2], 1),
        (30, [1e30, 2e30], 1),
        (None, [2, 4], 1),
    ]
    assert_same_rows(
        cluster_embeddings(table(spark, singletons + duplicates)).collect(),
        [(row[0], 0, row[0]) for row in singletons]
        + [(row[0], 3, 30) for row in duplicates],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).isEmpty()


def test_pass_count_grows_with_table_size():
    assert (
        SimilaritySearchConfig().passes(0)
        < SimilaritySearchConfig().passes(10**5)
        < SimilaritySearchConfig().passes(10**9)
        < 50
    )


def test_sample_clusters_match_brute_force(spark, sample):
    rows = [
        (r["vec_id"], r["embedding"], r["label"])
        for r in read_rows(sample, "embeddings")
    ]
    expected = [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, n_links, root in brute_force_duplicates(rows)
    ]
    assert_same_rows(queries.embedding_components(spark, sample).collect(), expected)
