from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from annalake.llm.embedding_dedup import (
    Quantizer,
    SearchConfig,
    find_near_duplicate_vectors,
)
from tests.llm.support import to_multiset, find_connected_components


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {
            name: F.lit("x")
            for name in ("vector", "node", "copies", "component_id", "kept")
        }
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("dimension", "block_rows"), [(64, 8192), (64, 60), (5, 100), (100, 8192)]
)
def test_near_duplicates_match_brute_force(spark, dimension, block_rows):
    rng = np.random.default_rng(dimension)
    centroid_ids = np.minimum(rng.zipf(1.3, 700), 80)
    vectors = (
        rng.normal(size=(81, dimension))[centroid_ids]
        + rng.normal(size=(700, dimension)) * rng.random((700, 1)) * 0.5
    )
    vectors[:30], labels = vectors[30:60], rng.choice(3, 700, p=[0.7, 0.2, 0.1])
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(700, dtype=bool)
    )
    components = find_connected_components(700, np.argwhere(adjacency))
    df = embeddings(spark, list(zip(range(700), vectors.tolist(), labels.tolist())))
    expected = [
        (id_, adjacency[id_].sum(), min(components[id_]), id_ == min(components[id_]))
        for id_ in range(700)
    ]
    assert to_multiset(
        find_near_duplicate_vectors(df, SearchConfig(block_rows=block_rows))
    ) == to_multiset(expected)


def test_estimates_are_unbiased_with_predicted_standard_deviation():
    pair = np.zeros((2, 48))
    pair[0, 0], pair[1, :2] = 1, (0.8, 0.6)
    z_scores = []
    for seed in range(1500):
        quantizer = Quantizer(48, seed)
        codes, factors = quantizer.encode(pair[:1])
        estimate = quantizer.estimate(codes, factors, quantizer.rotate(pair[1:]))[0]
        z_scores.append((estimate - 0.8) / quantizer.deviation(factors, 0.8))
    assert np.mean(z_scores) == pytest.approx(0, abs=0.08)
    assert np.std(z_scores) == pytest.approx(1, abs=0.08)


def test_error_bounds_prune_unrelated_pairs_before_exact_cosine():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(1000, 64)))
    quantizer = Quantizer(64, 0)
    codes, factors = quantizer.encode(vectors[:500])
    estimates = quantizer.estimate(codes, factors, quantizer.rotate(vectors[500:]))
    assert (
        np.mean(estimates + 4.3 * quantizer.deviation(factors, 0.93)[:, None] >= 0.93)
        < 1e-4
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    singleton_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    duplicate_rows = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (None, [1e-300, 1e-300], 1),
        (4, [1e300, 1.1e300], 1),
    ]
    expected = [(id_, 0, id_, True) for id_, *_ in singleton_rows] + [
        (id_, 3, 3, id_ == 3) for id_, *_ in duplicate_rows
    ]
    assert to_multiset(
        find_near_duplicate_vectors(embeddings(spark, singleton_rows + duplicate_rows))
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
