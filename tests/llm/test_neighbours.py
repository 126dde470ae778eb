"""Tests for the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from claimbook.llm import queries
from claimbook.llm.neighbours import BinaryCoder, SubstringTables, build_index
from tests.compare import assert_same_rows
from tests.llm.corpus import sample, table, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def validate_and_compute_recall(rows, vectors, query_ids, k):
    """Validate the scores and ranking of search results, and return recall@k."""
    vectors = np.array(vectors, np.float32).astype(float)
    n_hits = 0
    assert {row.query_id for row in rows} == set(query_ids)
    for query_id in query_ids:
        scores, results = vectors @ vectors[query_id], sorted(
            row for row in rows if row.query_id == query_id
        )
        scores[query_id] = -math.inf
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert [row.score for row in results] == pytest.approx(
            sorted(scores[[row.vec_id for row in results]])[::-1], rel=1e-12
        )
        n_hits += len({row.vec_id for row in results} & set(np.argsort(-scores)[:k]))
    return n_hits / k / len(query_ids)


@pytest.mark.parametrize("radius", [0, 3, 9, 26, 64])
def test_probe_returns_each_code_within_hamming_radius_once(radius):
    rng = np.random.default_rng(0)
    bits = rng.random((600, 64)) < rng.choice([0.02, 0.1, 0.5, 1], (600, 1))
    codes = np.packbits(bits, axis=1).view(np.int64).ravel()
    tables = SubstringTables(codes)
    radii = np.full(20, radius, np.uint8)
    matches = [
        pair
        for step in range(radius + 1)
        for pair in zip(*tables.probe(codes[:20], step, radii))
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero((bits[:20, None] != bits).sum(axis=2) <= radius))
    )


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(20, 100)), 25, axis=0)
        + rng.normal(size=(500, 100)) / 3
    )
    trained, untrained = (
        BinaryCoder.learn(vectors, iterations) for iterations in (30, 0)
    )
    assert trained.rotation.T @ trained.rotation == pytest.approx(np.eye(64))
    mean_magnitudes = [
        np.abs(coder.centre(vectors) @ coder.rotation).mean()
        for coder in (trained, untrained)
    ]
    assert mean_magnitudes[0] > 1.1 * mean_magnitudes[1]


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = [
        row["embedding"]
        for row in sorted(
            sample(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    rows = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 20), 20)
        >= 0.95
    )


@pytest.mark.parametrize(
    ("dimensions", "noise", "norm_spread"), [(12, 1, 1), (96, 0.1, 0)]
)
def test_recall_across_shards_with_skewed_norms_or_tight_clusters(
    spark, monkeypatch, dimensions, noise, norm_spread
):
    monkeypatch.setattr("claimbook.llm.neighbours.SHARD_COMPONENTS", 500 * dimensions)
    rng = np.random.default_rng(0)
    centres = 1 + rng.normal(size=(50, dimensions))
    vectors = np.repeat(centres, 30, axis=0) + noise * rng.normal(
        size=(1500, dimensions)
    )
    vectors *= rng.lognormal(0, norm_spread, (1500, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_rows=300)
    query_df = vectors_df.filter("vec_id % 100 = 0")
    neighbours_df = index.search(query_df, 10)
    recall = validate_and_compute_recall(
        neighbours_df.collect(), vectors, range(0, 1500, 100), 10
    )
    assert recall >= 0.9 and index.recall(query_df, neighbours_df, 10) == pytest.approx(
        recall
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (10, [-1, 0]),
        (10, [-1, 0]),
        (11, [0, 2]),
    ]
    rows += [(vec_id, [3, 1]) for vec_id in range(100, 20, -1)]
    vectors_df = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "shard", "score"
    )
    index = build_index(vectors_df)
    query_df = vectors_df.filter("vec_id < 11 OR vec_id = 22")
    expected = [
        (10, 1, 11, 0.0),
        (10, 2, 21, -3.0),
        (22, 1, 21, 10.0),
        (22, 2, 23, 10.0),
    ]
    assert_same_rows(index.search(query_df, 2), expected)
    assert index.search(query_df, 500).count() == 2 * 81


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert build_index(vectors_df).search(vectors_df, 3).collect() == []
