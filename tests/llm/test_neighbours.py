"""Tests for the k-means tree index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm import neighbours
from settlebook.llm.kmeans_tree import KMeansTree
from settlebook.llm.neighbours import VectorIndex
from tests.llm.corpus import sort_rows, with_conflicting_columns


def embeddings(spark, rows):
    rows = list(rows)
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def find_exact_neighbours(vectors: np.ndarray, query_id: int) -> list[int]:
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [n for n in np.argsort(distances, kind="stable") if n != query_id][:10]


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    sample = np.random.default_rng(0).normal(size=(3_000, 8))
    tree = KMeansTree.fit(sample, leaf_rows=20)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert any(tree.children[child] for child in tree.children[0])
    for vector, assigned_leaf in zip(sample[:20], tree.leaves_of(sample[:20])):
        visit_order = list(tree.best_bins_first(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_generalizes_beyond_calibration_sample(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "CALIBRATION_QUERIES", 60)
    monkeypatch.setattr(neighbours, "SAMPLE_COMPONENTS", 2_000 * 24)
    rng = np.random.default_rng(clusters)
    centroids = 3 * rng.normal(size=(clusters, 24))
    vectors = centroids[rng.integers(clusters, size=6_000)] + rng.normal(
        size=(6_000, 24)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = VectorIndex(df).search(df.filter("vec_id % 20 = 0")).collect()

    expected = {
        (q, n) for q in range(0, 6_000, 20) for n in find_exact_neighbours(vectors, q)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert clusters == 1 or actual[0].leaf_visits < 10
    for row in actual[:200]:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_blocked_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 4))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex(df, block_rows=25)
    actual = index.search(df.filter("vec_id % 4 = 0"), target_recall=1)
    expected = [
        (q, r + 1, int(n))
        for q in range(0, 600, 4)
        for r, n in enumerate(find_exact_neighbours(vectors, q))
    ]
    assert sort_rows(actual.select("query_id", "rank", "vec_id")) == sort_rows(expected)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 0.0]),
        (3, [9.0, 9.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    df = embeddings(spark, [*valid, *enumerate(invalid, 10), (None, [1.0, 1.0])])
    actual = VectorIndex(df).search(df).select("query_id", "rank", "vec_id", "score")
    assert sort_rows(actual) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 5.0),
    ]


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert VectorIndex(empty_df).search(single_row_df).count() == 0
    index = VectorIndex(single_row_df)
    assert index.search(single_row_df).count() == index.search(empty_df).count() == 0
