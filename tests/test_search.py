"""Tests for show similarity search, compared against a brute-force baseline."""

import numpy as np
import pytest

from tests.sessions import as_if_large
from viewrank.operators import neighbours
from viewrank.plans.models.search import search_similar_shows, vector_table


def save(spark, output_dir, vectors):
    vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = vector_table(spark, output_dir)
    rows = [(show_id, 1, vector) for show_id, vector in enumerate(vectors.tolist())]
    table.replace(spark.createDataFrame(rows, table.schema))
    return vectors


def test_nearest_neighbour_recall_is_at_least_90_percent(
    spark, output_dir, monkeypatch
):
    rng = np.random.default_rng(5)
    random_vectors = rng.normal(size=(1000, 8))
    duplicate_vectors = np.ones((500, 8))
    vectors = save(spark, output_dir, np.vstack([random_vectors, duplicate_vectors]))
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 32)
    with as_if_large(spark):
        rows = search_similar_shows(spark, output_dir).orderBy("show_id").collect()
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    neighbour_cosines = np.take_along_axis(
        cosines, np.array([row.similar_ids for row in rows]), axis=1
    )
    assert all(len(set(row.similar_ids)) == 10 for row in rows)
    assert np.allclose([row.cosines for row in rows], neighbour_cosines)
    assert all(row.cosines == sorted(row.cosines, reverse=True) for row in rows)
    assert (neighbour_cosines >= np.sort(cosines)[:, [-10]] - 1e-9)[
        : len(random_vectors)
    ].mean() >= 0.9


def test_search_by_id_returns_all_other_shows_when_below_limit(spark, output_dir):
    save(spark, output_dir, [[1, 0], [3, 4], [-1, 0]])
    (row,) = search_similar_shows(spark, output_dir, [0, 99]).collect()
    assert (row.similar_ids, row.cosines) == ([1, 2], pytest.approx([0.6, -1]))


def test_single_show_has_no_neighbours(spark, output_dir):
    save(spark, output_dir, [[1, 0]])
    (row,) = search_similar_shows(spark, output_dir).collect()
    assert row.similar_ids == row.cosines == []


def test_search_requires_saved_vectors(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="no show vectors"):
        search_similar_shows(spark, output_dir)
