"""Tests that full-catalogue ranking avoids unnecessary per-user computation and memory use."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions import arrays
from matinee.models import item_scores
from matinee.operators.ranker import Blend, Ranker, Scorer, fixed_scorer


@pytest.mark.parametrize("n_values", [1, 3, 500, 10**9])
def test_top_k_prunes_candidates_and_preserves_tie_order(n_values, monkeypatch):
    rng = np.random.default_rng(6)
    widths = []
    original_select = arrays._best_of_all
    scores = (
        rng.integers(0, n_values, (40, 3001)) / 1e9 + rng.random((40, 3001)) * 1e-12 + 3
    )
    scores[::2, -1] = 5
    monkeypatch.setattr(
        arrays,
        "_best_of_all",
        lambda subset, k: widths.append(subset.shape[1]) or original_select(subset, k),
    )
    expected = np.argsort(-scores.round(9), kind="stable")[:, :10]
    np.testing.assert_array_equal(arrays.top_k_indices(scores, 10), expected)
    assert sum(widths) < 500


@pytest.mark.parametrize("length", [0, 7, 41, 900])
def test_long_profiles_are_scored_without_copying_similarities(length):
    rng = np.random.default_rng(8)
    similarity = rng.random((1000, 1500)) * (
        rng.random((1000, 1500)) < np.linspace(0, 1, 1500)
    )
    rank = np.where(
        similarity > 0, np.argsort(np.argsort(-similarity, axis=0), axis=0), 1000
    ).astype(np.uint16)
    block = SimpleNamespace(
        source_ids=np.arange(1000),
        similarity=similarity,
        rank=rank,
        means=np.full(1500, 2.0),
    )
    movies = np.sort(rng.permutation(1000)[:length])
    stars = rng.integers(1, 6, length)
    queries = pa.record_batch(
        {"movie_ids": [movies], "stars": [stars], "mean_rating": [3.0]}
    )
    tracemalloc.start()
    try:
        (scores,), peak_bytes = (
            item_scores.score_from_nearest(block, queries, 40),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()
    weights = similarity[movies] * (
        np.argsort(np.argsort(-similarity[movies], axis=0), axis=0) < 40
    )
    expected = [
        np.average(stars, weights=column) if column.any() else 2.5
        for column in weights.T
    ]
    np.testing.assert_allclose(scores, expected)
    assert peak_bytes < similarity.nbytes / 2


def test_ranker_skips_scorers_omitted_by_blend(spark):
    def score(_, queries):
        assert all(user % 2 for user in queries["user_id"].to_pylist())
        return np.tile([3.0, 2.0, 1.0], (queries.num_rows, 1))

    movies = spark.range(3).selectExpr("id AS movie_id", "double(id) AS score")
    scorers = {
        "cheap": fixed_scorer(movies),
        "costly": Scorer(movies, 8, lambda *args: None, score),
    }
    blends = [
        Blend("even", {"cheap": 1}, when="user_id % 2 = 0", omits=["costly"]),
        Blend("odd", {"cheap": 0.25, "costly": 0.75}, when="user_id % 2 = 1"),
    ]
    users = spark.range(20).selectExpr("id AS user_id", "array(1L) AS seen_ids")
    recommendations = Ranker(movies.select("movie_id"), scorers).top(
        users, ["user_id"], blends, 1
    )
    actual = (
        recommendations.orderBy("user_id")
        .select("blend", "movie_id", "score", "cheap", "costly")
        .collect()
    )
    assert actual == [("even", 2, 2.0, 2.0, None), ("odd", 0, 2.25, 0.0, 3.0)] * 10
