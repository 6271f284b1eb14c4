"""Tests for the peak memory a task uses to process its partition of the ratings."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions import co_ratings, profile_index
from matinee.functions.audience import ExactNeighbourIndex
from matinee.functions.co_ratings import RatingShard
from matinee.functions.rater_votes import CandidateRaters

PROFILE_LENGTH, USERS_PER_BATCH = 10, 10_000


def _batches(n_batches):
    """Yield profile batches in which every user rated movie 0 and nine of 450 other movies."""
    rng = np.random.default_rng(3)
    offsets = np.arange(USERS_PER_BATCH + 1, dtype=np.int32) * PROFILE_LENGTH
    for batch_index in range(n_batches):
        movies = np.arange(PROFILE_LENGTH) * 50 + rng.integers(
            0, 50, (USERS_PER_BATCH, PROFILE_LENGTH)
        )
        movies[:, 0], stars = 0, rng.integers(1, 6, movies.shape, np.int32)
        yield pa.record_batch(
            {
                "user_id": np.arange(USERS_PER_BATCH) + batch_index * USERS_PER_BATCH,
                "movie_ids": pa.ListArray.from_arrays(offsets, movies.ravel()),
                "stars": pa.ListArray.from_arrays(offsets, stars.ravel()),
                "mean_rating": stars.mean(axis=1),
            }
        )


def _marginal_bytes_per_rating(func, profiles):
    peaks, batch_counts = [], (1, 10, 30)
    for data in map(profiles, batch_counts):
        tracemalloc.start()
        try:
            func(data)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    return (peaks[2] - peaks[1]) / (
        (batch_counts[2] - batch_counts[1]) * USERS_PER_BATCH * PROFILE_LENGTH
    )


def _table(n_batches):
    return pa.Table.from_batches(list(_batches(n_batches)))


@pytest.mark.parametrize("profiles", [_table, _batches])
def test_co_rating_sums_for_hot_movie_stay_within_memory_budget(profiles):
    assert (
        _marginal_bytes_per_rating(
            lambda data: list(RatingShard(data).sums_for(np.arange(2))), profiles
        )
        < 12
    )


@pytest.mark.parametrize("n_dense", [0, 9])
def test_co_rating_sums_are_independent_of_chunk_size(monkeypatch, n_dense):
    for module in (co_ratings, profile_index):
        monkeypatch.setattr(module, "RATINGS_PER_STEP", 7)
    rng, stars = np.random.default_rng(5), np.zeros((200, 80), int)
    for user, row in enumerate(stars):
        row[[0, user % 80, *rng.choice(80, 30 if user < n_dense else 2)]] = 1
    stars *= rng.integers(1, 6, stars.shape)
    profiles = pa.table(
        {
            "movie_ids": [row.nonzero()[0] for row in stars],
            "stars": [row[row > 0] for row in stars],
        }
    )
    dots = stars.T @ stars
    supports = np.sign(stars).T @ np.sign(stars)
    for movie, sums in enumerate(
        RatingShard(iter(profiles.to_batches(30))).sums_for(np.arange(80))
    ):
        (co_rated,) = supports[movie].nonzero()
        np.testing.assert_array_equal(
            sums, [co_rated, dots[movie, co_rated], supports[movie, co_rated]]
        )


@pytest.mark.parametrize(
    "load", [ExactNeighbourIndex, lambda users: CandidateRaters(users, np.arange(400))]
)
def test_loading_user_block_stays_within_memory_budget(load):
    assert _marginal_bytes_per_rating(load, _table) < 28
