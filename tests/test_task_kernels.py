"""Test executor-side array kernels against dense reference matrices, at sizes that trigger all their optimisations."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions import joint_search, list_search, rater_search
from matinee.functions.arrays import top_k_indices
from matinee.functions.audience import ExactNeighbourIndex
from matinee.functions.co_ratings import RatingShard
from matinee.functions.list_search import (
    UNSCORED,
    CandidateMovies,
    ScoreBounds,
    score_top_candidates,
    compute_exact_offsets,
)
from matinee.functions.rater_votes import CandidateRaters, VoteScanner

N_USERS, N_MOVIES, K = 3000, 200, 5


@pytest.fixture(scope="module")
def stars():
    """Return a user-by-movie rating matrix with one hot movie, a long tail, and profiles from one to nearly all movies."""
    rng = np.random.default_rng(11)
    probability = np.outer(rng.pareto(1.2, N_USERS), 0.3 / np.arange(1, N_MOVIES + 1))
    probability[:, 0] = 0.85
    is_rated = rng.random(probability.shape) < probability
    is_rated[~is_rated.any(axis=1), -1] = True
    return is_rated * rng.integers(1, 6, probability.shape)


@pytest.fixture(scope="module")
def profiles(stars):
    columns = {
        "user_id": np.arange(N_USERS),
        "movie_ids": [row.nonzero()[0] for row in stars],
        "stars": [row[row > 0] for row in stars],
        "mean_rating": [row[row > 0].mean() for row in stars],
        "targets": [[{"movie_id": movie} for movie in (0, 1, 50)]] * N_USERS,
    }
    return pa.table(columns)


@pytest.fixture(scope="module")
def queries(profiles):
    return profiles.slice(0, 150).to_batches()[0]


def _nearest(stars, user, candidate_mask):
    others = np.flatnonzero(candidate_mask & (np.arange(N_USERS) != user))
    similarities = (
        stars[others]
        @ stars[user]
        / (np.linalg.norm(stars[others], axis=1) * np.linalg.norm(stars[user]))
    )
    top_indices = np.argsort(-similarities.round(9), kind="stable")[
        : min(K, np.count_nonzero(similarities))
    ]
    return others[top_indices], similarities[top_indices]


def _assert_neighbours_match(block, actual, expected):
    users, similarities = zip(*expected)
    assert actual.counts.tolist() == [len(neighbours) for neighbours in users]
    np.testing.assert_array_equal(block.user_ids[actual.users], np.concatenate(users))
    np.testing.assert_allclose(actual.similarities, np.concatenate(similarities))


def test_nearest_users_and_their_common_movies(stars, profiles, queries):
    block = ExactNeighbourIndex(profiles)
    actual = block.nearest_users(queries, K)
    _assert_neighbours_match(
        block, actual, [_nearest(stars, user, True) for user in range(len(queries))]
    )
    n_common = np.count_nonzero(
        stars[actual.questions()] * stars[block.user_ids[actual.users]], axis=1
    )
    np.testing.assert_array_equal(block.movies_in_common(queries, actual), n_common)


def test_nearest_raters_of_hot_and_rare_movies(stars, profiles, queries):
    block = ExactNeighbourIndex(profiles)
    targets = np.tile([0, 1, 50], len(queries))
    actual, ratings = block.nearest_raters(queries, K)
    _assert_neighbours_match(
        block,
        actual,
        [
            _nearest(stars, row // 3, stars[:, movie] > 0)
            for row, movie in enumerate(targets)
        ],
    )
    np.testing.assert_array_equal(
        ratings, stars[block.user_ids[actual.users], targets[actual.questions()]]
    )


@pytest.fixture(scope="module")
def deviations(stars, profiles):
    return np.where(
        stars > 0, stars - np.asarray(profiles["mean_rating"])[:, None], np.nan
    )


@pytest.fixture(scope="module")
def offsets(stars, deviations, queries):
    """Return the similarity-weighted mean deviation of the nearest raters for each (query, movie) pair."""

    def compute_offset(user, movie):
        raters, weights = _nearest(stars, user, stars[:, movie] > 0)
        return (
            np.average(deviations[raters, movie], weights=weights) if len(raters) else 0
        )

    return np.array(
        [
            [compute_offset(user, movie) for movie in range(N_MOVIES)]
            for user in range(len(queries))
        ]
    )


@pytest.fixture(scope="module")
def candidates(stars, deviations):
    stats = {
        "mean_deviation": np.nanmean(deviations, axis=0),
        "best_deviation": np.nanmax(deviations, axis=0),
    }
    return CandidateMovies(
        pa.table(
            {
                "movie_id": np.arange(N_MOVIES),
                "n_raters": (stars > 0).sum(axis=0),
                **stats,
            }
        ),
        K,
    )


def _make_sweep(profiles, block_users):
    blocks = (
        profiles.slice(start, block_users) for start in range(0, N_USERS, block_users)
    )
    return [CandidateRaters(block, np.arange(N_MOVIES)) for block in blocks].copy


@pytest.mark.parametrize("block_users", [N_USERS, 700])
def test_exact_offsets_match_brute_force(
    profiles, queries, offsets, block_users, monkeypatch
):
    monkeypatch.setattr(list_search, "VOTES_PER_SWEEP", 40_000)
    mask = np.ones(offsets.shape, bool)
    actual = compute_exact_offsets(
        queries, mask, np.zeros(mask.shape), K, _make_sweep(profiles, block_users)
    )
    np.testing.assert_allclose(actual, offsets.ravel(), atol=1e-12)


@pytest.mark.parametrize(
    "raters_above_floors",
    [(0.65, 2), (3, 9), (0.1, 0.3)],
    ids=["usual", "too_low", "too_high"],
)
def test_upper_bounds_hold_for_any_similarity_thresholds(
    profiles, queries, candidates, offsets, raters_above_floors, monkeypatch
):
    monkeypatch.setattr(
        list_search, "RATERS_ABOVE_FLOORS", np.array(raters_above_floors)
    )
    bounds = ScoreBounds(queries, candidates, sweep := _make_sweep(profiles, 700))
    assert all(
        bounds.can_reach(offsets[:, movie])[:, movie].all() for movie in range(N_MOVIES)
    )
    actual = compute_exact_offsets(
        queries, np.ones(offsets.shape, bool), bounds.sure_floors, K, sweep
    )
    np.testing.assert_allclose(actual, offsets.ravel(), atol=1e-12)


@pytest.mark.parametrize("block_users", [N_USERS, 700])
def test_top_k_is_exact_while_pruning_most_movies(
    stars, profiles, queries, candidates, offsets, block_users
):
    lengths = np.resize([1, 3, 10, 3, 2**31 - 1], len(queries))
    requests = queries.append_column("seen_ids", queries["movie_ids"]).append_column(
        "list_length", pa.array(lengths)
    )
    scores = score_top_candidates(
        requests, candidates, _make_sweep(profiles, block_users)
    )
    unclipped = np.asarray(queries["mean_rating"])[:, None] + offsets
    for actual, exact, length in zip(
        scores, np.where(stars[: len(queries)], UNSCORED, unclipped.clip(1, 5)), lengths
    ):
        np.testing.assert_array_equal(
            top_indices := top_k_indices(actual, length), top_k_indices(exact, length)
        )
        np.testing.assert_allclose(actual[top_indices], exact[top_indices])
    assert (scores[lengths <= 3] > UNSCORED).mean() < 1 / 3


@pytest.mark.parametrize("many_raters", [60, N_USERS], ids=["in_steps", "at_once"])
@pytest.mark.parametrize(
    "shift", [0, -3, 2], ids=["usual", "below_the_scale", "above_the_scale"]
)
def test_joint_search_is_exact_while_pruning_most_movies(
    stars, profiles, queries, offsets, many_raters, shift, monkeypatch
):
    for name in ("RATERS_PER_STEP", "KEPT_RATERS"):
        monkeypatch.setattr(joint_search, name, many_raters)
    lengths = np.resize([1, 3, 10, 3, 2**31 - 1], len(queries))
    means = np.asarray(queries["mean_rating"]) + shift
    columns = {
        "seen_ids": queries["movie_ids"],
        "list_length": lengths,
        "mean_rating": means,
    }
    requests = pa.record_batch(
        {**dict(zip(queries.column_names, queries.columns)), **columns}
    )
    # The first movie is not a candidate, and the last candidate has no ratings.
    scores = joint_search.score_jointly(
        requests, CandidateRaters(profiles, np.arange(1, N_MOVIES + 1)), K
    )
    unclipped = means[:, None] + np.pad(offsets, [(0, 0), (0, 1)])
    expected = np.where(
        np.pad(stars[: len(queries)], [(0, 0), (0, 1)]), UNSCORED, unclipped.clip(1, 5)
    )[:, 1:]
    for actual, exact, length in zip(scores, expected, lengths):
        np.testing.assert_array_equal(
            top_indices := top_k_indices(actual, length), top_k_indices(exact, length)
        )
        np.testing.assert_allclose(actual[top_indices], exact[top_indices])
    assert (scores[lengths <= 3] > UNSCORED).mean() < 1 / 3


def test_vote_aggregates_never_prune_a_movie_at_its_exact_offset(
    profiles, queries, offsets
):
    aggregates = joint_search.VoteAggregates(
        CandidateRaters(profiles, np.arange(N_MOVIES)), queries, K
    )
    assert all(
        aggregates.can_reach(row, offset)[movie]
        for (row, movie), offset in np.ndenumerate(offsets)
    )


def test_bounds_contain_every_score_and_are_often_tight(
    profiles, queries, candidates, offsets
):
    bounds = ScoreBounds(queries, candidates, _make_sweep(profiles, 700))
    assert (bounds.lowest <= offsets).all() and (offsets <= bounds.highest).all()
    assert (bounds.highest - bounds.lowest < 0.1).mean() > 1 / 5


@pytest.mark.parametrize("n_rare", [0, 1, 3])
def test_vote_scanner_yields_only_votes_above_threshold(
    stars, profiles, deviations, n_rare
):
    movies = np.arange(2, N_MOVIES)
    thresholds = np.array([0, 30_000, 45_000], np.uint16)
    quantized_sims = np.random.default_rng(2).integers(0, 50_000, N_USERS, np.uint16)
    batches = VoteScanner(CandidateRaters(profiles, movies), movies % 3, n_rare).above(
        thresholds, quantized_sims
    )
    actual = np.hstack([votes for _, *votes in batches])
    users, movie_indices = np.nonzero(
        (stars[:, movies] > 0) & (quantized_sims[:, None] > thresholds[movies % 3])
    )
    expected = np.array(
        [movie_indices, quantized_sims[users], deviations[users, movies[movie_indices]]]
    )
    np.testing.assert_allclose(
        *(votes[:, np.lexsort(votes[::-1])] for votes in (actual, expected)), atol=1e-6
    )


def test_scores_are_independent_of_query_grouping(profiles, queries, candidates):
    requests = queries.append_column("seen_ids", queries["movie_ids"]).append_column(
        "list_length", [3] * len(queries)
    )
    ungrouped, grouped = (
        score_top_candidates(requests, candidates, _make_sweep(profiles, 700), n_groups)
        for n_groups in (1, 4)
    )
    np.testing.assert_array_equal(grouped, ungrouped)


@pytest.mark.parametrize(
    "dense_advantage", [0, 20, 10**9], ids=["sparse", "mixed", "dense"]
)
def test_target_offsets_from_streamed_blocks(
    stars, profiles, queries, offsets, dense_advantage, monkeypatch
):
    for name, value in {
        "DENSE_ADVANTAGE": dense_advantage,
        "RATINGS_PER_STEP": 900,
        "CELLS_PER_STEP": 700,
    }.items():
        monkeypatch.setattr(rater_search, name, value)
    blocks = (profiles.slice(start, 700) for start in range(0, N_USERS, 700))
    targets = [0, 1, 50]
    counts, actual = rater_search.compute_neighbour_offsets(queries, K, blocks)
    np.testing.assert_allclose(actual, offsets[:, targets].ravel(), atol=1e-12)
    nearest = (
        _nearest(stars, user, stars[:, movie] > 0)
        for user in range(len(queries))
        for movie in targets
    )
    assert counts.tolist() == [len(raters) for raters, _ in nearest]


@pytest.mark.parametrize(
    "longest", [4, N_MOVIES], ids=["only_sparse_profiles", "with_dense_profiles"]
)
def test_co_rating_sums(stars, profiles, longest):
    user_mask = np.count_nonzero(stars, axis=1) <= longest
    shard = RatingShard(profiles.filter(user_mask))
    stars = stars[user_mask]
    dots = stars.T @ stars
    supports = np.sign(stars).T @ np.sign(stars)
    for movie, sums in zip(
        shard.movie_ids, shard.sums_for(np.arange(len(shard.movie_ids)))
    ):
        (co_rated,) = supports[movie].nonzero()
        np.testing.assert_array_equal(
            sums, [co_rated, dots[movie, co_rated], supports[movie, co_rated]]
        )
