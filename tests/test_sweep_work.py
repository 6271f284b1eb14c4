"""Tests that a sweep over multiple user blocks reads few ratings and produces tight score bounds."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions.list_search import CandidateMovies, ScoreBounds
from matinee.functions.rater_votes import N_GRADES, CandidateRaters, VoteScanner


def _make_profiles(stars, first_id=0):
    columns = {
        "user_id": np.arange(len(stars)) + first_id,
        "movie_ids": [row.nonzero()[0] for row in stars],
        "stars": [row[row > 0] for row in stars],
        "mean_rating": [row[row > 0].mean() for row in stars],
    }
    return pa.table(columns)


def test_vote_scanner_reads_only_users_with_qualifying_votes(monkeypatch):
    stars = np.full((500, 60), 3)
    groups = np.repeat([0, 1], [40, 20])
    stars[10:, :40] = 0
    scanner = VoteScanner(
        CandidateRaters(_make_profiles(stars), np.arange(60)), groups, 0
    )
    scanned_users = []
    original_method = scanner._filed_votes
    monkeypatch.setattr(
        scanner,
        "_filed_votes",
        lambda *args: scanned_users.extend(args[0]) or original_method(*args),
    )
    batches = scanner.above(
        np.array([100, 300], np.uint16), np.full(500, 200, np.uint16)
    )
    assert (
        np.bincount(
            np.concatenate([movie_indices for _, movie_indices, _, _ in batches])
        ).tolist()
        == [10] * 40
    )
    assert scanned_users == list(range(10))


def test_exact_votes_do_not_quantize_similarities_for_whole_block(monkeypatch):
    stars = np.random.default_rng(4).integers(1, 6, (300, 6))
    block = CandidateRaters(_make_profiles(stars[1:]), np.arange(6))
    ((dots, norm),) = block.dot_products(
        *_make_profiles(stars[:1], first_id=999).to_batches()
    )
    monkeypatch.setattr(
        block, "grades", lambda *args: pytest.fail("every user was graded")
    )
    (votes,) = block.votes(
        np.array([2]), np.array([0.9 * N_GRADES], np.uint16), dots, norm
    )
    similarities = (
        stars[1:]
        @ stars[0]
        / np.linalg.norm(stars[1:], axis=1)
        / np.linalg.norm(stars[0])
    )
    np.testing.assert_allclose(votes.similarities, similarities[similarities >= 0.9])


def test_bounds_are_tight_when_nearest_raters_share_a_similarity_band_and_disagree():
    stars = np.array([[5, 1, 5], [5, 5, 1], [5, 1, 5], [5, 5, 1]])
    candidates = CandidateMovies(
        pa.table({"movie_id": [1], "n_raters": [4], "best_deviation": [4 / 3]}), 4
    )
    (query,) = _make_profiles(np.array([[4, 0, 0]]), first_id=9).to_batches()
    bounds = ScoreBounds(
        query, candidates, [CandidateRaters(_make_profiles(stars), candidates.ids)].copy
    )
    assert (
        -2 / 3 - 0.01
        < bounds.lowest.item()
        <= -2 / 3
        <= bounds.highest.item()
        < -2 / 3 + 0.01
    )
