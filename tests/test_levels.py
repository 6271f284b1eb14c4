"""Tests for the 8-bit quantized similarities used by the joint search."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions import joint_search
from matinee.functions.rater_votes import CandidateRaters


def test_quantized_levels_upper_bound_grades_without_computing_them(monkeypatch):
    stars = np.random.default_rng(4).integers(0, 6, (5000, 4))
    stars = stars[stars.any(axis=1)]
    profiles = pa.table(
        {
            "user_id": np.arange(len(stars)),
            "movie_ids": [row.nonzero()[0] for row in stars],
            "stars": [row[row > 0] for row in stars],
            "mean_rating": [row[row > 0].mean() for row in stars],
        }
    )
    block = CandidateRaters(profiles, np.arange(4))
    queries = profiles.to_batches()[0][:150]
    grades = np.column_stack(
        [block.grades(*products) for products in block.dot_products(queries)]
    )
    monkeypatch.setattr(
        block, "grades", lambda *products: pytest.fail("the users were graded")
    )
    expected = np.ceil(grades / joint_search.GRADES_PER_LEVEL)
    np.testing.assert_array_equal(
        joint_search._similarity_levels(block, queries), expected
    )
