"""Test that building user profiles shuffles the ratings only once."""

import pytest

from matinee.models.matrix import RatingMatrix, build_user_profiles
from matinee.plans.inputs import full_matrix, train_matrix


@pytest.mark.parametrize("build", [train_matrix, full_matrix])
def test_user_profiles_are_built_with_single_shuffle(
    spark, odd_dir, monkeypatch, build
):
    monkeypatch.setattr(
        RatingMatrix, "build", lambda ratings, *args: build_user_profiles(ratings)
    )
    plan = build(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
