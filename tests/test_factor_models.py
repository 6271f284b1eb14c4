from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from matinee.models import factor_training
from matinee.models.factor_training import train_factors
from matinee.models.factors import FactorModel, FactorHyperparams
from matinee.models.matrix import RatingMatrix
from matinee.operators.split import assign_split, is_test
from matinee.schemas import RATINGS
from matinee.sources.tables import create_small_table
from tests.brute_force import (
    predict_exact_least_squares,
    compute_factor_scores,
    local,
    rmse,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import UNKNOWN_MOVIE, UNKNOWN_USER, generate_synthetic_ratings

FAST_SETTING = FactorHyperparams(n_factors=8, n_passes=6, damping=5.0)


def _make_synthetic_split(spark):
    return assign_split(
        create_small_table(
            spark,
            generate_synthetic_ratings(range(300), range(40), [3, 8, 30], seed=6),
            RATINGS,
        )
    )


def _held_out_rmse(model, matrix):
    predictions = local(model.predict(matrix.held_out_ratings()))
    return rmse(predictions.prediction - predictions.rating)


def _with_zero_user_factors(model):
    return replace(
        model,
        users=model.users.withColumn(
            "factors", F.transform("factors", lambda factor: factor * 0)
        ),
    )


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.build(_make_synthetic_split(spark))


@pytest.fixture(scope="module")
def model(matrix):
    return train_factors(matrix, FAST_SETTING).save()


def test_training_approaches_exact_least_squares_rmse_in_few_iterations(matrix, model):
    train = local(matrix.train_ratings())
    test = local(matrix.held_out_ratings())
    optimal_rmse = rmse(
        predict_exact_least_squares(train, test, FAST_SETTING) - test.rating
    )
    bias_only_rmse = rmse(
        predict_exact_least_squares(train, test, replace(FAST_SETTING, n_factors=0))
        - test.rating
    )
    assert optimal_rmse < bias_only_rmse
    assert bias_only_rmse - _held_out_rmse(model, matrix) > 0.95 * (
        bias_only_rmse - optimal_rmse
    )


def test_predictions_are_independent_of_held_out_ratings_and_aggregation_strategy(
    spark, matrix, model, monkeypatch
):
    monkeypatch.setattr(factor_training, "COLLECTED_SHARDS", 1)
    altered = _make_synthetic_split(spark).withColumn(
        "rating", F.when(is_test(), 1).otherwise(F.col("rating"))
    )
    pairs = matrix.held_out_ratings()
    assert_same_rows(
        train_factors(RatingMatrix.build(altered), FAST_SETTING).predict(pairs),
        model.predict(pairs),
        1e-5,
    )


def test_reloaded_model_matches_scoring_formula_and_omits_terms_for_unknown_ids(
    spark, trained
):
    model = FactorModel.load(trained)
    pairs = [
        (user, movie)
        for user in (0, 10, 2**35, UNKNOWN_USER)
        for movie in (0, 3, 2**40, UNKNOWN_MOVIE)
    ]
    predictions = local(
        model.predict(
            create_small_table(spark, pairs, "user_id bigint, movie_id bigint")
        )
    )
    assert model.setting == FactorHyperparams()
    assert list(predictions.movie_trained) == list(
        predictions.movie_id != UNKNOWN_MOVIE
    )
    np.testing.assert_allclose(
        predictions.prediction, compute_factor_scores(model, predictions).clip(1, 5)
    )


def test_default_penalty_includes_only_regularisation_term():
    assert FactorHyperparams().penalty(5) == pytest.approx(5 * 0.02)
