from datetime import date
from math import sqrt

import numpy as np
import pytest
from matinee.models.item_cf import ItemModel
from matinee.models.matrix import RatingMatrix
from matinee.models.user_cf import UserModel
from matinee.operators.sampled_similarity import estimate_similar_pairs
from matinee.plans import (
    item_neighbourhood,
    item_neighbourhood_sql,
)
from matinee.schemas import RATINGS
from matinee.sources.tables import create_small_table
from tests.brute_force import local, rmse
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_synthetic_ratings

RATINGS_BY_PAIR = {
    (1, 10): 5,
    (1, 11): 3,
    (2, 10): 4,
    (2, 12): 2,
    (3, 11): 1,
    (3, 12): 5,
    (4, 13): 2,
}
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(*pair, stars, date(2021, 1, 1)) for pair, stars in RATINGS_BY_PAIR.items()]
    return RatingMatrix.build(create_small_table(spark, rows, RATINGS))


def _predict_pairs(model, pairs):
    rows = model.predict(
        create_small_table(model.matrix.workspace.spark, pairs, PAIRS_SCHEMA)
    ).collect()
    predictions = {
        row[:2]: (row.basis, row.n_neighbours, pytest.approx(row.prediction))
        for row in rows
    }
    return [predictions[pair] for pair in pairs]


def _recall(approx, exact):
    min_similarities = exact.groupby("user_id").similarity.min()
    return (
        approx.similarity >= approx.user_id.map(min_similarities) - 1e-9
    ).sum() / len(exact)


def test_item_model_matches_hand_computed_predictions(matrix):
    sim_to_movie_10 = 8 / sqrt(41 * 29)
    sim_to_movie_11 = 5 / sqrt(10 * 29)
    assert _predict_pairs(
        ItemModel.fit(matrix), [(1, 12), (1, 10), (1, 13), (1, 99), (9, 10)]
    ) == [
        (
            "neighbours",
            2,
            (5 * sim_to_movie_10 + 3 * sim_to_movie_11)
            / (sim_to_movie_10 + sim_to_movie_11),
        ),
        ("neighbours", 1, 3),
        ("no_neighbours", 0, (4 + 2) / 2),
        ("unknown_movie", 0, 4),
        ("unknown_user", 0, 22 / 7),
    ]
    assert _predict_pairs(ItemModel.fit(matrix, n_neighbours=1), [(1, 12)]) == [
        ("neighbours", 1, 3)
    ]


def test_user_model_matches_hand_computed_predictions(matrix):
    sim_to_user_2 = 20 / sqrt(34 * 20)
    sim_to_user_3 = 3 / sqrt(34 * 26)
    assert _predict_pairs(UserModel.fit(matrix), [(1, 12), (1, 10), (1, 13)]) == [
        (
            "neighbours",
            2,
            4 + (-sim_to_user_2 + 2 * sim_to_user_3) / (sim_to_user_2 + sim_to_user_3),
        ),
        ("neighbours", 1, 5),
        ("no_neighbours", 0, 4),
    ]
    assert _predict_pairs(UserModel.fit(matrix, n_neighbours=1), [(1, 12)]) == [
        ("neighbours", 1, 3)
    ]
    with pytest.raises(ValueError, match="at most 1 neighbours"):
        UserModel.fit(matrix, n_neighbours=1).predict_held_out(n_neighbours=2)


@pytest.mark.parametrize("kind", [ItemModel, UserModel])
def test_reloaded_model_predictions_match_refitted_model(trained, kind):
    reloaded = kind.load(trained)
    assert_same_rows(
        reloaded.predict_held_out(), kind.fit(reloaded.matrix).predict_held_out()
    )


def test_approx_similar_pairs_are_exact_without_sampling(spark, odd_dir):
    query = f"SELECT * EXCLUDE (support) FROM ({item_neighbourhood_sql.ITEM_SIMILARITY}) WHERE similarity > 0.05"
    assert_same_rows(
        item_neighbourhood.approx_similar_pairs(spark, odd_dir), run_sql(odd_dir, query)
    )


def test_sampled_similarities_are_close_to_exact_values(spark):
    ratings = create_small_table(
        spark,
        generate_synthetic_ratings(range(20_000), range(30), [2, 4, 8, 20], seed=5),
        RATINGS,
    )
    exact = local(ItemModel.fit(RatingMatrix.build(ratings)).pairs())
    estimated = local(estimate_similar_pairs(ratings, 0.05))
    joined = exact.merge(
        estimated, on=["movie_a", "movie_b"], suffixes=("", "_estimate")
    )
    assert len(joined) == len(exact)
    assert 0 < rmse(joined.similarity_estimate - joined.similarity) < 0.02
