"""Dense, single-machine reference implementations of the factor model jobs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matinee.models.factors import FactorModel, FactorHyperparams


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_factor_scores(model: FactorModel, pairs: pd.DataFrame) -> np.ndarray:
    """Return the unclipped score of each user-movie pair, using zero bias and factors for unseen users and movies."""
    default_params = 0.0, np.zeros(model.setting.n_factors)
    users = {
        row.user_id: (row.bias, np.array(row.factors)) for row in model.users.collect()
    }
    movies = {
        row.movie_id: (row.bias, np.array(row.factors))
        for row in model.movies.collect()
    }
    pair_params = (
        (
            users.get(pair.user_id, default_params),
            movies.get(pair.movie_id, default_params),
        )
        for pair in pairs.itertuples()
    )
    return np.array(
        [
            model.global_mean + user[0] + movie[0] + user[1] @ movie[1]
            for user, movie in pair_params
        ]
    )


def get_top_ten(scored: pd.DataFrame) -> pd.DataFrame:
    ordered = scored.assign(key=-scored.score.round(9)).sort_values(
        ["user_id", "key", "movie_id"]
    )
    ranked = ordered.assign(rank=ordered.groupby("user_id").cumcount() + 1)
    return ranked[ranked["rank"] <= 10]


def assert_same_lists(
    actual: DataFrame,
    expected: pd.DataFrame,
    score_columns: tuple[str, ...] = ("score",),
) -> None:
    columns = ["user_id", "rank", "movie_id", *score_columns]
    actual_pdf, expected_pdf = (
        pdf[columns].sort_values(columns[:2], ignore_index=True)
        for pdf in (local(actual), expected)
    )
    assert len(expected_pdf)
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf, check_dtype=False, rtol=0, atol=1e-9
    )


def mean_average_precision(recs: pd.DataFrame, test: pd.DataFrame) -> float:
    average_precisions = []
    for user_id, relevant in test[test.rating >= 3.5].groupby("user_id").movie_id:
        ranks = recs[(recs.user_id == user_id) & recs.movie_id.isin(relevant)][
            "rank"
        ].sort_values()
        average_precisions.append(
            sum(hits / rank for hits, rank in enumerate(ranks, 1))
            / min(10, len(relevant))
        )
    return float(np.mean(average_precisions))


def rmse(errors: pd.Series | np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def predict_exact_least_squares(
    train: pd.DataFrame, test: pd.DataFrame, hyperparams: FactorHyperparams
) -> np.ndarray:
    """Return predictions for ``test`` at the optimum of the training objective, found by alternating least squares."""
    mean = train.rating.mean()
    id_cols = ("user_id", "movie_id")
    rng = np.random.default_rng(0)
    params = {
        id_col: rng.normal(0, 0.1, (train[id_col].max() + 1, hyperparams.n_factors + 1))
        for id_col in id_cols
    }
    for id_col, fixed_col in [id_cols, id_cols[::-1]] * 30:
        for key, rows in train.groupby(id_col):
            fixed_params = params[fixed_col][rows[fixed_col]]
            features = np.column_stack([fixed_params[:, :-1], np.ones(len(rows))])
            normal_matrix = features.T @ features + hyperparams.penalty(
                len(rows)
            ) * np.eye(features.shape[1])
            params[id_col][key] = np.linalg.solve(
                normal_matrix,
                features.T @ (rows.rating.to_numpy() - mean - fixed_params[:, -1]),
            )
    users, movies = (params[id_col][test[id_col]] for id_col in id_cols)
    return (
        mean + users[:, -1] + movies[:, -1] + np.vecdot(users[:, :-1], movies[:, :-1])
    ).clip(1, 5)
