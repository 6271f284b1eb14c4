"""Offline evaluation: each model predicts all held-out ratings and ranks the movies outside a user's training set."""

import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K, quantize_score, top_k_overall
from matinee.functions.stars import MAX_STARS, MIN_STARS
from matinee.models.item_cf import ItemModel
from matinee.models.matrix import RatingMatrix
from matinee.models.model_set import ModelSet
from matinee.models.neighbourhood import NeighbourhoodModel
from matinee.models.user_cf import UserModel
from matinee.operators.metrics import (
    mean_ranking_quality,
    mean_quality_aggregates,
    ranking_quality_by_model_and_user,
    rating_errors,
    relevant_ratings,
)
from matinee.operators.popularity import most_rated_unseen
from matinee.operators.ranker import Blend, Ranker
from matinee.operators.requests import MAX_SPARSE_RATINGS
from matinee.settings import ALPHA, N_NEIGHBOURS, Settings
from matinee.sources.tables import create_small_table

SVD_LABEL, USER_CF_LABEL, ITEM_CF_LABEL, HYBRID_LABEL = MODEL_LABELS = (
    "SVD",
    "User-CF",
    "Item-CF",
    "Hybrid",
)
BASELINE_LABEL = "Most rated"
BLEND_PERCENTAGES = (0, 25, 50, 75, 100)
NEIGHBOURHOOD_SIZES = (5, 10, 20, 40, 80)


def hybrid_blend(name: str = HYBRID_LABEL, alpha: float = ALPHA) -> Blend:
    return Blend(name, {"factor_score": alpha, "item_score": 1 - alpha})


ITEM_CF_BLEND = Blend(ITEM_CF_LABEL, {"item_score": 1})
SVD_BLEND = Blend(SVD_LABEL, {"factor_score": 1}, among="is_trained")


def get_relevant_pairs(matrix: RatingMatrix) -> tuple[float, DataFrame]:
    """Return the workspace's relevance threshold and the held-out pairs rated at or above it."""
    min_stars = Settings.of(matrix.workspace).relevant_stars
    return min_stars, relevant_ratings(matrix.held_out_ratings(), min_stars)


def _select_test_users(
    matrix: RatingMatrix, min_stars: float, user_filter: Column | bool
) -> DataFrame:
    users = matrix.users.where(
        (F.array_max("held_out.rating") >= min_stars) & F.lit(user_filter)
    )
    return users.withColumn("seen_ids", F.col("movie_ids"))


def build_holdout_ranker(models: ModelSet) -> Ranker:
    scorers = {}
    if models.factors:
        scorers["factor_score"] = models.factors.scorer(bounds=(MIN_STARS, MAX_STARS))
    if models.item_cf:
        scorers["item_score"] = models.item_cf.scorer(nearest_only=True)
    candidates = models.matrix.movies.selectExpr(
        "movie_id", "n_ratings > 0 AS is_trained"
    )
    return Ranker(candidates, scorers, models.matrix.n_movies)


def holdout_lists(
    models: ModelSet,
    blends: Sequence[Blend],
    min_stars: float = MIN_STARS,
    k: int = DEFAULT_TOP_K,
    user_filter: Column | bool = True,
    ranker: Ranker | None = None,
) -> DataFrame:
    """Rank movies by predicted rating, per ``model``, for users with a held-out rating of at least ``min_stars``.

    Reuse a ranker from ``build_holdout_ranker`` across calls to send the models to the executors only once.
    """
    users = _select_test_users(models.matrix, min_stars, user_filter)
    if models.factors:
        users = users.join(models.factors.user_terms(), "user_id", "left")
    recs = (ranker or build_holdout_ranker(models)).top(users, ["user_id"], blends, k)
    return recs.withColumnRenamed("blend", "model")


def user_model_holdout_lists(
    model: UserModel,
    min_stars: float = MIN_STARS,
    k: int = DEFAULT_TOP_K,
    user_filter: Column | bool = True,
) -> DataFrame:
    """Rank movies like ``holdout_lists``, using the user-based CF model."""
    return model.recommend(
        _select_test_users(model.matrix, min_stars, user_filter),
        ["user_id"],
        model.matrix.movies,
        k,
    )


def _predict_item_and_factor_scores(models: ModelSet) -> DataFrame:
    item_scores = models.item_cf.predict_held_out().withColumnRenamed(
        "prediction", "item_score"
    )
    return models.factors.predict(item_scores, "factor_score")


def _evaluate_with_timing(label: str, predict: Callable[[], DataFrame]) -> tuple:
    start_time = time.perf_counter()
    errors = predict().agg(*rating_errors()).first()
    return label, *errors, time.perf_counter() - start_time


def evaluate_holdout_errors(
    models: ModelSet, labels: Sequence[str] = MODEL_LABELS
) -> DataFrame:
    """Return one row per model with its errors over all held-out ratings and its scoring time in seconds.

    The item similarities shared by Item-CF and the hybrid are preloaded so that neither timing includes loading them.
    """
    matrix = models.matrix
    blended = models.alpha * F.col("factor_score") + (1 - models.alpha) * F.col(
        "item_score"
    )
    predictors = {
        SVD_LABEL: lambda: models.factors.predict(matrix.held_out_ratings()),
        USER_CF_LABEL: models.user_cf.predict_held_out,
        ITEM_CF_LABEL: models.item_cf.predict_held_out,
        HYBRID_LABEL: lambda: _predict_item_and_factor_scores(models).withColumn(
            "prediction", blended
        ),
    }
    if {ITEM_CF_LABEL, HYBRID_LABEL} & set(labels):
        models.item_cf.preload()
    results = [_evaluate_with_timing(label, predictors[label]) for label in labels]
    schema = (
        "model string, n_test bigint, rmse double, mae double, scoring_seconds double"
    )
    return create_small_table(matrix.workspace.spark, results, schema)


def sweep_blend_weights(
    models: ModelSet,
    percentages: Sequence[int] = BLEND_PERCENTAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute the hybrid's RMSE and ranking metrics for each factor-model weight.

    Both models' scores are computed once and reused for all weights.
    """
    blends = [
        hybrid_blend(str(percentage), percentage / 100) for percentage in percentages
    ]
    names = [blend.name for blend in blends]
    min_stars, relevant = get_relevant_pairs(models.matrix)
    metrics = mean_ranking_quality(
        holdout_lists(models, blends, min_stars, k), relevant, names, k
    )
    errors = (
        _predict_item_and_factor_scores(models)
        .withColumn("model", F.explode(F.lit(names)))
        .withColumn(
            "prediction",
            F.expr("item_score + int(model) / 100 * (factor_score - item_score)"),
        )
        .groupBy("model")
        .agg(*rating_errors())
    )
    metric_cols = [f"map_at_{k}", f"ndcg_at_{k}"]
    sweep = metrics.join(errors, "model", "left").selectExpr(
        "int(model) AS alpha_pct",
        "zeroifnull(n_test) AS n_test",
        "n_users",
        "rmse",
        *metric_cols,
    )
    order = [
        *(-quantize_score(F.col(name)) for name in metric_cols),
        F.col("alpha_pct"),
    ]
    return top_k_overall(sweep, order, len(blends)).select(
        *sweep.columns, (F.col("rank") == 1).alias("is_best")
    )


def _activity_band(n_ratings: Column) -> Column:
    """Bucket a rating count into four bands: zero, cold start, up to the neighbourhood size, and above it."""
    max_sparse = MAX_SPARSE_RATINGS
    n_neighbours = N_NEIGHBOURS
    return (
        F.when(n_ratings == 0, "0")
        .when(n_ratings <= max_sparse, f"1-{max_sparse}")
        .when(n_ratings <= n_neighbours, f"{max_sparse + 1}-{n_neighbours}")
        .otherwise(f"{n_neighbours + 1}+")
    )


def _user_bands(matrix: RatingMatrix) -> DataFrame:
    return matrix.users.select(
        "user_id", _activity_band(F.size("movie_ids")).alias("user_band")
    )


def errors_by_band(model: NeighbourhoodModel) -> DataFrame:
    """Compute held-out errors by user and movie activity band, based on their training rating counts."""
    movies = model.matrix.movies.select(
        "movie_id", _activity_band(F.col("n_ratings")).alias("movie_band")
    )
    predictions = model.predict_held_out().join(
        _user_bands(model.matrix), "user_id", "left"
    )
    return (
        predictions.join(movies, "movie_id", "left")
        .groupBy("user_band", "movie_band")
        .agg(*rating_errors())
    )


def ranking_quality_by_band(models: ModelSet, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute ranking metrics by user activity band for the hybrid, its two components and the most-rated baseline."""
    matrix = models.matrix
    blends = [SVD_BLEND, ITEM_CF_BLEND, hybrid_blend(alpha=models.alpha)]
    min_stars, relevant = get_relevant_pairs(matrix)
    baseline = most_rated_unseen(matrix.users, matrix.movies, k).withColumn(
        "model", F.lit(BASELINE_LABEL)
    )
    recs = holdout_lists(models, blends, min_stars, k).unionByName(
        baseline, allowMissingColumns=True
    )
    names = [BASELINE_LABEL, *(blend.name for blend in blends)]
    metrics = ranking_quality_by_model_and_user(recs, relevant, names, k)
    return (
        metrics.join(_user_bands(matrix), "user_id", "left")
        .groupBy("model", "user_band")
        .agg(*mean_quality_aggregates(k))
    )


def sweep_neighbourhood_sizes(
    model: ItemModel, sizes: Sequence[int] = NEIGHBOURHOOD_SIZES
) -> DataFrame:
    """Compute the item-based CF model's held-out errors for each neighbourhood size, loading the model only once."""
    results = (
        model.predict_held_out(size).agg(
            F.lit(size).alias("n_neighbours"), *rating_errors()
        )
        for size in sizes
    )
    return reduce(DataFrame.union, results)
