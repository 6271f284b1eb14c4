"""User and movie rating biases, as offsets from the global mean."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.stars import clip_to_scale
from matinee.operators.partitioning import repartition_across_cores
from matinee.operators.popularity import movie_totals
from matinee.operators.ratings import union_kinds
from matinee.sources.scratch import cached, materialize


def _global_mean(totals: DataFrame) -> float:
    return totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).first()[0] or 0.0


def _deviations(ratings: DataFrame, movies: DataFrame, global_mean: float) -> DataFrame:
    """Subtract the global mean and the movie bias from each rating."""
    joined = ratings.join(movies.select("movie_id", "bias"), "movie_id", "left")
    return joined.select(
        "user_id",
        "movie_id",
        (F.col("rating") - global_mean - F.col("bias")).alias("deviation"),
    )


def _build_bias_report(
    ratings: DataFrame,
    movies: DataFrame,
    global_mean: float,
    damping: float = 0,
    regularisation: float = 0,
) -> DataFrame:
    """Solve for the optimal user biases given the movie biases, and return the union of both."""
    bias = F.sum("deviation") / (F.count("*") * (1 + regularisation) + damping)
    by_user = _deviations(ratings, movies, global_mean).groupBy("user_id")
    users = by_user.agg(F.count("*").alias("n_ratings"), bias.alias("bias"))
    biases = union_kinds(users, movies.select("movie_id", "n_ratings", "bias"))
    return biases.select(
        "kind", "id", "n_ratings", F.lit(global_mean).alias("global_mean"), "bias"
    )


def fit_damped_biases(ratings: DataFrame, damping: float = 10) -> DataFrame:
    """Fit movie biases and then user biases, shrinking each with ``damping`` pseudo-ratings of zero deviation."""
    totals = materialize(movie_totals(ratings))
    mean = _global_mean(totals)
    bias = (F.col("rating_sum") - F.col("n_ratings") * mean) / (
        F.col("n_ratings") + damping
    )
    return _build_bias_report(
        ratings, totals.withColumn("bias", bias), mean, damping=damping
    )


def fit_joint_biases(
    ratings: DataFrame, regularisation: float = 0.02, tolerance: float = 0.004
) -> DataFrame:
    """Fit user and movie biases jointly by least squares, with an L2 penalty of ``regularisation`` per rating.

    User biases follow in closed form from movie biases, so only movie biases are kept between iterations and the
    ratings are shuffled once. Iteration stops when every movie's mean residual is within ``tolerance`` of its optimum.
    Nesterov momentum speeds up convergence for groups of users and movies that are weakly connected to the rest.
    """
    shrinkage = 1 + regularisation
    sqrt_curvature = (1 - shrinkage**-2) ** 0.5
    with cached(
        repartition_across_cores(
            ratings.drop("rated_on"), "user_id"
        ).sortWithinPartitions("user_id")
    ) as by_user:
        totals = materialize(movie_totals(by_user))
        mean = _global_mean(totals)
        initial_bias = (F.col("rating_sum") / F.col("n_ratings") - mean) / shrinkage
        movies = totals.select(
            "movie_id",
            "n_ratings",
            initial_bias.alias("bias"),
            initial_bias.alias("last_target"),
        )
        for iteration in count():
            residual = (
                F.col("deviation")
                - F.avg("deviation").over(Window.partitionBy("user_id")) / shrinkage
            )
            residuals = _deviations(by_user, movies, mean).select(
                "movie_id", residual.alias("residual")
            )
            negative_gradient = F.col("avg(residual)") - regularisation * F.col("bias")
            mean_residuals = (
                residuals.groupBy("movie_id").avg("residual").join(movies, "movie_id")
            )
            movies = materialize(
                mean_residuals.select(*movies.columns, negative_gradient.alias("gap"))
            )
            if not movies.where(F.abs("gap") > tolerance).count():
                return materialize(
                    _build_bias_report(
                        by_user, movies, mean, regularisation=regularisation
                    )
                )
            momentum = min(
                iteration / (iteration + 3), (1 - sqrt_curvature) / (1 + sqrt_curvature)
            )
            target = F.col("bias") + F.col("gap") / shrinkage
            lookahead = target + momentum * (target - F.col("last_target"))
            movies = movies.select(
                "movie_id",
                "n_ratings",
                lookahead.alias("bias"),
                target.alias("last_target"),
            )


def predict_from_biases(
    pairs: DataFrame, biases: DataFrame, global_mean: float
) -> DataFrame:
    """Add a ``prediction`` from the stored biases, clipped to the rating scale. Missing biases default to zero."""
    joined = pairs
    for kind in ("movie", "user"):
        kind_biases = biases.where(F.col("kind") == kind).selectExpr(
            f"id AS {kind}_id", f"bias AS {kind}_bias"
        )
        joined = joined.join(kind_biases, f"{kind}_id", "left")
    prediction = clip_to_scale(
        global_mean + F.zeroifnull("user_bias") + F.zeroifnull("movie_bias")
    )
    return joined.select(*pairs.columns, prediction.alias("prediction"))
