"""Dense subsets of the current ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.ordering import order_by_count_desc
from matinee.sources.scratch import cached, materialize

CORE_USERS = 5000
CORE_MOVIES = 2000


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count("*").alias("n_ratings"))


def top_ids_by_rating_count(
    ratings: DataFrame, key: str, n_ids: int | None
) -> DataFrame:
    """Return the ids with the most ratings. The limit gives Spark a size estimate for choosing a broadcast join."""
    counts = count_ratings(ratings, key)
    return (
        counts
        if n_ids is None
        else counts.orderBy(*order_by_count_desc("n_ratings", key)).limit(n_ids)
    )


@dataclass(frozen=True)
class DenseCore:
    movies: DataFrame
    ratings: DataFrame


def dense_core(
    ratings: DataFrame,
    n_users: int | None = CORE_USERS,
    n_movies: int | None = CORE_MOVIES,
) -> DenseCore:
    """Return the most rated movies and their ratings by the most active users.

    Users and movies are each selected once, based on all ratings. A limit of None disables that filter.
    """
    users = top_ids_by_rating_count(ratings, "user_id", n_users)
    movies = top_ids_by_rating_count(ratings, "movie_id", n_movies)
    core_ratings = (
        ratings if n_users is None else ratings.join(users, "user_id", "left_semi")
    )
    core_ratings = (
        core_ratings
        if n_movies is None
        else core_ratings.join(movies, "movie_id", "left_semi")
    )
    return DenseCore(movies, core_ratings.select(*ratings.columns))


def compute_k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the largest subset in which every user and every movie has at least ``min_ratings`` ratings.

    The remaining movies determine the remaining users, so they are the only state carried between iterations, and the
    ratings stay partitioned by user throughout.
    """

    def filter_active_users(df: DataFrame) -> DataFrame:
        n_ratings = F.count("*").over(Window.partitionBy("user_id"))
        return (
            df.withColumn("n", n_ratings)
            .where(F.col("n") >= min_ratings)
            .select(*ratings.columns)
        )

    is_sparse = F.col("n_ratings") < min_ratings
    with cached(filter_active_users(ratings)) as ratings_by_user:
        core = ratings_by_user
        while True:
            movie_counts = materialize(count_ratings(core, "movie_id"))
            if movie_counts.where(is_sparse).isEmpty():
                return materialize(core)
            core = filter_active_users(
                ratings_by_user.join(
                    movie_counts.where(~is_sparse), "movie_id", "left_semi"
                )
            )
