"""Non-personalised recommendations based on a global popularity ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    order_by_count_desc,
    top_k_overall,
)
from matinee.operators.joins import join_lookup
from matinee.sources.scratch import materialize


def movie_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def damped_scores(totals: DataFrame) -> DataFrame:
    """Compute each movie's Bayesian average, with the global mean as prior, weighted by the mean ratings per movie."""
    prior = totals.agg(
        F.struct(F.avg("n_ratings").alias("n"), F.avg("rating_sum").alias("sum"))
    ).scalar()
    return totals.select(
        "movie_id",
        (
            (F.col("rating_sum") + prior["sum"]) / (F.col("n_ratings") + prior["n"])
        ).alias("score"),
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
    )


def popular_list(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` movies by damped score, used for cold-start users."""
    return top_k_overall(damped_scores(totals), order_by_score_desc(), k)


def top_k_excluding(
    subjects: DataFrame, key: str, movies: DataFrame, order: Sequence[Column], k: int
) -> DataFrame:
    """Return, per subject, the top ``k`` rows of ``movies`` by ``order`` that are not in its ``excluded_ids``.

    A subject with n exclusions only needs the top n + k movies. The ranking sent to the tasks is therefore truncated
    to just ``k`` ids more than the longest exclusion list, which they have to read anyway.
    """
    max_excluded = subjects.agg(F.max(F.size("excluded_ids"))).first()[0] or 0
    top_movies = top_k_overall(movies, order, max_excluded + k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id")))
    )
    top_movie_ids = top_movies.toDF("entries").select("entries.movie_id").scalar()
    eligible_ids = F.array_except(
        F.slice(top_movie_ids, 1, F.size("excluded_ids") + k), "excluded_ids"
    )
    recommendations = subjects.select(
        key, F.posexplode(F.slice(eligible_ids, 1, k)).alias("position", "movie_id")
    )
    return recommendations.join(movies, "movie_id").select(
        key, (F.col("position") + 1).alias("rank"), *movies.columns
    )


def most_rated_unseen(
    profiles: DataFrame, totals: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most rated movies not in each user's ``movie_ids``, the baseline for evaluating models."""
    rated_movies = totals.where(F.col("n_ratings") > 0).select("movie_id", "n_ratings")
    users = profiles.select("user_id", F.col("movie_ids").alias("excluded_ids"))
    return top_k_excluding(
        users, "user_id", rated_movies, order_by_count_desc("n_ratings"), k
    )


def popular_without_dislikes(
    sessions: DataFrame,
    totals: DataFrame,
    similar_movies: DataFrame,
    max_disliked_stars: float = 2,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return popular movies for each session with a dislike, excluding movies it rated or similar to its dislikes.

    ``similar_movies`` maps each ``movie_id`` to the ``similar_ids`` that count as similar to it.
    """
    scores = damped_scores(totals).select("movie_id", "score")
    is_dislike = F.col("rating") <= max_disliked_stars
    # Unknown movies are never candidates; omitting them bounds each session's exclusion set by the catalogue size.
    rated_ids = F.array(F.when(F.isnotnull("score"), F.col("movie_id")))
    excluded_ids = F.concat(
        rated_ids, F.coalesce(F.when(is_dislike, F.col("similar_ids")), F.array())
    )
    exclusions = (
        join_lookup(
            sessions,
            scores.join(similar_movies, "movie_id", "left"),
            "movie_id",
            "left",
        )
        .select("session_id", "rating", F.explode(excluded_ids).alias("ruled_out"))
        .groupBy("session_id")
        .agg(
            F.collect_set("ruled_out").alias("excluded_ids"),
            F.bool_or(is_dislike).alias("has_dislike"),
        )
    )
    return top_k_excluding(
        materialize(exclusions.where("has_dislike")),
        "session_id",
        scores,
        order_by_score_desc(),
        k,
    )
