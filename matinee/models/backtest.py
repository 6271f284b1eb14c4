"""Backtest the recommendations users would have been served against the movies they later liked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K, order_by_score_desc
from matinee.models.matrix import all_rated_ids
from matinee.models.recommender import Recommender
from matinee.operators.joins import left_join_prefiltered
from matinee.operators.metrics import (
    mean_quality_aggregates,
    ranking_quality_by_model_and_user,
)
from matinee.operators.popularity import damped_scores, top_k_excluding
from matinee.operators.requests import HYBRID, user_tier
from matinee.sources.scratch import materialize

SERVED, BASELINE = STRATEGIES = ("served", "baseline")


def backtest(
    recommender: Recommender, future_likes: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ranking metrics for the hybrid recommender and a popularity baseline, per ``tier`` and ``strategy``.

    ``future_likes`` must hold distinct (user, movie) pairs. Pairs already in the rating matrix are ignored.
    """
    matrix = recommender.models.matrix
    history = matrix.users.select("user_id", all_rated_ids().alias("excluded_ids"))
    likes = materialize(
        future_likes.groupBy("user_id").agg(
            F.collect_list("movie_id").alias("liked_ids")
        )
    )
    users = left_join_prefiltered(likes, "user_id", history).withColumn(
        "excluded_ids", F.coalesce("excluded_ids", F.array())
    )
    derived_cols = {
        "liked_ids": F.array_except("liked_ids", "excluded_ids"),
        "tier": user_tier(F.size("excluded_ids")),
    }
    users = materialize(users.withColumns(derived_cols).where(F.size("liked_ids") > 0))

    served = recommender.lists(
        users.withColumns({"model": F.lit(HYBRID), "k": F.lit(k)})
    )
    baseline = top_k_excluding(
        users, "user_id", damped_scores(matrix.movie_totals()), order_by_score_desc(), k
    )
    served, baseline = (
        recs.select("user_id", "rank", "movie_id", F.lit(strategy).alias("model"))
        for recs, strategy in zip((served, baseline), STRATEGIES)
    )
    relevant = users.select("user_id", F.explode("liked_ids").alias("movie_id"))
    metrics = ranking_quality_by_model_and_user(
        served.union(baseline), relevant, STRATEGIES, k
    ).join(users, "user_id")
    n_users, *means = mean_quality_aggregates(k)
    totals = F.sum("n_relevant").alias("n_relevant"), F.sum("n_hits").alias("hits")
    return metrics.groupBy("tier", F.col("model").alias("strategy")).agg(
        n_users, *totals, *means
    )
