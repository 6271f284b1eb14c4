"""Rating error and ranking quality metrics, evaluated against held-out ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K
from matinee.operators.ratings import RATING_KEY
from matinee.sources.scratch import materialize

MIN_RELEVANT_STARS = 3.5


def rating_errors(prediction_col: str = "prediction") -> list[Column]:
    """Return the ``n_test``, ``rmse`` and ``mae`` aggregates comparing ``prediction_col`` to ``rating``."""
    error = F.col(prediction_col) - F.col("rating")
    return [
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]


def relevant_ratings(
    test_df: DataFrame, min_stars: float = MIN_RELEVANT_STARS
) -> DataFrame:
    """Return the held-out user-movie pairs rated at least ``min_stars``, the ground truth for ranking metrics."""
    return test_df.where(F.col("rating") >= min_stars).select(*RATING_KEY)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dcg(ranks: Column) -> Column:
    return _array_sum(F.transform(ranks, lambda rank: 1 / F.log2(rank + 1)))


def _ranking_metrics(hit_ranks: Column, k: int) -> dict[str, Column]:
    """Build the metric columns for one list from its ascending ``hit_ranks`` and the user's ``n_relevant``."""
    n_hits = F.size(hit_ranks)
    max_hits = F.least(F.col("n_relevant"), F.lit(k))
    return {
        f"precision_at_{k}": n_hits / k,
        f"recall_at_{k}": n_hits / F.col("n_relevant"),
        f"ap_at_{k}": _array_sum(
            F.transform(hit_ranks, lambda rank, index: (index + 1) / rank)
        )
        / max_hits,
        f"ndcg_at_{k}": _dcg(hit_ranks) / _dcg(F.sequence(F.lit(1), max_hits)),
    }


def _hits_by_user(
    recommendations: DataFrame, relevant: DataFrame, hit_col: Column, k: int
) -> DataFrame:
    """Return ``n_relevant`` and the sorted ``hit_col`` values of the top-k hits for each user with a relevant movie."""
    hits = (
        recommendations.where(F.col("rank") <= k)
        .join(relevant, RATING_KEY, "left_semi")
        .select("user_id", hit_col.alias("hit"))
    )
    by_user = hits.unionByName(
        relevant.select("user_id"), allowMissingColumns=True
    ).groupBy("user_id")
    return by_user.agg(
        F.count_if(F.isnull("hit")).alias("n_relevant"),
        F.sort_array(F.collect_list("hit")).alias("hits"),
    )


def ranking_quality_by_user(
    recommendations: DataFrame, relevant: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision, recall, average precision and NDCG at ``k`` for each user with a relevant movie."""
    return _hits_by_user(recommendations, relevant, F.col("rank"), k).select(
        "user_id",
        "n_relevant",
        F.size("hits").cast("bigint").alias("hits"),
        *(
            metric.alias(name)
            for name, metric in _ranking_metrics(F.col("hits"), k).items()
        ),
    )


def ranking_quality_by_model_and_user(
    recommendations: DataFrame,
    relevant: DataFrame,
    models: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute the ranking metrics for each ``model`` and each user with a relevant movie."""
    user_hits = _hits_by_user(recommendations, relevant, F.struct("rank", "model"), k)
    model_hits = user_hits.withColumn(
        "model", F.explode(F.lit(list(models)))
    ).withColumn(
        "ranks", F.filter("hits", lambda hit: hit["model"] == F.col("model"))["rank"]
    )
    return model_hits.withColumns(
        {"n_hits": F.size("ranks"), **_ranking_metrics(F.col("ranks"), k)}
    ).drop("hits", "ranks")


def mean_quality_aggregates(k: int = DEFAULT_TOP_K) -> list[Column]:
    """Return the ``n_users`` and mean metric aggregates for the output of ``ranking_quality_by_model_and_user``."""
    aliases = {
        "precision": "precision",
        "recall": "recall",
        "ap": "map",
        "ndcg": "ndcg",
    }
    means = (
        F.avg(f"{metric}_at_{k}").alias(f"{alias}_at_{k}")
        for metric, alias in aliases.items()
    )
    return [F.count("*").alias("n_users"), *means]


def mean_ranking_quality(
    recommendations: DataFrame,
    relevant: DataFrame,
    models: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Average the metrics per ``model`` over all ``n_users`` with a relevant movie, or return 0 if there are none."""
    means = (
        ranking_quality_by_model_and_user(recommendations, relevant, models, k)
        .groupBy("model")
        .agg(*mean_quality_aggregates(k))
    )
    all_models = recommendations.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(models))).alias("model")
    )
    return all_models.join(means, "model", "left").fillna(0)


def compute_movie_exposure(
    recommendations: DataFrame, totals: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each catalogue movie's mean rank and its count and share of both recommendations and ratings."""
    exposure_df = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"), F.avg("rank").alias("mean_rank")
    )
    joined_df = movies.join(totals, "movie_id", "left").join(
        exposure_df, "movie_id", "left"
    )
    filled_df = joined_df.fillna(0, ["n_ratings", "n_lists"])
    counts = materialize(
        filled_df.select("movie_id", "n_ratings", "n_lists", "mean_rank")
    )

    def share_of_total(column: str) -> Column:
        return F.try_divide(F.col(column), counts.agg(F.sum(column)).scalar())

    return counts.withColumns(
        {
            "rating_share": share_of_total("n_ratings"),
            "list_share": share_of_total("n_lists"),
        }
    )
