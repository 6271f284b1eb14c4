"""Defaults and routing for logged requests. Duplicate log entries are removed so each request is answered once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K
from matinee.operators.joins import join_lookup

HYBRID, SVD, USER_CF, ITEM_CF = MODEL_NAMES = ("hybrid", "svd", "user_cf", "item_cf")

POPULAR_TIER = "popular"
SPARSE_TIER = "sparse"
MODEL_TIER = "model"
MAX_SPARSE_RATINGS = 5


def user_tier(n_ratings: Column) -> Column:
    """Return the serving tier for a user's rating count: popularity fallback, sparse ratings only, or a model."""
    return (
        F.when(n_ratings > MAX_SPARSE_RATINGS, MODEL_TIER)
        .when(n_ratings > 0, SPARSE_TIER)
        .otherwise(POPULAR_TIER)
    )


def _requested_list_length() -> Column:
    return F.coalesce("k", F.lit(DEFAULT_TOP_K)).alias("k")


def parse_list_requests(log: DataFrame) -> DataFrame:
    """Return ``request_id``, ``user_id``, ``model`` and ``k`` for each distinct recommendation request."""
    model = F.coalesce(F.lower("model_type"), F.lit(HYBRID)).alias("model")
    return log.select(
        "request_id", "user_id", model, _requested_list_length()
    ).distinct()


def title_requests(log: DataFrame) -> DataFrame:
    return log.select("request_id", "title_text", _requested_list_length()).distinct()


def pair_requests(log: DataFrame) -> DataFrame:
    """Return the distinct requests that specify both a user and a movie."""
    return log.select("request_id", "user_id", "movie_id").dropna().distinct()


def incomplete_requests(log: DataFrame, *required: str) -> DataFrame:
    """Return the requests with a null in a required column, with the rejection ``reason``."""
    reason = F.coalesce(
        *(F.when(F.isnull(column), f"missing_{column}") for column in required)
    )
    return log.withColumn("reason", reason).where(F.isnotnull("reason")).distinct()


def route(requests: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Append ``n_ratings``, ``is_known`` and ``tier`` to recommendation requests."""
    with_counts = join_lookup(requests, user_counts, "user_id", "left").fillna(
        {"n_ratings": 0}
    )
    tier = F.when(F.isnull("user_id"), "invalid").otherwise(
        user_tier(F.col("n_ratings"))
    )
    return with_counts.select(
        *requests.columns,
        "n_ratings",
        F.expr("n_ratings > 0 AS is_known"),
        tier.alias("tier"),
    )
