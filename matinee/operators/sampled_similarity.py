"""Movie similarities estimated by coordinated threshold sampling.

Each user is hashed to a uniform value, and each movie samples the raters whose value is below its sampling rate. A
rater of two movies is then in both samples with the smaller of the two rates, which gives an unbiased estimate of
their dot product. The sample size is about the same for every movie, so the pairwise cost does not grow with the
number of users, and the standard error of a cosine stays near or below ``1 / sqrt(raters_per_movie)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import exceeds_threshold
from matinee.operators.item_similarity import co_rating_products
from matinee.operators.split import SEED
from matinee.sources.scratch import materialize

RATERS_PER_MOVIE = 1500


def estimate_similar_pairs(
    ratings: DataFrame, min_similarity: float, raters_per_movie: int = RATERS_PER_MOVIE
) -> DataFrame:
    """Return the movie pairs whose estimated cosine similarity exceeds ``min_similarity``. Norms are exact."""
    movie_stats = materialize(
        ratings.groupBy("movie_id").agg(
            F.expr("sqrt(sum(rating * rating)) AS norm"),
            F.least(F.count("*"), F.lit(raters_per_movie)).alias("n_kept"),
            F.least(raters_per_movie / F.count("*"), F.lit(1.0)).alias("rate"),
        )
    )
    uniform_hash = F.xxhash64("user_id", F.lit(SEED)) / 2.0**64 + 0.5
    sample = ratings.join(movie_stats, "movie_id").where(uniform_hash <= F.col("rate"))
    profiles = sample.groupBy("user_id").agg(
        F.collect_list(F.struct("movie_id", "rating")).alias("entries")
    )
    products = co_rating_products(
        profiles.selectExpr(
            "user_id", "entries.movie_id AS movie_ids", "entries.rating AS stars"
        ),
        n_ratings=movie_stats.agg(F.sum("n_kept")).first()[0] or 0,
    )
    pairs = products.selectExpr(
        "movie_id AS movie_a",
        "inline(arrays_zip(neighbour_ids, dots)) AS (movie_b, dot)",
    )
    pairs = pairs.where("movie_a < movie_b")
    for side in "ab":
        side_stats = movie_stats.selectExpr(
            f"movie_id AS movie_{side}", f"norm AS norm_{side}", f"rate AS rate_{side}"
        )
        pairs = pairs.join(side_stats, f"movie_{side}", "left")
    similarity = F.expr(
        "least(dot / (least(rate_a, rate_b) * norm_a * norm_b), 1d) AS similarity"
    )
    return pairs.select("movie_a", "movie_b", similarity).where(
        exceeds_threshold(F.col("similarity"), min_similarity)
    )
