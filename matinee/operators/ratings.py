"""Validation of rating rows and deduplication to the current rating per user and movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import order_by_count_desc, top_k_per_group
from matinee.functions.stars import STAR_BITS, STAR_MASK, is_valid_rating

RATING_KEY = ["user_id", "movie_id"]


def _validity_rules() -> dict[str, Column]:
    """Return the conditions a valid rating must satisfy, keyed by rejection reason."""
    return {
        "missing_user": F.isnotnull("user_id"),
        "missing_movie": F.isnotnull("movie_id"),
        "missing_rating": F.isnotnull("rating"),
        "missing_date": F.isnotnull("rated_on"),
        "rating_out_of_range": is_valid_rating(F.col("rating")),
    }


def valid_ratings(rows: DataFrame) -> DataFrame:
    for check in _validity_rules().values():
        rows = rows.where(check)
    return rows


def invalid_ratings(rows: DataFrame) -> DataFrame:
    """Return the rows that ``valid_ratings`` rejects, with the first failed rule as ``reason``."""
    reason = F.coalesce(
        *(F.when(~check, name) for name, check in _validity_rules().items())
    )
    return rows.withColumn("reason", reason).where(F.isnotnull("reason"))


def rating_precedence() -> Column:
    """Pack date and rating into one integer whose maximum identifies the current rating.

    A struct would force a sort-based aggregate.
    """
    return F.shiftleft(F.unix_date("rated_on").cast("bigint"), STAR_BITS) + F.col(
        "rating"
    )


def decode_stars(precedence: Column) -> Column:
    return precedence.bitwiseAND(STAR_MASK).cast("int")


def _decode_rating_and_day(precedence: Column) -> list[Column]:
    day = F.date_from_unix_date(F.shiftright(precedence, STAR_BITS).cast("int"))
    return [decode_stars(precedence).alias("rating"), day.alias("rated_on")]


def latest_ratings(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by the highest rating.

    Additional ``aggregates`` are computed over all valid rows of each pair.
    """
    return (
        valid_ratings(rows)
        .groupBy(*RATING_KEY)
        .agg(*_decode_rating_and_day(F.max(rating_precedence())), *aggregates)
    )


def classify_rating_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the resulting rating and upsert ``outcome`` for each key in the deduplicated ``incoming`` ratings."""
    before = F.max(F.when(F.col("is_stored"), rating_precedence()))
    after = F.max(rating_precedence())
    outcome = (
        F.when(before.isNull(), "inserted")
        .when(after != before, "updated")
        .otherwise("unchanged")
    )
    return (
        stored.join(incoming, RATING_KEY, "left_semi")
        .withColumn("is_stored", F.lit(True))
        .unionByName(incoming.withColumn("is_stored", F.lit(False)))
        .groupBy(*RATING_KEY)
        .agg(*_decode_rating_and_day(after), outcome.alias("outcome"))
    )


def top_rated_per_user(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` highest-rated movies."""
    top_rated = top_k_per_group(ratings, ["user_id"], order_by_count_desc("rating"), k)
    return top_rated.select("user_id", "rank", "movie_id", "rating")


def latest_session_ratings(rows: DataFrame) -> DataFrame:
    """Return the latest valid rating per session and movie, breaking ties by the highest rating."""
    valid = rows.where(F.isnotnull("movie_id") & is_valid_rating(F.col("rating")))
    latest = valid.groupBy("session_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest")
    )
    return latest.select("session_id", "movie_id", "latest.rating", "latest.rated_at")


def explode_by_kind(ratings: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each rating into a 'user' and a 'movie' row keyed by ``kind`` and ``id``, to aggregate both in one pass."""
    return ratings.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)", *columns
    )


def union_kinds(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a per-user and a per-movie table into one keyed by ``kind`` and ``id``. Their other columns must match."""

    def with_kind(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(f"{kind}_id", "id").select(
            F.lit(kind).alias("kind"), "*"
        )

    return with_kind(users, "user").unionByName(with_kind(movies, "movie"))
