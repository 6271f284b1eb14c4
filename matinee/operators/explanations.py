"""'Because you liked' explanations for recommendations.

``similar_movies`` maps each ``movie_id`` to its ``similar_ids``, most similar first. Intersecting that array with a
user's liked movies returns the matches in order, which avoids an explode and a subsequent aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import join_lookup
from matinee.operators.titles import with_display_title_for

# Minimum rating for a like and minimum similarity for citing a liked movie, for users and for anonymous sessions.
USER_LIKE_STARS, USER_MIN_SIMILARITY = 4, 0.05
SESSION_LIKE_STARS = 3
SESSION_MIN_SIMILARITY = 0.02

CITATION_COLUMNS = ["reason", "first_movie_id", "second_movie_id"]

# Placeholders: %1$s is the recommended title, %2$s and %3$s are the cited titles, %4$s and %5$s are their ratings.
EXPLANATION_TEMPLATES = {
    "two_matches": "'%1$s' resembles '%2$s' (%4$s★) and '%3$s' (%5$s★), two movies you rated.",
    "one_match": "'%1$s' resembles '%2$s', which you gave %4$s★.",
    "top_rated": "'%1$s' is a change from your usual picks, of which '%2$s' is your favourite.",
    "unknown_user": "We do not know your taste yet, so '%1$s' is a general suggestion.",
    "unknown_movie": "Nobody has rated '%1$s' yet, so we cannot relate it to your ratings.",
    "general": "'%1$s' fits your ratings as a whole rather than any one movie you liked.",
    "dislikes_only": "You have not liked a movie yet, so we suggest trying '%1$s'.",
}
DISLIKES_TEMPLATE = " We took into account that you disliked %s."


def _with_citations(recommendations: DataFrame, similar_movies: DataFrame) -> DataFrame:
    """Add the ids and ratings of the two ``liked`` movies most similar to ``movie_id``, and a ``reason`` code."""
    matches = F.slice(F.array_intersect("similar_ids", "liked.movie_id"), 1, 2)
    matched_df = join_lookup(
        recommendations, similar_movies, "movie_id", "left"
    ).withColumn("matches", matches)
    columns = {
        "reason": F.when(F.size("matches") == 2, "two_matches").when(
            F.size("matches") == 1, "one_match"
        )
    }
    for index, prefix in enumerate(["first", "second"]):
        movie_id = F.get("matches", index)
        columns[f"{prefix}_movie_id"] = movie_id
        columns[f"{prefix}_stars"] = F.get(
            "liked.rating", F.array_position("liked.movie_id", movie_id).cast("int") - 1
        )
    return matched_df.withColumns(columns)


def _with_explanation(cited_df: DataFrame, movies: DataFrame) -> DataFrame:
    for prefix in ("", "first_", "second_"):
        cited_df = with_display_title_for(
            cited_df, movies, f"{prefix}movie_id", f"{prefix}title"
        )
    format_args = (
        "title",
        "first_title",
        "second_title",
        "first_stars",
        "second_stars",
    )
    explanations = (
        F.when(F.col("reason") == reason, F.format_string(template, *format_args))
        for reason, template in EXPLANATION_TEMPLATES.items()
    )
    return cited_df.withColumn("explanation", F.coalesce(*explanations))


def with_user_citations(
    pairs: DataFrame,
    histories: DataFrame,
    similar_movies: DataFrame,
    unknown_movie_reason: str = "top_rated",
) -> DataFrame:
    """Add ``CITATION_COLUMNS`` and the ratings of the cited movies to (``user_id``, ``movie_id``) pairs.

    ``histories`` holds each known user's ``ratings`` as an array. Users with no likes are matched on all their ratings.
    A movie missing from ``similar_movies`` is treated as unknown.
    """
    highly_rated = F.filter("ratings", lambda entry: entry["rating"] >= USER_LIKE_STARS)
    rating_sort_keys = F.transform(
        "ratings",
        lambda entry: F.struct(-entry["rating"], entry["movie_id"].alias("movie_id")),
    )
    preferences = histories.select(
        "user_id",
        F.when(F.size(highly_rated) > 0, highly_rated)
        .otherwise(F.col("ratings"))
        .alias("liked"),
        F.array_min(rating_sort_keys)["movie_id"].alias("favourite_id"),
    )
    reason = (
        F.when(F.isnull("liked"), "unknown_user")
        .when(F.isnull("similar_ids"), unknown_movie_reason)
        .otherwise(F.coalesce("reason", F.lit("top_rated")))
    )
    first_movie_id = F.when(
        F.col("reason") == "top_rated", F.col("favourite_id")
    ).otherwise(F.col("first_movie_id"))
    cited_df = _with_citations(
        pairs.join(preferences, "user_id", "left"), similar_movies
    ).withColumn("reason", reason)
    return cited_df.withColumn("first_movie_id", first_movie_id).select(
        *pairs.columns, *CITATION_COLUMNS, "first_stars", "second_stars"
    )


def with_user_explanations(
    pairs: DataFrame, histories: DataFrame, similar_movies: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add ``CITATION_COLUMNS`` as in ``with_user_citations``, plus a human-readable ``explanation``."""
    cited_df = with_user_citations(
        pairs, histories, similar_movies, unknown_movie_reason="unknown_movie"
    )
    return _with_explanation(cited_df, movies).select(
        *pairs.columns, *CITATION_COLUMNS, "explanation"
    )


def _format_enumeration(items: Column) -> Column:
    """Format an array as ``a``, ``a and b`` or ``a, b and c``."""
    leading_items = F.array_join(F.slice(items, 1, F.size(items) - 1), ", ")
    return F.concat_ws(
        " and ", F.nullif(leading_items, F.lit("")), F.element_at(items, -1)
    )


def with_session_explanations(
    recommendations: DataFrame,
    ratings: DataFrame,
    similar_movies: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Explain one ``movie_id`` per ``session_id``, citing the likes and listing the dislikes in its ``ratings``."""
    is_like = F.col("rating") >= SESSION_LIKE_STARS
    known_movies = similar_movies.select("movie_id", F.lit(True).alias("is_known"))
    titled_ratings = with_display_title_for(
        join_lookup(ratings, known_movies, "movie_id", "left"),
        movies,
        "movie_id",
        "title",
    )
    dislike_entry = F.struct(
        "movie_id", F.format_string("'%s'", "title").alias("quoted")
    )
    # Only known movies can be cited, so the catalogue size bounds the likes. All dislikes are needed in the output.
    preferences = titled_ratings.groupBy("session_id").agg(
        F.collect_list(
            F.when(is_like & F.col("is_known"), F.struct("movie_id", "rating"))
        ).alias("liked"),
        F.sort_array(F.collect_list(F.when(~is_like, dislike_entry))).alias("disliked"),
        F.when(F.bool_or(is_like), "general")
        .otherwise("dislikes_only")
        .alias("unmatched_reason"),
    )
    cited_df = _with_citations(
        recommendations.select("session_id", "movie_id").join(
            preferences.hint("merge"), "session_id"
        ),
        similar_movies,
    )
    explained_df = _with_explanation(
        cited_df.withColumn("reason", F.coalesce("reason", "unmatched_reason")), movies
    )
    disliked_titles = _format_enumeration(F.col("disliked.quoted"))
    dislikes_text = F.when(
        F.size("disliked") > 0, F.format_string(DISLIKES_TEMPLATE, disliked_titles)
    )
    return explained_df.select(
        "session_id",
        "movie_id",
        *CITATION_COLUMNS,
        F.col("disliked.movie_id").alias("disliked_ids"),
        F.concat_ws("", "explanation", dislikes_text).alias("explanation"),
    )
