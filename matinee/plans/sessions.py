"""Session-based recommendation jobs for anonymous users, whose only history is a few in-session ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.item_cf import ItemModel
from matinee.operators.explanations import (
    SESSION_MIN_SIMILARITY,
    with_session_explanations,
)
from matinee.operators.popularity import popular_without_dislikes
from matinee.operators.ratings import latest_session_ratings
from matinee.operators.requests import ITEM_CF
from matinee.operators.titles import with_display_titles
from matinee.plans.inputs import full_matrix, open_service, read_movies
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import materialize
from matinee.sources.session_posts import (
    STATUS_OK,
    parse_posts,
    extract_session_ratings,
    get_rejected_posts,
)
from matinee.sources.tables import read_table

# Movies whose similarity to a disliked movie exceeds this threshold are excluded from the session's recommendations.
DISLIKE_SIMILARITY = 0.20


def _read_session_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_session_ratings(read_table(spark, tables_dir, "session_ratings"))


def _load_parsed_posts(workspace: Workspace, tables_dir: str) -> DataFrame:
    posts = materialize(
        parse_posts(read_table(workspace.spark, tables_dir, "session_posts"))
    )
    workspace.quarantine("session_posts").write(get_rejected_posts(posts))
    return posts.drop("body")


def _explain_top_recommendation(
    model: ItemModel, recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    return with_session_explanations(
        recommendations.where("rank = 1"),
        ratings,
        model.look_alikes(SESSION_MIN_SIMILARITY),
        movies,
    )


def session_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend 10 movies per session, based on similarity to the movies rated in that session."""
    recommendations = ItemModel.fit(
        full_matrix(spark, tables_dir)
    ).recommend_to_sessions(_read_session_ratings(spark, tables_dir))
    return with_display_titles(recommendations, read_movies(spark, tables_dir))


def session_explanations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain each session's top recommendation using its liked movies, and list its disliked movies."""
    model = ItemModel.fit(full_matrix(spark, tables_dir, output_dir)).save()
    ratings = _read_session_ratings(spark, tables_dir)
    return _explain_top_recommendation(
        model,
        model.recommend_to_sessions(ratings, k=1),
        ratings,
        read_movies(spark, tables_dir),
    )


def dislike_filtered_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend popular movies to sessions with dislikes, excluding movies similar to the disliked ones."""
    matrix = full_matrix(spark, tables_dir)
    similar_pairs = ItemModel.fit(matrix).look_alikes(DISLIKE_SIMILARITY)
    return popular_without_dislikes(
        _read_session_ratings(spark, tables_dir), matrix.movie_totals(), similar_pairs
    )


def validate_session_posts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON request bodies, assign each a validation status, and quarantine the invalid ones."""
    return _load_parsed_posts(Workspace(spark, output_dir), tables_dir)


def serve_session_posts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend 10 movies per valid post, and write a JSON response for each with its top recommendation explained."""
    service = open_service(spark, tables_dir, output_dir, ItemModel)
    workspace = service.workspace
    model = service.models.required(ITEM_CF)
    movies = service.movies
    posts = _load_parsed_posts(workspace, tables_dir)
    ratings = extract_session_ratings(posts)
    recommendations = materialize(
        with_display_titles(model.recommend_to_sessions(ratings), movies)
    )

    recommendations_col = F.sort_array(
        F.collect_list(F.struct(*recommendations.columns[1:]))
    ).alias("recommendations")
    responses = (
        posts.where(F.col("status") == STATUS_OK)
        .selectExpr("post_id AS session_id")
        .join(
            recommendations.groupBy("session_id").agg(recommendations_col),
            "session_id",
            "left",
        )
        .join(
            _explain_top_recommendation(model, recommendations, ratings, movies),
            "session_id",
            "left",
        )
        .selectExpr(
            "session_id AS post_id",
            "coalesce(recommendations, array()) AS recommendations",
            "explanation",
        )
    )
    workspace.output("post_responses").write(responses, "json")
    return recommendations.withColumnRenamed("session_id", "post_id")
