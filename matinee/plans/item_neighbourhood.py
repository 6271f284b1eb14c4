"""Item-based collaborative filtering (CF) jobs, fitted on all current ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.ordering import DEFAULT_TOP_K
from matinee.models.item_cf import ItemModel, recommend_from_links
from matinee.operators.explanations import (
    CITATION_COLUMNS,
    USER_MIN_SIMILARITY,
    with_user_citations,
)
from matinee.operators.metrics import compute_movie_exposure
from matinee.operators.requests import pair_requests
from matinee.operators.sampled_similarity import (
    RATERS_PER_MOVIE,
    estimate_similar_pairs,
)
from matinee.operators.titles import with_display_titles
from matinee.plans.inputs import full_matrix, read_current_ratings, read_movies
from matinee.sources.tables import read_table


def item_similarity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model and return the cosine similarity of every pair of movies that share a rater."""
    return ItemModel.fit(full_matrix(spark, tables_dir, output_dir)).save().pairs()


def approx_similar_pairs(
    spark: SparkSession, tables_dir: str, raters_per_movie: int = RATERS_PER_MOVIE
) -> DataFrame:
    """Estimate which movie pairs pass the similarity threshold for explanations by sampling each movie's raters.

    The standard error of a similarity is about ``1 / sqrt(raters_per_movie)``; movies with fewer raters are exact.
    """
    return estimate_similar_pairs(
        read_current_ratings(spark, tables_dir), USER_MIN_SIMILARITY, raters_per_movie
    )


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most similar movies for every rated movie."""
    neighbours = ItemModel.fit(full_matrix(spark, tables_dir)).links(DEFAULT_TOP_K)
    ranked_movies = neighbours.selectExpr(
        "movie_id AS target_id", "rank", "neighbour_id AS movie_id", "similarity"
    )
    return with_display_titles(ranked_movies, read_movies(spark, tables_dir))


def item_cf_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict requested ratings from the user's own ratings of the 40 most similar movies."""
    requests = pair_requests(read_table(spark, tables_dir, "pair_requests"))
    return ItemModel.fit(full_matrix(spark, tables_dir, output_dir)).predict(requests)


def item_cf_catalogue_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend 10 unseen catalogue movies to every user, scored from their full rating history."""
    movies = read_movies(spark, tables_dir)
    return with_display_titles(
        ItemModel.fit(full_matrix(spark, tables_dir)).recommend(movies), movies
    )


def explained_lists(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every user's recommendations, with the liked movies that best explain each one."""
    model = ItemModel.fit(full_matrix(spark, tables_dir, output_dir)).save()
    recommendations = model.recommend(read_movies(spark, tables_dir))
    explained = with_user_citations(
        recommendations,
        model.matrix.histories(),
        model.look_alikes(USER_MIN_SIMILARITY),
    )
    return explained.select(*recommendations.columns, *CITATION_COLUMNS)


def pruned_item_cf_lists(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a model pruned to 40 neighbours per movie, and use it to recommend 10 movies to every user."""
    model = ItemModel.fit(full_matrix(spark, tables_dir, output_dir))
    neighbours = model.matrix.workspace.output("models/item_links").write(
        model.links(model.n_neighbours)
    )
    return recommend_from_links(model.matrix.users, neighbours)


def list_popularity_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure popularity bias by comparing each catalogue movie's share of recommendations with its share of ratings."""
    matrix = full_matrix(spark, tables_dir)
    movies = read_movies(spark, tables_dir)
    return compute_movie_exposure(
        ItemModel.fit(matrix).recommend(movies), matrix.movie_totals(), movies
    )
