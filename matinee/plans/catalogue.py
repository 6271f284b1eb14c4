"""Jobs that list, search and rank the catalogue without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import titles
from matinee.operators.popularity import movie_totals, popular_list
from matinee.operators.requests import title_requests
from matinee.plans.inputs import read_current_ratings, read_movies
from matinee.sources.outputs import Workspace
from matinee.sources.tables import read_table


def catalogue_listing(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the movie list that clients use for autocomplete as JSON lines."""
    listing = titles.list_catalogue(read_movies(spark, tables_dir))
    return (
        Workspace(spark, output_dir).output("catalogue_listing").write(listing, "json")
    )


def title_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first ten movies whose title contains the search text of each autocomplete request."""
    requests = title_requests(read_table(spark, tables_dir, "title_requests"))
    return titles.search(requests, read_movies(spark, tables_dir))


def resolve_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve requested titles to movie ids, flagging those that are missing, unknown or ambiguous."""
    requests = title_requests(read_table(spark, tables_dir, "title_requests"))
    return titles.match_titles(requests, read_movies(spark, tables_dir)).drop(
        "title_text", "k"
    )


def popular_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cold-start list: the top ten movies by mean rating, damped towards the global mean."""
    top_movies = popular_list(movie_totals(read_current_ratings(spark, tables_dir)))
    return titles.with_display_titles(top_movies, read_movies(spark, tables_dir))
