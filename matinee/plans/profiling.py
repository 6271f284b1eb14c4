"""Jobs that profile the rating history."""

from pyspark.sql import DataFrame, SparkSession

from matinee.models.matrix import OUTPUT as MATRIX_OUTPUT
from matinee.operators import statistics
from matinee.operators.ratings import top_rated_per_user, valid_ratings
from matinee.operators.titles import with_display_titles
from matinee.plans.inputs import (
    read_current_ratings,
    read_movies,
    load_or_fit_full_item_model,
)
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import materialize
from matinee.sources.tables import read_table
from matinee.stages.dashboard import publish_dashboard
from matinee.stages.exploration import explore


def explore_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report's chart tables and return its summary statistics."""
    ratings = materialize(read_current_ratings(spark, tables_dir))
    return explore(
        Workspace(spark, output_dir), ratings, read_movies(spark, tables_dir)
    )


def approx_dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct users, distinct movies and sparsity per year and overall, in one scan of the raw history."""
    return statistics.approx_profile(
        valid_ratings(read_table(spark, tables_dir, "ratings"))
    )


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the current ratings per user and per movie."""
    return statistics.activity(read_current_ratings(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of ratings from 1 to 5 stars."""
    return statistics.star_histogram(read_current_ratings(spark, tables_dir))


def activity_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return histograms of the long-tailed rating counts per user and per movie, with 30 logarithmic bins each."""
    return statistics.activity_histograms(read_current_ratings(spark, tables_dir))


def movie_mean_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the mean rating per movie."""
    return statistics.movie_mean_histogram(read_current_ratings(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 movies by rating count."""
    return statistics.most_rated(
        read_current_ratings(spark, tables_dir), read_movies(spark, tables_dir)
    )


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rating count and mean rating per calendar month."""
    return statistics.monthly_trend(read_current_ratings(spark, tables_dir))


def weekday_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ratings by weekday and month of the year, for the activity heatmap."""
    return statistics.weekday_month_counts(read_current_ratings(spark, tables_dir))


def sparsity_corner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rating submatrix of the first 50 users and the first 50 movies, for the sparsity heatmap."""
    return statistics.sample_rating_matrix(read_current_ratings(spark, tables_dir))


def user_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's five highest-rated movies."""
    return with_display_titles(
        top_rated_per_user(read_current_ratings(spark, tables_dir)),
        read_movies(spark, tables_dir),
    )


def dashboard_stats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard statistics, including which models are available in the workspace.

    If the workspace has no trained models, fall back to an item-based CF model fitted on all ratings.
    """
    workspace = Workspace(spark, output_dir)
    if workspace.output(MATRIX_OUTPUT).latest() is None:
        workspace = load_or_fit_full_item_model(workspace, tables_dir).matrix.workspace
    return publish_dashboard(workspace).drop("metrics")
