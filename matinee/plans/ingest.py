"""Jobs that ingest raw files and new events into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.ratings import RATING_KEY, invalid_ratings, latest_ratings
from matinee.operators.titles import join_catalogue, merge_catalogue
from matinee.plans.inputs import open_rating_store, read_current_ratings, read_movies
from matinee.schemas import MOVIES, TITLED_RATINGS
from matinee.sources.deliveries import (
    ingest_ratings,
    ingest_titles,
    restore_rating_files,
    restore_title_file,
)
from matinee.sources.outputs import Workspace
from matinee.sources.rating_files import count_outcomes
from matinee.sources.rating_store import OUTPUT as CURRENT_RATINGS
from matinee.sources.tables import read_table

CATALOGUE = "catalogue"


def parse_rating_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw rating files into typed rows, quarantining invalid lines."""
    return ingest_ratings(
        Workspace(spark, output_dir), [restore_rating_files(spark, tables_dir)]
    )


def audit_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw rating lines by file and parse outcome, so that errors can be reported to the supplier."""
    return count_outcomes(read_table(spark, tables_dir, "rating_lines"))


def parse_title_file(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw title file into a movie table, quarantining invalid lines."""
    return ingest_titles(
        Workspace(spark, output_dir), restore_title_file(spark, tables_dir)
    )


def current_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest rating per user and movie, with its source row count, and quarantine invalid rows."""
    workspace = Workspace(spark, output_dir)
    history = read_table(spark, tables_dir, "ratings")
    workspace.quarantine("ratings").write(invalid_ratings(history))
    return workspace.output(CURRENT_RATINGS).write(
        latest_ratings(history, F.count("*").alias("n_rows"))
    )


def ratings_with_titles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current ratings joined with each movie's title and release year."""
    output = Workspace(spark, output_dir).output("ratings_with_titles")
    output.write(
        join_catalogue(
            read_current_ratings(spark, tables_dir), read_movies(spark, tables_dir)
        )
    )
    return output.read(TITLED_RATINGS)


def merge_rating_feed(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating feed into the stored current ratings, which are initialised from the rating history.

    Only changed ratings are written. Returns the full table with each rating's ``outcome``.
    """
    store = open_rating_store(Workspace(spark, output_dir), tables_dir)
    existing = store.read()
    changes = store.merge(read_table(spark, tables_dir, "rating_feed"))
    return changes.unionByName(
        existing.join(changes, RATING_KEY, "left_anti").withColumn(
            "outcome", F.lit("unchanged")
        )
    )


def merge_title_file(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw title file into the stored catalogue, which is initialised from the movies table."""
    workspace = Workspace(spark, output_dir)
    output = workspace.output(CATALOGUE)
    existing = (
        output.read(MOVIES)
        if output.latest()
        else output.write(read_movies(spark, tables_dir))
    )
    return output.write(
        merge_catalogue(existing, parse_title_file(spark, tables_dir, workspace.path))
    )
