"""Streaming ingestion of raw rating files from a landing directory."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.schemas import RATINGS
from matinee.sources import rating_files
from matinee.sources.files import FileSystem
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import cached
from matinee.sources.tables import FILES_PER_BATCH
from matinee.sources.text_files import file_name, whole_file, write_files
from matinee.streaming.batch_table import BatchTable
from matinee.streaming.stream import Stream, in_batches

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
TOTALS_SCHEMA = "movie_id bigint, n_lines bigint, rating_sum bigint, first_rated_on date, last_rated_on date, n_files bigint"


def _combine_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("rating_sum").alias("rating_sum"),
        F.min("first_rated_on").alias("first_rated_on"),
        F.max("last_rated_on").alias("last_rated_on"),
        F.sum("n_files").alias("n_files"),
    )


def _compute_movie_totals(ratings_df: DataFrame) -> DataFrame:
    per_file_df = ratings_df.groupBy("movie_id", "file_name").agg(
        F.count("*").alias("n_lines"),
        F.sum("rating").alias("rating_sum"),
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"),
    )
    return _combine_totals(per_file_df.withColumn("n_files", F.lit(1)))


def land_new_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Write the archived files whose names are not yet in ``landing_dir`` as a single atomic delivery."""
    spark = lines_df.sparkSession
    delivery_id = uuid.uuid4().hex
    fs = FileSystem(spark, landing_dir)
    staging_dir = f"{landing_dir}.pending/{delivery_id}"
    if fs.exists(landing_dir):
        existing_files_df = spark.read.load(
            landing_dir, "binaryFile", FILE_LISTING_SCHEMA, recursiveFileLookup=True
        )
        existing_names_df = existing_files_df.select(
            file_name(F.col("path")).alias("file_name")
        ).distinct()
        lines_df = lines_df.join(existing_names_df, "file_name", "left_anti")
    write_files(lines_df, staging_dir)
    fs.move(staging_dir, f"{landing_dir}/{delivery_id}")


def ingest_landing_files(
    landing_dir: str, workspace: Workspace, files_per_batch: int = FILES_PER_BATCH
) -> Stream:
    """Append the accepted lines of each file in ``landing_dir`` exactly once, and maintain per-movie totals.

    Files must land atomically. The stream only discovers paths, at most ``files_per_batch`` at a time; the files are
    then read in parallel splits. A multipart file is read in full when its first part is discovered, and its other
    parts are skipped using a log of ingested files.
    """
    spark = workspace.spark
    ingested_files = BatchTable(
        workspace.output("ingested_files"), "path string", combine=lambda df: df
    )
    accepted_table = BatchTable(
        workspace.output("delivered_ratings"), f"file_name string, {RATINGS}"
    )
    rejected_table = BatchTable(
        workspace.quarantine("rating_lines"),
        "file_name string, line string, reason string",
    )
    totals_table = BatchTable(
        workspace.output("movie_totals"), TOTALS_SCHEMA, _combine_totals
    )

    def ingest_batch(paths_df: DataFrame, batch_id: int) -> None:
        new_paths_df = ingested_files.append(
            batch_id,
            paths_df.distinct().join(
                ingested_files.read(before=batch_id), "path", "left_anti"
            ),
        )
        with cached(
            rating_files.read_rating_lines(
                spark, [row.path for row in new_paths_df.collect()]
            )
        ) as lines_df:
            rejected_table.append(batch_id, rating_files.rejected_lines(lines_df))
            totals_table.append(
                batch_id,
                _compute_movie_totals(
                    accepted_table.append(
                        batch_id, rating_files.accepted_ratings(lines_df)
                    )
                ),
            )

    listing_df = spark.readStream.load(
        landing_dir,
        "binaryFile",
        FILE_LISTING_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return Stream(
        in_batches(
            listing_df.select(whole_file(F.col("path")).alias("path")),
            workspace,
            ingest_batch,
        ),
        totals_table.read,
    )
