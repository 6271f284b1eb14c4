"""Readers for the input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.schemas import INPUT_TABLES, conform_to_schema
from matinee.sources.files import FileSystem

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table, failing if a declared column is missing or has the wrong type."""
    return conform_to_schema(
        spark.read.parquet(f"{tables_dir}/{name}.parquet"), INPUT_TABLES[name]
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    path = f"{tables_dir}/{name}.parquet"
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{tables_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow embeds them in the query plan, so reading them runs no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
