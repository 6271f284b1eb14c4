"""Materialize results and clean up their intermediate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.scratch import new_scratch_path, temporary_scratch


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``compute`` to the shared scratch space and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with temporary_scratch(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
