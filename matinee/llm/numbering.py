"""Global row numbering without moving the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.columns import working_name
from matinee.sources.scratch import materialize


def with_row_numbers(df: DataFrame, output_col: str, *order: str | Column) -> DataFrame:
    """Add ``output_col`` with each row's zero-based position in the given sort order.

    Range partitions are numbered in parallel and materialized so that a task retry cannot change the numbering. Each
    partition is then offset by the number of preceding rows. Ties are broken by source partition id, which is stable
    across retries, so heavily duplicated rows still spread over many partitions.
    """
    source_id, range_id, row_id, offset = map(
        working_name, ("origin", "range", "serial", "shift")
    )
    partitioned = df.withColumn(source_id, F.spark_partition_id()).repartitionByRange(
        *order, source_id
    )
    partitioned = partitioned.drop(source_id).sortWithinPartitions(*order)
    numbered = materialize(
        partitioned.withColumns(
            {range_id: F.spark_partition_id(), row_id: F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(range_id).agg(
        F.count("*").alias("n_rows"), F.min(row_id).alias("first")
    )
    rows_before = F.sum("n_rows").over(Window.orderBy(range_id)) - F.col("n_rows")
    # Safe to broadcast: there is only one offset per partition.
    offsets = F.broadcast(
        partition_stats.select(range_id, (rows_before - F.col("first")).alias(offset))
    )
    return (
        numbered.join(offsets, range_id)
        .withColumn(output_col, F.col(row_id) + F.col(offset))
        .drop(range_id, row_id, offset)
    )
