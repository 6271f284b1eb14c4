"""Helpers for partitioning rows across tasks and merging partial aggregates."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_INPUT_BYTES = 32 * 1024 * 1024
UNKNOWN_SIZE = 2**63 - 1
MERGE_FAN_IN = 16


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``, ignoring those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE)


def tasks_for_input(df: DataFrame, growth: int = 1) -> int:
    """Estimate the number of tasks needed for ``df``, assuming its input expands by a factor of ``growth``."""
    return input_bytes(df) * growth // TASK_INPUT_BYTES


def splits_per_task(df: DataFrame, n_tasks: int) -> int:
    """Return how many ways each of ``n_tasks`` tasks must be split to use every core."""
    return -(-df.sparkSession.sparkContext.defaultParallelism // n_tasks)


def repartition_across_cores(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores, co-locating rows with equal ``keys``.

    Without keys, a DataFrame already large enough to use every core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = tasks_for_input(df, growth)
    return (
        df
        if n_tasks > n_cores and not keys
        else df.repartition(max(n_cores, n_tasks), *keys)
    )


def bucket(n_buckets: int, *keys: str | Column) -> Column:
    return (
        F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
        if n_buckets > 1
        else F.lit(0)
    )


def index_sequence(count: int | Column) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def tree_merge_shards(
    partials: DataFrame,
    key: str,
    n_shards: int,
    merge_fn: Callable[[pa.Table], pa.Table],
    down_to: int = 1,
) -> DataFrame:
    """Tree-aggregate the partial rows of each ``key``, one per ``shard``, merging at most ``MERGE_FAN_IN`` at once."""
    while n_shards > down_to:
        resharded_df = partials.withColumn(
            "shard", F.expr(f"int(shard div {MERGE_FAN_IN})")
        )
        partials = resharded_df.groupBy(key, "shard").applyInArrow(
            merge_fn, partials.schema
        )
        n_shards = -(-n_shards // MERGE_FAN_IN)
    return partials
