"""Per-task size limits, set through Spark config. They control how work is partitioned and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def allows(self, spark: SparkSession, size: int) -> bool:
        return size <= self.value(spark)

    def pieces(self, spark: SparkSession, size: int) -> int:
        """Return the number of equal partitions that ``size`` must be split into to stay within the limit."""
        return max(1, -(-size // self.value(spark)))


# Maximum size of model data that is broadcast or held by one task.
BLOCK_BYTES = Limit("spark.matinee.blockBytes", 256 * 1024 * 1024)

# Maximum number of ratings that one task indexes in memory.
SHARD_RATINGS = Limit("spark.matinee.shardRatings", 8_000_000)

# Maximum number of queries per task when the routing of queries to blocks is skewed.
TILE_QUERIES = Limit("spark.matinee.tileQueries", 1_000_000)

# Input size per bucket for tables bucketed by user. An update reads only the buckets of the affected users.
BUCKET_BYTES = Limit("spark.matinee.bucketBytes", 64 * 1024 * 1024)

# Number of ratings whose users' evaluation lists are committed together. Bounds the work lost on an interruption.
COMMIT_RATINGS = Limit("spark.matinee.commitRatings", 20_000_000)
