"""Deterministic train/test splits and samples. Rows are ordered by MD5 digest, so partitioning has no effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.partitioning import repartition_across_cores
from matinee.sources.scratch import materialize

SEED = 42
TEST_SHARE = 0.2
TRAIN, TEST = "train", "test"


class SplitError(ValueError):
    """Raised when a user in the test set has no training ratings."""


def is_test() -> Column:
    return F.col("split") == TEST


def held_out_count(n_ratings: Column, test_fraction: float = TEST_SHARE) -> Column:
    return F.least(F.rint(n_ratings * test_fraction), n_ratings - 1)


def assign_split(
    ratings: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, marking a fraction of each user's current ratings as 'test' and leaving at least one in 'train'.

    A user has at most one current rating per movie, so each window partition is bounded by the catalogue size.
    """
    digest = F.md5(F.concat_ws(":", "user_id", "movie_id", F.lit(seed)))
    user_window = Window.partitionBy("user_id").orderBy("digest")
    n_ratings = F.count("*").over(
        user_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    split = F.when(
        F.row_number().over(user_window) <= held_out_count(n_ratings, test_fraction),
        TEST,
    ).otherwise(TRAIN)
    # The digest is larger than the rest of the row, so it is computed after the shuffle.
    return (
        repartition_across_cores(ratings, "user_id")
        .withColumn("digest", digest)
        .withColumn("split", split)
        .drop("digest")
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(~is_test()).drop("split")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.where(is_test()).drop("split")


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union separately stored train and test sets into one table with a ``split`` column."""
    return train.withColumn("split", F.lit(TRAIN)).unionByName(
        test.withColumn("split", F.lit(TEST))
    )


def require_trained_users(train: DataFrame, test: DataFrame) -> None:
    """Raise ``SplitError`` if a user in ``test`` has no rating in ``train``."""
    users = (
        union_splits(train, test)
        .groupBy("user_id")
        .agg(F.every(is_test()).alias("only_tested"))
    )
    test_only_user = users.where("only_tested").first()
    if test_only_user:
        raise SplitError(
            f"user {test_only_user.user_id} has test ratings but no train rating"
        )


def sample_rows(
    df: DataFrame, keys: list[str], n_rows: int, size_guess: int = 0, seed: int = SEED
) -> DataFrame:
    """Sample a table with unique ``keys`` uniformly by taking the ``n_rows`` rows with the smallest digests.

    Digests are uniform, so the estimated row count ``size_guess`` gives an approximate digest cutoff. Spark pushes that
    filter down to the scan, so only matching rows are shuffled. The cutoff is raised if too few rows match, so the
    estimate never affects the result.
    """
    hashed = df.withColumn("digest", F.md5(F.concat_ws(":", F.lit(seed), *keys)))
    fraction = 2 * n_rows / max(size_guess, 1)
    while fraction < 1:
        candidates = materialize(
            hashed.where(F.col("digest") < f"{int(fraction * 16**15):015x}")
        )
        if candidates.count() >= n_rows:
            hashed = candidates
            break
        fraction *= 8
    return hashed.orderBy("digest").limit(n_rows).drop("digest")
