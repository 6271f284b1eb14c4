"""Jobs that filter, index, split and sample the current ratings for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.cores import DenseCore, count_ratings, dense_core, compute_k_core
from matinee.operators.id_index import build_id_index, with_positions
from matinee.operators.ratings import RATING_KEY, latest_ratings, valid_ratings
from matinee.operators.requests import MAX_SPARSE_RATINGS
from matinee.operators.split import assign_split, held_out_count, is_test, sample_rows
from matinee.plans.inputs import read_current_ratings, read_movies, train_matrix
from matinee.settings import Settings
from matinee.sources.outputs import Workspace
from matinee.sources.tables import read_table
from matinee.stages.dataset import INDEX, store_split

SAMPLED_RATINGS = 20_000
PANEL_USERS = 200


def _build_dense_core(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> DenseCore:
    settings = Settings.of(Workspace(spark, output_dir))
    return dense_core(
        read_current_ratings(spark, tables_dir),
        settings.core_users,
        settings.core_movies,
    )


def dense_core_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ratings that the 5,000 most active users gave the 2,000 most rated movies."""
    return _build_dense_core(spark, tables_dir, output_dir).ratings


def core_catalogue(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the catalogue movies in the dense core, with their rating counts overall and within the core."""
    core = _build_dense_core(spark, tables_dir, output_dir)
    core_counts = core.ratings.groupBy("movie_id").count()
    catalogue = (
        read_movies(spark, tables_dir)
        .join(core.movies, "movie_id")
        .join(core_counts, "movie_id", "left")
    )
    return catalogue.selectExpr(
        "movie_id",
        "title",
        "release_year",
        "n_ratings",
        "zeroifnull(count) AS n_core_ratings",
    )


def stable_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the k-core of the ratings: the largest subset with no cold-start users or movies."""
    return compute_k_core(
        read_current_ratings(spark, tables_dir), min_ratings=MAX_SPARSE_RATINGS + 1
    )


def dense_id_index(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping from user and movie ids to contiguous indices, for tools that need matrix coordinates."""
    index = build_id_index(valid_ratings(read_table(spark, tables_dir, "ratings")))
    return Workspace(spark, output_dir).output(INDEX).write(index)


def index_feed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the feed's latest ratings to matrix coordinates using the historical id index, dropping unmatched ids."""
    feed = latest_ratings(read_table(spark, tables_dir, "rating_feed"))
    return with_positions(feed, dense_id_index(spark, tables_dir)).select(
        *RATING_KEY, "user_idx", "movie_idx", "rating"
    )


def split_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 train/test split per user, in which every test user also has training ratings."""
    return store_split(
        Workspace(spark, output_dir), read_current_ratings(spark, tables_dir)
    )


def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 20,000 current ratings for quick experiments."""
    history = read_table(spark, tables_dir, "ratings")
    return sample_rows(
        latest_ratings(history), RATING_KEY, SAMPLED_RATINGS, size_guess=history.count()
    )


def sample_evaluation_users(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a deterministic uniform sample of 200 test users with their train, test and relevant rating counts."""
    ratings = read_current_ratings(spark, tables_dir)
    settings = Settings.of(Workspace(spark, output_dir))
    # The rating count determines whether a user is in the test set, so only the sampled users' ratings need splitting.
    test_users = count_ratings(ratings, "user_id").where(
        held_out_count(F.col("n_ratings"), settings.test_share) > 0
    )
    sampled_users = sample_rows(test_users, ["user_id"], PANEL_USERS)
    split = assign_split(
        ratings.join(sampled_users, "user_id", "left_semi"), settings.test_share
    )
    return split.groupBy("user_id").agg(
        F.count_if(~is_test()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        F.count_if(is_test() & (F.col("rating") >= settings.relevant_stars)).alias(
            "n_relevant"
        ),
    )


def train_means(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the user, movie and global mean ratings of the training set, used as fallback predictions."""
    return train_matrix(spark, tables_dir, output_dir).means()
