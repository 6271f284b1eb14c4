"""The user-movie matrix that every model is fitted on, stored as one row per user and one row per movie."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import DEFAULT_MEAN, NEUTRAL_STARS
from matinee.operators.partitioning import repartition_across_cores
from matinee.operators.ratings import union_kinds
from matinee.operators.split import is_test
from matinee.sources.layers import LAYOUT_FACTS, LayeredTable
from matinee.sources.outputs import Version, Workspace
from matinee.sources.rating_store import HISTORY_VERSION, RatingStore
from matinee.sources.scratch import materialize

OUTPUT = "models/matrix"
USERS_SCHEMA = (
    "user_id bigint, movie_ids array<bigint>, stars array<int>, mean_rating double,"
    " held_out array<struct<movie_id: bigint, rating: int>>"
)
MOVIES_SCHEMA = (
    "movie_id bigint, n_ratings bigint, rating_sum bigint, mean_rating double, norm double,"
    " n_held_out bigint, held_out_sum bigint, square_sum bigint, checksum bigint"
)
MOVIE_SUM_COLUMNS = [
    "n_ratings",
    "rating_sum",
    "n_held_out",
    "held_out_sum",
    "square_sum",
]


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Aggregate current ratings into one row per user, holding out test ratings if there is a ``split`` column.

    A user has at most one current rating per movie, so row size is bounded by the catalogue.
    """
    if "split" in ratings.columns:
        is_held_out = is_test()
    else:
        # Map-side collect_list would not reduce the shuffle size. Split ratings are already partitioned by user.
        is_held_out = F.lit(False)
        ratings = repartition_across_cores(ratings, "user_id")

    def collect_ratings(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("movie_id", "rating")))
        )

    users = ratings.groupBy("user_id").agg(
        collect_ratings(~is_held_out).alias("train"),
        F.avg(F.when(~is_held_out, F.col("rating"))).alias("mean_rating"),
        collect_ratings(is_held_out).alias("held_out"),
    )
    return users.selectExpr(
        "user_id",
        "train.movie_id AS movie_ids",
        "train.rating AS stars",
        "mean_rating",
        "held_out",
    )


def all_rated_ids() -> Column:
    return F.concat("movie_ids", "held_out.movie_id")


def _train_entries() -> Column:
    return F.arrays_zip("movie_ids", "stars").cast(
        "array<struct<movie_id: bigint, rating: int>>"
    )


def _movie_sum_deltas(users: DataFrame, sign: int = 1) -> DataFrame:
    """Return each rating's signed delta to its movie's ``MOVIE_SUM_COLUMNS``, and its hash for the checksum."""
    entries = F.posexplode(F.concat(_train_entries(), "held_out"))
    ratings = users.select("user_id", F.size("movie_ids").alias("n_train"), entries)
    ratings = ratings.selectExpr("user_id", "col.*", "pos < n_train AS is_train")
    train_delta = sign * F.col("is_train").cast("int")
    test_delta = sign * (~F.col("is_train")).cast("int")
    stars = F.col("rating")
    deltas = (
        train_delta,
        train_delta * stars,
        test_delta,
        test_delta * stars,
        train_delta * stars * stars,
    )
    return ratings.select("movie_id", *deltas, F.xxhash64(*ratings.columns)).toDF(
        "movie_id", *MOVIE_SUM_COLUMNS, "checksum"
    )


def _aggregate_movie_statistics(partial_sums: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in MOVIE_SUM_COLUMNS)
    movies = partial_sums.groupBy("movie_id").agg(
        *sums, F.bit_xor("checksum").alias("checksum")
    )
    movies = movies.where("n_ratings + n_held_out > 0")
    mean_rating = F.coalesce(
        F.try_divide("rating_sum", "n_ratings"), F.lit(NEUTRAL_STARS)
    )
    return movies.withColumns(
        {"mean_rating": mean_rating, "norm": F.sqrt("square_sum")}
    )


def _collect_totals(movies: DataFrame) -> dict[str, Any]:
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_ratings", "rating_sum", "n_held_out")
    ]
    checksum = F.zeroifnull(F.bit_xor("checksum")).alias("checksum")
    return movies.agg(F.count("*").alias("n_movies"), *sums, checksum).first().asDict()


def _user_layers(workspace: Workspace) -> LayeredTable:
    return LayeredTable(workspace.output(OUTPUT), USERS_SCHEMA, ["user_id"], "users")


def _non_layout_metadata(version: Version) -> dict[str, Any]:
    return {
        name: value for name, value in version.facts.items() if name not in LAYOUT_FACTS
    }


@dataclass(frozen=True)
class ProfileUpdate:
    """An updated matrix, with the new (``arriving``) and old (``leaving``) versions of the changed profiles."""

    matrix: "RatingMatrix"
    arriving: DataFrame
    leaving: DataFrame


@dataclass(frozen=True)
class RatingMatrix:
    """A versioned rating matrix, made up of user profiles and per-movie statistics.

    Counts, means and norms cover training ratings only, but movies with only held-out ratings still count as known.
    Two matrices with the same ``checksum`` have the same ratings and the same split. ``merged`` is the latest version
    of the workspace's rating store that has been merged into the matrix.
    """

    workspace: Workspace
    version: str
    users: DataFrame
    movies: DataFrame
    n_movies: int
    n_ratings: int
    rating_sum: int
    n_held_out: int
    checksum: int
    test_share: float | None
    merged: int = HISTORY_VERSION

    @classmethod
    def build(
        cls,
        ratings: DataFrame,
        workspace: Workspace | None = None,
        test_share: float | None = None,
    ) -> Self:
        """Build and publish a matrix from current ratings, with or without a ``split`` column.

        ``test_share`` is only recorded as metadata.
        """
        workspace = workspace or Workspace(ratings.sparkSession)
        with workspace.output(OUTPUT).publish(
            test_share=test_share, merged=HISTORY_VERSION
        ) as version:
            users = _user_layers(workspace).write_base(
                version, build_user_profiles(ratings)
            )
            movies = version.write(
                _aggregate_movie_statistics(_movie_sum_deltas(users)), "movies"
            )
            version.facts.update(_collect_totals(movies))
        return cls(
            workspace, version.name, users, movies, **_non_layout_metadata(version)
        )

    @classmethod
    def load(cls, workspace: Workspace, version_name: str | None = None) -> Self:
        output = workspace.output(OUTPUT)
        return cls._open(
            workspace,
            output.version(version_name) if version_name else output.current(),
        )

    @classmethod
    def _open(cls, workspace: Workspace, version: Version) -> Self:
        users = _user_layers(workspace).read(version)
        movies = version.read(MOVIES_SCHEMA, "movies")
        return cls(
            workspace, version.name, users, movies, **_non_layout_metadata(version)
        )

    def profiles_of(self, user_ids: DataFrame) -> DataFrame:
        """Return the profiles for a materialised table of ``user_id`` values, reading only the files that hold them."""
        layers = _user_layers(self.workspace)
        return layers.read(layers.output.version(self.version), user_ids)

    def catch_up(self, store: RatingStore) -> ProfileUpdate | None:
        """Return the update that syncs this matrix with the store, or None if the store is unchanged since ``merged``.

        If the workspace does not have the updated matrix yet, the changed profiles are published as an incremental
        layer on top of this version.
        """
        if store.version.number == self.merged:
            return None
        changed_users = materialize(store.users_changed_since(self.merged))
        output = self.workspace.output(OUTPUT)
        old_profiles = materialize(self.profiles_of(changed_users))
        version = output.current()
        if version.facts.get("merged") == store.version.number:
            matrix = self._open(self.workspace, version)
            return ProfileUpdate(
                matrix, materialize(matrix.profiles_of(changed_users)), old_profiles
            )

        new_profiles = materialize(build_user_profiles(store.ratings_of(changed_users)))
        deltas = _movie_sum_deltas(new_profiles).union(
            _movie_sum_deltas(old_profiles, sign=-1)
        )
        partial_sums = self.movies.select(deltas.columns).union(deltas)
        with output.publish(
            test_share=self.test_share, merged=store.version.number
        ) as version:
            _user_layers(self.workspace).write(
                version, new_profiles, onto=output.version(self.version)
            )
            version.facts.update(
                _collect_totals(
                    version.write(_aggregate_movie_statistics(partial_sums), "movies")
                )
            )
        return ProfileUpdate(
            self._open(self.workspace, version), new_profiles, old_profiles
        )

    @property
    def global_mean(self) -> float:
        return self.rating_sum / self.n_ratings if self.n_ratings else DEFAULT_MEAN

    def train_ratings(self) -> DataFrame:
        return self.users.select("user_id", F.inline(_train_entries()))

    def held_out_ratings(self) -> DataFrame:
        return self.users.select("user_id", F.inline("held_out"))

    def histories(self) -> DataFrame:
        """Return each user's training and held-out ratings as a single ``ratings`` array."""
        return self.users.select(
            "user_id", F.concat(_train_entries(), "held_out").alias("ratings")
        )

    def movie_totals(self) -> DataFrame:
        """Return the count and sum of each movie's ratings, including held-out ratings."""
        return self.movies.selectExpr(
            "movie_id",
            "n_ratings + n_held_out AS n_ratings",
            "rating_sum + held_out_sum AS rating_sum",
        )

    def means(self) -> DataFrame:
        """Return the user, movie and global means used as prediction fallbacks."""
        users = self.users.selectExpr(
            "user_id", "bigint(size(movie_ids)) AS n_train", "mean_rating"
        )
        movies = self.movies.selectExpr(
            "movie_id", "n_ratings AS n_train", "mean_rating"
        )
        return union_kinds(users, movies).withColumn(
            "global_mean", F.lit(self.global_mean)
        )
