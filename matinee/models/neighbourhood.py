"""Base class for user-based and item-based collaborative filtering: persistence and fallbacks for unknown ids."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.models.matrix import ProfileUpdate, RatingMatrix
from matinee.operators.ratings import RATING_KEY
from matinee.operators.statistics import heatmap_cells
from matinee.settings import N_NEIGHBOURS, Settings
from matinee.sources.outputs import Version, Workspace
from matinee.sources.scratch import materialize


@dataclass(frozen=True)
class NeighbourhoodModel(ABC):
    """Holds the fitted ``table``, the rating matrix it was fitted on and, once saved, its ``version``."""

    OUTPUT: ClassVar[str]
    SCHEMA: ClassVar[str]

    matrix: RatingMatrix
    table: DataFrame
    n_neighbours: int = N_NEIGHBOURS
    version: str | None = field(default=None, kw_only=True)

    @classmethod
    def fit(cls, matrix: RatingMatrix, n_neighbours: int | None = None) -> Self:
        """Fit the model. ``n_neighbours`` defaults to the setting in the matrix's workspace."""
        n_neighbours = n_neighbours or Settings.of(matrix.workspace).n_neighbours
        return cls(matrix, cls._fitted_table(matrix, n_neighbours), n_neighbours)

    @staticmethod
    @abstractmethod
    def _fitted_table(matrix: RatingMatrix, n_neighbours: int) -> DataFrame:
        """Compute the model's table from the rating matrix."""

    def save(self) -> Self:
        """Publish the model in its matrix's workspace and return the stored copy."""
        output = self.matrix.workspace.output(self.OUTPUT)
        with output.publish(
            matrix=self.matrix.version, n_neighbours=self.n_neighbours
        ) as version:
            return replace(self, table=version.write(self.table), version=version.name)

    @classmethod
    def load(cls, workspace: Workspace, version_name: str | None = None) -> Self:
        output = workspace.output(cls.OUTPUT)
        version = output.version(version_name) if version_name else output.current()
        matrix = RatingMatrix.load(workspace, version.facts["matrix"])
        return cls(
            matrix,
            cls._stored_table(workspace, version),
            version.facts["n_neighbours"],
            version=version.name,
        )

    @classmethod
    def _stored_table(cls, workspace: Workspace, version: Version) -> DataFrame:
        return version.read(cls.SCHEMA)

    @abstractmethod
    def updated(self, update: ProfileUpdate) -> Self:
        """Apply an incremental update to this saved model, then save and return it. The result equals a full refit."""

    @abstractmethod
    def _estimate(self, users: DataFrame, k: int) -> DataFrame:
        """Return ``user_id``, ``target``, ``n_neighbours`` and ``prediction`` for each user's known ``targets``."""

    def predict_held_out(self, n_neighbours: int | None = None) -> DataFrame:
        """Return every held-out rating with its ``prediction``. ``n_neighbours`` defaults to the model's value."""
        users = self.matrix.users.withColumnRenamed("held_out", "targets").where(
            F.size("targets") > 0
        )
        return self.predict_targets(users, n_neighbours)

    def predict_targets(
        self, profiles: DataFrame, n_neighbours: int | None = None
    ) -> DataFrame:
        """Predict ratings for each profile's ``targets``, a non-empty array of structs with a known ``movie_id``."""
        estimates = self._estimate(profiles, n_neighbours or self.n_neighbours)
        return estimates.select("user_id", "target.*", "n_neighbours", "prediction")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Append ``basis``, ``n_neighbours`` and ``prediction`` to rows with a ``user_id`` and a ``movie_id``.

        Each distinct pair is scored once, and each user's profile is fetched once.
        """
        known_movie_pairs = pairs.join(
            self.matrix.movies, "movie_id", "left_semi"
        ).select(*RATING_KEY)
        pairs_by_user = known_movie_pairs.unionByName(
            pairs.select("user_id"), allowMissingColumns=True
        ).groupBy("user_id")
        targets = pairs_by_user.agg(
            F.arrays_zip(F.collect_set("movie_id").alias("movie_id")).alias("targets")
        )
        users = materialize(self.matrix.users.drop("held_out").join(targets, "user_id"))
        estimates = self._estimate(
            users.where(F.size("targets") > 0), self.n_neighbours
        )
        estimates = estimates.select(
            "user_id", "target.movie_id", "n_neighbours", "prediction"
        )

        user_means = users.select("user_id", F.col("mean_rating").alias("user_mean"))
        basis = (
            F.when(F.isnull("user_mean"), "unknown_user")
            .when(F.isnull("n_neighbours"), "unknown_movie")
            .when(F.col("n_neighbours") == 0, "no_neighbours")
            .otherwise("neighbours")
        )
        joined = pairs.join(user_means, "user_id", "left").join(
            estimates.hint("merge"), RATING_KEY, "left"
        )
        return joined.select(
            *pairs.columns,
            basis.alias("basis"),
            F.zeroifnull("n_neighbours").alias("n_neighbours"),
            F.coalesce("prediction", "user_mean", F.lit(self.matrix.global_mean)).alias(
                "prediction"
            ),
        )


def sample_similarity_matrices(matrix: RatingMatrix, size: int = 20) -> DataFrame:
    """Return pairwise cosine similarities for the first ``size`` users and first ``size`` movies, including zeros."""
    train = matrix.train_ratings()

    def build_dot_product_terms(
        kind: str, entities: DataFrame, other_key: str
    ) -> DataFrame:
        ids = entities.select(F.col(f"{kind}_id").alias("id")).orderBy("id").limit(size)
        entries = train.withColumnRenamed(f"{kind}_id", "id").join(
            ids, "id", "left_semi"
        )
        # Each row holds at most ``size`` entries, so it explodes into at most ``size ** 2`` products.
        grouped = entries.groupBy(other_key).agg(
            F.collect_list(F.struct("id", "rating")).alias("entries")
        )
        entry_pairs = grouped.selectExpr("entries", "explode(entries) AS a").selectExpr(
            "a", "explode(entries) AS b"
        )
        zero_cells = heatmap_cells(ids.toDF("id_a"), ids.toDF("id_b")).withColumn(
            "product", F.lit(0)
        )
        terms = zero_cells.union(
            entry_pairs.selectExpr("a.id", "b.id", "a.rating * b.rating")
        )
        return terms.withColumn("kind", F.lit(kind))

    terms = build_dot_product_terms("user", matrix.users, "movie_id").union(
        build_dot_product_terms("movie", matrix.movies, "user_id")
    )
    dot_products = terms.groupBy("kind", "id_a", "id_b").agg(
        F.sum("product").alias("dot")
    )
    norm_a, norm_b = (
        f"sqrt(max(if(id_a = id_b, dot, 0)) OVER (PARTITION BY kind, id_{side}))"
        for side in "ab"
    )
    similarity = f"if(id_a = id_b OR dot = 0, 0d, least(dot / ({norm_a} * {norm_b}), 1d)) AS similarity"
    return dot_products.selectExpr("kind", "id_a", "id_b", similarity)
