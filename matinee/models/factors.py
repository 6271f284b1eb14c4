"""The latent-factor model: rating = global mean + user bias + movie bias + dot product of their factors."""

import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import reindex_values, list_lengths, flatten_list_values
from matinee.functions.ordering import DEFAULT_TOP_K, top_k_per_group
from matinee.functions.stars import DEFAULT_MEAN, clip_to_scale
from matinee.models.matrix import RatingMatrix
from matinee.operators.joins import filter_by_keys
from matinee.operators.ranker import Ranker, Scorer
from matinee.operators.ratings import union_kinds
from matinee.operators.split import SEED
from matinee.sources.layers import LayeredTable
from matinee.sources.outputs import Workspace
from matinee.sources.tables import create_small_table

PARAMETERS_SCHEMA = "n_train bigint, bias double, factors array<float>"
USERS, MOVIES = (f"{kind}_id bigint, {PARAMETERS_SCHEMA}" for kind in ("user", "movie"))


@dataclass(frozen=True)
class FactorHyperparams:
    """Factor model hyperparameters. The L2 penalty of a user or movie with n ratings is ``regularisation * n + damping``.

    Damping is optional. It shrinks the parameters of users and movies with very few ratings towards zero.
    """

    n_factors: int = 100
    n_passes: int = 20
    regularisation: float = 0.02
    damping: float = 0.0
    seed: int = SEED

    def penalty(self, n_ratings: int | np.ndarray) -> float | np.ndarray:
        return self.regularisation * n_ratings + self.damping


def movie_vectors(
    movie_ids: np.ndarray, movies: pa.Table, n_factors: int, global_mean: float
) -> np.ndarray:
    """Build one column per candidate, whose dot product with a row of ``build_user_vectors`` is the full score."""
    factors = reindex_values(
        movie_ids,
        movies["movie_id"],
        flatten_list_values(movies["factors"]).reshape(-1, n_factors),
    )
    biases = reindex_values(movie_ids, movies["movie_id"], np.asarray(movies["bias"]))
    return np.ascontiguousarray(
        np.vstack([factors.T, np.ones(len(movie_ids)), biases + global_mean])
    )


def build_user_vectors(users: pa.RecordBatch, n_factors: int) -> np.ndarray:
    """Build one ``[*factors, bias, 1]`` row per user. Factors and bias default to 0 for untrained users."""
    factors = np.zeros((users.num_rows, n_factors))
    factors[list_lengths(users["user_factors"]) > 0] = flatten_list_values(
        users["user_factors"]
    ).reshape(-1, n_factors)
    return np.column_stack(
        [
            factors,
            np.asarray(users["user_bias"].fill_null(0.0)),
            np.ones(users.num_rows),
        ]
    )


@dataclass(frozen=True)
class FactorModel:
    """A matrix factorisation model with user and movie biases.

    ``users`` and ``movies`` hold the ``PARAMETERS_SCHEMA`` columns for each trained id, and ``matrix`` holds the user
    profiles. ``origin`` identifies the training run and is unchanged by later user refreshes. ``version`` is set once
    the model is saved.
    """

    OUTPUT: ClassVar[str] = "models/factors"

    matrix: RatingMatrix
    users: DataFrame
    movies: DataFrame
    global_mean: float
    setting: FactorHyperparams
    origin: str = field(default_factory=lambda: uuid.uuid4().hex)
    version: str | None = None

    @classmethod
    def untrained(cls, matrix: RatingMatrix, hyperparams: FactorHyperparams) -> Self:
        users, movies = (
            create_small_table(matrix.workspace.spark, [], schema)
            for schema in (USERS, MOVIES)
        )
        return cls(matrix, users, movies, DEFAULT_MEAN, hyperparams)

    def _facts(self) -> dict[str, Any]:
        metadata = {"matrix": self.matrix.version, "origin": self.origin}
        return {
            **metadata,
            "global_mean": self.global_mean,
            "setting": asdict(self.setting),
        }

    @classmethod
    def _user_layers(cls, workspace: Workspace) -> LayeredTable:
        return LayeredTable(workspace.output(cls.OUTPUT), USERS, ["user_id"], "users")

    def save(self) -> Self:
        """Publish the model and its hyperparameters to the matrix's workspace and return the saved model."""
        with self.matrix.workspace.output(self.OUTPUT).publish(
            **self._facts()
        ) as version:
            saved_tables = version.write_all(
                {"users": self.users, "movies": self.movies}
            )
        return replace(self, **saved_tables, version=version.name)

    def save_with_users(self, users: DataFrame, matrix: RatingMatrix) -> Self:
        """Upsert the given user parameters and publish the model against a newer matrix.

        Writes an incremental layer if the latest saved version is from the same training run, otherwise a full copy.
        """
        updated_model = replace(self, matrix=matrix)
        layers = self._user_layers(matrix.workspace)
        if (latest_version := layers.output.latest()) is None or latest_version.facts[
            "origin"
        ] != self.origin:
            return replace(
                updated_model,
                users=filter_by_keys(
                    self.users, users, "user_id", keep=False
                ).unionByName(users),
            ).save()
        with layers.output.publish(**updated_model._facts()) as version:
            layers.write(version, users, onto=latest_version)
            version.write(self.movies, "movies")
        return self.load(matrix.workspace, version.name)

    @classmethod
    def load(cls, workspace: Workspace, version_name: str | None = None) -> Self:
        output = workspace.output(cls.OUTPUT)
        version = output.version(version_name) if version_name else output.current()
        metadata = version.facts
        tables = (
            cls._user_layers(workspace).read(version),
            version.read(MOVIES, "movies"),
        )
        matrix = RatingMatrix.load(workspace, metadata["matrix"])
        hyperparams = FactorHyperparams(**metadata["setting"])
        return cls(
            matrix,
            *tables,
            metadata["global_mean"],
            hyperparams,
            metadata["origin"],
            version.name,
        )

    def parameters(self) -> DataFrame:
        all_params = union_kinds(self.users, self.movies)
        return all_params.select(
            "kind",
            "id",
            "n_train",
            F.lit(self.global_mean).alias("global_mean"),
            "bias",
            "factors",
        )

    def user_terms(self) -> DataFrame:
        """Return the user bias and factor columns required by this model's scorer, keyed by ``user_id``."""
        return self.users.selectExpr(
            "user_id", "bias AS user_bias", "factors AS user_factors"
        )

    def predict(self, pairs: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Append ``movie_trained`` and the clipped prediction. Parameters of untrained users and movies default to 0."""
        movie_params = self.movies.selectExpr(
            "movie_id", "bias AS movie_bias", "factors AS movie_factors"
        )
        dot_product = F.expr(
            "aggregate(zip_with(user_factors, movie_factors, (p, q) -> double(p) * q), 0d, (a, b) -> a + b)"
        )
        score = (
            self.global_mean
            + F.zeroifnull("user_bias")
            + F.zeroifnull("movie_bias")
            + F.coalesce(dot_product, F.lit(0.0))
        )
        joined = pairs.join(self.user_terms(), "user_id", "left").join(
            movie_params, "movie_id", "left"
        )
        is_trained = F.isnotnull("movie_bias").alias("movie_trained")
        return joined.select(
            *pairs.columns, is_trained, clip_to_scale(score).alias(output_column)
        )

    def scorer(self, bounds: tuple[float, float] | None = None) -> Scorer:
        """Build a scorer for rows joined to ``user_terms``. Scores are clipped only if ``bounds`` is given."""
        n_factors = self.setting.n_factors

        def score_batch(movies: np.ndarray, users: pa.RecordBatch) -> np.ndarray:
            scores = build_user_vectors(users, n_factors) @ movies
            return np.clip(scores, *bounds, out=scores) if bounds else scores

        load_vectors = partial(
            movie_vectors, n_factors=n_factors, global_mean=self.global_mean
        )
        return Scorer(
            self.movies.drop("n_train"),
            8 * (n_factors + 2),
            load_vectors,
            score_batch,
            ["user_bias", "user_factors"],
        )

    def recommend(
        self, users: DataFrame, candidates: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the top ``k`` candidates for each ``user_id``, excluding the user's ``seen_ids``."""
        ranker = Ranker(candidates.select("movie_id"), {"factor_score": self.scorer()})
        return ranker.top_by(
            "factor_score",
            users.join(self.user_terms(), "user_id", "left"),
            ["user_id"],
            k,
        )

    def extremes(self, n_factors: int = 3, n_movies: int = 5) -> DataFrame:
        """Return the movies with the highest and lowest loadings on each of the first ``n_factors`` factors."""
        loadings = self.movies.select(
            "movie_id", F.posexplode(F.slice("factors", 1, n_factors))
        ).selectExpr(
            "pos + 1 AS factor",
            "explode(array('top', 'bottom')) AS side",
            "movie_id",
            "double(col) AS loading",
        )
        order = [F.expr("if(side = 'top', -loading, loading)"), F.col("movie_id")]
        ranked = top_k_per_group(loadings, ["factor", "side"], order, n_movies)
        return ranked.select("factor", "side", "rank", "movie_id", "loading")
