"""Broadcast and join strategies for combining movie parameters with user profiles in a training pass.

Both delegate the computation to ``TrainingRun``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    reindex_values,
    encode,
    flatten_list_values,
    to_list_column,
)
from matinee.models import factor_steps as steps
from matinee.models.factors import MOVIES, USERS, FactorHyperparams
from matinee.operators.partitioning import tree_merge_shards
from matinee.sources.scratch import materialize

PASS_SUMS_SCHEMA = "shard int, run int, movies binary, moments binary, errors binary"
MATRIX_ROWS_SCHEMA = "matrix string, row bigint, sums array<double>"


class _PassSums(NamedTuple):
    """Sums over users from one pass: the inputs to the next update, and the training and validation errors."""

    movies: np.ndarray
    moments: np.ndarray
    errors: np.ndarray

    def plus(self, other: "_PassSums") -> "_PassSums":
        return _PassSums(*map(np.add, self, other))

    def as_row(self, shard: int, run_index: int) -> pa.RecordBatch:
        keys = {
            "shard": np.array([shard], np.int32),
            "run": np.array([run_index], np.int32),
        }
        return pa.record_batch(
            {
                **keys,
                **{name: [sums.tobytes()] for name, sums in self._asdict().items()},
            }
        )

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "_PassSums":
        """Deserialise the rows and sum them into flat arrays."""
        dtypes = zip(cls._fields, (np.float32, np.float32, np.float64))
        return cls(
            *(
                sum(np.frombuffer(cell.as_buffer(), dtype) for cell in rows[name])
                for name, dtype in dtypes
            )
        )


@dataclass(frozen=True)
class TrainingRun:
    """A sequence of training passes, shared by all hyperparameter sets that differ only in their number of passes."""

    setting: FactorHyperparams
    left_out: int
    global_mean: float

    def halves(
        self, profiles: pa.RecordBatch, movie_ids: np.ndarray
    ) -> tuple[steps.Ratings, steps.Ratings]:
        ratings = steps.Ratings.of(profiles, movie_ids)
        folds = flatten_list_values(profiles["folds"])
        return ratings.where(folds != self.left_out), ratings.where(
            folds == self.left_out
        )

    def sums(
        self,
        movies: np.ndarray,
        train: steps.Ratings,
        test: steps.Ratings,
        compute_errors: bool,
    ) -> _PassSums:
        users, residuals = steps.solve_users(
            train, movies, self.global_mean, self.setting
        )
        errors = np.zeros((2, 3))
        if compute_errors:
            errors += [
                steps.compute_error_sums(split, users, movies, self.global_mean)
                for split in (train, test)
            ]
        movie_sums = steps.compute_movie_sums(
            train, users, movies, residuals, self.global_mean
        )
        return _PassSums(movie_sums, steps.compute_rater_moments(train, users), errors)

    def user_rows(
        self, profiles: pa.RecordBatch, movie_ids: np.ndarray, movies: np.ndarray
    ) -> pa.RecordBatch:
        train, _ = self.halves(profiles, movie_ids)
        users, _ = steps.solve_users(train, movies, self.global_mean, self.setting)
        n_train = np.bincount(train.users, minlength=len(users))
        return steps.to_parameter_batch(
            "user_id", np.asarray(profiles["user_id"]), n_train, users
        )


def _count_raters_by_fold(profiles: DataFrame) -> DataFrame:
    ratings = profiles.selectExpr(
        "inline(arrays_zip(movie_ids, folds)) AS (movie_id, fold)"
    )
    return ratings.groupBy("movie_id", "fold").agg(F.count("*").alias("n_raters"))


def _merge_shard_sums(rows: pa.Table) -> pa.Table:
    return pa.table(
        _PassSums.of_rows(rows).as_row(rows["shard"][0].as_py(), rows["run"][0].as_py())
    )


class BroadcastPasses:
    """Broadcasts the full movie parameter arrays to every task and merges the partial sums by tree aggregation."""

    def __init__(self, profiles: DataFrame, collected_shards: int):
        self.profiles = profiles
        self.collected_shards = collected_shards
        self.context = profiles.sparkSession.sparkContext
        self.n_shards = profiles.rdd.getNumPartitions()
        ids, self.folds, self.counts = map(
            np.asarray, _count_raters_by_fold(profiles).toArrow().columns
        )
        self.movie_ids, self.positions = encode(ids)
        self.drawn = cache(partial(steps.starting_movies, self.movie_ids))

    def _n_raters(self, run: TrainingRun) -> np.ndarray:
        return np.bincount(
            self.positions, self.counts * (self.folds != run.left_out)
        ).astype(np.int64)

    def start(self, run: TrainingRun) -> np.ndarray:
        return (
            self.drawn(run.setting.n_factors, run.setting.seed)
            * (self._n_raters(run) > 0)[:, None]
        )

    def advance(
        self, movies_by_run: dict[TrainingRun, np.ndarray], compute_errors: bool
    ) -> tuple[dict, dict]:
        """Run one pass and return, per run, the updated parameters and the error sums from before the update."""
        runs = list(movies_by_run)
        broadcast = self.context.broadcast(
            (self.movie_ids, list(movies_by_run.values()))
        )

        def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            movie_ids, parameters = broadcast.value
            totals = {}
            for batch in batches:
                splits = {
                    fold: run.halves(batch, movie_ids)
                    for fold, run in {r.left_out: r for r in runs}.items()
                }
                for run_index, run in enumerate(runs):
                    sums = run.sums(
                        parameters[run_index], *splits[run.left_out], compute_errors
                    )
                    totals[run_index] = (
                        totals[run_index].plus(sums) if run_index in totals else sums
                    )
            for run_index, total in totals.items():
                yield total.as_row(TaskContext.get().partitionId(), run_index)

        partials = self.profiles.mapInArrow(sum_shard, PASS_SUMS_SCHEMA)
        rows = tree_merge_shards(
            partials,
            "run",
            self.n_shards,
            _merge_shard_sums,
            down_to=self.collected_shards,
        ).toArrow()
        broadcast.destroy()
        updated, errors = {}, {}
        for run_index, run in enumerate(runs):
            sums = _PassSums.of_rows(rows.filter(np.asarray(rows["run"]) == run_index))
            totals = sums.movies.reshape(len(self.movie_ids), -1), sums.moments.reshape(
                run.setting.n_factors, -1
            )
            updated[run], errors[run] = steps.update_movie_parameters(
                movies_by_run[run], *totals, run.setting
            ), sums.errors.reshape(2, 3)
        return updated, errors

    def finish(
        self, run: TrainingRun, movies: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        """Return the final user and movie parameter tables."""
        movies = steps.rotate_to_principal_axes(
            movies, steps.compute_factor_moments(movies)
        )
        broadcast = self.context.broadcast((self.movie_ids, movies))
        users = self.profiles.mapInArrow(
            partial(map, lambda batch: run.user_rows(batch, *broadcast.value)), USERS
        )
        movie_rows = pa.table(
            steps.to_parameter_batch(
                "movie_id", self.movie_ids, self._n_raters(run), movies
            )
        )
        return users, self.profiles.sparkSession.createDataFrame(movie_rows).coalesce(1)


def _to_matrix_batch(
    name: str, sums: np.ndarray, rows: np.ndarray | None = None
) -> pa.RecordBatch:
    rows = np.arange(len(sums)) if rows is None else rows
    return pa.record_batch(
        {
            "matrix": [name] * len(rows),
            "row": rows,
            "sums": to_list_column(sums.astype(np.float64)),
        }
    )


def _sum_matrix_rows(matrix_rows: DataFrame, width: int) -> DataFrame:
    sums = F.expr(
        "array({})".format(
            ", ".join(f"sum(get(sums, {column}))" for column in range(width))
        )
    )
    return materialize(
        matrix_rows.groupBy("matrix", "row").agg(F.array_compact(sums).alias("sums"))
    )


def _collect_matrix(totals: DataFrame, name: str, width: int) -> np.ndarray:
    return flatten_list_values(
        totals.where(F.col("matrix") == name).toArrow().sort_by("row")["sums"]
    ).reshape(-1, width)


def _update_movie_parameters(
    movies: DataFrame, compute_parameters: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def update_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = np.asarray(batch["movie_id"])
        n_train = np.asarray(batch["n_train"])
        return steps.to_parameter_batch(
            "movie_id", ids, n_train, compute_parameters(batch)
        )

    return materialize(movies.mapInArrow(partial(map, update_batch), MOVIES))


class JoinedPasses:
    """Keeps movie parameters in a materialized table and joins each ``shard`` of profiles to only its own movies."""

    def __init__(self, shards: DataFrame):
        self.shards = shards
        self.needs = materialize(
            shards.select("shard", F.explode("movie_ids").alias("movie_id")).distinct()
        )

    def _per_shard(
        self,
        run: TrainingRun,
        movies: DataFrame,
        func: Callable[..., list],
        schema: str,
    ) -> DataFrame:
        def process_shard(profiles: pa.Table, movie_rows: pa.Table) -> pa.Table:
            movie_ids, _ = encode(flatten_list_values(profiles["movie_ids"]))
            parameters = reindex_values(
                movie_ids,
                movie_rows["movie_id"],
                steps.parameter_matrix(movie_rows, run.setting.n_factors),
            )
            return pa.Table.from_batches(
                func(profiles, movie_ids, parameters.astype(np.float32))
            )

        shard_movies = self.needs.join(movies, "movie_id")
        return (
            self.shards.groupBy("shard")
            .cogroup(shard_movies.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def start(self, run: TrainingRun) -> DataFrame:
        counts = _count_raters_by_fold(self.shards).where(F.col("fold") != run.left_out)
        init_parameters = partial(
            steps.starting_movies,
            n_factors=run.setting.n_factors,
            seed=run.setting.seed,
        )
        train_counts = counts.groupBy("movie_id").agg(
            F.sum("n_raters").alias("n_train")
        )
        return _update_movie_parameters(
            train_counts, lambda batch: init_parameters(np.asarray(batch["movie_id"]))
        )

    def advance(
        self, movies_by_run: dict[TrainingRun, DataFrame], compute_errors: bool
    ) -> tuple[dict, dict]:
        """Run one pass for a single run and return the updated parameters and the error sums from before the update."""
        ((run, movies),) = movies_by_run.items()
        n_factors = run.setting.n_factors

        def sum_shard(
            profiles: pa.Table, movie_ids: np.ndarray, parameters: np.ndarray
        ) -> list[pa.RecordBatch]:
            sums = run.sums(
                parameters, *run.halves(profiles, movie_ids), compute_errors
            )
            return [
                _to_matrix_batch(*args)
                for args in zip(sums._fields, sums, (movie_ids, None, None))
            ]

        totals = _sum_matrix_rows(
            self._per_shard(run, movies, sum_shard, MATRIX_ROWS_SCHEMA),
            n_factors + steps.N_SCALAR_SUMS,
        )
        moments = _collect_matrix(totals, "moments", n_factors)

        def apply_update(batch: pa.RecordBatch) -> np.ndarray:
            sums = flatten_list_values(batch["sums"]).reshape(batch.num_rows, -1)
            return steps.update_movie_parameters(
                steps.parameter_matrix(batch, n_factors), sums, moments, run.setting
            )

        joined = movies.join(
            totals.where("matrix = 'movies'").withColumnRenamed("row", "movie_id"),
            "movie_id",
        )
        return {run: _update_movie_parameters(joined, apply_update)}, (
            {run: _collect_matrix(totals, "errors", 3)} if compute_errors else {}
        )

    def finish(
        self, run: TrainingRun, movies: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the final user and movie parameter tables."""
        to_matrix = partial(steps.parameter_matrix, n_factors=run.setting.n_factors)

        def compute_batch_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _to_matrix_batch(
                    "moments", steps.compute_factor_moments(to_matrix(batch))
                )
                for batch in batches
            )

        totals = _sum_matrix_rows(
            movies.mapInArrow(compute_batch_moments, MATRIX_ROWS_SCHEMA),
            run.setting.n_factors,
        )
        moments = _collect_matrix(totals, "moments", run.setting.n_factors)
        movies = _update_movie_parameters(
            movies,
            lambda batch: steps.rotate_to_principal_axes(to_matrix(batch), moments),
        )
        return (
            self._per_shard(run, movies, lambda *args: [run.user_rows(*args)], USERS),
            movies,
        )
