"""Distributed training of the factor model.

Users outnumber movies by orders of magnitude, so user parameters are never shuffled or persisted between passes. Each
pass sends the movie parameters to the profile partitions, solves for the users locally, and aggregates the statistics
for the movie update. Lineage does not grow, and losing an executor only recomputes its share of one pass.

Initialisation and update rules are the same at every scale; only the distribution strategy differs. Parameters that
fit in a task are broadcast, with several hyperparameter sets and folds sharing each pass. Larger ones are joined to
user shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import DEFAULT_MEAN
from matinee.limits import BLOCK_BYTES
from matinee.models.factor_passes import BroadcastPasses, JoinedPasses, TrainingRun
from matinee.models.factor_steps import N_SCALAR_SUMS
from matinee.models.factors import FactorModel, FactorHyperparams
from matinee.models.matrix import RatingMatrix
from matinee.operators.partitioning import bucket, repartition_across_cores
from matinee.sources.scratch import cached

# Tree aggregation stops at this many partial sums, which are then collected to the driver.
COLLECTED_SHARDS = 8


@dataclass(frozen=True)
class FoldResult:
    """Train and test metrics for one hyperparameter set and held-out fold, with a callable that builds the model."""

    setting: FactorHyperparams
    train_rmse: float | None
    test_rmse: float | None
    test_mae: float | None
    model: Callable[[], FactorModel]


def _mean_errors(
    n: float, squared_error_sum: float, absolute_error_sum: float
) -> tuple[float | None, float | None]:
    return (
        ((squared_error_sum / n) ** 0.5, absolute_error_sum / n) if n else (None, None)
    )


def _plan_training_runs(
    profiles: DataFrame,
    param_grid: Sequence[FactorHyperparams],
    left_out: Sequence[int],
) -> dict[TrainingRun, list[int]]:
    """Map each distinct training run for the given grid and folds to the pass counts at which it is evaluated."""
    ratings = profiles.selectExpr("inline(arrays_zip(stars, folds)) AS (rating, fold)")
    train_means = ratings.agg(
        *(F.avg(F.when(F.col("fold") != fold, F.col("rating"))) for fold in left_out)
    ).first()
    runs: dict[TrainingRun, list[int]] = {}
    for hyperparams in param_grid:
        for fold, mean in zip(left_out, train_means):
            runs.setdefault(
                TrainingRun(
                    replace(hyperparams, n_passes=0), fold, mean or DEFAULT_MEAN
                ),
                [],
            ).append(hyperparams.n_passes)
    return runs


def _train(
    matrix: RatingMatrix,
    trainer: BroadcastPasses | JoinedPasses,
    runs: dict[TrainingRun, list[int]],
    measure: bool,
) -> Iterator[FoldResult]:
    def build_model(
        run: TrainingRun, setting: FactorHyperparams, parameters: np.ndarray | DataFrame
    ) -> FactorModel:
        return FactorModel(
            matrix, *trainer.finish(run, parameters), run.global_mean, setting
        )

    movie_params = {run: trainer.start(run) for run in runs}
    max_passes = max(map(max, runs.values()))
    for n_completed in range(max_passes + 1):
        # User parameters are recomputed in every pass, so the errors after n passes are a by-product of pass n + 1.
        runs_to_evaluate = [
            run for run, pass_counts in runs.items() if n_completed in pass_counts
        ]
        updated_params, errors = (
            trainer.advance(movie_params, measure and bool(runs_to_evaluate))
            if measure or n_completed < max_passes
            else ({}, {})
        )
        for run in runs_to_evaluate:
            hyperparams = replace(run.setting, n_passes=n_completed)
            train_metrics, test_metrics = (
                _mean_errors(*sums)
                for sums in errors.get(run, np.zeros((2, 3))).tolist()
            )
            yield FoldResult(
                hyperparams,
                train_metrics[0],
                *test_metrics,
                partial(build_model, run, hyperparams, movie_params[run])
            )
        movie_params = updated_params


def fit_folds(
    matrix: RatingMatrix,
    profiles: DataFrame,
    param_grid: Sequence[FactorHyperparams],
    left_out: Sequence[int],
    measure: bool = True,
) -> list[FoldResult]:
    """Train a model for each hyperparameter set in ``param_grid`` and each held-out fold in ``left_out``.

    ``profiles`` holds the matrix's ratings as ``movie_ids``, ``stars`` and ``folds`` arrays, one row per ``user_id``.
    """
    if not matrix.n_movies:
        build_untrained = partial(FactorModel.untrained, matrix)
        return [
            FoldResult(
                hyperparams, None, None, None, partial(build_untrained, hyperparams)
            )
            for hyperparams in param_grid
            for _ in left_out
        ]
    spark = profiles.sparkSession
    runs = _plan_training_runs(profiles, param_grid, left_out)
    bytes_per_movie = 4 * (
        max(hyperparams.n_factors for hyperparams in param_grid) + N_SCALAR_SUMS
    )
    runs_per_broadcast = BLOCK_BYTES.value(spark) // (
        COLLECTED_SHARDS * matrix.n_movies * bytes_per_movie
    )
    if runs_per_broadcast:
        shards = repartition_across_cores(profiles)
        trainer_factory = partial(BroadcastPasses, collected_shards=COLLECTED_SHARDS)
    else:
        # Size shards for the worst case, in which every rating needs the parameters of a different movie.
        n_shards = BLOCK_BYTES.pieces(
            spark, (matrix.n_ratings + matrix.n_held_out) * bytes_per_movie
        )
        shard_id = bucket(
            max(n_shards, spark.sparkContext.defaultParallelism), "user_id"
        )
        shards = profiles.withColumn("shard", shard_id).repartition("shard")
        trainer_factory = JoinedPasses
    with cached(shards):
        trainer = trainer_factory(shards)
        run_batches = batched(runs.items(), max(runs_per_broadcast, 1))
        return [
            result
            for batch in run_batches
            for result in _train(matrix, trainer, dict(batch), measure)
        ]


def train_factors(
    matrix: RatingMatrix, setting: FactorHyperparams = FactorHyperparams()
) -> FactorModel:
    """Fit the factor model on the matrix's training ratings."""
    profiles = matrix.users.selectExpr(
        "user_id", "movie_ids", "stars", "array_repeat(0Y, size(stars)) AS folds"
    )
    (result,) = fit_folds(matrix, profiles, [setting], left_out=[1], measure=False)
    return result.model()
