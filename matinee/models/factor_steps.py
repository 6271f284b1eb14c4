"""NumPy kernels for one training pass of the factor model.

Parameters are matrices with one row per user or movie: the factors followed by the bias. With the movie parameters
fixed, each user is a small ridge regression that is solved in closed form. The movie parameters are then updated with
one scaled gradient step, computed from sums over users that each task can aggregate independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    argsort_by_group,
    list_row_indices,
    flatten_list_values,
    find_indices,
    spans,
    to_list_column,
)
from matinee.functions.stars import MAX_STARS, MIN_STARS
from matinee.models.factors import FactorHyperparams

RATINGS_PER_STEP = 2048
INIT_SCALE = 0.1
N_SCALAR_SUMS = 4


def _batch_groups_by_size(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized contiguous groups as their group indices and a matrix of their element indices."""
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    for size, span in zip(unique_sizes.tolist(), spans(counts)):
        if size:
            batch_size = RATINGS_PER_STEP // size + 1
            for start in range(span.start, span.stop, batch_size):
                group_indices = order[start : min(start + batch_size, span.stop)]
                yield group_indices, offsets[group_indices, None] + np.arange(size)


@dataclass
class Ratings:
    """Ratings for a batch of users in coordinate format (user index, movie index, stars), sorted by user."""

    users: np.ndarray
    movies: np.ndarray
    stars: np.ndarray
    n_users: int

    @classmethod
    def of(cls, profiles: pa.RecordBatch, movie_ids: np.ndarray) -> "Ratings":
        movie_indices = find_indices(
            movie_ids, flatten_list_values(profiles["movie_ids"])
        )
        stars = flatten_list_values(profiles["stars"]).astype(np.float32)
        return cls(
            list_row_indices(profiles["movie_ids"]),
            movie_indices,
            stars,
            profiles.num_rows,
        )

    def where(self, mask: np.ndarray) -> "Ratings":
        return Ratings(
            self.users[mask], self.movies[mask], self.stars[mask], self.n_users
        )

    @cached_property
    def by_user(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(_batch_groups_by_size(np.bincount(self.users)))

    @cached_property
    def by_movie(self) -> list[tuple[np.ndarray, np.ndarray]]:
        sizes = np.bincount(self.movies)
        order = argsort_by_group(self.movies, len(sizes))
        return [
            (movie_indices, order[positions])
            for movie_indices, positions in _batch_groups_by_size(sizes)
        ]


def starting_movies(movie_ids: np.ndarray, n_factors: int, seed: int) -> np.ndarray:
    """Initialise movie parameters with small random factors and zero bias.

    Each movie is seeded by its id, so the result does not depend on partitioning.
    """
    movie_params = np.zeros((len(movie_ids), n_factors + 1), np.float32)
    for row, movie_id in zip(movie_params, movie_ids.astype(np.uint64).tolist()):
        row[:-1] = np.random.default_rng([seed, movie_id]).normal(
            0, INIT_SCALE, n_factors
        )
    return movie_params


def _ridge_solve(
    gram_matrices: np.ndarray, penalty: float, targets: np.ndarray
) -> np.ndarray:
    np.einsum("nii->ni", gram_matrices)[:] += penalty
    return np.linalg.solve(gram_matrices, targets)


def solve_users(
    ratings: Ratings,
    movie_params: np.ndarray,
    global_mean: float,
    hyperparams: FactorHyperparams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal user parameters for fixed movie parameters, and the resulting residuals.

    Most users have far fewer ratings than there are factors, so they are solved in the smaller dual form.
    """
    features = movie_params.copy()
    features[:, -1] = 1
    residuals = ratings.stars - global_mean - movie_params[ratings.movies, -1]
    user_params = np.zeros((ratings.n_users, movie_params.shape[1]), np.float32)
    for user_indices, rating_indices in ratings.by_user:
        design = features.take(ratings.movies[rating_indices], axis=0)
        targets = residuals[rating_indices][..., None]
        penalty = hyperparams.penalty(rating_indices.shape[1])
        if rating_indices.shape[1] < movie_params.shape[1]:
            dual_coef = _ridge_solve(design @ design.mT, penalty, targets)
            user_params[user_indices], residuals[rating_indices] = (
                dual_coef.mT @ design
            )[:, 0], penalty * dual_coef[..., 0]
        else:
            coef = _ridge_solve(design.mT @ design, penalty, design.mT @ targets)
            user_params[user_indices], residuals[rating_indices] = (
                coef[..., 0],
                (targets - design @ coef)[..., 0],
            )
    return user_params, residuals


def compute_rater_moments(ratings: Ratings, user_params: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the user factors, weighting each user by their rating count."""
    weighted = (
        user_params[:, :-1]
        * np.sqrt(
            np.bincount(ratings.users, minlength=len(user_params)), dtype=np.float32
        )[:, None]
    )
    return weighted.T @ weighted


def compute_movie_sums(
    ratings: Ratings,
    user_params: np.ndarray,
    movie_params: np.ndarray,
    residuals: np.ndarray,
    global_mean: float,
) -> np.ndarray:
    """Aggregate the gradient and curvature statistics of each movie over its raters.

    Each row holds the sum of residual-weighted user factors, followed by ``N_SCALAR_SUMS`` scalars: the sums of the
    residuals, the squared user factor norms and the squared user-movie dot products, and the rater count.
    """
    user_factors = np.ascontiguousarray(user_params[:, :-1])
    sums = np.zeros(
        (len(movie_params), user_factors.shape[1] + N_SCALAR_SUMS), np.float32
    )
    for movie_indices, rating_indices in ratings.by_movie:
        rater_factors = user_factors.take(ratings.users[rating_indices], axis=0)
        sums[movie_indices, :-N_SCALAR_SUMS] = (
            residuals[rating_indices][:, None] @ rater_factors
        )[:, 0]
    dot_products = (
        ratings.stars
        - residuals
        - global_mean
        - user_params[ratings.users, -1]
        - movie_params[ratings.movies, -1]
    )
    scalars = (
        residuals,
        np.vecdot(user_factors, user_factors)[ratings.users],
        dot_products * dot_products,
        None,
    )
    sums[:, -N_SCALAR_SUMS:] = np.column_stack(
        [np.bincount(ratings.movies, weights, len(movie_params)) for weights in scalars]
    )
    return sums


def update_movie_parameters(
    movie_params: np.ndarray,
    sums: np.ndarray,
    moments: np.ndarray,
    hyperparams: FactorHyperparams,
) -> np.ndarray:
    """Return the movie parameters after one gradient step, scaled by each movie's inverse curvature.

    The curvature estimate assumes that a movie's raters have the same factor distribution as all raters. Raters of a
    niche movie are far more aligned with it, so the exact curvature along the movie's factor vector is used when it is
    larger. With fewer raters, the factors and the bias increasingly fit the same residuals, so both step sizes are
    reduced. Otherwise their combined update would overshoot, and the oscillation would amplify rounding errors.
    """
    weighted_factors, residuals, squared_norms, squared_products, n_raters = np.hsplit(
        sums, range(-N_SCALAR_SUMS, 0)
    )
    estimated_curvature = squared_norms * np.sqrt(
        np.square(moments / (moments.trace() or 1)).sum()
    )
    factors, biases = np.hsplit(movie_params, [-1])
    penalty = hyperparams.penalty(np.maximum(n_raters, 1))
    directional_curvature = squared_products / np.maximum(
        np.square(factors).sum(axis=1, keepdims=True), 1e-6
    )
    factor_step = (weighted_factors - penalty * factors) / (
        np.maximum(estimated_curvature, directional_curvature) + penalty
    )
    bias_step = (residuals - penalty * biases) / (n_raters + penalty)
    step = np.hstack([factor_step, bias_step]) / (1 + np.maximum(n_raters, 1) ** -0.5)
    return np.where(n_raters > 0, movie_params + step, 0).astype(np.float32)


def compute_error_sums(
    ratings: Ratings,
    user_params: np.ndarray,
    movie_params: np.ndarray,
    global_mean: float,
) -> np.ndarray:
    """Return the rating count and the sums of squared and absolute errors of the clipped predictions."""
    sums = np.zeros(3)
    for start in range(0, len(ratings.stars), RATINGS_PER_STEP):
        chunk = slice(start, start + RATINGS_PER_STEP)
        user = user_params[ratings.users[chunk]]
        movie = movie_params[ratings.movies[chunk]]
        scores = (
            np.vecdot(user[:, :-1], movie[:, :-1]).astype(np.float64)
            + user[:, -1]
            + movie[:, -1]
            + global_mean
        )
        errors = np.clip(scores, MIN_STARS, MAX_STARS) - ratings.stars[chunk]
        sums += len(errors), errors @ errors, np.abs(errors).sum()
    return sums


def compute_factor_moments(movie_params: np.ndarray) -> np.ndarray:
    factors = movie_params[:, :-1].astype(np.float64)
    return factors.T @ factors


def rotate_to_principal_axes(
    movie_params: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Rotate the factors onto the eigenvectors of ``moments``, in descending eigenvalue order.

    ``moments`` is the result of ``compute_factor_moments`` over all movies. Predictions are invariant to the rotation.
    """
    axes = np.linalg.eigh(moments).eigenvectors[:, ::-1]
    rotated = movie_params[:, :-1] @ (axes * np.where(axes.sum(axis=0) < 0, -1, 1))
    return np.column_stack([rotated, movie_params[:, -1]]).astype(np.float32)


def parameter_matrix(rows: pa.Table | pa.RecordBatch, n_factors: int) -> np.ndarray:
    """Convert Arrow rows to a parameter matrix; the inverse of ``to_parameter_batch``."""
    factors = flatten_list_values(rows["factors"]).reshape(-1, n_factors)
    return np.column_stack([factors, np.asarray(rows["bias"], np.float32)])


def to_parameter_batch(
    id_column: str, ids: np.ndarray, n_train: np.ndarray, parameters: np.ndarray
) -> pa.RecordBatch:
    """Convert a parameter matrix to a record batch in the storage schema, dropping ids with no training ratings."""
    columns = {
        "bias": parameters[:, -1].astype(np.float64),
        "factors": to_list_column(parameters[:, :-1]),
    }
    return pa.record_batch({id_column: ids, "n_train": n_train, **columns}).filter(
        n_train > 0
    )
