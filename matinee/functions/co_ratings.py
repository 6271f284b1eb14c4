"""Executor-side computation of movie-to-movie dot products and co-rater counts over one shard of users."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import chunk_by_length, expand_ranges
from matinee.functions.profile_index import RATINGS_PER_STEP, ProfileIndex

# Profiles covering more than this fraction of the movies are cheaper to process with dense matrix multiplication.
DENSE_SHARE = 1 / 16
CELLS_PER_STEP = 1 << 19

# For a given movie: the ids of its co-rated movies, the dot products with them, and the co-rater counts (support).
CoRatingSums = tuple[np.ndarray, np.ndarray, np.ndarray]


def _filter_co_rated(
    ids: np.ndarray, dots: np.ndarray, supports: np.ndarray
) -> CoRatingSums:
    co_rated = supports.nonzero()
    return (
        ids[co_rated],
        dots[co_rated].astype(np.int64),
        supports[co_rated].astype(np.int64),
    )


def sum_by_movie(
    ids: np.ndarray,
    columns: np.ndarray,
    products: np.ndarray,
    counts: np.ndarray | None = None,
) -> CoRatingSums:
    """Sum products and counts by movie; ``columns`` indexes ``ids``. Cost scales with the number of terms, not ids."""
    if len(ids) > 8 * len(columns):
        unique_columns, columns = np.unique(columns, return_inverse=True)
        ids = ids[unique_columns]
    return _filter_co_rated(
        ids, np.bincount(columns, products), np.bincount(columns, counts)
    )


def _merge_sums(left: CoRatingSums, right: CoRatingSums) -> CoRatingSums:
    ids, dots, supports = map(np.concatenate, zip(left, right))
    return sum_by_movie(*np.unique(ids, return_inverse=True), dots, supports)


class RatingShard(ProfileIndex):
    """The ratings of one user shard. Uses about eight bytes per rating, plus working memory bounded by chunk size."""

    def __init__(self, profiles: pa.Table | Iterable[pa.RecordBatch]):
        super().__init__(profiles, np.uint32)
        self.is_sparse = self.lengths <= DENSE_SHARE * len(self.movie_ids)
        dense_users = np.flatnonzero(~self.is_sparse)
        self.dense = np.zeros((len(dense_users), len(self.movie_ids)), np.uint8)
        for chunk in chunk_by_length(self.lengths[dense_users], RATINGS_PER_STEP):
            users = dense_users[chunk]
            rows = np.arange(chunk.start, chunk.stop).repeat(self.lengths[users])
            entries = self.entries_of(users)
            self.dense[rows, self.columns[entries]] = self.stars[entries]

    def _sparse_terms(self, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (co-rated movie columns, rating products) for a movie's raters with sparse profiles."""
        for start in range(0, self.n_raters[column], RATINGS_PER_STEP):
            span = slice(start, start + RATINGS_PER_STEP)
            is_sparse = self.is_sparse[self.raters[column][span]]
            raters = self.raters[column][span][is_sparse]
            stars = self.rater_stars[column][span][is_sparse]
            lengths = self.lengths[raters]
            for chunk in chunk_by_length(lengths, RATINGS_PER_STEP):
                entries = expand_ranges(self.starts[raters[chunk]], lengths[chunk])
                yield self.columns.take(entries), self.stars.take(entries) * stars[
                    chunk
                ].repeat(lengths[chunk])

    def _sparse_sums(self, column: int) -> CoRatingSums:
        return reduce(
            _merge_sums,
            (
                sum_by_movie(self.movie_ids, *terms)
                for terms in self._sparse_terms(column)
            ),
        )

    def _dense_sums(self, columns: np.ndarray) -> np.ndarray:
        """Compute dot products and supports over the dense profiles, in chunks small enough to be exact in float32."""
        sums = np.zeros((2, len(columns), len(self.movie_ids)))
        chunk_size = CELLS_PER_STEP // len(self.movie_ids) + 1
        for start in range(0, len(self.dense), chunk_size):
            stars = self.dense[start : start + chunk_size]
            for total, values in zip(
                sums, (stars.astype(np.float32), (stars > 0).astype(np.float32))
            ):
                total += values[:, columns].T @ values
        return sums

    def sums_for(self, columns: np.ndarray) -> Iterator[CoRatingSums]:
        if not len(self.dense):
            yield from map(self._sparse_sums, columns)
            return
        for column, dots, supports in zip(columns, *self._dense_sums(columns)):
            for other_columns, products in self._sparse_terms(column):
                dots += np.bincount(other_columns, products, len(dots))
                supports += np.bincount(other_columns, minlength=len(supports))
            yield _filter_co_rated(self.movie_ids, dots, supports)
