"""Exact in-task search for the k nearest raters of individual movies.

All queries for a movie are compared only with that movie's raters, using one sparse matrix product. Each query keeps
its top k votes as the user blocks are scanned, and the k-th best similarity is the threshold for later votes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    chunk_by_length,
    encode,
    argsort_by_group,
    list_row_indices,
    find_indices,
    expand_ranges,
    spans,
)
from matinee.functions.audience import UserBlock
from matinee.functions.rater_votes import TopKVoteCollector, Votes
from matinee.functions.stars import MAX_STARS

RATINGS_PER_STEP = 1 << 16
CELLS_PER_STEP = 1 << 18

# One sparse multiply-add costs about as much as this many multiply-adds in a dense matrix product.
DENSE_ADVANTAGE = 200

# Raters are filtered in float32, so thresholds are lowered by a margin well above its rounding error.
FLOOR_MARGIN = 1e-6


class Entries(NamedTuple):
    """Ratings of a subset of users in sparse coordinate (COO) format, with ``rows`` indexing the users."""

    rows: np.ndarray
    columns: np.ndarray
    stars: np.ndarray

    @classmethod
    def of(cls, block: UserBlock, users: np.ndarray) -> "Entries":
        entries = block.entries_of(users)
        rows = np.arange(len(users)).repeat(block.lengths.take(users))
        return cls(
            rows, block.columns.take(entries).astype(np.intp), block.stars.take(entries)
        )

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(*(values.take(indices) for values in self))

    def within(self, column_mask: np.ndarray) -> "Entries":
        return self.take(np.flatnonzero(column_mask.take(self.columns)))

    def matrix(self, n_rows: int, column_mask: np.ndarray, kind: type) -> np.ndarray:
        rows, columns, stars = self.within(column_mask)
        selected_columns = np.flatnonzero(column_mask)
        matrix = np.zeros((n_rows, len(selected_columns)), kind)
        matrix[rows, np.searchsorted(selected_columns, columns)] = stars
        return matrix


def _dot_products(
    query_entries: Entries, rater_entries: Entries, n_queries: int, n_movies: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of queries and their exact dot products with all raters.

    Movies shared by many query-rater pairs are handled with a dense matrix product.
    """
    n_raters = int(rater_entries.rows[-1]) + 1
    dtype = np.float32 if n_movies * MAX_STARS**2 < 2**24 else np.float64
    query_counts, rater_counts = (
        np.bincount(entries.columns, minlength=n_movies)
        for entries in (query_entries, rater_entries)
    )
    is_dense = query_counts * rater_counts * DENSE_ADVANTAGE > n_queries * n_raters
    sparse_counts = rater_counts * (~is_dense & (query_counts > 0))
    dense = np.ascontiguousarray(rater_entries.matrix(n_raters, is_dense, dtype).T)
    sparse = rater_entries.within(sparse_counts > 0)
    sparse = sparse.take(argsort_by_group(sparse.columns, n_movies))
    starts = sparse_counts.cumsum() - sparse_counts

    n_terms = np.bincount(
        query_entries.rows, sparse_counts.take(query_entries.columns), n_queries
    ).astype(np.int64)
    for chunk in chunk_by_length(n_terms + n_raters, CELLS_PER_STEP):
        rows, columns, stars = query_entries.take(
            np.arange(*np.searchsorted(query_entries.rows, [chunk.start, chunk.stop]))
        )
        rows = rows - chunk.start
        counts = sparse_counts.take(columns)
        dots = (
            Entries(rows, columns, stars).matrix(
                chunk.stop - chunk.start, is_dense, dtype
            )
            @ dense
        )
        matches = expand_ranges(starts.take(columns), counts)
        cells = (rows * n_raters).repeat(counts) + sparse.rows.take(matches)
        np.add.at(
            dots.reshape(-1),
            cells,
            (stars.repeat(counts) * sparse.stars.take(matches)).astype(dtype),
        )
        yield chunk, dots


def _collect_movie_votes(
    block: UserBlock,
    column: int,
    query_users: UserBlock,
    rows: np.ndarray,
    query_entries: Entries,
    collector: TopKVoteCollector,
) -> None:
    """Collect the block's votes on one movie that may be among the k nearest for the query users at ``rows``."""
    user_ids = query_users.user_ids.take(rows)
    norms = query_users.norms.take(rows)
    for rater_chunk in chunk_by_length(
        block.lengths.take(block.raters[column]), RATINGS_PER_STEP
    ):
        raters = block.raters[column][rater_chunk]
        stars = block.rater_stars[column][rater_chunk]
        inverse_norms = (1 / block.norms.take(raters)).astype(np.float32)
        thresholds = collector.floors * norms
        for query_chunk, dots in _dot_products(
            query_entries, Entries.of(block, raters), len(rows), len(block.movie_ids)
        ):
            scaled_dots = dots * inverse_norms
            cutoffs = thresholds[query_chunk]
            if len(raters) > collector.k and not cutoffs.all():
                # Keep k + 1 raters, since one of them may be the query user.
                cutoffs[cutoffs == 0] = np.partition(
                    scaled_dots[cutoffs == 0], -collector.k - 1, axis=1
                )[:, -collector.k - 1]
            cutoffs = np.maximum(cutoffs - FLOOR_MARGIN * norms[query_chunk], 0).astype(
                np.float32
            )
            query_indices, rater_indices = np.divmod(
                np.flatnonzero(scaled_dots > cutoffs[:, None]), len(raters)
            )
            is_other_user = block.user_ids.take(raters.take(rater_indices)) != user_ids[
                query_chunk
            ].take(query_indices)
            query_indices = query_indices[is_other_user]
            rater_indices = rater_indices[is_other_user]
            neighbours = raters.take(rater_indices)
            similarities = (
                dots[query_indices, rater_indices]
                / block.norms.take(neighbours)
                / norms[query_chunk].take(query_indices)
            )
            collector.add(
                Votes(
                    query_indices + query_chunk.start,
                    similarities,
                    stars.take(rater_indices) - block.means.take(neighbours),
                )
            )


def compute_neighbour_offsets(
    queries: pa.RecordBatch, k: int, user_blocks: Iterable[pa.Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour count and weighted mean vote (0 without neighbours) for each of the queries' ``targets``.

    ``user_blocks`` must be ordered by user id.
    """
    query_users = UserBlock(pa.table(queries))
    query_rows = list_row_indices(queries["targets"])
    movie_ids, movie_indices = encode(
        np.asarray(queries["targets"].flatten().field("movie_id"))
    )
    movie_order = argsort_by_group(movie_indices, len(movie_ids))
    target_groups = []
    for movie, span in enumerate(spans(np.bincount(movie_indices))):
        for chunk in chunk_by_length(
            query_users.lengths.take(query_rows.take(movie_order[span])) + k,
            CELLS_PER_STEP,
        ):
            target_groups.append(
                (
                    movie,
                    movie_order[span][chunk],
                    TopKVoteCollector(chunk.stop - chunk.start, k),
                )
            )

    for block in map(UserBlock, user_blocks):
        target_columns, column_mapping = (
            find_indices(block.movie_ids, ids)
            for ids in (movie_ids, query_users.movie_ids)
        )
        for movie, target_indices, collector in target_groups:
            if target_columns[movie] >= 0:
                rows, columns, stars = Entries.of(
                    query_users, query_rows.take(target_indices)
                )
                columns = column_mapping.take(columns)
                query_entries = Entries(rows, columns, stars).take(
                    np.flatnonzero(columns >= 0)
                )
                _collect_movie_votes(
                    block,
                    target_columns[movie],
                    query_users,
                    query_rows.take(target_indices),
                    query_entries,
                    collector,
                )
        del block

    counts = np.empty(len(movie_indices), np.int32)
    offsets = np.empty(len(movie_indices))
    for _, target_indices, collector in target_groups:
        counts[target_indices], offsets[target_indices] = (
            collector.counts(),
            collector.offsets(),
        )
    return counts, offsets
