"""Executor-side kernels that score a block of candidate movies by the similarity-weighted mean of a profile's ratings."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    reindex_values,
    encode,
    list_lengths,
    flatten_list_values,
    find_indices,
    find_list_indices,
    row_slices,
    spans,
)
from matinee.functions.stars import MAX_STARS, MIN_STARS, NEUTRAL_STARS

# Memory for one similarity value and its rank.
BYTES_PER_PAIR = 12

# With at least this many candidates, vectorised counting over whole rows is faster than per-column selection.
WIDE_ROW_THRESHOLD = 128

# Keeps each chunk of similarity rows small enough to fit in the CPU cache.
CELLS_PER_STEP = 1 << 16


def load_similarities(
    movie_ids: np.ndarray, neighbours: pa.Table, ranked: bool
) -> SimpleNamespace:
    """Build the candidates' ``means`` and a dense ``similarity`` matrix of ``source_ids`` by candidates.

    If ``ranked``, ``rank`` has the same shape and holds each source's rank among the candidate's neighbours.
    """
    source_ids, source_indices = encode(
        flatten_list_values(neighbours["neighbour_ids"])
    )
    similarity_values = flatten_list_values(neighbours["similarities"])
    rank_values = np.arange(
        len(source_ids) + 1, dtype=np.min_scalar_type(max(len(source_ids), 256))
    )
    similarity = np.zeros((len(movie_ids), len(source_ids)))
    rank = np.full(similarity.shape if ranked else (0, 0), rank_values[-1])
    candidate_indices = find_indices(movie_ids, np.asarray(neighbours["movie_id"]))
    for candidate_index, span in zip(
        candidate_indices, spans(list_lengths(neighbours["neighbour_ids"]))
    ):
        if candidate_index >= 0:
            neighbour_span = slice(span.start + 1, span.stop)
            similarity[candidate_index][source_indices[neighbour_span]] = (
                similarity_values[neighbour_span]
            )
            if ranked:
                rank[candidate_index][source_indices[neighbour_span]] = rank_values[
                    : neighbour_span.stop - neighbour_span.start
                ]
    return SimpleNamespace(
        source_ids=source_ids,
        similarity=np.ascontiguousarray(similarity.T),
        rank=np.ascontiguousarray(rank.T),
        means=reindex_values(
            movie_ids,
            neighbours["movie_id"],
            np.asarray(neighbours["mean_rating"]),
            NEUTRAL_STARS,
        ),
    )


def iter_block_profiles(
    block: SimpleNamespace, subjects: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each profile, yield the block row indices of its rated movies and a two-row matrix of its stars and ones."""
    profile_indices, source_indices, matched = find_list_indices(
        block.source_ids, subjects["movie_ids"]
    )
    stars_and_ones = np.stack(
        [flatten_list_values(subjects["stars"])[matched], np.ones(len(source_indices))]
    )
    return (
        (source_indices[span], stars_and_ones[:, span])
        for span in row_slices(profile_indices, subjects.num_rows)
    )


def weighted_mean(
    star_sums: np.ndarray, weight_sums: np.ndarray, fallback: np.ndarray | float
) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        means = star_sums / weight_sums
    np.clip(means, MIN_STARS, MAX_STARS, out=means)
    np.copyto(means, fallback, where=weight_sums <= 0)
    return means


def _top_k_mask(rank: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest ranks per column. Wide inputs find the k-th by bitwise binary search."""
    if rank.shape[1] < WIDE_ROW_THRESHOLD:
        return rank <= np.partition(rank, k - 1, axis=0)[k - 1]
    kth_rank = np.zeros(rank.shape[1], rank.dtype)
    count_dtype = np.min_scalar_type(len(rank))
    for bit in reversed(range(int(rank.max()).bit_length())):
        n_smaller = (
            (rank < kth_rank | 1 << bit).view(np.uint8).sum(axis=0, dtype=count_dtype)
        )
        kth_rank |= (n_smaller < k).astype(rank.dtype) << bit
    return rank <= kth_rank


def top_k_weights(
    block: SimpleNamespace, indices: np.ndarray | tuple[np.ndarray, ...], k: int
) -> np.ndarray:
    """Return the similarities at ``indices`` (sources by candidates), zeroing all but each candidate's top ``k``."""
    weights = block.similarity[indices]
    if len(weights) > k:
        weights *= _top_k_mask(block.rank[indices], k)
    return weights


def _profile_sums(
    block: SimpleNamespace, subjects: pa.RecordBatch, k: float = np.inf
) -> np.ndarray:
    """Return the weighted rating sums and weight sums over the ``k`` nearest rated movies, by profile and candidate."""
    sums = np.empty((subjects.num_rows, 2, len(block.means)))
    chunk_size = CELLS_PER_STEP // (len(block.means) + 1) + 1
    for row, (source_indices, stars_and_ones) in zip(
        sums, iter_block_profiles(block, subjects)
    ):
        is_nearest = (
            _top_k_mask(block.rank[source_indices], k)
            if len(source_indices) > k
            else None
        )
        for start in range(0, len(source_indices) or 1, chunk_size):
            chunk = slice(start, start + chunk_size)
            weights = block.similarity.take(source_indices[chunk], axis=0)
            if is_nearest is not None:
                weights *= is_nearest[chunk].view(np.uint8)
            if start:
                row += stars_and_ones[:, chunk] @ weights
            else:
                np.dot(stars_and_ones[:, chunk], weights, out=row)
    return sums.swapaxes(0, 1)


def score_from_all(block: SimpleNamespace, subjects: pa.RecordBatch) -> np.ndarray:
    """Score candidates from all movies in each profile, falling back to ``NEUTRAL_STARS`` if none is similar."""
    return weighted_mean(*_profile_sums(block, subjects), NEUTRAL_STARS)


def score_from_nearest(
    block: SimpleNamespace, subjects: pa.RecordBatch, k: int
) -> np.ndarray:
    """Score candidates from the ``k`` most similar movies in each profile.

    Falls back to the average of the profile's and the candidate's mean ratings if no movie is similar.
    """
    fallback = np.add.outer(np.asarray(subjects["mean_rating"]) / 2, block.means / 2)
    return weighted_mean(*_profile_sums(block, subjects, k), fallback)
