"""Executor-side helpers for converting and indexing Arrow list columns and NumPy arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.ordering import SCORE_SCALE

ListColumn = pa.Array | pa.ChunkedArray

SCORES_PER_GROUP = 32


def flatten_list_values(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(column))


def list_lengths(column: ListColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(pc.list_value_length(column).fill_null(0), dtype=np.int64)


def list_row_indices(column: ListColumn) -> np.ndarray:
    """Return the row index of each element returned by ``flatten_list_values``."""
    return np.repeat(np.arange(len(column)), list_lengths(column))


def spans(lengths: np.ndarray) -> list[slice]:
    """Return slices that split a flat array into consecutive segments of the given lengths."""
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *np.cumsum(lengths).tolist()])
    ]


def chunk_by_length(lengths: np.ndarray, limit: int) -> list[slice]:
    """Split rows of the given lengths into chunks of at most ``limit`` elements, excluding each chunk's first row."""
    ends = np.cumsum(lengths)
    boundaries = np.searchsorted(
        ends, np.arange(limit, ends[-1:].sum(), limit), "right"
    ).tolist()
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(ends)])
        if start < stop
    ]


def row_slices(rows: np.ndarray, n_rows: int) -> list[slice]:
    """Return each row's slice of a flat array, given the elements' row indices in ascending order."""
    return spans(np.bincount(rows, minlength=n_rows))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def to_list_column(rows: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def iter_batch_slices(batch: pa.RecordBatch, n_rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, n_rows) for start in range(0, batch.num_rows, n_rows))


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``ids``, returning the sorted distinct ids and each input id's index into them.

    When the id range is smaller than the array length, this uses a lookup table, which is faster than hashing.
    """
    if len(ids) and int(ids.max()) - int(min_id := ids.min()) < len(ids):
        offsets = np.subtract(ids, min_id, dtype=np.int64)
        is_present = np.bincount(offsets) > 0
        return is_present.nonzero()[0].astype(ids.dtype) + min_id, (
            is_present.cumsum() - 1
        ).take(offsets)
    encoded = pc.dictionary_encode(pa.array(ids))
    distinct_ids, inverse = np.unique(
        np.asarray(encoded.dictionary), return_inverse=True
    )
    return distinct_ids, inverse[np.asarray(encoded.indices)]


def argsort_by_group(groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return a stable argsort of the group ids. Downcasting to narrow integers lets NumPy use radix sort."""
    return np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")


def find_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in ``sorted_ids``, or -1 if it is missing."""
    if not len(sorted_ids):
        return np.full(len(ids), -1)
    indices = np.searchsorted(sorted_ids, ids)
    return np.where(sorted_ids.take(indices, mode="clip") == ids, indices, -1)


def find_list_indices(
    sorted_ids: np.ndarray, column: ListColumn
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up list elements in ``sorted_ids``; return the matches' rows, their indices in it, and the match mask."""
    indices = find_indices(sorted_ids, flatten_list_values(column))
    is_match = indices >= 0
    return list_row_indices(column)[is_match], indices[is_match], is_match


def reindex_values(
    sorted_ids: np.ndarray, ids: ListColumn, values: np.ndarray, default: float = 0.0
) -> np.ndarray:
    """Align ``values`` (one entry or row per id in ``ids``) to ``sorted_ids``, filling gaps with ``default``."""
    indices = find_indices(sorted_ids, np.asarray(ids))
    aligned = np.full((len(sorted_ids), *values.shape[1:]), default)
    aligned[indices[indices >= 0]] = values[indices >= 0]
    return aligned


def _best_of_all(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the top-k indices. Packing the index into the scaled score's low bits breaks ties in the same pass."""
    width = scores.shape[-1]
    index_bits = width.bit_length()
    keys = np.rint(scores * -SCORE_SCALE).astype(np.int64)
    keys <<= index_bits
    keys += np.arange(width)
    if k < width:
        keys.partition(k, axis=-1)
    return np.sort(keys[..., :k], axis=-1) & ((1 << index_bits) - 1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores along the last axis, highest first, with ties broken by lower index.

    Long rows are split into groups. Only the ``k`` groups with the highest maxima and the remainder need searching.
    """
    n_groups = scores.shape[-1] // SCORES_PER_GROUP
    if scores.ndim != 2 or not len(scores) or not 0 < 3 * k < n_groups:
        return _best_of_all(scores, k)
    (n_rows, width), end = scores.shape, n_groups * SCORES_PER_GROUP
    group_max = np.maximum.reduceat(
        scores[:, :end], np.arange(0, end, SCORES_PER_GROUP), axis=1
    )
    members = np.sort(_best_of_all(group_max, k))[
        ..., None
    ] * SCORES_PER_GROUP + np.arange(SCORES_PER_GROUP)
    candidates = np.hstack(
        [members.reshape(n_rows, -1), np.tile(np.arange(end, width), (n_rows, 1))]
    )
    candidate_scores = scores.take(candidates + np.arange(n_rows)[:, None] * width)
    return np.take_along_axis(candidates, _best_of_all(candidate_scores, k), axis=1)
