"""Executor-side merge of per-block neighbour lists into a single top-k list per query."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import list_lengths, flatten_list_values, expand_ranges
from matinee.functions.ordering import SCORE_SCALE


class MergedNeighbours(NamedTuple):
    """Top neighbours for the queries in ``keys``. ``entries`` indexes the flattened ``lists``, nearest first per query."""

    keys: pa.Table
    counts: np.ndarray
    lists: pa.Table
    entries: np.ndarray

    def questions(self) -> np.ndarray:
        return np.arange(len(self.counts)).repeat(self.counts)

    def values(self, name: str) -> np.ndarray:
        return flatten_list_values(self.lists[name])[self.entries]


def _is_group_start(keys: pa.Table) -> np.ndarray:
    """Return a mask of the rows whose key differs from the previous row's, using null-safe comparison."""
    codes = (
        column.combine_chunks().dictionary_encode("encode").indices
        for column in keys.flatten().columns
    )
    return np.any(
        [np.diff(np.asarray(code), prepend=-1) != 0 for code in codes], axis=0
    )


def _nearest(
    lists: pa.Table, keys: Sequence[str], is_first: np.ndarray, k: int
) -> MergedNeighbours:
    ids = flatten_list_values(lists["neighbour_id"])
    query_indices = (is_first.cumsum() - 1).repeat(list_lengths(lists["neighbour_id"]))
    distances = (
        SCORE_SCALE - np.rint(flatten_list_values(lists["similarity"]) * SCORE_SCALE)
    ).astype(np.int64)
    distances += query_indices << int(SCORE_SCALE).bit_length()
    order = np.lexsort((ids, distances))
    order = order[
        (np.diff(distances[order], prepend=-1) != 0)
        | (np.diff(ids[order], prepend=0) != 0)
    ]
    n_candidates = np.bincount(query_indices[order], minlength=is_first.sum())
    counts = np.minimum(n_candidates, k)
    entries = order[expand_ranges(n_candidates.cumsum() - n_candidates, counts)]
    return MergedNeighbours(lists.select(keys).filter(is_first), counts, lists, entries)


def merge_neighbour_lists(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], k: int
) -> Iterator[MergedNeighbours]:
    """Yield the ``k`` nearest neighbours per query from rows of parallel lists, which must be sorted by ``keys``.

    A ``neighbour_id`` returned by several blocks has the same ``similarity`` in each and is deduplicated.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        lists = pa.Table.from_batches([*pending, batch])
        is_first = _is_group_start(lists.select(keys))
        if last_group_start := int(np.flatnonzero(is_first)[-1]):
            yield _nearest(
                lists[:last_group_start], keys, is_first[:last_group_start], k
            )
        pending = lists[last_group_start:].to_batches()
    if pending:
        lists = pa.Table.from_batches(pending)
        yield _nearest(lists, keys, np.arange(lists.num_rows) == 0, k)
