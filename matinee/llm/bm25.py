"""A BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011) of all items above a threshold."""

import math
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

TERM_SATURATION = 1.2
LENGTH_NORMALISATION = 0.75
POSTINGS_PER_BLOCK = 8

# An impact is a BM25 weight scaled so its item's threshold equals this value, rounded up. Reaching this sum is a match.
PASS_MARK = 1 << 12

# A cursor packs a query, its current item and a term into one integer, from the high bits to the low bits.
QUERY_BITS, ITEM_BITS, TERM_BITS = 16, 23, 24
ITEM_MASK = (1 << ITEM_BITS) - 1
TERM_MASK = (1 << TERM_BITS) - 1
MAX_QUERIES = 1 << QUERY_BITS
LIST_END = ITEM_MASK


def bm25_weights(
    items: Sequence[Sequence[Hashable]], doc_frequencies: Counter
) -> Iterator[dict[Hashable, float]]:
    """Yield each item's BM25 term weights: the score that each term contributes to a query containing it."""
    mean_length = sum(map(len, items)) / max(len(items), 1)
    idf = {
        term: math.log(1 + (len(items) - count + 0.5) / (count + 0.5))
        for term, count in doc_frequencies.items()
    }
    for tokens in items:
        length_norm = TERM_SATURATION * (
            1 - LENGTH_NORMALISATION + LENGTH_NORMALISATION * len(tokens) / mean_length
        )
        yield {
            term: idf[term] * tf * (TERM_SATURATION + 1) / (tf + length_norm)
            for term, tf in Counter(tokens).items()
        }


def _min_item_per_query(
    n_queries: int, queries: np.ndarray, items: np.ndarray
) -> np.ndarray:
    min_items = np.full(n_queries, LIST_END)
    np.minimum.at(min_items, queries, items)
    return min_items


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists stored as one sorted array of packed (term, item) keys, each ending in a ``LIST_END`` sentinel."""

    term_ids: dict[Hashable, int]
    postings: np.ndarray
    impacts: np.ndarray
    first_items: np.ndarray
    list_maxima: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls, weights: Sequence[dict[Hashable, float]], thresholds: Sequence[float]
    ) -> "InvertedIndex":
        term_ids: dict[Hashable, int] = {}
        entries = [
            (
                term_ids.setdefault(term, len(term_ids)) << ITEM_BITS | item,
                math.ceil(PASS_MARK * weight / threshold),
            )
            for item, (item_weights, threshold) in enumerate(zip(weights, thresholds))
            for term, weight in item_weights.items()
        ]
        if len(weights) >= LIST_END or len(term_ids) > TERM_MASK:
            raise ValueError("too many items or terms for one index")
        entries += [(term << ITEM_BITS | LIST_END, 0) for term in term_ids.values()]
        postings, impacts = np.array(sorted(entries), np.int64).reshape(-1, 2).T.copy()
        list_starts = np.searchsorted(postings, np.arange(len(term_ids)) << ITEM_BITS)
        block_starts = np.flatnonzero(
            (np.arange(len(postings)) - list_starts[postings >> ITEM_BITS])
            % POSTINGS_PER_BLOCK
            == 0
        )
        list_stats = postings[list_starts] & ITEM_MASK, np.maximum.reduceat(
            impacts, list_starts
        )
        block_stats = np.maximum.reduceat(postings, block_starts), np.maximum.reduceat(
            impacts, block_starts
        )
        return cls(term_ids, postings, impacts, *list_stats, *block_stats)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield every (query, item) pair whose score reaches the item's threshold. Each term counts once per query.

        ``queries`` and ``terms`` are parallel arrays, and query ids must be below ``MAX_QUERIES``. WAND steps are
        vectorized across all queries, so each step takes only a few array operations.
        """
        n_queries = queries.max(initial=-1) + 1
        cursors = np.sort(
            (queries << ITEM_BITS | self.first_items[terms]) << TERM_BITS | terms
        )
        cursors = cursors[np.diff(cursors, prepend=-1) > 0]
        while len(cursors):
            query = cursors >> ITEM_BITS + TERM_BITS
            item = cursors >> TERM_BITS & ITEM_MASK
            term = cursors & TERM_MASK

            # The pivot is the first item at which the cumulative list maxima reach the threshold.
            maxima = self.list_maxima[term]
            totals = np.bincount(query, maxima, n_queries).astype(np.int64)
            reaches_threshold = (
                np.cumsum(maxima) - (np.cumsum(totals) - totals)[query] >= PASS_MARK
            )
            pivots = _min_item_per_query(
                n_queries, query[reaches_threshold], item[reaches_threshold]
            )
            pivot = pivots[query]
            is_past_pivot = item > pivot
            should_advance = (item <= pivot) & (pivot < LIST_END)
            next_list_item = _min_item_per_query(
                n_queries, query[is_past_pivot], item[is_past_pivot]
            )
            query, term, pivot_keys = (
                query[should_advance],
                term[should_advance],
                term[should_advance] << ITEM_BITS | pivot[should_advance],
            )

            # Score the pivot only if the maxima of its blocks also reach the threshold.
            block = np.searchsorted(self.block_ends, pivot_keys)
            passes_block_max = (
                np.bincount(query, self.block_maxima[block], n_queries) >= PASS_MARK
            )
            should_score = passes_block_max[query]
            positions = np.searchsorted(self.postings, pivot_keys[should_score])
            scores = np.bincount(
                query[should_score],
                self.impacts[positions]
                * (self.postings[positions] == pivot_keys[should_score]),
            )
            hits = np.flatnonzero(scores >= PASS_MARK)
            yield from zip(hits.tolist(), pivots[hits].tolist())

            # Otherwise skip ahead: nothing can match until one of those blocks ends or another list contributes.
            next_block_item = _min_item_per_query(
                n_queries, query, (self.block_ends[block] & ITEM_MASK) + 1
            )
            targets = np.where(
                passes_block_max,
                pivots + 1,
                np.minimum(next_block_item, next_list_item),
            )
            item = (
                self.postings[
                    np.searchsorted(self.postings, term << ITEM_BITS | targets[query])
                ]
                & ITEM_MASK
            )
            advanced_cursors = (query << ITEM_BITS | item) << TERM_BITS | term
            cursors = np.sort(
                np.concatenate(
                    [cursors[is_past_pivot], advanced_cursors[item < LIST_END]]
                )
            )
