"""Executor-side nearest-neighbour search by cosine similarity within one block of users."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.arrays import (
    encode,
    argsort_by_group,
    list_lengths,
    list_row_indices,
    flatten_list_values,
    find_indices,
    find_list_indices,
    row_slices,
    expand_ranges,
    spans,
)
from matinee.functions.ordering import SCORE_SCALE
from matinee.functions.profile_index import ProfileIndex, iter_profile_chunks
from matinee.functions.stars import MAX_STARS

# Movies rated by more than this fraction of a block's users are accumulated as dense vectors.
DENSE_FRACTION = 1 / 32
PRODUCTS_PER_BYTE = 255 // MAX_STARS**2
GROUP_SIZE = 64
QUERIES_PER_STEP = 64


class Neighbours(NamedTuple):
    """Flattened neighbour lists for several queries, ordered by query and then by descending similarity."""

    counts: np.ndarray
    users: np.ndarray
    similarities: np.ndarray

    @classmethod
    def of(cls, results: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Neighbours":
        users, similarities = zip(*results)
        return cls(
            np.array([len(part) for part in users]),
            np.concatenate(users),
            np.concatenate(similarities),
        )

    def questions(self) -> np.ndarray:
        return np.arange(len(self.counts)).repeat(self.counts)


def _l2_norms(stars: pa.Array | pa.ChunkedArray) -> np.ndarray:
    prefix_sums = np.append(0, np.square(flatten_list_values(stars)).cumsum())
    return np.sqrt(np.diff(prefix_sums.take(list_lengths(stars).cumsum()), prepend=0))


def _block_norms(profiles: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0),
            *(_l2_norms(chunk["stars"]) for chunk in iter_profile_chunks(profiles)),
        ]
    )


def _top_k_threshold(values: np.ndarray, k: int, norm: float) -> float:
    """Return a threshold just below the k-th largest value, so ties pass. Values are similarities times ``norm``."""
    return (
        max(np.partition(values, -k)[-k] - 2 * norm / SCORE_SCALE, 0)
        if len(values) > k
        else 0
    )


class UserBlock(ProfileIndex):
    """A block of user profiles addressed by row index. Searches accept up to ``QUERIES_PER_STEP`` queries per call."""

    def __init__(self, profiles: pa.Table):
        super().__init__(profiles)
        self.user_ids = np.asarray(profiles["user_id"])
        self.means = np.asarray(profiles["mean_rating"])
        self.norms = _block_norms(profiles)
        self.by_id = np.argsort(self.user_ids)
        self.sorted_ids = self.user_ids[self.by_id]

    def own_positions(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return each query user's index in this block, or -1 if the user is absent or there is no ``user_id``."""
        if "user_id" not in queries.column_names:
            return np.full(queries.num_rows, -1)
        indices = find_indices(self.sorted_ids, np.asarray(queries["user_id"]))
        indices[indices >= 0] = self.by_id[indices[indices >= 0]]
        return indices

    def target_columns(self, queries: pa.RecordBatch) -> np.ndarray:
        return find_indices(
            self.movie_ids, np.asarray(queries["targets"].flatten().field("movie_id"))
        )

    def star_matrix(self, queries: pa.RecordBatch) -> np.ndarray:
        rows, columns, is_match = find_list_indices(
            self.movie_ids, queries["movie_ids"]
        )
        stars = np.zeros((queries.num_rows, len(self.movie_ids)), np.uint8)
        stars[rows, columns] = flatten_list_values(queries["stars"])[is_match]
        return stars

    def overlay(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        users: np.ndarray,
        operation: np.ufunc,
    ) -> np.ndarray:
        """For each (row, user) pair, apply ``operation`` to the ``matrix`` row and the user's ratings, then sum."""
        entries = self.entries_of(users)
        lengths = self.lengths[users]
        cells = (rows * matrix.shape[1]).repeat(lengths)
        cells += self.columns.take(entries)
        totals = operation(matrix.take(cells), self.stars.take(entries)).cumsum(
            dtype=np.int64
        )[lengths.cumsum() - 1]
        return np.diff(totals, prepend=0)

    def movies_in_common(
        self, queries: pa.RecordBatch, neighbours: Neighbours
    ) -> np.ndarray:
        return self.overlay(
            self.star_matrix(queries),
            neighbours.questions(),
            neighbours.users,
            np.logical_and,
        )


class DotProductAccumulator(UserBlock):
    """Accumulates a query's dot products in an array of ``width`` users by scanning the raters of each of its movies.

    Dot products are small integers that usually fit in one byte, so even a movie rated by every user is cheap.
    """

    def __init__(self, profiles: pa.Table, width: int):
        super().__init__(profiles)
        self.width, self.dense = width, {}
        for column in np.flatnonzero(
            self.n_raters > DENSE_FRACTION * profiles.num_rows
        ).tolist():
            self.dense[column] = np.zeros(width, np.uint8)
            self.dense[column][self.raters[column]] = self.rater_stars[column]

    def _add_dense(self, dots: np.ndarray, ratings: list[tuple[int, int]]) -> None:
        """Add dense movies' products to ``dots``. Sums stay in uint8 while they fit, as upcasting dominates the cost."""
        for (first_column, first_star), *rest in batched(ratings, PRODUCTS_PER_BYTE):
            total = self.dense[first_column] * first_star
            for column, star in rest:
                total += self.dense[column] * star
            dots += total

    def dot_products(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield each query's dot products with all users in the block (0 for the query user) and its L2 norm."""
        rows, columns, is_match = find_list_indices(
            self.movie_ids, queries["movie_ids"]
        )
        columns = columns.tolist()
        stars = flatten_list_values(queries["stars"])[is_match].tolist()
        query_spans = row_slices(rows, queries.num_rows)
        for span, self_index, norm in zip(
            query_spans, self.own_positions(queries), _l2_norms(queries["stars"])
        ):
            dots = np.zeros(
                self.width, np.min_scalar_type(MAX_STARS * sum(stars[span]))
            )
            ratings = list(zip(columns[span], stars[span]))
            self._add_dense(
                dots,
                [(column, star) for column, star in ratings if column in self.dense],
            )
            for column, star in ratings:
                if column not in self.dense:
                    np.add.at(
                        dots,
                        self.raters[column],
                        np.multiply(self.rater_stars[column], star, dtype=dots.dtype),
                    )
            if self_index >= 0:
                dots[self_index] = 0
            yield dots, norm


class ExactNeighbourIndex(DotProductAccumulator):
    """Exact k-nearest-neighbour search for small k.

    The dot product array is viewed as a matrix whose columns are groups of users with similar norms. A group's maximum
    dot product gives lower and upper bounds on its highest similarity, so groups that cannot contain a neighbour are
    pruned.
    """

    def __init__(self, profiles: pa.Table):
        n_users = profiles.num_rows
        self.n_groups = -(-profiles.num_rows // GROUP_SIZE)
        groups = np.arange(n_users) % max(self.n_groups, 1)
        rows = np.empty(n_users, np.intp)
        rows[argsort_by_group(groups, self.n_groups)] = np.argsort(
            _block_norms(profiles)
        )
        super().__init__(profiles.take(rows), self.n_groups * GROUP_SIZE)

        self.group_members = np.arange(GROUP_SIZE)[:, None] * self.n_groups
        self.shortest, self.longest = np.full(self.n_groups, np.inf), np.zeros(
            self.n_groups
        )
        np.minimum.at(self.shortest, groups, self.norms)
        np.maximum.at(self.longest, groups, self.norms)

    def _best(
        self, users: np.ndarray, scores: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` indices into ``users`` and their similarities, which are ``scores / norm``."""
        indices = (scores > _top_k_threshold(scores, k, norm)).nonzero()[0]
        similarities = scores[indices] / norm
        order = np.lexsort(
            (self.user_ids[users[indices]], np.rint(similarities * -SCORE_SCALE))
        )[:k]
        return indices[order], similarities[order]

    def _nearest_of_all(
        self, dots: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        group_max = dots.reshape(GROUP_SIZE, self.n_groups).max(axis=0)
        threshold = _top_k_threshold(group_max / self.longest, k, norm)
        groups = (group_max > threshold * self.shortest).nonzero()[0]
        members = self.group_members + groups
        users = members[dots[members] > threshold * self.shortest[groups]]
        indices, similarities = self._best(
            users, dots[users] / self.norms[users], norm, k
        )
        return users[indices], similarities

    def nearest_users(self, queries: pa.RecordBatch, k: int) -> Neighbours:
        return Neighbours.of(
            self._nearest_of_all(dots, norm, k)
            for dots, norm in self.dot_products(queries)
        )

    @cached_property
    def _rater_norms(self) -> list[np.ndarray]:
        return [self.norms[raters] for raters in self.raters]

    def _nearest_raters_of(
        self, column: int, dots: np.ndarray, norm: float, k: int
    ) -> tuple[np.ndarray, ...]:
        if column < 0:
            return np.empty(0, np.intp), np.empty(0), np.empty(0)
        if column in self.dense and self.n_raters[column] > 4 * k * GROUP_SIZE:
            users, similarities = self._nearest_of_all(
                dots * (self.dense[column] > 0).view(np.uint8), norm, k
            )
            return users, similarities, self.dense[column][users]
        raters = self.raters[column]
        indices, similarities = self._best(
            raters, dots.take(raters) / self._rater_norms[column], norm, k
        )
        return raters[indices], similarities, self.rater_stars[column][indices]

    def nearest_raters(
        self, queries: pa.RecordBatch, k: int
    ) -> tuple[Neighbours, np.ndarray]:
        """Return the ``k`` nearest raters for each (query, target movie) pair, and their ratings of that movie."""
        columns = self.target_columns(queries).tolist()
        results = [
            self._nearest_raters_of(column, dots, norm, k)
            for span, (dots, norm) in zip(
                spans(list_lengths(queries["targets"])), self.dot_products(queries)
            )
            for column in columns[span]
        ]
        return Neighbours.of(result[:2] for result in results), np.concatenate(
            [result[2] for result in results]
        )


class ApproximateNeighbourIndex(UserBlock):
    """Approximate search that probes buckets keyed by an anchor movie, alone or paired with one of the query's movies."""

    def __init__(self, profiles: pa.Table):
        profiles = profiles.sort_by("user_id")
        super().__init__(profiles)
        anchors, partners = (
            encode(ids)
            for ids in map(np.asarray, pc.list_flatten(profiles["keys"]).flatten())
        )
        anchors, partners = (
            find_indices(self.movie_ids, ids)[codes]
            for ids, codes in (anchors, partners)
        )
        self.user_bits = len(self.user_ids).bit_length()
        postings = np.sort(
            ((anchors * len(self.movie_ids) + partners) << self.user_bits)
            + list_row_indices(profiles["keys"])
        )
        self.members = (postings & (1 << self.user_bits) - 1).astype(np.int32)
        self.list_starts = np.flatnonzero(
            np.diff(postings >> self.user_bits, prepend=-1)
        )
        self.keys = postings[self.list_starts] >> self.user_bits
        self.list_sizes = np.diff(self.list_starts, append=len(postings))

    def _candidates(
        self, queries: pa.RecordBatch, rows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return the distinct (query, user) candidate pairs as sorted, bit-packed integers, excluding self-matches."""
        rated_rows, rated_columns, _ = find_list_indices(
            self.movie_ids, queries["movie_ids"]
        )
        counts = np.bincount(rated_rows, minlength=queries.num_rows)[rows]
        partners = np.append(
            anchors,
            rated_columns[expand_ranges(np.searchsorted(rated_rows, rows), counts)],
        )
        buckets = find_indices(
            self.keys,
            np.append(anchors, anchors.repeat(counts)) * len(self.movie_ids) + partners,
        )
        rows = np.append(rows, rows.repeat(counts))[buckets >= 0]
        buckets = buckets[buckets >= 0]
        sizes = self.list_sizes[buckets]
        rows = rows.repeat(sizes)
        users = self.members[expand_ranges(self.list_starts[buckets], sizes)]
        pairs = np.sort(
            ((rows << self.user_bits) + users)[
                users != self.own_positions(queries)[rows]
            ]
        )
        return pairs[np.diff(pairs, prepend=-1) > 0]

    def _nearest(
        self, queries: pa.RecordBatch, rows: np.ndarray, anchors: np.ndarray, k: int
    ) -> Neighbours:
        pairs = self._candidates(queries, rows, anchors)
        user_mask = (1 << self.user_bits) - 1
        rows = pairs >> self.user_bits
        users = pairs & user_mask
        dots = self.overlay(self.star_matrix(queries), rows, users, np.multiply)
        similarities = dots / self.norms[users] / _l2_norms(queries["stars"])[rows]

        # Pack the sort key into one integer so that a single sort orders pairs by query, distance and user id.
        distances = (SCORE_SCALE - np.rint(similarities * SCORE_SCALE)).astype(np.int64)
        sorted_keys = np.sort(
            (((rows << int(SCORE_SCALE).bit_length()) + distances) << self.user_bits)
            + users
        )
        counts = np.minimum(np.bincount(rows[dots > 0], minlength=queries.num_rows), k)
        indices = expand_ranges(
            np.searchsorted(rows, np.arange(queries.num_rows)), counts
        )
        selected = np.searchsorted(
            pairs,
            (rows[indices] << self.user_bits) + (sorted_keys[indices] & user_mask),
        )
        return Neighbours(counts, users[selected], similarities[selected])

    def nearest_users(self, queries: pa.RecordBatch, k: int) -> Neighbours:
        return self._nearest(
            queries, *find_list_indices(self.movie_ids, queries["movie_ids"])[:2], k
        )

    def nearest_raters(
        self, queries: pa.RecordBatch, k: int
    ) -> tuple[Neighbours, np.ndarray]:
        """Approximate ``ExactNeighbourIndex.nearest_raters``, using each target movie as the anchor."""
        query_rows = list_row_indices(queries["targets"])
        targets = self.target_columns(queries)
        parts = []
        for start in range(0, len(targets), QUERIES_PER_STEP):
            rows = query_rows[start : start + QUERIES_PER_STEP]
            columns = targets[start : start + QUERIES_PER_STEP]
            neighbours = self._nearest(
                queries.take(rows),
                np.flatnonzero(columns >= 0),
                columns[columns >= 0],
                k,
            )
            is_target = np.equal.outer(columns, np.arange(len(self.movie_ids)))
            parts.append(
                (
                    *neighbours,
                    self.overlay(
                        is_target, neighbours.questions(), neighbours.users, np.multiply
                    ),
                )
            )
        *neighbours, stars = map(np.concatenate, zip(*parts))
        return Neighbours(*neighbours), stars
