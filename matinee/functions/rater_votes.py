"""Collect neighbour votes on candidate movies for a query, block by block within a task.

A vote is a rater's deviation (their rating minus their mean rating), weighted by their similarity to the query.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    top_k_indices,
    chunk_by_length,
    argsort_by_group,
    find_indices,
    expand_ranges,
    spans,
)
from matinee.functions.audience import DotProductAccumulator
from matinee.functions.ordering import SCORE_SCALE

# A grade is a similarity quantized to this many levels, rounded up. Level boundaries fall halfway between two
# nine-decimal values, so tied users get the same grade.
N_GRADES = 50_000
UNREACHABLE_GRADE = np.uint16(N_GRADES + 1)

# Chunk sizes small enough to fit in the CPU cache.
GRADES_PER_STEP = 1 << 14
VOTES_PER_STEP = 1 << 17

# A user's first ratings are read one at a time, and the rest in exponentially growing windows.
SINGLE_READS = 3
STAR_BITS = 3


class Votes(NamedTuple):
    """One entry per rater and movie. Within a movie, equally similar raters are ordered by ascending id."""

    movies: np.ndarray
    similarities: np.ndarray
    deviations: np.ndarray

    def nearest(self, k: int) -> "Votes":
        counts = np.bincount(self.movies)
        if counts.max(initial=0) <= k:
            return self
        order = top_k_indices(self.similarities, len(self.movies))
        order = order.take(argsort_by_group(self.movies.take(order), len(counts)))
        selected = order.take(
            expand_ranges(counts.cumsum() - counts, np.minimum(counts, k))
        )
        return Votes(*(values.take(selected) for values in self))


class TopKVoteCollector:
    """Keeps the votes of the ``k`` nearest raters per movie, from blocks ordered by user id.

    A later vote only counts if its similarity exceeds the movie's threshold in ``floors``.
    """

    def __init__(self, n_movies: int, k: int):
        self._n_movies = n_movies
        self.k = k
        self._size = 0
        self._parts = [Votes(np.empty(0, np.intp), np.empty(0), np.empty(0))]
        self.floors = np.zeros(n_movies)

    def add(self, votes: Votes) -> None:
        self._parts.append(votes)
        self._size += len(votes.movies)
        if self._size > 2 * self.k * self._n_movies:
            self._trim()

    def _trim(self) -> None:
        self._parts = [Votes(*map(np.concatenate, zip(*self._parts))).nearest(self.k)]
        movies, similarities, _ = self._parts[0]
        self._size, self.floors = len(movies), (
            np.bincount(movies, minlength=self._n_movies) == self.k
        ).astype(float)
        np.minimum.at(self.floors, movies, similarities)

    def counts(self) -> np.ndarray:
        self._trim()
        return np.bincount(self._parts[0].movies, minlength=self._n_movies)

    def offsets(self) -> np.ndarray:
        """Return the weighted mean vote per movie, or 0 for movies without votes."""
        self._trim()
        movies, weights, deviations = self._parts[0]
        total_weight, weighted_sum = (
            np.bincount(movies, terms, self._n_movies)
            for terms in (weights, weights * deviations)
        )
        return weighted_sum / np.where(total_weight > 0, total_weight, 1)


class CandidateRaters(DotProductAccumulator):
    """A block of users, ordered by id, indexed as raters of the candidate movies.

    ``candidates`` must be sorted in ascending order, and movies are referenced by their index in it.
    """

    def __init__(self, profiles: pa.Table, candidates: np.ndarray):
        super().__init__(profiles, profiles.num_rows)
        self.candidates, self.places = candidates, find_indices(
            candidates, self.movie_ids
        )
        columns = np.flatnonzero(self.places >= 0)
        self.n_voters, self.first_voters = np.zeros((2, len(candidates)), np.int64)
        self.n_voters[self.places[columns]] = self.n_raters[columns]
        self.first_voters[self.places[columns]] = (
            self.n_raters.cumsum() - self.n_raters
        )[columns]
        self._grades_per_dot = N_GRADES / self.norms

    def grades(self, dots: np.ndarray, norm: float) -> np.ndarray:
        """Return every user's grade (quantized similarity) for one query."""
        return self.round_up(dots, norm, N_GRADES, out=np.empty(self.width, np.uint16))

    def round_up(
        self, dots: np.ndarray, norm: float, n_levels: int, out: np.ndarray
    ) -> np.ndarray:
        """Quantize similarities like ``grades``, but to ``n_levels`` levels, which must divide ``N_GRADES``."""
        factor = n_levels / N_GRADES / norm
        rounding_offset = 1 - n_levels / SCORE_SCALE / 2
        for start in range(0, self.width, GRADES_PER_STEP):
            chunk = slice(start, start + GRADES_PER_STEP)
            levels = dots[chunk].astype(np.float64)
            levels *= self._grades_per_dot[chunk]
            levels *= factor
            levels += rounding_offset
            out[chunk] = levels
        return out

    @cached_property
    def _rater_scales(self) -> np.ndarray:
        """Dot-product-to-grade factors for ``all_raters``, inflated to cover float32 rounding error."""
        return (
            (self._grades_per_dot * (1 + 1e-6)).astype(np.float32).take(self.all_raters)
        )

    def votes(
        self,
        movie_indices: np.ndarray,
        thresholds: np.ndarray,
        dots: np.ndarray,
        norm: float,
    ) -> Iterator[Votes]:
        """Yield the exact votes at or above the grade ``thresholds``, numbering movies in ``movie_indices`` order."""
        for chunk in chunk_by_length(self.n_voters[movie_indices], VOTES_PER_STEP):
            starts = self.first_voters[movie_indices[chunk]]
            counts = self.n_voters[movie_indices[chunk]]
            rater_spans, ends = (
                list(map(slice, starts.tolist(), (starts + counts).tolist())),
                counts.cumsum(),
            )
            scaled_dots = np.concatenate(
                [self._rater_scales[span] for span in rater_spans]
            )
            scaled_dots *= np.concatenate(
                [dots[self.all_raters[span]] for span in rater_spans]
            )
            selected = np.flatnonzero(
                scaled_dots
                > (thresholds[chunk] * norm).astype(np.float32).repeat(counts)
            )
            movies = np.searchsorted(ends, selected, "right")
            entries = selected + (starts + counts - ends).take(movies)
            raters = self.all_raters.take(entries)
            stars = self.all_rater_stars.take(entries)
            similarities = dots.take(raters) / (self.norms.take(raters) * norm)
            yield Votes(
                movies + chunk.start, similarities, stars - self.means.take(raters)
            )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like ``take``, for indices known to be valid. Skipping the bounds check makes it a third faster."""
    return values.take(indices, mode="wrap")


class VoteScanner:
    """Finds a block's votes above a threshold while skipping most of the others.

    Candidates with the same value in ``groups`` share a threshold, and thresholds must be non-decreasing across groups.
    For the first ``n_rare`` groups, all raters are looked up in user order. The remaining ratings are stored per user
    and sorted by group, so a user's scan can stop at the first rating that fails its threshold.
    """

    def __init__(self, block: CandidateRaters, groups: np.ndarray, n_rare: int):
        # Each user's ratings end with a sentinel movie in an extra group whose threshold is unreachable.
        self._groups = np.append(groups, groups.max(initial=0) + 1)
        group_order = np.argsort(self._groups, kind="stable")
        ranks = np.argsort(group_order).take(block.places)
        n_rare_movies = np.count_nonzero(groups < n_rare)
        group_order = group_order.astype(np.min_scalar_type(len(groups)))
        rare_chunks = []
        common_chunks = []
        for users in chunk_by_length(block.lengths, VOTES_PER_STEP):
            raters, entry_ranks, stars = _sorted_user_ratings(
                block, users, ranks, len(groups)
            )
            movie_indices, deviations = _take_unchecked(
                group_order, entry_ranks
            ), stars - _take_unchecked(block.means, raters).astype(np.float32)
            rare_entries, common_entries = np.flatnonzero(
                entry_ranks < n_rare_movies
            ), np.flatnonzero(entry_ranks >= n_rare_movies)
            rare_chunks.append(
                [
                    _take_unchecked(values, rare_entries)
                    for values in (movie_indices, raters, deviations)
                ]
            )
            common_chunks.append(
                [
                    _take_unchecked(movie_indices, common_entries),
                    _take_unchecked(deviations, common_entries),
                    np.bincount(_take_unchecked(raters, common_entries) - users.start),
                ]
            )

        self._places, self._deviations, lengths = map(
            np.concatenate, zip(*common_chunks)
        )
        self._ends = lengths.cumsum() - 1
        self._starts = self._ends + 1 - lengths
        self._first_groups = self._groups.take(self._places.take(self._starts))

        movie_indices, raters, deviations = map(np.concatenate, zip(*rare_chunks))
        entry_groups = self._groups.take(movie_indices)
        self._rare = []
        order = argsort_by_group(entry_groups, n_rare)
        for group, span in enumerate(spans(np.bincount(entry_groups))):
            for start in range(span.start, span.stop, VOTES_PER_STEP):
                entries = order[start : min(start + VOTES_PER_STEP, span.stop)]
                self._rare.append(
                    (
                        group,
                        movie_indices.take(entries),
                        raters.take(entries),
                        deviations.take(entries),
                    )
                )

    def above(
        self, thresholds: np.ndarray, grades: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (groups, movie indices, grades, deviations) for votes above their group's threshold."""
        for group, movie_indices, raters, deviations in self._rare:
            vote_grades = _take_unchecked(grades, raters)
            selected = (vote_grades > thresholds[group]).nonzero()[0]
            yield np.intp(group), _take_unchecked(
                movie_indices, selected
            ), _take_unchecked(vote_grades, selected), _take_unchecked(
                deviations, selected
            )

        thresholds = np.append(thresholds[: self._groups[-1]], UNREACHABLE_GRADE)
        raters = np.flatnonzero(
            grades > _take_unchecked(thresholds, self._first_groups)
        )
        movie_thresholds = thresholds.take(self._groups)
        for start in range(0, len(raters), GRADES_PER_STEP):
            users = raters[start : start + GRADES_PER_STEP]
            for entries, movie_indices, vote_grades in self._filed_votes(
                users, _take_unchecked(grades, users), movie_thresholds
            ):
                yield _take_unchecked(
                    self._groups, movie_indices
                ), movie_indices, vote_grades, _take_unchecked(
                    self._deviations, entries
                )

    def _filed_votes(
        self, users: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (entries, movie indices, grades) for the votes of users that have at least one. Most have very few."""
        entries = _take_unchecked(self._starts, users)
        movie_indices = _take_unchecked(self._places, entries).astype(np.intp)
        for _ in range(SINGLE_READS):
            yield entries, movie_indices, grades
            entries = entries + 1
            movie_indices = _take_unchecked(self._places, entries).astype(np.intp)
            selected = (grades > _take_unchecked(thresholds, movie_indices)).nonzero()[
                0
            ]
            users, entries, movie_indices, grades = (
                _take_unchecked(values, selected)
                for values in (users, entries, movie_indices, grades)
            )

        ends = _take_unchecked(self._ends, users)
        window_size = SINGLE_READS
        while len(entries):
            window = np.minimum(entries + np.arange(window_size)[:, None], ends)
            movie_indices = _take_unchecked(self._places, window).astype(np.intp)
            is_vote = grades > _take_unchecked(thresholds, movie_indices)
            selected = np.flatnonzero(is_vote)
            yield _take_unchecked(window, selected), _take_unchecked(
                movie_indices, selected
            ), _take_unchecked(np.tile(grades, window_size), selected)
            selected = is_vote[-1].nonzero()[0]
            entries, ends, grades = (
                _take_unchecked(entries, selected) + window_size,
                _take_unchecked(ends, selected),
                _take_unchecked(grades, selected),
            )
            window_size = min(
                2 * window_size, VOTES_PER_STEP // (len(selected) + 1) + 1
            )


def _sorted_user_ratings(
    block: CandidateRaters, users: slice, ranks: np.ndarray, sentinel_rank: int
) -> tuple[np.ndarray, ...]:
    """Return the users' ratings as (users, movie ranks, stars), sorted in that order, with one sentinel per user."""
    lengths = block.lengths[users]
    start = block.starts[users.start]
    shift = sentinel_rank.bit_length() + STAR_BITS
    entries = slice(start, start + lengths.sum())
    dtype = np.min_scalar_type(len(lengths) << shift)
    user_keys = np.arange(len(lengths), dtype=dtype) << shift
    keys = (
        _take_unchecked((ranks << STAR_BITS).astype(dtype), block.columns[entries])
        + block.stars[entries]
    )
    keys = np.sort(
        np.append(
            user_keys.repeat(lengths) + keys, user_keys + (sentinel_rank << STAR_BITS)
        )
    ).astype(np.intp)
    entry_ranks = (keys & (1 << shift) - 1) >> STAR_BITS
    stars = (keys & (1 << STAR_BITS) - 1).astype(np.uint8)
    return (keys >> shift) + users.start, entry_ranks, stars
