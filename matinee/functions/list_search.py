"""Exact top-N movie search for user-based kNN, using score bounds to prune candidates.

Finding a movie's k nearest raters requires a sort, but bounding its score does not. Each movie gets a series of
similarity thresholds around the expected similarity of its k-th nearest rater. Only raters above the lowest threshold
are aggregated, bucketed into bands between consecutive thresholds. Band statistics accumulate across blocks. The top
bands that together hold at most k raters are fully within the k nearest, and the remaining votes come from the next
band, which gives a lower and an upper bound on the score. Exact scores are then computed only for movies whose upper
bound reaches the N-th best lower bound.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    top_k_indices,
    find_list_indices,
    iter_batch_slices,
    spans,
)
from matinee.functions.rater_votes import (
    N_GRADES,
    TopKVoteCollector,
    CandidateRaters,
    VoteScanner,
)
from matinee.functions.stars import MAX_STARS, MIN_STARS

# Each call starts a new scan over all user blocks, ordered by user id.
BlockScan = Callable[[], Iterable[CandidateRaters]]

UNSCORED = -1.0
VOTES_PER_SWEEP = 2_000_000

# Target rater counts above the highest and lowest thresholds, as multiples of k. Thresholds use bins of 2**5 grades.
RATERS_ABOVE_FLOORS = np.array([0.15, 2.0])
N_FLOORS, FLOOR_BITS = 12, 5
N_STEPS = (N_GRADES >> FLOOR_BITS) + 1
GAUGED_USERS = 8192

# Above this many raters per neighbour, a movie's threshold range widens each time its rater count doubles.
POPULAR_RATERS, STRETCH_PER_DOUBLING = 32, 0.2

# Initial band statistics: vote count, weight sum, weighted deviation sum, minimum deviation and maximum deviation.
EMPTY_TALLY = np.array(
    [0, 0, 0, MAX_STARS - MIN_STARS, MIN_STARS - MAX_STARS], np.float32
)
BYTES_PER_CELL = N_FLOORS * EMPTY_TALLY.nbytes

# Reading one vote from a user's profile costs about as much as this many rater lookups by movie.
LOOKUPS_PER_READ = 10

# Safety margin added to the bounds, well above the float32 rounding error.
OFFSET_MARGIN = 1e-3


class CandidateMovies:
    """Candidate movies, built from rows of ``movie_id`` with ``n_raters`` and ``best_deviation`` over all users.

    Movies with similar rater counts fall into the same bucket of ``sizes`` and share their thresholds.
    """

    def __init__(self, movies: pa.Table, k: int):
        movies, self.k = movies.sort_by("movie_id"), k
        self.ids = np.asarray(movies["movie_id"])
        self.n_raters = np.asarray(movies["n_raters"])
        self.best = np.asarray(movies["best_deviation"])
        rounded_counts = np.exp2(np.rint(4 * np.log2(np.maximum(self.n_raters, 1))) / 4)
        self.sizes, self.size_of_movie = np.unique(rounded_counts, return_inverse=True)

    def shares_above_floors(self) -> np.ndarray:
        """Return the target fraction of raters above each threshold, indexed by size bucket and threshold.

        Missing the k-th rater forces a scan of all raters, so popular movies get a wider threshold range.
        """
        exponents = (
            1
            + np.log2(np.maximum(self.sizes / (POPULAR_RATERS * self.k), 1))
            * STRETCH_PER_DOUBLING
        )
        target_counts = (
            self.k * np.geomspace(*RATERS_ABOVE_FLOORS, N_FLOORS) ** exponents[:, None]
        )
        return np.minimum(target_counts / self.sizes[:, None], 1)

    def n_rare_sizes(self) -> int:
        """Count the size buckets whose thresholds are so low that looking up all their raters is cheaper."""
        return np.count_nonzero(
            self.shares_above_floors()[:, -1] * LOOKUPS_PER_READ > 1
        )


def _estimate_grade_quantiles(
    block: CandidateRaters,
    dots: np.ndarray,
    mean: float,
    grades: np.ndarray,
    fractions: np.ndarray,
) -> np.ndarray:
    """Estimate the grade bins at or above which the given fractions of a block's votes lie.

    The estimate uses the most similar users plus a sample of the rest, and affects only run time, not correctness.
    Ratings of movies that the query user has rated are not votes; their count is approximated from the dot product.
    """
    stride = len(grades) // GAUGED_USERS + 1
    sample = grades[::stride]
    cutoff = np.sort(sample)[-len(sample) // stride]
    nearest_users = np.flatnonzero(grades > cutoff)
    sampled_users = np.flatnonzero(sample <= cutoff) * stride
    users = np.append(nearest_users, sampled_users)
    n_shared = np.rint(dots.take(users) / (mean * block.means.take(users)))
    n_votes = np.maximum(block.lengths.take(users) - np.maximum(n_shared, 1), 0)
    n_votes[len(nearest_users) :] *= stride
    cumulative_votes = np.bincount(
        grades.take(users) >> FLOOR_BITS, n_votes, N_STEPS
    ).cumsum()
    bins = np.searchsorted(cumulative_votes, (1 - fractions) * cumulative_votes[-1])
    # Many users may tie at a threshold. Ties count as above it, except at the highest one, which must exclude them.
    bins[:, 0] += 1
    return bins


def _steps_to_thresholds(bins: np.ndarray) -> np.ndarray:
    return np.maximum((bins << FLOOR_BITS) - 1, 0).astype(np.uint16)


class ScoreBounds:
    """Lower (``lowest``) and upper (``highest``) bounds on the score offset for each query and movie.

    Bounds are derived from band statistics, with weights measured in grades. For each query and movie, ``sure_floors``
    holds a grade that all of the movie's nearest raters are guaranteed to exceed.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        candidates: CandidateMovies,
        scan_blocks: BlockScan,
    ):
        self._candidates = candidates
        shape = (queries.num_rows, len(candidates.ids))
        self._steps = np.zeros(
            (queries.num_rows, len(candidates.sizes), N_FLOORS), np.intp
        )
        band_stats = np.empty(
            (queries.num_rows, len(EMPTY_TALLY), N_FLOORS * shape[1]), np.float32
        )
        band_stats[:], has_thresholds = EMPTY_TALLY[:, None], False
        for block in scan_blocks():
            self._tally(block, queries, band_stats, has_thresholds)
            has_thresholds = True
            del block

        (self.lowest, self.highest), self.sure_floors = np.empty(
            (2, *shape), np.float32
        ), np.empty(shape, np.uint16)
        for row, query_stats in enumerate(band_stats):
            self._bound(row, *query_stats.reshape(len(EMPTY_TALLY), N_FLOORS, -1))

    def _tally(
        self,
        block: CandidateRaters,
        queries: pa.RecordBatch,
        band_stats: np.ndarray,
        has_thresholds: bool,
    ) -> None:
        buckets = self._candidates.size_of_movie
        fractions = self._candidates.shares_above_floors()
        scanner = VoteScanner(block, buckets, self._candidates.n_rare_sizes())
        means = np.asarray(queries["mean_rating"])
        band_offsets = np.tile(np.arange(N_FLOORS)[::-1] * len(buckets), len(fractions))
        for query_stats, bins, mean, (dots, norm) in zip(
            band_stats, self._steps, means, block.dot_products(queries)
        ):
            grades = block.grades(dots, norm)
            if not has_thresholds:
                bins[:] = _estimate_grade_quantiles(
                    block, dots, mean, grades, fractions
                )
            band_offset_by_bin = band_offsets.repeat(
                np.diff(bins[:, -2::-1], prepend=0, append=N_STEPS).ravel()
            )
            counts, weights, weighted_sums, min_dev, max_dev = query_stats
            for bucket, movie_indices, vote_grades, deviations in scanner.above(
                _steps_to_thresholds(bins[:, -1]), grades
            ):
                cells = band_offset_by_bin.take(
                    bucket * N_STEPS + (vote_grades >> FLOOR_BITS)
                )
                cells += movie_indices
                vote_grades = vote_grades.astype(np.float32)
                np.add.at(counts, cells, np.float32(1))
                np.add.at(weights, cells, vote_grades)
                np.add.at(weighted_sums, cells, vote_grades * deviations)
                np.minimum.at(min_dev, cells, deviations)
                np.maximum.at(max_dev, cells, deviations)

    def _bound(self, row: int, counts: np.ndarray, *stats: np.ndarray) -> None:
        candidates, (weights, weighted_sums, min_dev, max_dev) = self._candidates, stats
        is_within_top_k = np.tri(N_FLOORS, dtype=np.float32) @ counts < candidates.k
        n_known, known_weight, known_sum = (
            (sums * is_within_top_k).sum(axis=0)
            for sums in (counts, weights, weighted_sums)
        )
        n_missing = np.maximum(
            np.minimum(candidates.n_raters, candidates.k) - n_known, 0
        )

        # Find the band containing the k-th rater. Any raters that were not aggregated lie beyond the last band.
        band = is_within_top_k.sum(axis=0)
        buckets = candidates.size_of_movie
        movie_indices = np.arange(len(candidates.ids))
        edges = np.zeros((len(candidates.sizes), N_FLOORS + 2))
        edges[:, 0], edges[:, 1:-1] = N_GRADES, _steps_to_thresholds(self._steps[row])
        has_stats = band < N_FLOORS
        clipped_band = np.minimum(band, N_FLOORS - 1)
        min_dev = np.where(
            has_stats, min_dev[clipped_band, movie_indices], MIN_STARS - MAX_STARS
        )
        max_dev = np.where(
            has_stats, max_dev[clipped_band, movie_indices], candidates.best
        )
        self.sure_floors[row] = edges[buckets, band + 1]
        missing_weight = n_missing * np.stack(
            [self.sure_floors[row], edges[buckets, band]]
        )

        # A grade overestimates a weight by less than one, so the error per vote is less than the deviation range.
        total_weight = np.maximum(known_weight + missing_weight, 1)
        rounding_error = (
            (n_known + n_missing * (missing_weight[1] > 0))
            * 2
            * (MAX_STARS - MIN_STARS)
            / total_weight[0]
        )
        lower = ((known_sum + missing_weight * min_dev) / total_weight).min(axis=0)
        upper = ((known_sum + missing_weight * max_dev) / total_weight).max(axis=0)

        # Tighten the bounds: missing votes = full band - excluded votes. Only small bands have precise enough sums.
        is_small_band = has_stats & (
            counts[clipped_band, movie_indices] <= candidates.k
        )
        sum_with_band = known_sum + weighted_sums[clipped_band, movie_indices]
        excluded_weight = weights[clipped_band, movie_indices] - missing_weight
        np.maximum(
            lower,
            ((sum_with_band - excluded_weight * max_dev) / total_weight).min(axis=0),
            out=lower,
            where=is_small_band,
        )
        np.minimum(
            upper,
            ((sum_with_band - excluded_weight * min_dev) / total_weight).max(axis=0),
            out=upper,
            where=is_small_band,
        )
        self.lowest[row] = lower - rounding_error - OFFSET_MARGIN
        self.highest[row] = (
            np.minimum(upper + rounding_error, np.maximum(candidates.best, 0))
            + OFFSET_MARGIN
        )

    def can_reach(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the movies whose upper bound is at least each query's offset from its mean rating."""
        return self.highest >= offsets[:, None]


def compute_exact_offsets(
    queries: pa.RecordBatch,
    mask: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    scan_blocks: BlockScan,
) -> np.ndarray:
    """Return the weighted mean vote of the ``k`` nearest raters for each (query, movie) in ``mask``, row-major."""
    active_rows = np.flatnonzero(mask.any(axis=1))
    offsets = [np.empty(0)]
    scan_ids = (mask[active_rows].sum(axis=1) * k).cumsum() // VOTES_PER_SWEEP
    for rows in (
        active_rows[span] for span in spans(np.unique(scan_ids, return_counts=True)[1])
    ):
        movie_indices, query_batch = [
            np.flatnonzero(mask[row]) for row in rows
        ], queries.take(rows)
        collectors = [TopKVoteCollector(len(movies), k) for movies in movie_indices]
        for block in scan_blocks():
            for (dots, norm), collector, row, movies in zip(
                block.dot_products(query_batch), collectors, rows, movie_indices
            ):
                min_grades = np.maximum(
                    thresholds[row, movies], collector.floors * N_GRADES - 1
                ).astype(np.uint16)
                for votes in block.votes(movies, min_grades, dots, norm):
                    collector.add(votes)
            del block
        offsets += [collector.offsets() for collector in collectors]
    return np.concatenate(offsets)


def _prune_candidates(
    queries: pa.RecordBatch, candidates: CandidateMovies, scan_blocks: BlockScan
) -> tuple[np.ndarray, np.ndarray]:
    """Return a query-by-movie mask of the movies that may be in the top N, and the matching ``sure_floors``."""
    bounds = ScoreBounds(queries, candidates, scan_blocks)
    movie_indices = np.arange(len(candidates.ids))
    means = np.asarray(queries["mean_rating"])[:, None]
    lengths = np.asarray(queries["list_length"], np.int64)
    lengths = np.minimum(lengths, len(movie_indices))
    seen = find_list_indices(candidates.ids, queries["seen_ids"])[:2]
    min_scores = np.clip(means + bounds.lowest, MIN_STARS, MAX_STARS)
    min_scores[seen] = UNSCORED

    # Clipped scores tie at both ends of the rating scale, so at such a cutoff only smaller ids can enter the top N.
    cutoff_indices = np.take_along_axis(
        top_k_indices(min_scores, int(lengths.max())), lengths[:, None] - 1, axis=1
    )
    cutoff_scores = np.take_along_axis(min_scores, cutoff_indices, axis=1)
    is_candidate = bounds.can_reach((cutoff_scores - means)[:, 0]) | (
        cutoff_scores < MIN_STARS
    )
    is_candidate |= (cutoff_scores == MIN_STARS) & (movie_indices <= cutoff_indices)
    is_candidate &= (cutoff_scores < MAX_STARS) | (movie_indices <= cutoff_indices)
    is_candidate[seen] = False
    return is_candidate, bounds.sure_floors


def score_top_candidates(
    queries: pa.RecordBatch,
    candidates: CandidateMovies,
    scan_blocks: BlockScan,
    n_groups: int = 1,
) -> np.ndarray:
    """Return a query-by-movie matrix with exact scores for at least the top ``list_length`` unseen movies.

    All other cells are ``UNSCORED``. Band statistics need far more memory than scores, so the queries can be split
    into ``n_groups`` for pruning, with one scan per group.
    """
    pruned_groups = (
        _prune_candidates(group, candidates, scan_blocks)
        for group in iter_batch_slices(queries, -(-queries.num_rows // n_groups))
    )
    mask, thresholds = map(np.concatenate, zip(*pruned_groups))
    offsets = compute_exact_offsets(
        queries, mask, thresholds, candidates.k, scan_blocks
    )
    scores = np.full(mask.shape, UNSCORED)
    scores[mask] = np.clip(
        np.asarray(queries["mean_rating"])[mask.nonzero()[0]] + offsets,
        MIN_STARS,
        MAX_STARS,
    )
    return scores
