"""Exact, batched top-N movie search for the case where all users fit in a single block.

Similarities are quantized (rounded up) to one-byte levels and stored in a rater-by-query matrix. Each movie's rows are
read once for all queries and processed with vectorized operations, which find a lower bound on the level of its nearest
raters and aggregate the votes at or above it. The movies with the best estimates are scored exactly first. The rest
are pruned unless their upper bound reaches the lowest score in that provisional top-N list.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import top_k_indices, find_list_indices, iter_batch_slices
from matinee.functions.list_search import OFFSET_MARGIN, UNSCORED
from matinee.functions.rater_votes import N_GRADES, TopKVoteCollector, CandidateRaters
from matinee.functions.stars import MAX_STARS, MIN_STARS

LEVELS = 250
GRADES_PER_LEVEL = N_GRADES // LEVELS

# Levels are computed per query, then transposed to user-major order in tiles that fit in the CPU cache.
QUERIES_PER_STRIP, USERS_PER_TILE = 64, 2048

# A chunk's rater count fits in one byte, unless a large neighbourhood size requires bigger chunks.
RATERS_PER_STEP, RATERS_PER_NEIGHBOUR = 255, 6

# For movies with more raters than this, rows are fetched twice instead of being cached.
KEPT_RATERS = 1 << 15

# Reference points for measuring vote shortfalls, in standard deviations from the movie's mean vote.
MARKS = np.array([-1.3, -0.5, 0.6], np.float32)

# Memory per (query, movie) pair for vote aggregates and the score. Each query also needs one byte per user.
BYTES_PER_POLL = 48


def _similarity_levels(block: CandidateRaters, queries: pa.RecordBatch) -> np.ndarray:
    levels = np.empty((block.width, len(queries)), np.uint8)
    buffer = np.empty((min(len(queries), QUERIES_PER_STRIP), block.width), np.uint8)
    for batch_index, batch in enumerate(iter_batch_slices(queries, QUERIES_PER_STRIP)):
        for row, (dots, norm) in zip(buffer, block.dot_products(batch)):
            block.round_up(dots, norm, LEVELS, out=row)
        columns = levels[:, batch_index * QUERIES_PER_STRIP :][:, : len(batch)]
        for start in range(0, block.width, USERS_PER_TILE):
            users = slice(start, start + USERS_PER_TILE)
            columns[users] = buffer[: len(batch), users].copy().T
    return levels


def _count_true(mask: np.ndarray) -> np.ndarray:
    return np.add.reduce(
        mask.view(np.uint8), axis=0, dtype=np.min_scalar_type(len(mask))
    )


def _guaranteed_levels(chunks: Iterable[np.ndarray], k: int) -> np.ndarray:
    """Return a level per query that at least ``k`` raters reach, or 1. Uses only the chunks' element-wise maxima."""
    chunks = iter(chunks)
    maxima = next(chunks).copy()
    for chunk in chunks:
        np.maximum(maxima[: len(chunk)], chunk, out=maxima[: len(chunk)])
    thresholds = np.zeros(maxima.shape[1], np.uint8)
    for bit in reversed(range(8 if len(maxima) >= k else 0)):
        thresholds |= (_count_true(maxima >= thresholds | 1 << bit) >= k).view(
            np.uint8
        ) << bit
    return np.maximum(thresholds, 1)


class VoteAggregates:
    """Vote counts and sums per movie and query, over raters at or above the threshold level ``sure``.

    Levels act as weights. ``sums`` holds total weight, weighted votes and weighted shortfalls below each of ``marks``.
    """

    def __init__(self, block: CandidateRaters, queries: pa.RecordBatch, k: int):
        self._k = k
        levels = _similarity_levels(block, queries)
        shape = (len(block.n_voters), len(queries))
        self.sure = np.ones(shape, np.uint8)
        self.counts = np.zeros(shape, np.int32)
        self.sums = np.zeros((shape[0], 2 + len(MARKS), shape[1]), np.float32)
        self.marks = np.zeros((len(MARKS), shape[0]), np.float32)
        self.worst = np.zeros(shape[0])
        for column in np.flatnonzero(block.places >= 0).tolist():
            deviations = block.rater_stars[column] - block.means.take(
                block.raters[column]
            )
            self._poll(
                block.places[column],
                levels,
                block.raters[column],
                deviations.astype(np.float32),
            )

    def _poll(
        self,
        movie_idx: int,
        levels: np.ndarray,
        raters: np.ndarray,
        deviations: np.ndarray,
    ) -> None:
        chunk_size = max(RATERS_PER_STEP, RATERS_PER_NEIGHBOUR * self._k)
        starts = range(0, len(raters), chunk_size)

        def fetch_chunks() -> Iterator[np.ndarray]:
            return (
                levels.take(raters[start : start + chunk_size], axis=0)
                for start in starts
            )

        get_chunks = (
            list(fetch_chunks()).copy if len(raters) <= KEPT_RATERS else fetch_chunks
        )
        self.sure[movie_idx] = thresholds = _guaranteed_levels(get_chunks(), self._k)
        self.marks[:, movie_idx], self.worst[movie_idx] = (
            deviations.mean() + deviations.std() * MARKS,
            deviations.min(),
        )
        shortfalls = np.maximum(self.marks[:, movie_idx, None] - deviations, 0)
        terms = np.vstack([deviations**0, deviations, shortfalls])
        counts = self.counts[movie_idx]
        sums = self.sums[movie_idx]
        for start, chunk in zip(starts, get_chunks()):
            meets_threshold = chunk >= thresholds
            counts += _count_true(meets_threshold)
            chunk *= meets_threshold.view(np.uint8)
            sums += terms[:, start : start + chunk_size] @ chunk.astype(np.float32)

    def estimates(self, row: int) -> np.ndarray:
        """Estimate each movie's offset from the mean rating of one query."""
        return self.sums[:, 1, row] / np.maximum(self.sums[:, 0, row], 1)

    def can_reach(self, row: int, offset: float) -> np.ndarray:
        """Return a mask of the movies that could score at least ``offset`` above one query's mean rating.

        This tests an upper bound on the weighted sum of (vote - offset), allowing for two sources of error. Votes
        outside the top k are dropped; they have the lowest weights, and their shortfall below any mark is at most
        that of all votes. Quantization also overstates each weight by up to one level.
        """
        sums = self.sums[..., row].T.astype(np.float64, "C")
        counts = self.counts[:, row]
        offset = offset - OFFSET_MARGIN
        weight = sums[0]
        total = sums[1]
        shortfalls = sums[2:]
        gaps = np.maximum(offset - self.marks, 0)
        n_nearest = np.minimum(counts, self._k)
        truncation_slack = (
            shortfalls + gaps * weight * (1 - n_nearest / np.maximum(counts, 1))
        ).min(axis=0)
        rounding_slack = (shortfalls + gaps * weight).min(axis=0) / self.sure[:, row]
        rounding_slack = np.minimum(
            rounding_slack, n_nearest * np.maximum(offset - self.worst, 0)
        )
        return (
            np.where(
                counts > 0,
                total - offset * weight + truncation_slack + rounding_slack,
                -offset,
            )
            >= 0
        )

    def floors(self, row: int, movie_indices: np.ndarray) -> np.ndarray:
        """Return an exclusive lower bound on the similarity grade of each given movie's nearest raters."""
        return (self.sure[movie_indices, row] - 1).astype(np.uint16) * GRADES_PER_LEVEL


def score_jointly(
    queries: pa.RecordBatch, block: CandidateRaters, k: int
) -> np.ndarray:
    """Return exact scores for at least each query's top ``list_length`` unseen movies, and ``UNSCORED`` elsewhere."""
    aggregates = VoteAggregates(block, queries, k)
    scores = np.full((len(queries), len(block.candidates)), UNSCORED)
    is_pending = np.ones(scores.shape, bool)
    movie_indices = np.arange(scores.shape[1])
    is_pending[find_list_indices(block.candidates, queries["seen_ids"])[:2]] = False
    means = np.asarray(queries["mean_rating"])
    lengths = queries["list_length"].to_pylist()

    def score_movies(
        row: int, movies: np.ndarray, dots: np.ndarray, norm: float
    ) -> None:
        movies = movies[is_pending[row, movies]]
        collector = TopKVoteCollector(len(movies), k)
        for votes in block.votes(movies, aggregates.floors(row, movies), dots, norm):
            collector.add(votes)
        scores[row, movies], is_pending[row, movies] = (
            np.clip(means[row] + collector.offsets(), MIN_STARS, MAX_STARS),
            False,
        )

    for row, (length, dots_and_norm) in enumerate(
        zip(lengths, block.dot_products(queries))
    ):
        estimates = np.clip(
            means[row] + aggregates.estimates(row), MIN_STARS, MAX_STARS
        )
        score_movies(
            row,
            top_k_indices(
                np.where(is_pending[row], estimates, UNSCORED), length + length // 2
            ),
            *dots_and_norm
        )

        # Clipping creates ties: any smaller id beats a cutoff at MIN_STARS, and only smaller ids can at MAX_STARS.
        cutoff_idx = top_k_indices(scores[row], length)[-1]
        cutoff_score = scores[row, cutoff_idx]
        wins_ties = movie_indices < cutoff_idx
        may_qualify = (
            aggregates.can_reach(row, cutoff_score - means[row])
            | (cutoff_score == MIN_STARS) & wins_ties
        )
        score_movies(
            row,
            np.flatnonzero(may_qualify & ((cutoff_score < MAX_STARS) | wins_ties)),
            *dots_and_norm
        )
    return scores
