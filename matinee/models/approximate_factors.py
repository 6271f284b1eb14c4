"""Approximate top-k recommendations from the factor model, pruning most of the catalogue for most users.

A movie's score is at most its bias plus the product of the movie and user factor norms, with equality only if the two
vectors point in the same direction. Movies are sorted by this upper bound, and each user is first scored against a
shortlist from the top. The remaining movies are scored only if, under an assumed maximum cosine similarity, one of them
could still enter the user's top k.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.functions.arrays import top_k_indices, find_list_indices
from matinee.functions.ordering import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    top_k_per_group,
)
from matinee.models.factors import FactorModel, build_user_vectors
from matinee.operators.ranker import (
    CELLS_PER_STEP,
    EXCLUDED_SCORE,
    build_candidate_blocks,
)

# Assumed maximum cosine similarity between a user and a pruned movie; 1 makes the results exact.
ALIGNMENT = 0.5
INITIAL_SHORTLIST_SIZE = 256
SHORTLIST_GROWTH_FACTOR = 4
RECOMMENDATIONS_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"


def _score_upper_bound(movies: np.ndarray, scaled_norms: np.ndarray) -> np.ndarray:
    """Return a per-user upper bound on ``bias + scaled_norm * movie_norm`` over the given movie columns.

    The maximum is convex in the user's scaled norm, so linear interpolation on a coarse grid never underestimates it.
    """
    grid = np.arange(0, scaled_norms.max() + 0.1, 0.1)
    return np.interp(
        scaled_norms,
        grid,
        (movies[-1] + np.outer(grid, np.linalg.norm(movies[:-2], axis=0))).max(axis=1),
    )


def _top_k_unseen(
    movie_ids: np.ndarray,
    movies: np.ndarray,
    user_vectors: np.ndarray,
    seen_ids: pa.Array,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each user's top ``k`` among the given movies; seen movies get ``EXCLUDED_SCORE``."""
    chunk_size = CELLS_PER_STEP // (len(movie_ids) + 1) + 1
    results = []
    for start in range(0, len(user_vectors), chunk_size):
        scores = user_vectors[start : start + chunk_size] @ movies
        scores[find_list_indices(movie_ids, seen_ids.slice(start, chunk_size))[:2]] = (
            EXCLUDED_SCORE
        )
        top_indices = top_k_indices(scores, k)
        results.append(
            (movie_ids[top_indices], np.take_along_axis(scores, top_indices, axis=1))
        )
    return tuple(map(np.concatenate, zip(*results)))


def _recommend_with_pruning(
    block: SimpleNamespace, users: pa.RecordBatch, k: int, alignment: float
) -> Iterator[pa.RecordBatch]:
    movies = block.models["factor_score"]
    order_by_bound = np.argsort(
        -movies[-1] - alignment * np.linalg.norm(movies[:-2], axis=0), kind="stable"
    )
    shortlist_size = max(INITIAL_SHORTLIST_SIZE, k)
    while users.num_rows:
        shortlist = np.sort(order_by_bound[:shortlist_size])
        pruned = order_by_bound[shortlist_size:]
        user_vectors = build_user_vectors(users, n_factors=len(movies) - 2)
        ids, scores = _top_k_unseen(
            block.movie_ids[shortlist],
            movies[:, shortlist],
            user_vectors,
            users["seen_ids"],
            k,
        )
        is_final = np.ones(users.num_rows, bool)
        if len(pruned):
            scaled_norms = alignment * np.linalg.norm(user_vectors[:, :-2], axis=1)
            is_final = scores[:, -1] > user_vectors[:, -2] + _score_upper_bound(
                movies[:, pruned], scaled_norms
            )
        rows, positions = np.nonzero(is_final[:, None] & (scores > EXCLUDED_SCORE))
        yield pa.record_batch(
            {
                "user_id": users["user_id"].take(rows),
                "rank": (positions + 1).astype(np.int32),
                "movie_id": ids[rows, positions],
                "score": scores[rows, positions],
            }
        )
        users = users.filter(~is_final)
        shortlist_size = shortlist_size * SHORTLIST_GROWTH_FACTOR


def recommend_approximately(
    model: FactorModel,
    users: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_TOP_K,
    alignment: float = ALIGNMENT,
) -> DataFrame:
    """Return the approximate top ``k`` candidates per ``user_id``, excluding ``seen_ids``. The scores are exact."""
    blocks = build_candidate_blocks(
        candidates.select("movie_id"),
        candidates.count(),
        {"factor_score": model.scorer()},
    )
    queries = users.select("user_id", "seen_ids").join(
        model.user_terms(), "user_id", "left"
    )
    recs = blocks.apply(
        queries,
        ["user_id"],
        partial(_recommend_with_pruning, k=k, alignment=alignment),
        RECOMMENDATIONS_SCHEMA,
    )
    return (
        recs
        if blocks.count == 1
        else top_k_per_group(recs, ["user_id"], order_by_score_desc(), k)
    )
