"""Top-k recommendations from the user neighbourhood model, using one Spark plan for any number of users.

Each list depends on the nearest raters of every candidate movie, which is far too much data to shuffle, so only the
queries are distributed. Each task holds a bounded batch of queries, scans the stored audience index one block at a
time, and emits only the final lists. Identical profiles are deduplicated and scored once. A single-block index stays
in task memory, which allows a faster batched search.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import top_k_indices, iter_batch_slices
from matinee.functions.joint_search import BYTES_PER_POLL, score_jointly
from matinee.functions.list_search import (
    BYTES_PER_CELL,
    UNSCORED,
    CandidateMovies,
    score_top_candidates,
)
from matinee.functions.ordering import order_by_score_desc, top_k_per_group
from matinee.functions.rater_votes import CandidateRaters
from matinee.limits import BLOCK_BYTES
from matinee.operators.audience_index import AudienceIndex, BlockReader
from matinee.operators.partitioning import index_sequence
from matinee.operators.tiles import visit_blocks
from matinee.sources.scratch import materialize

LISTS = "profile string, list_length int, rank int, movie_id bigint, score double"

# Bounds on queries per scan. The catalogue is split into groups if a task could not otherwise hold the minimum.
FEWEST_QUERIES, MOST_QUERIES = 8, 512
SWEEPS_PER_TASK = 8

# Number of query groups whose shortlisted candidates are scored together.
TALLIES_PER_SCORING = 4


def _lists(
    queries: pa.RecordBatch, movie_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    lengths = np.asarray(queries["list_length"])
    top_indices = top_k_indices(scores, int(lengths.max()))
    scores = np.take_along_axis(scores, top_indices, axis=1)
    rows, positions = np.nonzero(
        (np.arange(top_indices.shape[1]) < lengths[:, None]) & (scores > UNSCORED)
    )
    ranked_columns = {
        "rank": (positions + 1).astype(np.int32),
        "movie_id": movie_ids[top_indices[rows, positions]],
    }
    query_columns = {
        name: queries[name].take(rows) for name in ("profile", "list_length")
    }
    return pa.record_batch(
        {**query_columns, **ranked_columns, "score": scores[rows, positions]}
    )


def _search_one_block(
    candidates: CandidateMovies, queries: pa.Table, read: BlockReader, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    (block,) = map(partial(CandidateRaters, candidates=candidates.ids), read())
    max_queries = min(
        most_bytes // (block.width + len(candidates.ids) * BYTES_PER_POLL) + 1,
        MOST_QUERIES,
    )
    n_chunks = -(-queries.num_rows // max_queries)
    for batch in queries.combine_chunks().to_batches():
        for chunk in iter_batch_slices(batch, -(-queries.num_rows // n_chunks)):
            yield _lists(
                chunk, candidates.ids, score_jointly(chunk, block, candidates.k)
            )


def _search(
    candidates: CandidateMovies, queries: pa.Table, read: BlockReader, most_queries: int
) -> Iterator[pa.RecordBatch]:
    def scan_blocks() -> Iterator[CandidateRaters]:
        return map(partial(CandidateRaters, candidates=candidates.ids), read())

    n_chunks = -(-queries.num_rows // (most_queries * TALLIES_PER_SCORING))
    for batch in queries.combine_chunks().to_batches():
        for chunk in iter_batch_slices(batch, -(-queries.num_rows // n_chunks)):
            n_groups = -(-chunk.num_rows // most_queries)
            yield _lists(
                chunk,
                candidates.ids,
                score_top_candidates(chunk, candidates, scan_blocks, n_groups),
            )


def user_neighbourhood_lists(
    users: DataFrame,
    keys: list[str],
    k: Column,
    candidates: DataFrame,
    audience_index: AudienceIndex,
    size: int,
) -> DataFrame:
    """Return the top ``k`` unseen candidates for each row of ``users``, scored by their ``size`` nearest raters.

    A user's ``seen_ids`` are excluded and must include every movie that the index holds for that user.
    """
    spark = users.sparkSession
    digest = F.md5(F.to_json(F.struct("movie_ids", "stars", "seen_ids")))
    requests = users.withColumns(
        {"profile": digest, "list_length": k.cast("int")}
    ).where("list_length > 0")
    by_profile = requests.groupBy(
        "profile", "movie_ids", "stars", "mean_rating", "seen_ids"
    )
    queries = materialize(
        by_profile.agg(
            F.min("user_id").alias("user_id"), F.max("list_length").alias("list_length")
        )
    )

    n_movies = candidates.count()
    n_groups = BLOCK_BYTES.pieces(spark, FEWEST_QUERIES * n_movies * BYTES_PER_CELL)
    queries_per_scan = min(
        BLOCK_BYTES.value(spark) * n_groups // (n_movies * BYTES_PER_CELL + 1) + 1,
        MOST_QUERIES,
    )
    movies = candidates.select(
        "movie_id", F.pmod(F.hash("movie_id"), F.lit(n_groups)).alias("block")
    )
    read, search = audience_index.reader, partial(
        _search, most_queries=queries_per_scan
    )
    if audience_index.is_one_block and audience_index.n_ratings:
        search = partial(_search_one_block, most_bytes=BLOCK_BYTES.value(spark))
    lists = visit_blocks(
        movies.join(audience_index.movies, "movie_id", "left").fillna(0),
        queries.withColumn("block", F.explode(index_sequence(n_groups))),
        F.lit(1),
        SWEEPS_PER_TASK * MOST_QUERIES,
        lambda movie_group, group_queries: search(
            CandidateMovies(movie_group, size), group_queries, read
        ),
        LISTS,
    )
    if n_groups > 1:
        lists = top_k_per_group(
            lists, ["profile"], order_by_score_desc(), F.col("list_length")
        )
    recommendations = requests.join(
        lists.drop("list_length").hint("merge"), "profile"
    ).where("rank <= list_length")
    return recommendations.select(*keys, "rank", "movie_id", "score")
