"""Nearest-neighbour search over users by cosine similarity.

Almost all users rated the most popular movies, so almost all pairs have non-zero similarity and a pairwise table is
too large to build. Instead, users are partitioned into blocks that tasks search in memory. Each query emits only its
top neighbours per block, and Spark merges the results across blocks. ``rater_index`` lets a query skip most blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    list_row_indices,
    iter_batch_slices,
    expand_ranges,
    spans,
)
from matinee.functions.audience import (
    QUERIES_PER_STEP,
    ExactNeighbourIndex,
    ApproximateNeighbourIndex,
)
from matinee.functions.list_merge import MergedNeighbours, merge_neighbour_lists
from matinee.functions.ordering import top_k_per_group
from matinee.limits import SHARD_RATINGS
from matinee.operators.blocks import Blocks, Kernel, Schema
from matinee.operators.partitioning import bucket
from matinee.schemas import extend_schema

SearchBlock = ExactNeighbourIndex | ApproximateNeighbourIndex

USER_NEIGHBOURS_SCHEMA = (
    "user_id bigint, rank int, neighbour_id bigint, similarity double, support bigint"
)
NEIGHBOUR_COLUMNS = ["neighbour_id", "similarity", "support"]
NEIGHBOUR_LISTS_SCHEMA = "user_id bigint, neighbour_id array<bigint>, similarity array<double>, support array<bigint>"
RATER_LISTS_SCHEMA = (
    "neighbour_id array<bigint>, similarity array<double>, deviation array<double>"
)
OFFSETS_SCHEMA = "n_neighbours int, offset double"


def cap_duplicate_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Drop duplicate profiles that cannot be among any user's ``k`` nearest neighbours.

    Identical profiles tie, and ties are broken by the smaller id, so only the first k + 1 copies can be selected.
    """
    return top_k_per_group(
        profiles, ["movie_ids", "stars"], [F.col("user_id")], k + 1
    ).drop("rank")


def build_audience_blocks(profiles: DataFrame, n_ratings: int) -> Blocks:
    """Partition profiles into blocks for exact search. They grow with the data, so are shuffled, never broadcast."""
    n_blocks = SHARD_RATINGS.pieces(profiles.sparkSession, n_ratings)
    return Blocks(
        {"users": profiles},
        n_blocks,
        bucket(n_blocks, "user_id"),
        lambda tables: ExactNeighbourIndex(tables["users"]),
    )


def in_steps(
    search: Callable[[SearchBlock, pa.RecordBatch, int], pa.RecordBatch], k: int
) -> Kernel:
    return lambda block, batch: (
        search(block, queries, k)
        for queries in iter_batch_slices(batch, QUERIES_PER_STEP)
    )


def neighbour_rows(
    block: SearchBlock, queries: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours in the block, one row per neighbour.

    Identical profiles must be adjacent. They share one search for k + 1 neighbours, and self-matches are then removed.
    If the queries have a ``floor`` column, only neighbours with a similarity above it are returned.
    """
    profile_codes = queries["profile"].dictionary_encode().indices.to_numpy()
    for chunk in spans(np.bincount(profile_codes // QUERIES_PER_STEP)):
        _, first_indices, inverse = np.unique(
            profile_codes[chunk], return_index=True, return_inverse=True
        )
        distinct_queries = queries[chunk].drop_columns("user_id").take(first_indices)
        matches = block.nearest_users(distinct_queries, k + 1)
        counts = matches.counts[inverse]
        match_indices = expand_ranges(
            (matches.counts.cumsum() - matches.counts)[inverse], counts
        )
        rows = np.arange(len(inverse)).repeat(counts)
        user_ids = np.asarray(queries["user_id"][chunk])
        keep_mask = block.user_ids[matches.users[match_indices]] != user_ids[rows]
        if "floor" in queries.column_names:
            keep_mask &= (
                matches.similarities[match_indices]
                > np.asarray(queries["floor"][chunk])[rows]
            )
        rows = rows[keep_mask]
        match_indices = match_indices[keep_mask]
        ranks = (
            np.arange(1, len(rows) + 1)
            - np.searchsorted(rows, np.arange(len(inverse)))[rows]
        )
        neighbours = {
            "user_id": user_ids[rows],
            "rank": ranks.astype(np.int32),
            "neighbour_id": block.user_ids[matches.users[match_indices]],
            "similarity": np.minimum(matches.similarities[match_indices], 1.0),
            "support": block.movies_in_common(distinct_queries, matches)[match_indices],
        }
        yield pa.record_batch(neighbours).filter(ranks <= k)


def neighbour_lists(
    block: SearchBlock, queries: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Collect ``neighbour_rows`` into one row of arrays per user, omitting users without neighbours."""
    for batch in neighbour_rows(block, queries, k):
        starts = np.flatnonzero(np.asarray(batch["rank"]) == 1)
        collect_per_user = partial(
            pa.ListArray.from_arrays, np.append(starts, batch.num_rows).astype(np.int32)
        )
        list_columns = {
            name: collect_per_user(batch[name]) for name in NEIGHBOUR_COLUMNS
        }
        yield pa.record_batch(
            {"user_id": batch["user_id"].take(starts), **list_columns}
        )


def _to_ranked_table(nearest: MergedNeighbours) -> pa.Table:
    ranks = expand_ranges(np.ones_like(nearest.counts), nearest.counts).astype(np.int32)
    columns = {name: nearest.values(name) for name in NEIGHBOUR_COLUMNS}
    return pa.table(
        {
            "user_id": nearest.keys["user_id"].take(nearest.questions()),
            "rank": ranks,
            **columns,
        }
    )


def merged_neighbours(lists: DataFrame, k: int) -> DataFrame:
    """Merge the possibly overlapping ``neighbour_lists`` of several blocks into the ``k`` nearest per user."""
    return _merged(lists, ["user_id"], k, _to_ranked_table, USER_NEIGHBOURS_SCHEMA)


def with_profile_digest(queries: DataFrame) -> DataFrame:
    return queries.withColumn(
        "profile", F.unhex(F.md5(F.to_json(F.struct("movie_ids", "stars"))))
    )


def nearest_users(queries: DataFrame, blocks: Blocks, k: int) -> DataFrame:
    """Return the ``k`` most similar other users for each query profile, with the number of co-rated movies."""
    search = partial(
        blocks.apply, with_profile_digest(queries), ["user_id"], order=["profile"]
    )
    if blocks.count == 1:
        return search(partial(neighbour_rows, k=k), USER_NEIGHBOURS_SCHEMA)
    return merged_neighbours(
        search(partial(neighbour_lists, k=k), NEIGHBOUR_LISTS_SCHEMA), k
    )


def to_target_batch(
    queries: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    rows = list_row_indices(queries["targets"])
    user_columns = {
        name: queries[name].take(rows) for name in ("user_id", "mean_rating")
    }
    return pa.record_batch(
        {**user_columns, "target": queries["targets"].flatten(), **columns}
    )


def _final_offsets(
    block: SearchBlock, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    raters, ratings = block.nearest_raters(queries, k)
    sum_per_target = partial(
        np.bincount, raters.questions(), minlength=len(raters.counts)
    )
    weighted_sums = sum_per_target(
        raters.similarities * (ratings - block.means[raters.users])
    )
    offsets = weighted_sums / np.where(
        raters.counts > 0, sum_per_target(raters.similarities), 1
    )
    return to_target_batch(
        queries, n_neighbours=raters.counts.astype(np.int32), offset=offsets
    )


def rater_lists(block: SearchBlock, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the ``k`` nearest raters of each target as one row of arrays."""
    raters, ratings = block.nearest_raters(queries, k)
    collect_per_target = partial(
        pa.ListArray.from_arrays, np.append(0, raters.counts.cumsum()).astype(np.int32)
    )
    return to_target_batch(
        queries,
        neighbour_id=collect_per_target(block.user_ids[raters.users]),
        similarity=collect_per_target(raters.similarities),
        deviation=collect_per_target(ratings - block.means[raters.users]),
    )


def explode_targets(queries: DataFrame) -> DataFrame:
    return queries.select(
        "user_id", "mean_rating", F.explode("targets").alias("target")
    )


def _merged(
    lists: DataFrame,
    keys: list[str],
    k: int,
    to_table: Callable[[MergedNeighbours], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Merge the lists into the ``k`` nearest neighbours per key and convert the result with ``to_table``.

    Each list is shuffled as a single row rather than one row per neighbour.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for nearest in merge_neighbour_lists(batches, keys, k)
            for batch in to_table(nearest).to_batches()
        )

    return (
        lists.repartition("user_id")
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_partition, schema)
    )


def _to_offset_table(nearest: MergedNeighbours) -> pa.Table:
    sum_per_target = partial(
        np.bincount, nearest.questions(), minlength=len(nearest.counts)
    )
    weights = nearest.values("similarity")
    offsets = sum_per_target(weights * nearest.values("deviation")) / np.where(
        nearest.counts > 0, sum_per_target(weights), 1
    )
    keys_with_counts = nearest.keys.append_column(
        "n_neighbours", pa.array(nearest.counts, pa.int32())
    )
    return keys_with_counts.append_column("offset", pa.array(offsets))


def merge_neighbour_offsets(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Compute ``n_neighbours`` and ``offset`` by merging the ``rater_lists`` of several blocks."""
    return _merged(
        lists,
        keys,
        k,
        _to_offset_table,
        extend_schema(lists.select(*keys), OFFSETS_SCHEMA),
    )


def neighbour_offsets(queries: DataFrame, blocks: Blocks, k: int) -> DataFrame:
    """Compute the similarity-weighted average of the nearest raters' mean-centred ratings for each target movie.

    ``queries`` are profiles with a non-empty ``targets`` array of structs containing a ``movie_id``. The result has one
    row per ``user_id`` and ``target``, with the user's ``mean_rating``, ``n_neighbours`` and ``offset`` (0 if there are
    no neighbours). A routed query must go to exactly one block, which holds all candidate neighbours for its targets.
    """
    targets = explode_targets(queries)
    if blocks.count == 1 or blocks.route is not None:
        schema = extend_schema(targets, OFFSETS_SCHEMA)
        return blocks.apply(queries, ["user_id"], in_steps(_final_offsets, k), schema)
    lists = blocks.apply(
        queries,
        ["user_id"],
        in_steps(rater_lists, k),
        extend_schema(targets, RATER_LISTS_SCHEMA),
    )
    return merge_neighbour_offsets(lists, targets.columns, k)
