"""Cosine similarity between movies.

A self-join on the user would emit every pair of movies in every profile. Instead, each task pre-aggregates the products
for a shard of users in memory and emits one row per movie. This bounds the shuffle by the catalogue size and avoids
skew, as a popular movie is spread over all shards. The sums are integers, so they are exact and can be updated
incrementally.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    top_k_indices,
    encode,
    list_lengths,
    list_row_indices,
    flatten_list_values,
    find_indices,
    iter_batch_slices,
    spans,
    to_list_column,
)
from matinee.functions.co_ratings import RatingShard, CoRatingSums, sum_by_movie
from matinee.functions.ordering import quantize_score
from matinee.limits import BLOCK_BYTES, SHARD_RATINGS
from matinee.operators.partitioning import (
    bucket,
    tree_merge_shards,
    index_sequence,
    splits_per_task,
    repartition_across_cores,
)

SUM_COLUMNS = ["neighbour_ids", "dots", "supports"]
PRODUCTS_SCHEMA = "movie_id bigint, neighbour_ids array<bigint>, dots array<bigint>, supports array<bigint>"
NEIGHBOURS_SCHEMA = f"{PRODUCTS_SCHEMA}, similarities array<double>, mean_rating double"
COMPARED_PAIRS_SCHEMA = "movie_a bigint, movie_b bigint, similarity double, support bigint, old_similarity double"

MOVIES_PER_BATCH = 64
BYTES_PER_NORM = 24


def _to_product_batch(
    shard: int, movie_ids: np.ndarray, sums: Iterable[CoRatingSums]
) -> pa.RecordBatch:
    list_columns = dict(zip(SUM_COLUMNS, map(to_list_column, zip(*sums))))
    return pa.record_batch(
        {
            "shard": np.full(len(movie_ids), shard, np.int32),
            "movie_id": movie_ids,
            **list_columns,
        }
    )


def _merge_product_rows(rows: pa.Table) -> pa.Table:
    neighbour_ids, column_indices = encode(flatten_list_values(rows["neighbour_ids"]))
    sums = sum_by_movie(
        neighbour_ids,
        column_indices,
        flatten_list_values(rows["dots"]),
        flatten_list_values(rows["supports"]),
    )
    return pa.table(
        _to_product_batch(
            rows["shard"][0].as_py(), np.asarray(rows["movie_id"][:1]), [sums]
        )
    )


def co_rating_products(profiles: DataFrame, n_ratings: int) -> DataFrame:
    """Return each movie's co-rated movies, including itself, with their dot products and common rater counts.

    Users are partitioned into shards that fit in one task. If there are fewer shards than cores, each shard's movies
    are further split into stripes.
    """
    n_shards = SHARD_RATINGS.pieces(profiles.sparkSession, n_ratings)
    n_stripes = splits_per_task(profiles, n_shards)

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id, stripe_id = (
            first_batch[name][0].as_py() for name in ("shard", "stripe")
        )
        shard = RatingShard(chain([first_batch], batches))
        stripe_columns = np.arange(stripe_id, len(shard.movie_ids), n_stripes)
        for start in range(0, len(stripe_columns), MOVIES_PER_BATCH):
            batch_columns = stripe_columns[start : start + MOVIES_PER_BATCH]
            yield _to_product_batch(
                shard_id, shard.movie_ids[batch_columns], shard.sums_for(batch_columns)
            )

    sharded_df = profiles.select(
        "movie_ids", "stars", bucket(n_shards, "user_id").alias("shard")
    )
    striped_df = sharded_df.withColumn("stripe", F.explode(index_sequence(n_stripes)))
    tiles = striped_df.repartitionById(
        n_shards * n_stripes, F.col("shard") * n_stripes + F.col("stripe")
    )
    partials = tiles.mapInArrow(aggregate_tile, f"shard int, {PRODUCTS_SCHEMA}")
    return tree_merge_shards(partials, "movie_id", n_shards, _merge_product_rows).drop(
        "shard"
    )


def update_products(
    products: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update ``products`` incrementally by adding the ``added`` products and subtracting the ``removed`` ones."""
    negated_df = removed.withColumns(
        {name: F.transform(name, lambda total: -total) for name in ("dots", "supports")}
    )
    existing_df, added_df, removed_df = (
        df.select(F.lit(shard).alias("shard"), "movie_id", *SUM_COLUMNS)
        for shard, df in enumerate([products, added, negated_df])
    )
    updated_df = tree_merge_shards(
        existing_df.union(added_df).union(removed_df),
        "movie_id",
        3,
        _merge_product_rows,
    )
    return updated_df.where(F.size("neighbour_ids") > 0).drop("shard")


def cosine_neighbours(
    products: DataFrame, movies: DataFrame, n_movies: int
) -> DataFrame:
    """Add ``similarities`` and ``mean_rating`` to ``products`` and sort the neighbours by descending similarity.

    ``movies`` provides each movie's ``norm`` and ``mean_rating``. Each movie is kept as its own first neighbour.
    """
    movies = movies.select("movie_id", "norm", "mean_rating")
    if BLOCK_BYTES.allows(products.sparkSession, n_movies * BYTES_PER_NORM):
        return _cosines_by_broadcast(products, movies)
    return _cosines_by_join(products, movies)


def _cosines_by_broadcast(products: DataFrame, movies: DataFrame) -> DataFrame:
    movie_stats = [
        np.asarray(column) for column in movies.toArrow().sort_by("movie_id").columns
    ]
    broadcast_stats = products.sparkSession.sparkContext.broadcast(movie_stats)

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movie_ids, norms, means = broadcast_stats.value
        for batch in (
            chunk
            for input_batch in batches
            for chunk in iter_batch_slices(input_batch, MOVIES_PER_BATCH)
        ):
            neighbour_ids, dots, supports = (
                flatten_list_values(batch[name]) for name in SUM_COLUMNS
            )
            movie_indices = find_indices(movie_ids, np.asarray(batch["movie_id"]))
            neighbour_indices = find_indices(movie_ids, neighbour_ids)
            rows = []
            for movie_index, span in zip(
                movie_indices, spans(list_lengths(batch["neighbour_ids"]))
            ):
                cosines = np.minimum(
                    dots[span] / (norms[movie_index] * norms[neighbour_indices[span]]),
                    1.0,
                )
                order = top_k_indices(
                    cosines + (neighbour_indices[span] == movie_index), len(cosines)
                )
                rows.append(
                    (
                        neighbour_ids[span][order],
                        dots[span][order],
                        supports[span][order],
                        cosines[order],
                    )
                )
            list_columns = dict(
                zip([*SUM_COLUMNS, "similarities"], map(to_list_column, zip(*rows)))
            )
            yield pa.record_batch(
                {
                    "movie_id": batch["movie_id"],
                    **list_columns,
                    "mean_rating": means[movie_indices],
                }
            )

    # Repartition to start a new stage. Sharing the stage that sums the products would need two Python workers per core.
    return repartition_across_cores(products, "movie_id").mapInArrow(
        compute_cosines, NEIGHBOURS_SCHEMA
    )


def _cosines_by_join(products: DataFrame, movies: DataFrame) -> DataFrame:
    pairs = (
        products.join(movies, "movie_id")
        .select("movie_id", "norm", "mean_rating", F.inline(F.arrays_zip(*SUM_COLUMNS)))
        .join(
            movies.selectExpr("movie_id AS neighbour_ids", "norm AS neighbour_norm"),
            "neighbour_ids",
        )
        .withColumn("similarities", F.expr("least(dots / (norm * neighbour_norm), 1d)"))
    )
    is_other_movie = F.col("neighbour_ids") != F.col("movie_id")
    entry = F.struct(
        is_other_movie,
        -quantize_score(F.col("similarities")),
        *SUM_COLUMNS,
        "similarities",
    )
    grouped_df = pairs.groupBy("movie_id", "mean_rating").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped_df.select(
        "movie_id",
        *(f"entries.{name}" for name in [*SUM_COLUMNS, "similarities"]),
        "mean_rating",
    )


def _align_old_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        chunk
        for batch in batches
        for chunk in iter_batch_slices(batch, MOVIES_PER_BATCH)
    ):
        aligned_similarities = (
            old_similarities.values.take(
                pc.index_in(new_ids.values, value_set=old_ids.values)
            )
            for new_ids, old_ids, old_similarities in zip(
                rows["neighbour_ids"], rows["old_ids"], rows["old_similarities"]
            )
        )
        pairs = pa.record_batch(
            {
                "movie_a": rows["movie_id"].take(
                    list_row_indices(rows["neighbour_ids"])
                ),
                "movie_b": rows["neighbour_ids"].flatten(),
                "similarity": rows["similarities"].flatten(),
                "support": rows["supports"].flatten(),
                "old_similarity": pa.concat_arrays(aligned_similarities),
            }
        )
        yield pairs.filter(pc.less(pairs["movie_a"], pairs["movie_b"]))


def compare_neighbours(
    new_neighbours: DataFrame, old_neighbours: DataFrame
) -> DataFrame:
    """Return each movie pair in ``new_neighbours`` once, with its ``old_similarity`` or null if it had none.

    The join key is the movie rather than the pair.
    """
    old_df = old_neighbours.selectExpr(
        "movie_id", "neighbour_ids AS old_ids", "similarities AS old_similarities"
    )
    joined_df = new_neighbours.drop("dots", "mean_rating").join(
        old_df.hint("merge"), "movie_id", "left"
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("old_ids", "old_similarities")}
    )
    return filled_df.mapInArrow(_align_old_similarities, COMPARED_PAIRS_SCHEMA)
