"""Exact nearest-neighbour search over a blocked user index, probing only the blocks that can contain a neighbour.

Profiles are assigned to buckets (the ``shelf`` column), and a bucket larger than one block is split by norm. Two
default buckets hold all short and all long profiles. In a large index, each short profile is also replicated to the
buckets of its movies. This co-locates a movie's short-profile raters, so a query with few movies can skip the rest.

A search has two passes. In the first, each query probes one likely block, and its k-th neighbour there sets a
similarity threshold (the ``floor`` column). In the second, it probes the other blocks whose upper bound reaches that
threshold, and only neighbours above it are emitted.

The nearest raters of a given movie are all in that movie's bucket, so predictions need one probe and no replication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arrays import chunk_by_length, list_lengths
from matinee.functions.audience import ExactNeighbourIndex
from matinee.functions.ordering import SCORE_SCALE
from matinee.functions.rater_search import compute_neighbour_offsets
from matinee.functions.stars import MAX_STARS
from matinee.operators.audience_index import AudienceIndex
from matinee.operators.blocks import Kernel, Schema
from matinee.operators.partitioning import bucket
from matinee.operators.tiles import StreamingOptions, visit_blocks
from matinee.operators.user_similarity import (
    NEIGHBOUR_LISTS_SCHEMA,
    OFFSETS_SCHEMA,
    merged_neighbours,
    neighbour_lists,
    explode_targets,
    to_target_batch,
    with_profile_digest,
)
from matinee.schemas import extend_schema
from matinee.sources.outputs import Version
from matinee.sources.scratch import materialize

SHORT_PROFILE = 24
ALL_SHORT, ALL_LONG = -1, -2
BAND_BITS = 32
QUESTIONS_PER_TILE = 25_000

# Each tile writes a replica of its block to disk. A few tiles per core are enough to balance the load.
MAX_WAVES = 4

# A target's cost is the total rating count of its raters. Tiles are sized to amortise a full scan of the profiles.
TILE_WORK_PER_RATING = 2000
ENTRIES_PER_SWEEP = 4_000_000

# A query is routed through its movies' buckets if the default bucket has at least this many blocks per query movie.
BLOCKS_PER_ANCHOR = 2

PROFILE = ["user_id", "movie_ids", "stars", "mean_rating"]
MEMBERS = "user_id bigint, movie_ids array<bigint>, stars array<int>, mean_rating double, block bigint"
DIRECTORY = "movie_id bigint, shelf int, block bigint, n_raters bigint, fewest_squares bigint, most_ratings int"


def _sum_of_powers(stars: str, power: int) -> Column:
    return F.expr(
        f"aggregate({stars}, 0L, (total, star) -> total + {' * '.join(['star'] * power)})"
    )


def _default_bucket() -> Column:
    return F.when(F.size("movie_ids") <= SHORT_PROFILE, ALL_SHORT).otherwise(ALL_LONG)


def _first_block_of_bucket(bucket_id: Column) -> Column:
    return F.shiftleft(bucket_id.cast("bigint"), BAND_BITS)


def _in_bands(bucketed: DataFrame, block_ratings: int) -> DataFrame:
    """Add ``block`` by range-partitioning each bucket on norm. Equal-norm profiles are hashed across their range."""
    norm_ranges = bucketed.groupBy("shelf", "squares").agg(
        F.sum(F.size("movie_ids")).alias("length")
    )
    start = F.sum("length").over(
        Window.partitionBy("shelf").orderBy("squares")
    ) - F.col("length")
    band = F.expr(f"(start + pmod(xxhash64(user_id), length)) div {block_ratings}")
    joined = bucketed.join(
        materialize(norm_ranges.withColumn("start", start)), ["shelf", "squares"]
    )
    return joined.select(
        *PROFILE,
        "shelf",
        "squares",
        (_first_block_of_bucket(F.col("shelf")) + band).alias("block"),
    )


def _can_reach_threshold(block: Column) -> Column:
    """Check whether a block's cosine upper bound reaches ``floor``, given the rating sums of the movies it may share.

    The dot product is largest when all shared movies have the maximum rating. By Cauchy-Schwarz, the cosine is also
    bounded by the fraction of the query's norm in those movies, or in as many movies as the block's longest profile.
    """
    norm_bound = MAX_STARS * F.col("shared_stars") / F.sqrt(block["fewest_squares"])
    overlap_bound = F.sqrt(
        F.least("shared_squares", MAX_STARS**2 * block["most_ratings"].cast("bigint"))
    )
    return F.least(norm_bound, overlap_bound) / F.sqrt("squares") >= F.col("floor")


def _join_candidate_blocks(anchors: DataFrame, directory: DataFrame) -> DataFrame:
    """Join each anchor movie to every ``block`` that may contain its raters with a similarity above ``floor``."""
    block_stats = F.struct("fewest_squares", "most_ratings")
    return anchors.join(directory, "movie_id").where(_can_reach_threshold(block_stats))


def _with_rating_sums(queries: DataFrame) -> DataFrame:
    squares = _sum_of_powers("stars", 2)
    return queries.withColumns(
        {
            "shared_stars": _sum_of_powers("stars", 1),
            "shared_squares": squares,
            "squares": squares,
        }
    )


def _threshold_below(similarity: Column) -> Column:
    """Return a threshold just below ``similarity``, so that ties are retained."""
    return (similarity - 2 / SCORE_SCALE).alias("floor")


@dataclass(frozen=True)
class RaterIndex:
    """User profiles grouped into blocks (``members``), with an inverted index from movies to blocks (``directory``).

    Queries with at most ``max_anchors`` movies are routed through the buckets of those movies.
    """

    members: DataFrame
    directory: DataFrame
    max_anchors: int

    @staticmethod
    def write(version: Version, profiles: DataFrame, block_ratings: int) -> None:
        """Build and persist the index for later searches, with about ``block_ratings`` ratings per block."""
        length = F.size("movie_ids")
        profiles = materialize(
            profiles.select(*PROFILE, _sum_of_powers("stars", 2).alias("squares"))
        )
        sizes = (
            profiles.where(length <= SHORT_PROFILE)
            .agg(F.sum(length), F.sum(length * length))
            .first()
        )
        n_default_blocks, n_buckets = (
            -(-(size or 1) // block_ratings) for size in sizes
        )
        # Movie buckets are not worth the replication if only single-movie queries would use them.
        max_anchors = min(n_default_blocks // BLOCKS_PER_ANCHOR, SHORT_PROFILE)
        max_anchors *= max_anchors > 1

        movie_buckets = F.array_distinct(
            F.transform("movie_ids", lambda movie_id: bucket(n_buckets, movie_id))
        )
        movie_buckets = F.when(
            F.lit(max_anchors > 0) & (length <= SHORT_PROFILE), movie_buckets
        ).otherwise(F.array())
        bucketed = profiles.withColumn(
            "shelf", F.explode(F.array_append(movie_buckets, _default_bucket()))
        )
        members = version.write(_in_bands(bucketed, block_ratings))

        raters = members.withColumn("n", length).withColumn(
            "movie_id", F.explode("movie_ids")
        )
        postings = raters.where(
            (F.col("shelf") < 0) | (F.col("shelf") == bucket(n_buckets, "movie_id"))
        )
        block_stats = F.min("squares").alias("fewest_squares"), F.max("n").alias(
            "most_ratings"
        )
        directory = postings.groupBy("movie_id", "shelf", "block").agg(
            F.count("*").alias("n_raters"), *block_stats
        )
        version.write(directory, "directory")
        version.facts["max_anchors"] = max_anchors

    @classmethod
    def open(cls, version: Version) -> Self:
        return cls(
            version.read(MEMBERS),
            version.read(DIRECTORY, "directory"),
            version.facts["max_anchors"],
        )

    def _visit(
        self,
        visits: DataFrame,
        n_questions: Column,
        kernel: Kernel,
        schema: Schema,
        order: str,
    ) -> DataFrame:
        def search_block(
            members: pa.Table, query_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            index = ExactNeighbourIndex(members)
            return (
                result for batch in query_batches for result in kernel(index, batch)
            )

        streaming = StreamingOptions(order, MAX_WAVES)
        return visit_blocks(
            self.members,
            visits,
            n_questions,
            QUESTIONS_PER_TILE,
            search_block,
            schema,
            streaming,
        )

    def _common_routes(self, queries: DataFrame) -> DataFrame:
        """Route queries to default-bucket blocks with a norm filter. The collected list has one small entry per block."""
        block_stats = F.min("fewest_squares").alias("fewest_squares"), F.max(
            "most_ratings"
        ).alias("most_ratings")
        blocks = (
            self.directory.where("shelf < 0")
            .groupBy("shelf", "block")
            .agg(*block_stats)
        )
        with_blocks = queries.withColumn(
            "blocks", blocks.agg(F.collect_list(F.struct("*"))).scalar()
        )
        needs_both = F.size("movie_ids") > self.max_anchors
        candidates = F.filter(
            "blocks",
            lambda block: _can_reach_threshold(block)
            & (needs_both | (block["shelf"] == ALL_LONG)),
        )
        return with_blocks.select(
            "user_id", F.explode(candidates["block"]).alias("block")
        )

    def _own_routes(self, queries: DataFrame) -> DataFrame:
        """Route short queries to movie-bucket blocks with a prefix filter.

        A neighbour is looked up by the rarest movie it shares, so only more popular movies can add to the overlap.
        """
        short_queries = queries.where(F.size("movie_ids") <= self.max_anchors)
        ratings = F.inline(F.arrays_zip("movie_ids", "stars")).alias(
            "movie_id", "rating"
        )
        movie_blocks = self.directory.where("shelf >= 0")
        popularity = movie_blocks.groupBy("movie_id").agg(
            F.sum("n_raters").alias("popularity")
        )
        popularity_window = Window.partitionBy("user_id").orderBy(
            F.desc("popularity"), "movie_id"
        )
        sums = {
            "shared_stars": F.sum("rating"),
            "shared_squares": F.sum(F.col("rating") * F.col("rating")),
        }
        anchors = short_queries.select("user_id", "squares", "floor", ratings).join(
            popularity, "movie_id"
        )
        anchors = anchors.withColumns(
            {name: total.over(popularity_window) for name, total in sums.items()}
        )
        return (
            _join_candidate_blocks(anchors, movie_blocks)
            .select("user_id", "block")
            .distinct()
        )

    def _routes_to_users(self, queries: DataFrame) -> DataFrame:
        """Pair each query's ``user_id`` with every ``block`` that may contain neighbours above its ``floor``."""
        queries = _with_rating_sums(queries)
        default_routes = self._common_routes(queries)
        return (
            default_routes.union(self._own_routes(queries))
            if self.max_anchors
            else default_routes
        )

    def nearest_users(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest users for each query, like ``user_similarity.nearest_users``."""
        probe = partial(
            self._visit,
            n_questions=F.lit(1),
            kernel=partial(neighbour_lists, k=k),
            schema=NEIGHBOUR_LISTS_SCHEMA,
        )
        queries = with_profile_digest(queries)
        first_block = _first_block_of_bucket(_default_bucket())
        first_pass = materialize(
            probe(queries.withColumn("block", first_block), order="profile")
        )
        thresholds = first_pass.select(
            "user_id", _threshold_below(F.get("similarity", k - 1))
        )
        bounded = materialize(
            queries.join(thresholds, "user_id", "left").fillna({"floor": 0.0})
        )
        probes = materialize(
            bounded.join(self._routes_to_users(bounded), "user_id").where(
                F.col("block") != first_block
            )
        )
        return merged_neighbours(first_pass.union(probe(probes, order="profile")), k)


def _batch_probes(visits: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Regroup probes into batches of about ``ENTRIES_PER_SWEEP`` entries, counting query ratings and neighbour votes."""
    chunks, n_entries = [], 0
    for batch in visits:
        entry_counts = list_lengths(batch["movie_ids"]) + k * list_lengths(
            batch["targets"]
        )
        for span in chunk_by_length(entry_counts, ENTRIES_PER_SWEEP // 8):
            chunks.append(batch[span])
            if (n_entries := n_entries + entry_counts[span].sum()) >= ENTRIES_PER_SWEEP:
                yield pa.concat_batches(chunks)
                chunks, n_entries = [], 0
    if chunks:
        yield pa.concat_batches(chunks)


def _filter_rater_profiles(movie_ids: pa.ChunkedArray, profiles: pa.Table) -> pa.Table:
    in_bucket = pc.is_in(pc.list_flatten(profiles["movie_ids"]), movie_ids)
    return profiles.take(
        pc.list_parent_indices(profiles["movie_ids"]).filter(in_bucket).unique()
    )


def bucketed_neighbour_offsets(
    queries: DataFrame, audience: AudienceIndex, k: int
) -> DataFrame:
    """Compute offsets like ``user_similarity.neighbour_offsets``, without shuffling rater profiles or rater lists.

    Movies are hashed into buckets, and each target probes its movie's bucket once. A task reads the bucket's raters
    from the stored index, one block at a time, and emits only the final offsets.
    """
    n_buckets = queries.sparkSession.sparkContext.defaultParallelism
    read_blocks = audience.reader
    rating_costs = audience.profiles.select(
        F.explode("movie_ids").alias("movie_id"), F.size("movie_ids").alias("work")
    )
    movies = rating_costs.groupBy("movie_id").agg(F.sum("work").alias("work"))
    movies = materialize(movies.withColumn("block", bucket(n_buckets, "movie_id")))

    # A user may have several query profiles with disjoint targets, so the key includes the first target.
    queries = materialize(
        queries.withColumn(
            "query", F.struct("user_id", F.col("targets")[0].alias("first"))
        )
    )
    targets = queries.withColumn("target", F.explode("targets")).withColumn(
        "movie_id", F.col("target.movie_id")
    )
    routed = (
        targets.select("query", "target", "movie_id")
        .join(movies, "movie_id")
        .groupBy("query", "block")
    )
    block_targets = routed.agg(
        F.collect_list("target").alias("targets"),
        F.sum(F.col("work").cast("double")).alias("work"),
    )
    probes = materialize(
        queries.select("query", *PROFILE).join(block_targets, "query").drop("query")
    )

    def search_bucket(
        bucket_movies: pa.Table, probe_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filter_raters = partial(
            _filter_rater_profiles, pc.list_flatten(bucket_movies["movie_ids"])
        )
        for batch in _batch_probes(probe_batches, k):
            counts, offsets = compute_neighbour_offsets(
                batch, k, map(filter_raters, read_blocks())
            )
            yield to_target_batch(batch, n_neighbours=counts, offset=offsets)

    buckets = movies.select("block", F.array("movie_id").alias("movie_ids"))
    keys = explode_targets(queries)
    tile_work = TILE_WORK_PER_RATING * (audience.n_ratings + 1)
    schema = extend_schema(keys, OFFSETS_SCHEMA)
    results = visit_blocks(
        buckets,
        probes,
        F.col("work"),
        tile_work,
        search_bucket,
        schema,
        StreamingOptions("user_id", MAX_WAVES),
    )
    return results.union(
        targets.join(movies, "movie_id", "left_anti").select(
            *keys.columns, F.lit(0), F.lit(0.0)
        )
    )
