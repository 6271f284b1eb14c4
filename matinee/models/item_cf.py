"""Item-based collaborative filtering: predict a user's rating of a movie from their ratings of similar movies."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import list_row_indices, find_indices, row_slices
from matinee.functions.ordering import (
    DEFAULT_TOP_K,
    order_by_score_desc,
    exceeds_threshold,
    top_k_per_group,
)
from matinee.models import item_scores
from matinee.models.matrix import ProfileUpdate, RatingMatrix, all_rated_ids
from matinee.models.neighbourhood import NeighbourhoodModel
from matinee.operators.blocks import Blocks
from matinee.operators.item_similarity import (
    NEIGHBOURS_SCHEMA,
    co_rating_products,
    cosine_neighbours,
    update_products,
)
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import repartition_across_cores
from matinee.operators.ranker import Ranker, Scorer, build_candidate_blocks
from matinee.schemas import extend_schema

# Approximate factor by which a compressed rating grows when joined to its neighbour links.
LINK_EXPANSION_FACTOR = 160


def _predict_targets(
    block: SimpleNamespace, users: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Predict ratings for the users' ``targets`` that are in this candidate block."""
    model = block.models["item_score"]
    targets = users["targets"].flatten()
    movie_indices = find_indices(block.movie_ids, np.asarray(targets.field("movie_id")))
    in_block = movie_indices >= 0
    targets = targets.filter(in_block)
    user_indices = list_row_indices(users["targets"])[in_block]
    movie_indices = movie_indices[in_block]
    sums = np.empty((2, len(movie_indices)))
    counts = np.empty(len(movie_indices), np.int32)
    user_slices = row_slices(user_indices, users.num_rows)
    for span, (source_indices, stars_and_ones) in zip(
        user_slices, item_scores.iter_block_profiles(model, users)
    ):
        weights = item_scores.top_k_weights(
            model, (source_indices[:, None], movie_indices[span]), k
        )
        sums[:, span], counts[span] = stars_and_ones @ weights, (weights > 0).sum(
            axis=0
        )
    fallback = (
        np.asarray(users["mean_rating"])[user_indices] + model.means[movie_indices]
    ) / 2
    yield pa.record_batch(
        {
            "user_id": users["user_id"].take(user_indices),
            "target": targets,
            "n_neighbours": counts,
            "prediction": item_scores.weighted_mean(*sums, fallback),
        }
    )


@dataclass(frozen=True)
class ItemModel(NeighbourhoodModel):
    """An item-based nearest-neighbour model.

    ``table`` has one row per trained movie. Its arrays hold the movie itself, then its neighbours, most similar first.
    """

    OUTPUT = "models/item_cf"
    SCHEMA = NEIGHBOURS_SCHEMA

    @staticmethod
    def _fitted_table(matrix: RatingMatrix, n_neighbours: int) -> DataFrame:
        return cosine_neighbours(
            co_rating_products(matrix.users, matrix.n_ratings),
            matrix.movies,
            matrix.n_movies,
        )

    def updated(self, update: ProfileUpdate) -> Self:
        """Incrementally update and save the model.

        Co-rating products are computed for changed profiles only: old products are subtracted and new ones added.
        """
        added, removed = (
            co_rating_products(
                profiles, profiles.agg(F.sum(F.size("movie_ids"))).first()[0] or 0
            )
            for profiles in (update.arriving, update.leaving)
        )
        matrix = update.matrix
        table = cosine_neighbours(
            update_products(self.table, added, removed), matrix.movies, matrix.n_movies
        )
        return type(self)(matrix, table, self.n_neighbours).save()

    def links(self, max_per_movie: int | None = None) -> DataFrame:
        """Return one row per movie and neighbour, optionally limited to the top ``max_per_movie`` neighbours.

        The columns are ``movie_id``, ``rank``, ``neighbour_id``, ``similarity`` and ``support``.
        """
        return _explode_neighbours(
            self.table,
            ["movie_id"],
            F.size("neighbour_ids") if max_per_movie is None else max_per_movie,
        )

    def most_similar(self, requests: DataFrame) -> DataFrame:
        """Return the top ``k`` ``links`` for each request's ``movie_id``. Identical lookups are deduplicated."""
        lookup_keys = (
            requests.select("movie_id", "k")
            .where("movie_id IS NOT NULL AND k > 0")
            .distinct()
        )
        matched = self.table.join(lookup_keys, "movie_id")
        neighbours = _explode_neighbours(
            matched, ["movie_id", "k"], F.least("k", F.size("neighbour_ids"))
        )
        return join_lookup(requests, neighbours, ["movie_id", "k"])

    def pairs(self) -> DataFrame:
        """Return each pair of co-rated movies once, with the smaller id as ``movie_a``."""
        unique_pairs = self.links().where("movie_id < neighbour_id")
        return unique_pairs.selectExpr(
            "movie_id AS movie_a", "neighbour_id AS movie_b", "similarity", "support"
        )

    def look_alikes(self, min_similarity: float) -> DataFrame:
        """Return each known movie's ``similar_ids`` with a similarity above ``min_similarity``, most similar first."""
        n_similar = F.size(
            F.filter(
                "similarities",
                lambda similarity: exceeds_threshold(similarity, min_similarity),
            )
        )
        similar_ids = F.slice(
            "neighbour_ids", 2, F.greatest(n_similar - 1, F.lit(0))
        ).alias("similar_ids")
        untrained = self.matrix.movies.where("n_ratings = 0").select(
            "movie_id", F.array()
        )
        return self.table.select("movie_id", similar_ids).union(untrained)

    def scorer(self, nearest_only: bool = False) -> Scorer:
        """Build a scorer that uses full profiles, as in serving, or only the nearest neighbours, as in ``predict``."""
        score_nearest = partial(item_scores.score_from_nearest, k=self.n_neighbours)
        return Scorer(
            self.table.select(
                "movie_id", "neighbour_ids", "similarities", "mean_rating"
            ),
            bytes_per_movie=self.matrix.n_movies * item_scores.BYTES_PER_PAIR,
            load=partial(item_scores.load_similarities, ranked=nearest_only),
            score=score_nearest if nearest_only else item_scores.score_from_all,
            reads=(
                ["movie_ids", "stars", "mean_rating"]
                if nearest_only
                else ["movie_ids", "stars"]
            ),
        )

    def recommend(self, candidates: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` candidates for each user, excluding movies they have already rated."""
        ranker = Ranker(candidates.select("movie_id"), {"item_score": self.scorer()})
        return ranker.top_by(
            "item_score",
            self.matrix.users.withColumn("seen_ids", all_rated_ids()),
            ["user_id"],
            k,
        )

    @cached_property
    def _known_movies_ranker(self) -> Ranker:
        return Ranker(
            self.matrix.movies.select("movie_id"),
            {"item_score": self.scorer()},
            self.matrix.n_movies,
        )

    def recommend_to_sessions(
        self, ratings: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the top ``k`` known movies per session, given one ``rating`` per ``session_id`` and ``movie_id``.

        Unknown movies have zero weight and are dropped from the profiles, so profile size is bounded by the catalogue.
        """
        known_movies = self.matrix.movies.select(
            "movie_id", F.lit(True).alias("is_known")
        )
        entries = F.sort_array(
            F.collect_list(F.when(F.col("is_known"), F.struct("movie_id", "rating")))
        )
        sessions = (
            ratings.join(known_movies, "movie_id", "left")
            .groupBy("session_id")
            .agg(entries.alias("entries"))
        )
        profiles = sessions.selectExpr(
            "session_id", "entries.movie_id AS movie_ids", "entries.rating AS stars"
        )
        queries = profiles.withColumn("seen_ids", F.col("movie_ids"))
        return self._known_movies_ranker.top_by(
            "item_score", queries, ["session_id"], k
        )

    @cached_property
    def _blocks(self) -> Blocks:
        scorers = {"item_score": self.scorer(nearest_only=True)}
        return build_candidate_blocks(
            self.matrix.movies.select("movie_id"), self.matrix.n_movies, scorers
        )

    def preload(self) -> None:
        """Send the similarities to the executors eagerly instead of on the first prediction."""
        self._blocks.preload()

    def _estimate(self, users: DataFrame, k: int) -> DataFrame:
        queries = users.select(
            "user_id", "movie_ids", "stars", "mean_rating", "targets"
        )
        keys = queries.select("user_id", F.explode("targets").alias("target"))
        kernel = partial(_predict_targets, k=k)
        return self._blocks.apply(
            queries,
            ["user_id"],
            kernel,
            extend_schema(keys, "n_neighbours int, prediction double"),
        )


def _explode_neighbours(
    df: DataFrame, keys: list[str], limit: int | Column
) -> DataFrame:
    """Explode the first ``limit`` neighbours of each item model table row into one row per neighbour."""
    sliced_arrays = (
        F.slice(name, 2, limit)
        for name in ("neighbour_ids", "similarities", "supports")
    )
    entries = F.arrays_zip(*sliced_arrays).cast(
        "array<struct<neighbour_id: bigint, similarity: double, support: bigint>>"
    )
    return df.select(*keys, F.posexplode(entries)).selectExpr(
        *keys, "pos + 1 AS rank", "col.*"
    )


def recommend_from_links(
    profiles: DataFrame, links: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` unseen neighbours of each user's rated movies, using a compact table of stored ``links``.

    The cost per rating is proportional to the number of links per movie and independent of catalogue size.
    """
    self_links = (
        links.select("movie_id")
        .distinct()
        .selectExpr("movie_id", "movie_id AS neighbour_id")
    )
    all_links = links.select("movie_id", "neighbour_id", "similarity").unionByName(
        self_links, allowMissingColumns=True
    )
    partitioned = repartition_across_cores(
        profiles.select("user_id", "movie_ids", "stars"),
        "user_id",
        growth=LINK_EXPANSION_FACTOR,
    )
    ratings = partitioned.select(
        "user_id",
        F.inline(F.arrays_zip("movie_ids", "stars")).alias("movie_id", "rating"),
    )
    grouped = ratings.join(all_links, "movie_id", "left").groupBy(
        "user_id", F.col("neighbour_id").alias("movie_id")
    )
    # Self-links have a null similarity, which flags the movie as already seen.
    candidates = grouped.agg(
        F.expr("sum(similarity * rating) / sum(similarity) AS score"),
        F.count("*").alias("n_links"),
        F.bool_or(F.isnull("similarity")).alias("is_seen"),
    )
    top_k = top_k_per_group(
        candidates.where(~F.col("is_seen")), ["user_id"], order_by_score_desc(), k
    )
    return top_k.select("user_id", "rank", "movie_id", "score", "n_links")
