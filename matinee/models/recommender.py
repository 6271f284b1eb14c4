"""Top-k recommendations: by popularity for unknown users, item-based for sparse users, else by the requested model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K, round_for_display
from matinee.functions.stars import DEFAULT_MEAN, NEUTRAL_STARS
from matinee.models.matrix import all_rated_ids
from matinee.models.model_set import ModelSet
from matinee.operators.joins import left_join_prefiltered, semi_join_users
from matinee.operators.popularity import damped_scores
from matinee.operators.ranker import Blend, Ranker, fixed_scorer
from matinee.operators.requests import (
    HYBRID,
    ITEM_CF,
    MODEL_NAMES,
    MODEL_TIER,
    POPULAR_TIER,
    SPARSE_TIER,
    SVD,
    USER_CF,
    route,
    user_tier,
)
from matinee.operators.titles import with_display_titles
from matinee.sources.scratch import materialize

LIST_REQUEST_COLUMNS = ["user_id", "model", "k"]
RECOMMENDATIONS_TYPE = "array<struct<movie_id: bigint, title: string, year: int, predicted_rating: double>>"


def _with_scoring_columns(users: DataFrame) -> DataFrame:
    """Add ``seen_ids`` and ``tier`` to matrix rows. Sparse users are scored on both train and held-out ratings."""
    is_sparse = F.col("tier") == SPARSE_TIER
    profile_columns = {
        "movie_ids": F.when(is_sparse, F.col("seen_ids")).otherwise(F.col("movie_ids")),
        "stars": F.when(is_sparse, F.concat("stars", "held_out.rating")).otherwise(
            F.col("stars")
        ),
    }
    with_seen_ids = users.withColumn("seen_ids", all_rated_ids())
    return (
        with_seen_ids.withColumn("tier", user_tier(F.size("seen_ids")))
        .withColumns(profile_columns)
        .drop("held_out")
    )


class Recommender:
    """Broadcasts its models to the executors once and reuses them across calls."""

    def __init__(self, models: ModelSet, movies: DataFrame):
        self.models = models
        self.movies = movies
        self._ranker = self._build_ranker()

    def _build_ranker(self) -> Ranker:
        rated_movies = damped_scores(self.models.matrix.movie_totals()).selectExpr(
            "movie_id", "score", "true AS is_rated"
        )
        catalogue_movies = self.movies.selectExpr("movie_id", "true AS is_listed")
        candidates = materialize(
            rated_movies.join(catalogue_movies, "movie_id", "full")
            .fillna(0.0)
            .fillna(False)
        )
        scorers = {"popularity": fixed_scorer(candidates)}
        if self.models.factors:
            scorers["factor_score"] = self.models.factors.scorer()
        if self.models.item_cf:
            scorers["item_score"] = self.models.item_cf.scorer()
        return Ranker(candidates.drop("score"), scorers)

    def _blends(self) -> list[Blend]:
        """Return the scoring rule for each tier and model. A missing or unknown model scores all candidates equally."""
        factor_weights = {"factor_score": 1} if self.models.factors else {}
        item_weights = {"item_score": 1} if self.models.item_cf else {}
        alpha = self.models.alpha
        hybrid_weights = (
            {"factor_score": alpha, "item_score": 1 - alpha}
            if factor_weights and item_weights
            else factor_weights or item_weights
        )
        supported_models = [
            SVD,
            ITEM_CF,
            HYBRID,
            *([USER_CF] if self.models.user_cf else []),
        ]

        def build_model_blend(
            name: str, condition: str, weights: dict[str, float], default_score: float
        ) -> Blend:
            predicate = f"tier = '{MODEL_TIER}' AND {condition}"
            return Blend(
                name,
                weights,
                0.0 if weights else default_score,
                among="is_listed",
                when=predicate,
            )

        def build_fallback_blend(tier: str, weights: dict[str, float]) -> Blend:
            return Blend(
                tier,
                weights,
                among="is_rated",
                when=f"tier = '{tier}'",
                omits=["factor_score"],
            )

        return [
            build_fallback_blend(POPULAR_TIER, {"popularity": 1}),
            build_fallback_blend(SPARSE_TIER, item_weights or {"popularity": 1}),
            build_model_blend(SVD, f"model = '{SVD}'", factor_weights, DEFAULT_MEAN),
            build_model_blend(
                ITEM_CF, f"model = '{ITEM_CF}'", item_weights, NEUTRAL_STARS
            ),
            build_model_blend(
                HYBRID, f"model = '{HYBRID}'", hybrid_weights, NEUTRAL_STARS
            ),
            build_model_blend(
                "other", f"model NOT IN {tuple(supported_models)}", {}, NEUTRAL_STARS
            ),
        ]

    def _lists(self, profiles: DataFrame, wants_user_cf: bool) -> DataFrame:
        """Rank candidates for each profile. User-based CF scans the whole audience, so it only runs when requested."""
        keys = [*LIST_REQUEST_COLUMNS, "tier"]
        lists = self._ranker.top(profiles, keys, self._blends(), F.col("k")).drop(
            "blend", "popularity"
        )
        if self.models.user_cf and wants_user_cf:
            users = profiles.where(
                (F.col("tier") == MODEL_TIER) & (F.col("model") == USER_CF)
            )
            user_cf_lists = self.models.user_cf.recommend(
                users, keys, self.movies, F.col("k")
            )
            lists = lists.unionByName(user_cf_lists, allowMissingColumns=True)
        return lists

    def lists(self, requests: DataFrame) -> DataFrame:
        """Return a list per distinct ``user_id``, ``model`` and ``k``: ``tier``, ``rank``, ``movie_id`` and scores."""
        requests = materialize(
            requests.select(*LIST_REQUEST_COLUMNS)
            .where("user_id IS NOT NULL AND k > 0")
            .distinct()
        )
        user_tables = [
            self.models.matrix.users,
            *([self.models.factors.user_terms()] if self.models.factors else []),
        ]
        wants_user_cf = not requests.where(F.col("model") == USER_CF).isEmpty()
        return self._lists(
            _with_scoring_columns(
                left_join_prefiltered(requests, "user_id", *user_tables)
            ),
            wants_user_cf,
        )

    def lists_for_everyone(
        self, model: str = HYBRID, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        users = self.models.matrix.users.withColumns(
            {"model": F.lit(model), "k": F.lit(k)}
        )
        if self.models.factors:
            users = users.join(self.models.factors.user_terms(), "user_id", "left")
        return self._lists(_with_scoring_columns(users), wants_user_cf=model == USER_CF)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return recommendations with titles for each request that has a user. Duplicate lists are computed once."""
        entries = requests.select("request_id", *LIST_REQUEST_COLUMNS).join(
            self.lists(requests).hint("merge"), LIST_REQUEST_COLUMNS
        )
        return with_display_titles(
            entries.select(
                "request_id", "rank", "user_id", "tier", "movie_id", "score"
            ),
            self.movies,
        )

    def routed(self, requests: DataFrame) -> DataFrame:
        """Enrich each request with its user's ``n_ratings``, ``is_known`` and ``tier``."""
        users = semi_join_users(self.models.matrix.users, requests)
        return route(
            requests,
            users.select(
                "user_id", F.size(all_rated_ids()).cast("bigint").alias("n_ratings")
            ),
        )

    def respond(self, requests: DataFrame) -> DataFrame:
        """Return one response row per request: user metadata and recommendations, or an error status and message."""
        entry = F.struct(
            "movie_id",
            "title",
            F.col("release_year").alias("year"),
            round_for_display("score", 3).cast("double"),
        )
        entries = F.sort_array(F.collect_list(F.struct("rank", entry.alias("entry"))))[
            "entry"
        ].cast(RECOMMENDATIONS_TYPE)
        lists = (
            with_display_titles(self.lists(requests), self.movies)
            .groupBy(*LIST_REQUEST_COLUMNS)
            .agg(entries.alias("entries"))
        )
        joined = self.routed(requests).join(
            materialize(lists).hint("merge"), LIST_REQUEST_COLUMNS, "left"
        )
        has_user = F.isnotnull("user_id")
        payload_columns = {
            "is_known": F.col("is_known"),
            "ratings_count": F.col("n_ratings"),
            "model_type": F.col("model"),
            "recommendations": F.coalesce("entries", F.array()),
        }
        return joined.select(
            "request_id",
            F.when(has_user, "success").otherwise("error").alias("status"),
            F.when(~has_user, "The request has no user_id.").alias("message"),
            "user_id",
            *(
                F.when(has_user, column).alias(name)
                for name, column in payload_columns.items()
            ),
        )

    def side_by_side(
        self,
        users: DataFrame,
        models: Sequence[str] = MODEL_NAMES,
        k: int = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Pivot to ``k`` rows per ``user_id`` and one column per model, holding ``title (year) [score]`` or a dash."""
        users = users.select("user_id").where(F.isnotnull("user_id")).distinct()
        requests = users.select(
            "user_id",
            F.explode(F.lit(list(models))).alias("model"),
            F.lit(k).alias("k"),
        )
        score = round_for_display("score", 2).cast("string")
        label = F.concat(
            "title", F.lit(" ("), "release_year", F.lit(") ["), score, F.lit("]")
        )
        entries = with_display_titles(self.lists(requests), self.movies).select(
            "user_id", "rank", "model", label.alias("label")
        )
        all_ranks = users.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
        grouped = entries.unionByName(all_ranks, allowMissingColumns=True).groupBy(
            "user_id", "rank"
        )
        model_columns = (
            F.max(F.when(F.col("model") == name, F.col("label"))).alias(name)
            for name in models
        )
        return grouped.agg(*model_columns).fillna("-")
