"""Serves logs of recommendation, explanation and similar-title requests from a single model set."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import round_for_display
from matinee.models.model_set import ModelSet
from matinee.models.recommender import Recommender
from matinee.operators.explanations import USER_MIN_SIMILARITY, with_user_explanations
from matinee.operators.joins import join_lookup, semi_join_users
from matinee.operators.requests import (
    ITEM_CF,
    incomplete_requests,
    parse_list_requests,
    pair_requests,
    title_requests,
)
from matinee.operators.titles import (
    match_titles,
    with_display_title_for,
    with_display_titles,
)
from matinee.schemas import conform_to_schema
from matinee.sources.outputs import Workspace
from matinee.sources.scratch import materialize

EXPLANATION_RESPONSE_SCHEMA = (
    "request_id bigint, status string, message string, user_id bigint, movie_id bigint, movie_title string,"
    " reason string, first_movie_id bigint, second_movie_id bigint, explanation string"
)
SIMILAR_MOVIES_TYPE = "array<struct<movie_id: bigint, title: string, year: int, similarity_score: double>>"


def _switch_on_resolution_status(
    if_missing: object, if_not_found: object, if_found: object
) -> Column:
    status = F.col("status")
    return (
        F.when(status == "missing", if_missing)
        .when(status == "not_found", if_not_found)
        .otherwise(if_found)
    )


class RecommendationService:
    """Serves request logs, dropping requests that cannot be served and quarantining them in the workspace.

    The ``*_responses`` methods instead return one row per request, with a status and, for errors, a message.
    """

    def __init__(self, workspace: Workspace, models: ModelSet, movies: DataFrame):
        self.workspace = workspace
        self.models = models
        self.movies = movies

    @cached_property
    def recommender(self) -> Recommender:
        return Recommender(self.models, self.movies)

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write results tagged with the snapshot that produced them, and return the stored copy."""
        with self.workspace.output(name).publish(
            snapshot=self.models.snapshot
        ) as version:
            return version.write(df, file_format=file_format)

    def list_requests(self, request_log: DataFrame) -> DataFrame:
        self.workspace.quarantine("recommend_requests").write(
            incomplete_requests(request_log, "user_id")
        )
        return parse_list_requests(request_log)

    def _explained(self, request_log: DataFrame) -> DataFrame:
        similar_movies = self.models.required(ITEM_CF).look_alikes(USER_MIN_SIMILARITY)
        histories = materialize(
            semi_join_users(self.models.matrix.histories(), request_log)
        )
        return with_user_explanations(
            pair_requests(request_log), histories, similar_movies, self.movies
        )

    def explanations(self, request_log: DataFrame) -> DataFrame:
        self.workspace.quarantine("pair_requests").write(
            incomplete_requests(request_log, "user_id", "movie_id")
        )
        return self._explained(request_log)

    def explanation_responses(self, request_log: DataFrame) -> DataFrame:
        explained = with_display_title_for(
            self._explained(request_log), self.movies, "movie_id", "movie_title"
        )
        message = F.lit("The request needs both a user_id and a movie_id.").alias(
            "message"
        )
        rejected = incomplete_requests(request_log, "user_id", "movie_id").select(
            "request_id", message
        )
        responses = explained.unionByName(rejected, allowMissingColumns=True)
        status = F.when(F.isnull("message"), "success").otherwise("error")
        return conform_to_schema(
            responses.withColumn("status", status), EXPLANATION_RESPONSE_SCHEMA
        )

    def _similar(self, requests: DataFrame, *keys: str) -> DataFrame:
        neighbours = self.models.required(ITEM_CF).most_similar(requests)
        renamed = neighbours.selectExpr(
            *keys,
            "rank",
            "movie_id AS target_id",
            "neighbour_id AS movie_id",
            "similarity"
        )
        return with_display_titles(renamed, self.movies)

    def similar_titles(self, request_log: DataFrame) -> DataFrame:
        requests = match_titles(title_requests(request_log), self.movies)
        unresolved = requests.where(F.isnull("movie_id")).selectExpr(
            "request_id", "title_text", "status AS reason"
        )
        self.workspace.quarantine("title_requests").write(unresolved)
        return self._similar(
            requests.select("request_id", "movie_id", "k"), "request_id"
        )

    def similar_responses(self, request_log: DataFrame) -> DataFrame:
        """Return one response per similar-title request. Each distinct movie and ``k`` is computed once."""
        requests = match_titles(title_requests(request_log), self.movies)
        entry = F.struct(
            "movie_id",
            "title",
            "release_year",
            round_for_display("similarity", 4).cast("double"),
        ).alias("entry")
        entries = (
            F.sort_array(F.collect_list(F.struct("rank", entry)))["entry"]
            .cast(SIMILAR_MOVIES_TYPE)
            .alias("entries")
        )
        lists = (
            self._similar(requests.select("movie_id", "k").distinct(), "k")
            .groupBy("target_id", "k")
            .agg(entries)
        )
        not_found_message = F.concat(
            F.lit("No movie is called '"), "title_text", F.lit("'.")
        )
        return join_lookup(
            requests.withColumnRenamed("movie_id", "target_id"),
            lists,
            ["target_id", "k"],
            "left",
        ).select(
            "request_id",
            _switch_on_resolution_status(400, 404, 200).alias("code"),
            _switch_on_resolution_status("error", "error", "success").alias("status"),
            _switch_on_resolution_status(
                "The request has no title.", not_found_message, None
            ).alias("message"),
            _switch_on_resolution_status(None, None, F.col("title_text")).alias(
                "target_title"
            ),
            "target_id",
            _switch_on_resolution_status(
                None, None, F.coalesce("entries", F.array())
            ).alias("similar_movies"),
        )
