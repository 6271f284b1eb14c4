"""User-based collaborative filtering: predicts a rating from the most similar users who rated the movie."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K
from matinee.functions.stars import clip_to_scale
from matinee.limits import SHARD_RATINGS
from matinee.models.matrix import ProfileUpdate, RatingMatrix
from matinee.models.neighbourhood import NeighbourhoodModel
from matinee.operators.audience_index import PROFILES, AudienceIndex
from matinee.operators.blocks import Blocks
from matinee.operators.rater_index import RaterIndex, bucketed_neighbour_offsets
from matinee.operators.user_lists import user_neighbourhood_lists
from matinee.operators.user_similarity import (
    build_audience_blocks,
    nearest_users,
    neighbour_offsets,
    cap_duplicate_profiles,
)
from matinee.sources.layers import LayeredTable
from matinee.sources.outputs import Output, Version, Workspace
from matinee.sources.scratch import materialize

SEARCH_INDEXES = "models/user_search"
AUDIENCE_INDEX, RATER_INDEX = "audience", "raters"
PROFILE_COLUMNS = ["movie_ids", "stars"]


@dataclass(frozen=True)
class UserModel(NeighbourhoodModel):
    """``table`` holds the training profiles of the audience. Similarities, too many to store, are computed on demand."""

    OUTPUT = "models/user_cf"
    SCHEMA = PROFILES

    @staticmethod
    def _fitted_table(matrix: RatingMatrix, n_neighbours: int) -> DataFrame:
        return cap_duplicate_profiles(matrix.users.drop("held_out"), n_neighbours)

    @classmethod
    def _layers(cls, workspace: Workspace) -> LayeredTable:
        return LayeredTable(workspace.output(cls.OUTPUT), cls.SCHEMA, ["user_id"])

    @classmethod
    def _stored_table(cls, workspace: Workspace, version: Version) -> DataFrame:
        return cls._layers(workspace).read(version)

    def updated(self, update: ProfileUpdate) -> Self:
        """Regroup only the users who share an added or removed profile, and write only the delta.

        The audience keeps the first few duplicates of each profile, so removing one duplicate may admit an unchanged
        user, and adding one may evict another. The same delta is applied to a stored audience index, until the
        accumulated changes are large enough that it is cheaper to rebuild the index on the next search.
        """
        affected_profiles = materialize(
            update.arriving.select(*PROFILE_COLUMNS)
            .union(update.leaving.select(*PROFILE_COLUMNS))
            .distinct()
        )
        affected_users = update.matrix.users.join(
            affected_profiles, PROFILE_COLUMNS, "left_semi"
        ).select(self.table.columns)
        new_rows = materialize(
            cap_duplicate_profiles(affected_users, self.n_neighbours)
        )
        old_rows = materialize(
            self.table.join(affected_profiles, PROFILE_COLUMNS, "left_semi")
        )
        upserts = new_rows.join(old_rows, ["user_id", *PROFILE_COLUMNS], "left_anti")
        deletes = old_rows.join(new_rows, "user_id", "left_anti")
        layers = self._layers(update.matrix.workspace)
        with layers.output.publish(
            matrix=update.matrix.version, n_neighbours=self.n_neighbours
        ) as version:
            layers.write(
                version,
                upserts,
                onto=layers.output.version(self.version),
                deleted=deletes,
            )
        model = type(self)(
            update.matrix, layers.read(version), self.n_neighbours, version=version.name
        )
        if (
            self._stored_index(AUDIENCE_INDEX)
            and (index := self.audience_index).takes_updates
        ):
            stale_rows = old_rows.join(
                new_rows, ["user_id", *PROFILE_COLUMNS], "left_anti"
            )
            model._search_index(
                AUDIENCE_INDEX,
                partial(index.write_update, entering=upserts, leaving=stale_rows),
            )
        return model

    def _index_output(self, name: str) -> Output:
        return self.matrix.workspace.output(f"{SEARCH_INDEXES}/{name}")

    def _identity(self, **terms: Any) -> dict[str, Any]:
        return {
            "checksum": self.matrix.checksum,
            "n_neighbours": self.n_neighbours,
            **terms,
        }

    def _stored_index(self, name: str, **terms: Any) -> Version | None:
        versions = self._index_output(name).history()
        return next(
            (
                version
                for version in versions
                if version.facts["for"] == self._identity(**terms)
            ),
            None,
        )

    def _search_index(
        self, name: str, write_index: Callable[[Version], None], **terms: Any
    ) -> Version:
        """Return the named index for these ratings and ``terms``, writing it first if it does not exist."""
        if not (version := self._stored_index(name, **terms)):
            with self._index_output(name).publish(
                **{"for": self._identity(**terms)}
            ) as version:
                write_index(version)
        return version

    @cached_property
    def _audience(self) -> Blocks:
        return build_audience_blocks(self.table, self.matrix.n_ratings)

    @cached_property
    def rater_index(self) -> RaterIndex:
        index_params = {"block_ratings": SHARD_RATINGS.value(self.table.sparkSession)}
        write_index = partial(RaterIndex.write, profiles=self.table, **index_params)
        return RaterIndex.open(
            self._search_index(RATER_INDEX, write_index, **index_params)
        )

    @cached_property
    def audience_index(self) -> AudienceIndex:
        write_index = partial(
            AudienceIndex.write, profiles=self.table, n_files=self._audience.count
        )
        return AudienceIndex.open(
            self._index_output(AUDIENCE_INDEX),
            self._search_index(AUDIENCE_INDEX, write_index),
        )

    def neighbours(self, users: DataFrame | None = None) -> DataFrame:
        """Return the most similar other users for the given rows of the matrix's ``users``, by default all of them."""
        return self._nearest(
            (self.matrix.users if users is None else users).select(
                "user_id", "movie_ids", "stars"
            )
        )

    def _nearest(self, queries: DataFrame) -> DataFrame:
        if self._audience.count > 1:
            return self.rater_index.nearest_users(queries, self.n_neighbours)
        return nearest_users(queries, self._audience, self.n_neighbours)

    def _offsets(self, queries: DataFrame, k: int) -> DataFrame:
        if self._audience.count > 1:
            return bucketed_neighbour_offsets(queries, self.audience_index, k)
        return neighbour_offsets(queries, self._audience, k)

    def _estimate(self, users: DataFrame, k: int) -> DataFrame:
        if k > self.n_neighbours:
            raise ValueError(
                f"the audience was fitted for at most {self.n_neighbours} neighbours"
            )
        offsets = self._offsets(
            users.select("user_id", "mean_rating", "movie_ids", "stars", "targets"), k
        )
        return offsets.withColumn(
            "prediction", clip_to_scale(F.col("mean_rating") + F.col("offset"))
        )

    def recommend(
        self,
        users: DataFrame,
        keys: list[str],
        candidates: DataFrame,
        k: int | Column = DEFAULT_TOP_K,
    ) -> DataFrame:
        """Return each user's top ``k`` candidates by predicted rating, excluding their ``seen_ids``."""
        return user_neighbourhood_lists(
            users, keys, F.lit(k), candidates, self.audience_index, self.n_neighbours
        )
