"""Versioned storage for a workspace's current ratings, updated by upserting rating feeds."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.ratings import (
    RATING_KEY,
    invalid_ratings,
    latest_ratings,
    classify_rating_changes,
)
from matinee.schemas import RATINGS, conform_to_schema
from matinee.sources.layers import LayeredTable
from matinee.sources.outputs import MissingOutputError, Version, Workspace
from matinee.sources.scratch import materialize

OUTPUT = "current_ratings"
HOLDS_OUTPUT = "rating_holds"

# Number of the initial version, which contains only the historical ratings.
HISTORY_VERSION = 1


class MergeInfo(NamedTuple):
    """Log entry for the merge that produced a version. Only ``number`` is set for the initial version."""

    number: int
    batch: str | None = None
    n_inserted: int | None = None
    n_updated: int | None = None


def get_ratings_table(workspace: Workspace) -> LayeredTable:
    return LayeredTable(workspace.output(OUTPUT), RATINGS, RATING_KEY)


def get_held_versions(workspace: Workspace) -> dict[str, int]:
    """Return the rating version numbers that are under a retention hold, keyed by holder."""
    holds_version = workspace.output(HOLDS_OUTPUT).latest()
    return holds_version.facts["holds"] if holds_version else {}


class RatingStore:
    """A workspace's current ratings. ``history_df`` is read only to initialize a workspace that has none yet."""

    def __init__(self, workspace: Workspace, history_df: DataFrame):
        self._workspace = workspace
        self._output = workspace.output(OUTPUT)
        self._table = get_ratings_table(workspace)
        if self._output.latest() is None:
            with self._output.publish() as version:
                self._table.write_base(version, latest_ratings(history_df))
        self.version = self._output.current()

    @property
    def log(self) -> list[MergeInfo]:
        """The merge log from the first version to the current one, including expired versions."""
        return [
            MergeInfo(*entry)
            for entry in self.version.facts.get("log", [[self.version.number]])
        ]

    def readable(self) -> dict[int, Version]:
        return {version.number: version for version in self._output.history()}

    def _numbered(self, number: int) -> Version:
        if number not in (readable := self.readable()):
            raise MissingOutputError(
                f"version {number} of {self._output.path} has expired or never existed"
            )
        return readable[number]

    def read(self, number: int | None = None) -> DataFrame:
        """Read the current ratings, or the ratings as of version ``number``. Fails if that version has expired."""
        return self._table.read(
            self.version if number is None else self._numbered(number)
        )

    def merge(self, feed_df: DataFrame, batch: str | None = None) -> DataFrame:
        """Upsert raw events, quarantine invalid ones, and return the changed ratings with their ``outcome``.

        Only files for the feed's users are read, and only changed user-movie pairs are written. A feed with no changes
        creates no version, unless it is the first merge of a named ``batch``.
        """
        self._workspace.quarantine(
            f"rating_batches/{batch}" if batch else "rating_feed"
        ).write(invalid_ratings(feed_df))
        incoming_df = materialize(latest_ratings(feed_df))
        changes_df = materialize(
            classify_rating_changes(self.ratings_of(incoming_df), incoming_df).where(
                "outcome <> 'unchanged'"
            )
        )
        counts = changes_df.agg(
            *(
                F.count_if(F.col("outcome") == outcome)
                for outcome in ("inserted", "updated")
            )
        ).first()
        if any(counts) or (batch and all(entry.batch != batch for entry in self.log)):
            with self._output.publish() as version:
                self._table.write(
                    version, conform_to_schema(changes_df, RATINGS), onto=self.version
                )
                version.facts["log"] = [
                    *self.log,
                    MergeInfo(version.number, batch, *counts),
                ]
            self.version = version
        return changes_df

    def hold(self, holder: str, number: int | None = None) -> None:
        """Protect a version (default: the current one) from expiry, replacing any previous hold by ``holder``."""
        held_version = self.version if number is None else self._numbered(number)
        self._store_holds(
            {**get_held_versions(self._workspace), holder: held_version.number}
        )

    def release(self, holder: str) -> None:
        self._store_holds(
            {
                name: number
                for name, number in get_held_versions(self._workspace).items()
                if name != holder
            }
        )

    def _store_holds(self, holds: dict[str, int]) -> None:
        if holds != get_held_versions(self._workspace):
            with self._workspace.output(HOLDS_OUTPUT).publish() as version:
                version.facts["holds"] = holds

    def users_changed_since(self, number: int) -> DataFrame:
        """Return the users who may have had a rating inserted or updated after version ``number``."""
        return (
            self._table.changed_since(self.version, number).select("user_id").distinct()
        )

    def ratings_of(self, users_df: DataFrame) -> DataFrame:
        """Return the current ratings for the ``user_id`` values in the materialized ``users_df``."""
        return self._table.read(self.version, users_df)
