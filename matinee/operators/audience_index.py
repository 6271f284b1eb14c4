"""Index of the user-based model's audience (its candidate neighbours), laid out so tasks can scan it without a shuffle.

Profiles are stored as a base *segment*: files range-partitioned and sorted by user id. A refresh leaves the base intact
and writes a cumulative delta segment, in which an empty profile is a tombstone. Tasks merge the two on read.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import list_lengths
from matinee.limits import BLOCK_BYTES, SHARD_RATINGS
from matinee.schemas import conform_to_schema
from matinee.sources.layers import BELOW
from matinee.sources.outputs import MAIN_TABLE, Output, Version

PROFILES = (
    "user_id bigint, movie_ids array<bigint>, stars array<int>, mean_rating double"
)
MOVIES = (
    "movie_id bigint, n_raters bigint, mean_deviation double, best_deviation double"
)
BYTES_PER_RATING = 32

# Once the delta exceeds this fraction of the base's size, merging it on every scan costs more than a rebuild.
MAX_CHANGED_SHARE = 0.5

# Maps Hadoop file system URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
ARROW_PROFILES = pa.schema(
    dict(
        user_id=pa.int64(),
        movie_ids=pa.list_(pa.int64()),
        stars=pa.list_(pa.int32()),
        mean_rating=pa.float64(),
    )
)

Batches = Iterator[pa.RecordBatch]
BlockReader = Callable[[], Iterable[pa.Table]]


def _batches(uris: list[str]) -> Batches:
    for uri in uris:
        scheme, _, location = quote(uri, safe=string.punctuation).partition(":")
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{location}"
        )
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            yield from (
                batch.cast(ARROW_PROFILES)
                for batch in file.iter_batches(use_threads=False)
            )


def overlaid(base: Batches, changes: Batches) -> Batches:
    """Merge two segments sorted by user id, holding one batch of each in memory. ``changes`` overrides ``base``."""
    old, new = next(base, None), next(changes, None)
    while old is not None and new is not None:
        old_ids, new_ids = np.asarray(old["user_id"]), np.asarray(new["user_id"])
        n_old, n_new = (
            np.searchsorted(ids, min(old_ids[-1], new_ids[-1]), "right")
            for ids in (old_ids, new_ids)
        )
        unchanged = old.slice(0, n_old).filter(
            ~np.isin(old_ids[:n_old], new_ids[:n_new])
        )
        yield pa.concat_batches([unchanged, new.slice(0, n_new)]).sort_by("user_id")
        old = old.slice(n_old) if n_old < old.num_rows else next(base, None)
        new = new.slice(n_new) if n_new < new.num_rows else next(changes, None)
    for head, rest in ((old, base), (new, changes)):
        if head is not None:
            yield head
            yield from rest


def _blocks(runs: list[list[str]], max_ratings: int) -> Iterator[pa.Table]:
    buffer, remaining_capacity = [], max_ratings
    for batch in reduce(overlaid, map(_batches, runs)):
        is_live = list_lengths(batch["movie_ids"]) > 0
        users = batch if is_live.all() else batch.filter(is_live)
        while users.num_rows:
            cumulative_ratings = list_lengths(users["movie_ids"]).cumsum()
            n_rows = min(
                np.searchsorted(cumulative_ratings, remaining_capacity) + 1,
                users.num_rows,
            )
            buffer.append(users.slice(0, n_rows))
            users = users.slice(n_rows)
            remaining_capacity = remaining_capacity - cumulative_ratings[n_rows - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_capacity = [], max_ratings
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_segment(version: Version, profiles: DataFrame, n_files: int) -> DataFrame:
    sorted_profiles = (
        conform_to_schema(profiles, PROFILES)
        .repartitionByRange(n_files, "user_id")
        .sortWithinPartitions("user_id")
    )
    stored = version.write(sorted_profiles)
    files = (
        stored.groupBy("_metadata.file_name")
        .agg(F.min("user_id").alias("first_id"))
        .collect()
    )
    version.facts["file_names"] = [
        file.file_name for file in sorted(files, key=lambda file: file.first_id)
    ]
    return stored


def _segment_uris(run: Version) -> list[str]:
    uris_by_name = {
        uri.rpartition("/")[2]: uri for uri in run.read(PROFILES).inputFiles()
    }
    return [uris_by_name[name] for name in run.facts["file_names"]]


def _votes(profiles: DataFrame, sign: int = 1) -> DataFrame:
    """Explode profiles into one ``MOVIES`` row per rating, adding a rater or, with ``sign=-1``, retracting one."""
    ratings = profiles.select(
        "mean_rating",
        F.inline(F.arrays_zip("movie_ids", "stars")).alias("movie_id", "rating"),
    )
    deviation = F.col("rating") - F.col("mean_rating")
    return ratings.select(
        "movie_id",
        F.lit(sign).alias("n_raters"),
        deviation.alias("mean_deviation"),
        deviation.alias("best_deviation"),
    )


def _write_movies(version: Version, partial_stats: DataFrame) -> None:
    movie_stats = partial_stats.groupBy("movie_id").agg(
        F.sum("n_raters").alias("n_raters"),
        F.try_divide(
            F.sum(F.col("n_raters") * F.col("mean_deviation")), F.sum("n_raters")
        ).alias("mean_deviation"),
        F.max("best_deviation").alias("best_deviation"),
    )
    stored = version.write(movie_stats.where("n_raters > 0"), "movies")
    version.facts["n_ratings"] = stored.agg(F.zeroifnull(F.sum("n_raters"))).first()[0]


@dataclass(frozen=True)
class AudienceIndex:
    """A ``base`` segment and, after a refresh, a delta segment with all ``changes`` since the base was written."""

    base: Version
    changes: Version | None = None

    @staticmethod
    def write(version: Version, profiles: DataFrame, n_files: int) -> None:
        _write_movies(version, _votes(_write_segment(version, profiles, n_files)))

    @classmethod
    def open(cls, output: Output, version: Version) -> Self:
        return cls(*map(output.stored_version, version.facts.get(BELOW, [])), version)

    def write_update(
        self, version: Version, entering: DataFrame, leaving: DataFrame
    ) -> None:
        """Write a delta that upserts ``entering`` and removes ``leaving``, without reading the base profiles."""
        empty_arrays = {name: F.slice(name, 1, 0) for name in ("movie_ids", "stars")}
        tombstones = leaving.join(entering, "user_id", "left_anti").withColumns(
            empty_arrays
        )
        changes = conform_to_schema(entering, PROFILES).union(
            conform_to_schema(tombstones, PROFILES)
        )
        if self.changes:
            changes = changes.union(
                self.changes.read(PROFILES).join(changes, "user_id", "left_anti")
            )
        delta_size = changes.agg(F.zeroifnull(F.sum(F.size("movie_ids") + 1))).first()[
            0
        ]
        _write_segment(
            version, changes, SHARD_RATINGS.pieces(version.spark, delta_size)
        )
        _write_movies(
            version, self.movies.union(_votes(entering)).union(_votes(leaving, sign=-1))
        )
        version.facts[BELOW] = [self.base.name]

    @property
    def takes_updates(self) -> bool:
        delta_bytes = self.changes.table_bytes[MAIN_TABLE] if self.changes else 0
        return delta_bytes <= MAX_CHANGED_SHARE * self.base.table_bytes[MAIN_TABLE]

    @cached_property
    def profiles(self) -> DataFrame:
        base = self.base.read(PROFILES)
        if not self.changes:
            return base
        changes = self.changes.read(PROFILES)
        return base.join(changes, "user_id", "left_anti").union(
            changes.where("size(movie_ids) > 0")
        )

    @cached_property
    def movies(self) -> DataFrame:
        """Per-movie rating statistics. ``best_deviation`` is an upper bound, as it may come from a removed rating."""
        return (self.changes or self.base).read(MOVIES, "movies")

    @property
    def n_ratings(self) -> int:
        return (self.changes or self.base).facts["n_ratings"]

    @property
    def is_one_block(self) -> bool:
        return SHARD_RATINGS.allows(self.base.spark, self.n_ratings)

    @cached_property
    def reader(self) -> BlockReader:
        """A function that tasks call to iterate over all blocks in user id order, one at a time.

        An audience that fits in one small block is broadcast. A larger one is read directly from storage through Arrow.
        """
        spark = self.base.spark
        if not self.n_ratings:
            return list
        if self.is_one_block and BLOCK_BYTES.allows(
            spark, self.n_ratings * BYTES_PER_RATING
        ):
            broadcast_profiles = spark.sparkContext.broadcast(
                self.profiles.toArrow().sort_by("user_id")
            )
            return lambda: [broadcast_profiles.value]
        return partial(
            _blocks,
            [
                _segment_uris(segment)
                for segment in (self.base, self.changes)
                if segment
            ],
            SHARD_RATINGS.value(spark),
        )
