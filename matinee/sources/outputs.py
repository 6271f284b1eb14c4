"""Versioned outputs with atomic commits.

Every write goes to a new version directory, and a manifest written last commits it as the current version::

    <workspace>/train/v000002-3fa81c0e/rows/part-....parquet
    <workspace>/train/v000002-3fa81c0e/_MANIFEST.json

Nothing is overwritten, so an interrupted job leaves the previous version readable, a job can read the output it is
replacing, and partial writes are never visible to readers. A version stays readable until it is expired.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from matinee.concurrency import run_concurrently
from matinee.schemas import SchemaError, conform_to_schema
from matinee.sources.files import FileSystem
from matinee.sources.scratch import new_scratch_path
from matinee.sources.tables import create_small_table

MANIFEST = "_MANIFEST.json"
EXPIRED = "_EXPIRED"
MAIN_TABLE = "rows"
BUCKET = "bucket"
VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")

# Text formats fail on malformed records. The CSV options follow RFC 4180 and preserve whitespace around titles.
TEXT_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\0",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class MissingOutputError(FileNotFoundError):
    """Raised when an output has no committed version, or its files changed after they were published."""


class ExpiredVersionError(MissingOutputError):
    """Raised when reading a version that was committed but has since expired."""


# Version directories created by this process. Only these are ever deleted.
_created_by_this_process: set[str] = set()

# Exceptions that reading a missing or corrupt output can raise.
READ_ERRORS = (
    MissingOutputError,
    SchemaError,
    json.JSONDecodeError,
    PySparkException,
    Py4JJavaError,
)


@dataclass
class Version:
    """A single version of an output: its tables plus metadata (``facts``) such as counts and settings."""

    spark: SparkSession
    path: str
    number: int
    facts: dict[str, Any] = field(default_factory=dict)
    table_bytes: dict[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def location(self, table: str = MAIN_TABLE) -> str:
        return f"{self.path}/{table}"

    def write(
        self, df: DataFrame, table: str = MAIN_TABLE, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` and return the stored copy."""
        options = TEXT_OPTIONS.get(file_format, {})
        df.write.options(**options).save(self.location(table), file_format)
        return self.spark.read.load(
            self.location(table), file_format, df.schema, **options
        )

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored copies."""
        writes = (partial(self.write, df, table) for table, df in dfs.items())
        return dict(zip(dfs, run_concurrently(self.spark, *writes)))

    def write_buckets(self, df: DataFrame, table: str = MAIN_TABLE) -> DataFrame:
        """Write ``df`` partitioned by its ``bucket`` column and return the stored copy without that column."""
        df.write.partitionBy(BUCKET).parquet(self.location(table))
        return (
            self.spark.read.schema(df.schema).parquet(self.location(table)).drop(BUCKET)
        )

    def _whole(self, table: str) -> str:
        location = self.location(table)
        fs = FileSystem(self.spark, location)
        if not fs.exists(location) or fs.size(location) != self.table_bytes.get(table):
            raise MissingOutputError(f"{location} differs from what was published")
        return location

    def read(
        self, schema: str, table: str = MAIN_TABLE, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table, validating its size against the manifest and its columns against ``schema``."""
        if file_format in TEXT_OPTIONS:
            return self.spark.read.load(
                self._whole(table), file_format, schema, **TEXT_OPTIONS[file_format]
            )
        return conform_to_schema(
            self.spark.read.load(self._whole(table), file_format), schema
        )

    def read_buckets(
        self,
        schema: str,
        table: str = MAIN_TABLE,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given ``buckets`` (default: all) of a table written by ``write_buckets``."""
        paths = [location := self._whole(table)]
        if buckets is not None:
            partition_dirs = set(FileSystem(self.spark, location).child_names(location))
            paths = [
                f"{location}/{name}"
                for bucket_id in buckets
                if (name := f"{BUCKET}={bucket_id}") in partition_dirs
            ]
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_table(self.spark, [], schema)
        )
        return conform_to_schema(df, schema)


class Output:
    """A named, versioned result of a job, such as a table, a model or a report."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def _has(self, name: str, file_name: str) -> bool:
        return self._files.exists(f"{self.path}/{name}/{file_name}")

    def stored_version(self, name: str) -> Version:
        """Load a version whose files still exist, even if it has expired and only serves as a layer of a later one."""
        if not self._has(name, MANIFEST):
            raise MissingOutputError(
                f"{self.path}/{name} is not complete, or has expired"
            )
        manifest = json.loads(self._files.read_text(f"{self.path}/{name}/{MANIFEST}"))
        return Version(self.spark, f"{self.path}/{name}", **manifest)

    def version(self, name: str) -> Version:
        if self._has(name, EXPIRED):
            raise ExpiredVersionError(f"{self.path}/{name} has expired")
        return self.stored_version(name)

    def folders(self) -> list[tuple[int, str]]:
        """Return the number and name of every version directory, committed or not, newest first."""
        matches = filter(
            None, map(VERSION_NAME.fullmatch, self._files.child_names(self.path))
        )
        return sorted(((int(match[1]), match[0]) for match in matches), reverse=True)

    def history(self) -> Iterator[Version]:
        """Yield the committed, unexpired versions, newest first."""
        for _, name in self.folders():
            if self._has(name, MANIFEST) and not self._has(name, EXPIRED):
                yield self.stored_version(name)

    def expire(self, name: str) -> None:
        """Mark a version as permanently unreadable without deleting its files."""
        if self._has(name, MANIFEST) and not self._has(name, EXPIRED):
            self._files.create_empty(f"{self.path}/{name}/{EXPIRED}")

    def reclaim(self, name: str) -> bool:
        """Delete a version if this process created it, manifest first so that a partial delete is never readable."""
        if (version_dir := f"{self.path}/{name}") not in _created_by_this_process:
            return False
        self._files.delete(f"{version_dir}/{MANIFEST}")
        self._files.delete(version_dir)
        _created_by_this_process.remove(version_dir)
        return True

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def current(self) -> Version:
        version = self.latest()
        if version is None:
            raise MissingOutputError(f"{self.path} has no complete version")
        return version

    @contextmanager
    def publish(self, number: int | None = None, **facts: Any) -> Iterator[Version]:
        """Yield a new version to write tables into, and commit it only if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        version = Version(
            self.spark,
            f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}",
            number,
            facts,
        )
        _created_by_this_process.add(version.path)
        yield version
        for table in self._files.child_names(version.path):
            version.table_bytes[table] = self._files.size(version.location(table))
        manifest = {
            "number": number,
            "facts": version.facts,
            "table_bytes": version.table_bytes,
        }
        self._files.create_text(
            version.location(MANIFEST), json.dumps(manifest, indent=2)
        )

    def write(self, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Publish ``df`` as the output's only table and return the stored copy."""
        with self.publish() as version:
            return version.write(df, file_format=file_format)

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        return self.current().read(schema, file_format=file_format)


class Workspace:
    """A directory holding the outputs of one or more jobs. Defaults to a new one in the shared scratch space."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        root: "Workspace | None" = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark)
        self.root = root or self

    def output(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, f"{self.path}/{name}", self.root)

    def name_of(self, output: str) -> str:
        """Return the name of ``output`` relative to the root workspace."""
        return f"{self.path}/{output}".removeprefix(f"{self.root.path}/")

    def quarantine(self, name: str) -> Output:
        """Return the output that stores an input's rejected rows and their rejection reasons for inspection."""
        return self.output(f"quarantine/{name}")
