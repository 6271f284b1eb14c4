"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="matinee-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root().name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's subdirectory of the shared root."""
    path = f"{get_shared_root(spark)}/matinee-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    _temporary_folders.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block."""
    created_paths: list[str] = []
    token = _temporary_folders.set(created_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in created_paths:
            FileSystem(spark, path).delete(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action. Intended for steps that all write their results to storage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table, which truncates its lineage and gives Spark accurate size statistics.

    The table is read back with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse by several actions within the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
