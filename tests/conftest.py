import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matinee import cli
from matinee.limits import BLOCK_BYTES, SHARD_RATINGS
from matinee.plans.inputs import ALL_MODELS, ensure_workspace_models
from matinee.session import build_session
from matinee.sources.outputs import Workspace
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.settings import with_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so run the tests with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with tiny per-task limits and auto-broadcast disabled, to simulate large tables."""
    settings = {
        BLOCK_BYTES.setting: 30_000,
        SHARD_RATINGS.setting: 900,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
        "spark.sql.shuffle.partitions": 3,
    }
    return with_settings(spark, settings)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_rows())


@pytest.fixture(scope="session")
def unrated_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write cold-start tables: a catalogue and requests, but no rating history or raw input lines."""
    rows = {
        **build_edge_case_rows(),
        "ratings": [],
        "rating_lines": [],
        "title_lines": [],
    }
    return write_tables(tmp_path_factory.mktemp("unrated"), rows)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def trained(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Workspace:
    """Return a workspace with all three models trained on the edge-case tables."""
    return ensure_workspace_models(
        spark, odd_dir, str(tmp_path_factory.mktemp("trained")), *ALL_MODELS
    )


@pytest.fixture(scope="session")
def feeds(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> list[str]:
    """Write two input directories with the same rating history and the rating feed split between them by user."""
    rows = build_edge_case_rows()
    splits = [
        [
            event
            for event in rows["rating_feed"]
            if ((event[1] or 0) % 4 == 0) == in_first_split
        ]
        for in_first_split in (1, 0)
    ]
    return [
        write_tables(tmp_path_factory.mktemp("feed"), {**rows, "rating_feed": split})
        for split in splits
    ]


@pytest.fixture
def served(spark: SparkSession, trained: Workspace, tmp_path: Path) -> Workspace:
    """Return an isolated workspace with a copy of the trained models."""
    shutil.copytree(Path(trained.path, "models"), tmp_path / "served" / "models")
    return Workspace(spark, str(tmp_path / "served"))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def shell(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Callable[..., int]:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(args)
