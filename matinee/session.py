"""SparkSession factory and default Spark configuration for the jobs."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by hot movie and user keys, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply per-group top-k limits before the shuffle, even for the large candidate sets of a high-recall approximate search.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Streaming state retains every event id seen, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets halve Python task latency, but need a short temporary path, which containers may not have.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from Spark's own configuration."""
    master_conf = (
        {
            "spark.master": master,
            **(LOCAL_SETTINGS if master.startswith("local") else {}),
        }
        if master
        else {}
    )
    conf = {**SETTINGS, **master_conf, **(settings or {})}
    return SparkSession.builder.appName("matinee").config(map=conf).getOrCreate()
