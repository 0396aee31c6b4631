"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF: Mapping[str, str] = {
    # AQE chooses broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lists are only collected per printed line, store or planogram. They are short, so many fit
    # in the hash table before Spark has to fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # A review runs several hundred distinct stages, many of them repeatedly, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session. With isolation on, executors query the driver for every name they compile.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams must accept arbitrarily late data, so state grows without bound. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Unix domain sockets reduce Python worker latency. Local only: cluster temp paths may exceed the socket path limit.
_LOCAL_CONF: Mapping[str, str] = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("shelfshare")
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_CONF if master.startswith("local") else {}
        )
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()
