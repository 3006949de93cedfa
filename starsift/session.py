"""SparkSession builders with the recommended settings for this library.

The library runs on any Spark Classic session; these settings only improve performance.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Capturing the Python call site of every column expression dominates the runtime of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The studies generate more distinct stages than fit in the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Batch jobs favour throughput over short GC pauses, and generate many classes.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("starsift")
        .config(map=merged_settings)
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with `cores` cores and a heap of 1 GB plus 1 GB per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": f"{1 + cores}g",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            # Over TCP, a short stage with Python workers takes about twice as long.
            "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
            "spark.driver.defaultJavaOptions": _LOCAL_JVM_OPTIONS,
            **(settings or {}),
        }
    )
