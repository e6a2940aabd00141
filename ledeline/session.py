"""Build a Spark session tuned for this workload.

Job results do not depend on these settings, and no job modifies the session it is given.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Captures are highly redundant and compress about 15:1, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A few kilobytes can span hundreds of daily partitions, where per-file overhead outweighs data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Iterative jobs and micro-batches reuse hundreds of generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables have thousands of daily partitions, and Spark would otherwise launch a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
