"""SparkSession configuration for warehouse loads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only: job results do not depend on session settings.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load compiles several hundred codegen stages, which every later load reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of each column expression triples the cost of building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the master passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
