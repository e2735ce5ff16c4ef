"""Spark session configuration for the CLI commands. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or a micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with `SPARK_CONF`, which reduces planning time without affecting results."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
