"""SparkSession builder and default configuration for the edpulse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Neither these settings nor the session time zone affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Split skewed partitions (catch-all visits, device accounts) even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint every micro-batch and run more distinct stages than the default codegen cache holds.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "edpulse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence is ``overrides``, ``DEFAULT_SPARK_CONF``, then ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
