"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One sketch per store or day fits in memory; above this many groups, fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the Python call site of every column expression costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and `spark.checkpoint.dir` are left to the cluster's settings."""
    return (
        SparkSession.builder.appName("tillroll")
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
