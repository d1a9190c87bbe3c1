"""SparkSession setup with the project's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column operation takes longer than the operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource sizing to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("profilelens").config(map=settings).getOrCreate()
    )
