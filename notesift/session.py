"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every Column makes large rule sets slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    # Compressed text is CPU-intensive per byte, so split even small inputs across the cores.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    # Keep embedding batches to a few megabytes rather than tens of megabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` take precedence over all other configuration."""
    builder = SparkSession.builder.appName("notesift")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
