"""Build a SparkSession with the recommended settings for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affects results, so the library also works with an existing session.
RECOMMENDED_SETTINGS = {
    # AQE chooses broadcast joins from runtime sizes and splits skewed join keys and dates.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no usable min/max statistics for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load generates more classes than the default codegen cache holds, so every batch load or
    # micro-batch would recompile them and lose JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, executors query the driver for each class name in generated
    # code, and streams cannot share compiled code. The library adds no artifacts to isolate.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
