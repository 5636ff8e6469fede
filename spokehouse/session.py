"""Session settings that the library depends on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These affect correctness, so they are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still well-formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so user-supplied values take precedence.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches for this many groups in a task's hash table before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let AQE coalesce cached results; otherwise writing them produces one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark's defaults target large inputs. In local mode they would process a few megabytes on just one core.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "2m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, partition discovery launches one listing task per directory.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        )
    }
    for key, value in (PREFERRED_SETTINGS | discovery_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to spark-submit."""
    defaults = SINGLE_MACHINE_SETTINGS if master and master.startswith("local") else {}
    builder = (
        SparkSession.builder.appName("spokehouse")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map={**defaults, **(settings or {})})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
