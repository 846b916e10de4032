"""Spark sessions for the command line, notebooks and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cartilha.sources.files import skip_local_checksums

# These settings do not affect results, so an externally created session also works.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run the same query plans for every date and micro-batch. A shared class loader and a larger
    # codegen cache avoid recompiling the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    # Without its native library, Hadoop spawns a `chmod` process per local file; vfork reduces the overhead.
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
    # Small shuffles should still keep every core busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master, resources and checkpoint directory from `spark-submit`."""
    builder = SparkSession.builder.appName("cartilha")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    spark = cluster_session(
        {**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )
    skip_local_checksums(spark)
    return spark
