"""SparkSession builders with settings tuned for these jobs.

Results do not depend on these settings: the library works with any Spark 4.1 session, in any time
zone, and never modifies the configuration of a caller's session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, microsecond timestamps have statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A streaming query uses the same few hundred generated classes in every micro-batch. Cache them
    # all and share them across the query's cloned sessions to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    # Wide aggregations generate methods too large for the JVM to JIT-compile by default.
    "-XX:-DontCompileHugeMethods",
    # Huge pages avoid most page faults as the heap grows. The option is only supported on Linux.
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session using the master specified by ``spark-submit`` or ``settings``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("pulselake").config(map=config).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", java_options: str = ""
) -> SparkSession:
    """Return a local-mode session sized for tables of up to a few gigabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": " ".join(
                [*_LOCAL_JAVA_OPTIONS, java_options]
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            # Readings compress so well that even a small split or shuffle block justifies a task.
            "spark.sql.files.openCostInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
            # Listing local directories on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    )
