"""Recommended Spark session settings. Operators never modify the session configuration."""

from pyspark.sql import SparkSession

# Without forceOptimizeSkewedJoin, AQE does not split a skewed join partition when the join is
# followed by an aggregation on the same key.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SETTINGS = SKEW_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def session_builder(app_name: str = "needlemill") -> SparkSession.Builder:
    """Return a builder; the master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session and return it. The settings affect performance only.

    Forces skew join optimization, and makes streaming queries list a batch's files with one task
    per core instead of one per file.
    """
    for name, value in SKEW_SETTINGS.items():
        spark.conf.set(name, value)
    spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    return spark
