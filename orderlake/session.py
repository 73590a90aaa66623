"""SparkSession setup for the CLI. Every job can also run in a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "orderlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, unless overridden by ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    defaults = dict(RECOMMENDED_SETTINGS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
