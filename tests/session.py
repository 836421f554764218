"""Local SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

# The tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Return the active session, or create one in a time zone with DST to expose time-zone-dependent results."""
    session = SparkSession.getActiveSession() or (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
