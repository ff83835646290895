"""SparkSession builder and recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An image row holds thousands of values; the default of 4,096 rows produces 50 MB column vectors.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Networks allocate the same large arrays for every slice, and requesting that memory from the OS each time takes
# about a third of their runtime. These settings let glibc retain up to 512 MB of freed memory in each Python
# worker, regardless of the job, so the executor memory overhead must allow for that.
MALLOC_CONFIG = {
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(512 << 20),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
}


def build_session(
    app_name: str = "pixelmill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``overrides`` or ``spark-submit``."""
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
