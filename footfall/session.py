"""Spark session configuration for the library."""

from pyspark.sql import SparkSession

# These affect correctness, so they are always set.
REQUIRED_SETTINGS = {
    # Compute hour, day and month boundaries in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These only affect performance, so values set by the caller take precedence.
TUNING_SETTINGS = {
    # Split skewed join partitions even if an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Merge a high-volume session's events into session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Streaming state grows with the number of open sessions, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    tuning = dict(TUNING_SETTINGS)
    if is_local(spark):
        # Streaming opens one state store per partition, and the default 200 overload one machine.
        tuning["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in tuning.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_session(app_name: str = "footfall") -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())
