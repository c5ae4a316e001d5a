"""SparkSession configuration tuned for the jobs, which also run on any caller-provided session."""

from pyspark.sql import SparkSession

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column operation slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A multi-step run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 partitions Spark records only average block sizes, which would hide hot keys from AQE skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Applied only when neither the caller nor the cluster has set a value.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so predicate pushdown can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-user streaming state outgrows the heap; RocksDB keeps it on disk.
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "subledger", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the settings above; ``conf`` extends or overrides them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
