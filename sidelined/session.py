"""SparkSession factory with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # All tasks in a training wave read one small shuffle block, so locality preferences would queue them on one host.
    "spark.shuffle.reduceLocality.enabled": "false",
    # A study generates more classes than the default cache size of 100, and evicted classes need JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming season totals never evict their state, so store it in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "sidelined", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
