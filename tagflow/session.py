"""Session settings that large expansion runs rely on.

All are runtime SQL settings (Spark's defaults in recent versions), set
explicitly so a cluster profile that turned them off does not silently lose
them: adaptive execution re-plans joins from measured sizes (small sides are
broadcast only when measured small), splits a skewed join partition such as
the hot stratum's fish, and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streams remember every fish id seen; that outgrows the in-memory state store.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to a session and return it."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark
