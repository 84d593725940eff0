"""Session settings the jobs are designed for.

The jobs read whatever session they are given and never change its settings.
These are the settings to start a cluster session with when the tables are
large; every value is a plain Spark option.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Recommended options for large inputs (tens of terabytes).

    * Adaptive execution re-plans at runtime: it coalesces small shuffle
      partitions, splits skewed join partitions (a route or key may hold a
      third of the rows) and turns joins against small aggregates, such as the
      histogram of ride counts, into broadcasts once their real size is known.
    * ``shuffle_partitions`` is the starting point that adaptive execution
      coalesces from; size it so that one partition of the largest shuffle
      (the 13-column dedup) is a few hundred megabytes.
    * Rebalanced writes aim at files of about 256 MB.
    * Streaming state (dedup of distinct rows, month totals, windows) lives in
      RocksDB on local disk instead of executor memory, with changelog
      checkpointing so each micro-batch uploads only what changed.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 4000) -> SparkSession.Builder:
    """Apply :func:`cluster_conf` to a session builder."""
    for key, value in cluster_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder
