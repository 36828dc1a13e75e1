"""SparkSession setup with the library's recommended settings."""

import math
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rely on adaptive query execution to split skewed partitions for unsalted hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streams accept arbitrarily late events, so use RocksDB to let state exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reuse generated code across iterations and stream restarts to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
ROWS_PER_TASK = 1_000_000
MIN_PARTITIONS = 12


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAppName("ratecraft")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    configured_counts = (spark.conf.get(key, None) for key in PARTITION_SETTINGS)
    return int(
        next(filter(None, configured_counts), spark.sparkContext.defaultParallelism)
    )


def partitions_for(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return a partition count large enough to limit rows per task and keep all cores busy."""
    parallelism = max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS)
    required_partitions = math.ceil(rows / (rows_per_task or ROWS_PER_TASK))
    return max(required_partitions, min(parallelism, shuffle_partitions(spark)))
