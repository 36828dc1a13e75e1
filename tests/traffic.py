"""Collect shuffle metrics for Spark jobs from a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle and I/O metrics aggregated across tasks.

    ``rows`` is the total number of shuffle records written.
    ``most`` is the maximum number of shuffle records read by a single task.
    ``moved`` is the sum of shuffle write, disk spill and output bytes.
    """

    rows: int = 0
    most: int = 0
    moved: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield metrics for the jobs run inside the block, populated only after it exits."""
    metrics = ShuffleMetrics()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "jobs",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "jobs").open(encoding="utf-8") as events:
            for task in filter(
                None, (json.loads(event).get("Task Metrics") for event in events)
            ):
                metrics.rows += task["Shuffle Write Metrics"]["Shuffle Records Written"]
                metrics.most = max(
                    metrics.most, task["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics.moved += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                metrics.moved += (
                    task["Disk Bytes Spilled"] + task["Output Metrics"]["Bytes Written"]
                )
