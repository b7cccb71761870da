"""Publishing closed windows' reports where their readers expect them.

A destination is a folder ``topic=<sink_topic>`` of wire-format records, and
it is its own delivery log: what is missing after a crash is found by
comparing keys, and published once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP
from pulsewatch.session import path_exists

PUBLISHED = f"{APP} string, start_ms long, key string, value string, topic string"


class ReportPublisher:
    """Appends reports to their destinations under ``root``.

    ``deliver`` gets the same records (``topic``, ``key``, ``value``) first,
    for example to write them to Kafka; after a crash it may get some again.
    """

    def __init__(self, spark: SparkSession, root: str, deliver: Callable[[DataFrame], None] | None = None):
        self.spark, self.root, self.deliver = spark, root.rstrip("/"), deliver

    def published(self) -> DataFrame:
        """All records that the destinations hold."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], PUBLISHED)
        return self.spark.read.schema(PUBLISHED).parquet(self.root)

    def catch_up(self, reports: DataFrame) -> None:
        """Publish those of ``reports`` that no destination holds yet."""
        missing = reports.join(self.published().select("key"), "key", "left_anti").checkpoint()
        if not missing.isEmpty():
            self.publish(missing)

    def publish(self, reports: DataFrame) -> None:
        """Publish reports that are new; one task writes those of an application, oldest window first."""
        records = (
            reports.withColumnRenamed("sink_topic", "topic")
            .select(APP, "start_ms", "key", "value", "topic")
            .repartition(APP)
            .sortWithinPartitions("topic", APP, "start_ms")
        )
        if self.deliver is not None:
            self.deliver(records.select("topic", "key", "value"))
        records.write.mode("append").partitionBy("topic").parquet(self.root)
