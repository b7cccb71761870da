"""Kafka topic reader and writer for the heartbeat and report topics.

Thin wrappers over Spark's ``kafka`` source and sink (the
``spark-sql-kafka`` package must be on the classpath).  The frames they
produce and consume have the same columns as the Parquet dumps
(``key, value, topic, partition, offset, timestamp``), so every job runs
unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEARTBEAT_TOPIC = "liveness.heartbeat.v1"


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = HEARTBEAT_TOPIC, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Read a whole topic as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def write_records(records: DataFrame, bootstrap_servers: str, max_request_size: int = 10_000_000) -> None:
    """Write ``key``, ``value`` and per-row ``topic`` columns to Kafka (each row to its own topic)."""
    (
        records.select("key", "value", "topic")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.max.request.size", str(max_request_size))
        .save()
    )
