"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql import types as T

HEARTBEAT_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

HEARTBEATS = T.StructType([
    T.StructField("application_name", T.StringType()),
    T.StructField("instance_name", T.StringType()),
    T.StructField("heartbeat_epoch", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SETTINGS = T.StructType([
    T.StructField("application_name", T.StringType()),
    T.StructField("window_seconds", T.LongType()),
    T.StructField("grace_seconds", T.LongType()),
    T.StructField("sink_topic", T.StringType()),
])

SETTINGS_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("application_name", T.StringType()),
    T.StructField("window_duration_seconds", T.LongType()),
    T.StructField("grace_duration_seconds", T.LongType()),
    T.StructField("sink_topic", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

REPORT_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

REPORTS = T.StructType([
    T.StructField("application_name", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("dead_instances", T.ArrayType(T.StringType())),
    T.StructField("sink_topic", T.StringType()),
])

DECODED_HEARTBEATS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("application_name", T.StringType()),
    T.StructField("instance_name", T.StringType()),
    T.StructField("heartbeat_epoch", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("reject_reason", T.StringType()),
])
