"""Queries over the raw dump of the dead-instance report topics.

A record is valid when its key parses as a report key and its value as an
instance list (:mod:`pulsewatch.functions.wire`); headers are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.wire import parse_report_key, parse_report_value
from pulsewatch.operators.liveness import APP
from pulsewatch.operators.settings import bounded_broadcast
from pulsewatch.sources import read_report_records, read_settings

REPORT_KEY = [APP, "start_ms", "end_ms"]


def parsed_report_records(records: DataFrame) -> DataFrame:
    """Records with parsed key columns (null when invalid) and ``names`` (null when the value is invalid)."""
    return (
        records.withColumn("_k", parse_report_key(F.col("key")))
        .withColumn("names", parse_report_value(F.col("value")))
        .select(
            "topic", "partition", "offset", "timestamp",
            F.col("_k.application_name").alias(APP),
            F.col("_k.start_ms").alias("start_ms"),
            F.col("_k.end_ms").alias("end_ms"),
            "names",
        )
    )


def valid_key_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_report_records(read_report_records(spark, base_dir)).where(F.col(APP).isNotNull())


def valid_report_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_key_records(spark, base_dir).where(F.col("names").isNotNull())


def current_reports(records: DataFrame) -> DataFrame:
    """Per report key, the valid record with the latest timestamp (then partition, then offset)."""
    latest = Window.partitionBy(*REPORT_KEY).orderBy(
        F.desc("timestamp"), F.desc("partition"), F.desc("offset")
    )
    return (
        records.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select(*REPORT_KEY, F.col("names").alias("dead_instances"), "topic")
    )


def report_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed reports read back from the report topics, one current report per window key."""
    return current_reports(valid_report_records(spark, base_dir))


def report_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report keys delivered with at least two different dead-instance sets."""
    return (
        valid_report_records(spark, base_dir)
        .groupBy(*REPORT_KEY)
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("names").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def report_topic_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report records on a topic other than their application's configured destination."""
    settings = bounded_broadcast(read_settings(spark, base_dir).select(APP, F.col("sink_topic").alias("expected_topic")))
    return (
        valid_key_records(spark, base_dir)
        .join(settings, APP, "left")
        .where(F.col("expected_topic").isNull() | (F.col("topic") != F.col("expected_topic")))
        .select("topic", "partition", "offset", APP, "start_ms", "expected_topic")
    )


def instance_death_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each instance was reported dead, from the current published reports."""
    return (
        report_readback(spark, base_dir)
        .select(APP, "start_ms", F.explode("dead_instances").alias("instance_name"))
        .groupBy(APP, "instance_name")
        .agg(
            F.count(F.lit(1)).alias("deaths"),
            F.min("start_ms").alias("first_death_ms"),
            F.max("start_ms").alias("last_death_ms"),
        )
    )


def report_publish_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milliseconds between each report's window end and its append to the topic."""
    return valid_key_records(spark, base_dir).select(
        "topic", "partition", "offset", APP, "start_ms",
        (F.unix_millis(F.col("timestamp")) - F.col("end_ms")).alias("lag_ms"),
    )


_REPORT_CTE = """
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp",
         try(json(decode(key))) AS k, try(json(decode(value))) AS v
  FROM report_records
), t AS (
  SELECT *, json_type(k) AS kt, json_type(k, '$.applicationName') AS app_t,
         json_type(k, '$.startMs') AS st, json_type(k, '$.endMs') AS et,
         json_type(v) AS vt, json_type(v, '$.instanceNames') AS nt
  FROM p
), keyed AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(k, '$.applicationName') AS application_name,
         CAST(json_extract(k, '$.startMs') AS BIGINT) AS start_ms,
         CAST(json_extract(k, '$.endMs') AS BIGINT) AS end_ms,
         CASE WHEN vt = 'OBJECT' AND nt = 'ARRAY'
                   AND len(list_filter(CAST(json_extract(v, '$.instanceNames[*]') AS JSON[]),
                                       lambda x: json_type(x) <> 'VARCHAR')) = 0
              THEN list_sort(list_distinct(CAST(json_extract_string(v, '$.instanceNames[*]') AS VARCHAR[])))
         END AS names
  FROM t
  WHERE kt = 'OBJECT' AND app_t = 'VARCHAR' AND st IN ('UBIGINT', 'BIGINT') AND et IN ('UBIGINT', 'BIGINT')
), valid AS (
  SELECT * FROM keyed WHERE names IS NOT NULL
), current AS (
  SELECT application_name, start_ms, end_ms, names AS dead_instances, topic
  FROM (SELECT *, row_number() OVER (PARTITION BY application_name, start_ms, end_ms
                                     ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk
        FROM valid)
  WHERE rk = 1
)
"""

# Reference SQL (DuckDB) of the report-topic queries.
REPORT_READBACK_SQL = _REPORT_CTE + "SELECT * FROM current"

REPORT_CONFLICTS_SQL = _REPORT_CTE + """
SELECT application_name, start_ms, end_ms, count(*) AS records, count(DISTINCT names) AS versions
FROM valid GROUP BY ALL HAVING count(DISTINCT names) >= 2"""

REPORT_TOPIC_MISMATCH_SQL = _REPORT_CTE + """
SELECT k.topic, k."partition", k."offset", k.application_name, k.start_ms, s.sink_topic AS expected_topic
FROM keyed k LEFT JOIN liveness_settings s USING (application_name)
WHERE s.sink_topic IS NULL OR k.topic <> s.sink_topic"""

INSTANCE_DEATH_COUNTS_SQL = _REPORT_CTE + """
SELECT application_name, instance_name, count(*) AS deaths, min(start_ms) AS first_death_ms,
       max(start_ms) AS last_death_ms
FROM (SELECT application_name, start_ms, unnest(dead_instances) AS instance_name FROM current)
GROUP BY ALL"""

REPORT_PUBLISH_LAG_SQL = _REPORT_CTE + """
SELECT topic, "partition", "offset", application_name, start_ms, epoch_us("timestamp") // 1000 - end_ms AS lag_ms
FROM keyed"""
