"""The whole job - raw heartbeat topic to routed dead-instance reports - and its outputs.

``run_report_job`` validates the settings, decodes the topic with rejects
set aside, applies the liveness rules, writes every report in the wire
format to its application's destination (one folder per sink topic, or a
Kafka topic via :mod:`pulsewatch.sources.kafka`), and appends the run's
audit counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions.wire import report_key_json, report_value_json
from pulsewatch.operators.liveness import APP, LivenessRun
from pulsewatch.operators.settings import validate_settings
from pulsewatch.plans.ingest import _DECODE_CTE, accepted_heartbeats, decode_records, ingest_heartbeats, read_ingested
from pulsewatch.plans.rules import _CORE_CTE, dead_instances_history
from pulsewatch.session import input_tag, job_folder
from pulsewatch.sources import read_heartbeat_records, read_settings

REPORT_COLUMNS = [APP, "start_ms", "end_ms", "dead_instances", "sink_topic"]

ROUTED_SCHEMA = T.StructType([
    T.StructField(APP, T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("dead_instances", T.ArrayType(T.StringType())),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])


class RoutingError(RuntimeError):
    """Raised when a destination holds a report of an application that does not name it."""


def encode_reports(reports: DataFrame) -> DataFrame:
    """Add the wire-format JSON ``key`` and ``value`` of each report."""
    return reports.withColumn("key", report_key_json(F.col(APP), F.col("start_ms"), F.col("end_ms"))).withColumn(
        "value", report_value_json(F.col("dead_instances"))
    )


def audit_counts(reports: DataFrame, *by: str) -> DataFrame:
    """Per application (and ``by``): reports, empty reports, dead-instance entries, first and last window start."""
    return reports.groupBy(*by, APP).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.size("dead_instances") == 0, 1)).alias("empty_reports"),
        F.sum(F.size("dead_instances")).cast("bigint").alias("dead_rows"),
        F.min("start_ms").alias("first_start_ms"),
        F.max("start_ms").alias("last_start_ms"),
    )


def route_reports(reports: DataFrame, path: str) -> None:
    """Write encoded reports to one folder per destination (``<path>/topic=<sink_topic>``)."""
    (
        encode_reports(reports)
        .withColumn("topic", F.col("sink_topic"))
        .select(*ROUTED_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .partitionBy("topic")
        .parquet(path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROUTED_SCHEMA).parquet(path).select(*ROUTED_SCHEMA.fieldNames())


def verify_routing(routed: DataFrame, settings: DataFrame) -> None:
    """Fail if any destination holds a report of an application that does not name it."""
    strays = routed.join(
        settings.select(APP, F.col("sink_topic").alias("topic")), [APP, "topic"], "left_anti"
    ).select(APP, "start_ms", "topic").limit(10).collect()
    if strays:
        raise RoutingError(f"reports on a foreign destination: {[tuple(r) for r in strays]}")


def run_report_job(
    spark: SparkSession, records: DataFrame, settings: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Run the whole job into ``out_dir`` and return the routed reports read back.

    Writes ``ingest/`` (typed heartbeats and the quarantine of rejects),
    ``reports/topic=<sink>/`` (wire-format key and value plus typed columns)
    and appends ``audit/`` rows stamped with the run time.
    """
    settings = validate_settings(settings)
    # Decode once: accepted rows land as a typed table, rejects keep their raw bytes.
    ingest_heartbeats(records, f"{out_dir}/ingest", strict=strict)
    heartbeats = read_ingested(spark, f"{out_dir}/ingest")
    reports = LivenessRun(heartbeats, settings).reports
    route_reports(reports, f"{out_dir}/reports")
    routed = read_routed(spark, f"{out_dir}/reports")
    verify_routing(routed, settings)
    audit_counts(routed).withColumn("run_time", F.current_timestamp()).write.mode("append").parquet(
        f"{out_dir}/audit"
    )
    return routed


def _job_output(spark: SparkSession, base_dir: str) -> DataFrame:
    # A folder for each run: a later one leaves the results of earlier ones readable.
    out = job_folder(spark, "dead_instance_reports", input_tag(base_dir), uuid.uuid4().hex)
    return run_report_job(spark, read_heartbeat_records(spark, base_dir), read_settings(spark, base_dir), out)


def dead_instance_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job over the raw heartbeat topic; reports as written to their destinations."""
    return _job_output(spark, base_dir).select(
        APP, "start_ms", "end_ms", "dead_instances", F.col("topic").alias("sink_topic")
    )


def topic_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of the raw heartbeat topic, computed without writing anything."""
    settings = validate_settings(read_settings(spark, base_dir))
    decoded = decode_records(read_heartbeat_records(spark, base_dir))
    return LivenessRun(accepted_heartbeats(decoded), settings).reports


def report_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports written to one destination per sink topic, read back and checked."""
    return _job_output(spark, base_dir).select(APP, "start_ms", "topic", "key", "value")


def report_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-application counts of the job's reports (also appended to the job's audit table)."""
    return audit_counts(_job_output(spark, base_dir))


def report_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wire-format JSON key and value of every report over the heartbeat archive."""
    return encode_reports(dead_instances_history(spark, base_dir)).select(APP, "start_ms", "key", "value")



def _topic_core_sql() -> str:
    # The liveness rules over the decoded topic instead of the archive.
    core = _CORE_CTE.replace("WITH v AS (", "v AS (", 1).replace("FROM heartbeats h", "FROM accepted h", 1)
    return _DECODE_CTE.rstrip() + "," + core


# Reference SQL (DuckDB) of the whole job and its derived outputs.
DEAD_INSTANCE_REPORTS_SQL = _topic_core_sql() + "SELECT * FROM reports"

REPORT_AUDIT_SQL = _topic_core_sql() + """
SELECT application_name, count(*) AS reports, count(*) FILTER (WHERE len(dead_instances) = 0) AS empty_reports,
       sum(len(dead_instances)) AS dead_rows, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms
FROM reports GROUP BY application_name"""

_KEY_JSON = """'{"applicationName":' || to_json(application_name) || ',"startMs":' || start_ms
  || ',"endMs":' || end_ms || '}'"""
_VALUE_JSON = """'{"instanceNames":' || to_json(dead_instances) || '}'"""

REPORT_ROUTING_SQL = _topic_core_sql() + f"""
SELECT application_name, start_ms, sink_topic AS topic, {_KEY_JSON} AS key, {_VALUE_JSON} AS value
FROM reports"""

REPORT_ENCODE_SQL = _CORE_CTE + f"""
SELECT application_name, start_ms, {_KEY_JSON} AS key, {_VALUE_JSON} AS value FROM reports"""

FLEET_SIZE_STREAM_SQL = _topic_core_sql() + """
SELECT application_name, ws * 1000 AS start_ms, len(live) AS live_count, len(prev) AS previous_count,
       CASE WHEN prev IS NULL THEN len(live)
            ELSE len(list_filter(live, lambda x: NOT list_contains(prev, x))) END AS arrivals,
       CASE WHEN prev IS NULL THEN 0
            ELSE len(list_filter(prev, lambda x: NOT list_contains(live, x))) END AS departures
FROM paired"""

LATE_HEARTBEATS_STREAM_SQL = _topic_core_sql() + """
SELECT application_name, count(*) AS heartbeats,
       count(*) FILTER (WHERE we + g <= clock) AS dropped_late,
       count(*) FILTER (WHERE we + g > clock AND we <= clock) AS saved_by_grace
FROM c GROUP BY application_name"""

REPORT_PUBLISH_STREAM_SQL = _topic_core_sql() + f"""
SELECT sink_topic AS topic, {_KEY_JSON} AS key, {_VALUE_JSON} AS value FROM reports"""

INSTANCE_FLAP_RATE_STREAM_SQL = _topic_core_sql() + """, n AS (
  SELECT *, row_number() OVER (PARTITION BY application_name ORDER BY start_ms) AS number FROM reports
), deaths AS (
  SELECT application_name, start_ms, number, unnest(dead_instances) AS instance_name FROM n
)
SELECT application_name, start_ms, instance_name,
       count(*) OVER (PARTITION BY application_name, instance_name ORDER BY number
                      RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS deaths
FROM deaths"""

APPLICATION_OUTAGES_STREAM_SQL = _DECODE_CTE.rstrip() + """, beats AS (
  SELECT DISTINCT a.application_name, r.timestamp AS silent_from,
         (s.window_seconds + s.grace_seconds) * INTERVAL 1 SECOND AS lasting
  FROM accepted a JOIN heartbeat_records r ON r."offset" = a.seq AND decode(r.key) = a.application_name
  JOIN liveness_settings s ON s.application_name = a.application_name
), gaps AS (
  SELECT *, lead(silent_from) OVER (PARTITION BY application_name ORDER BY silent_from) AS resumed_at FROM beats
)
SELECT application_name, silent_from, resumed_at FROM gaps
WHERE coalesce(resumed_at, (SELECT max(timestamp) FROM heartbeat_records)) >= silent_from + lasting"""
