"""Ingest of the raw heartbeat topic, and queries over the typed heartbeats.

* ``heartbeat_scan``: the raw records as keyed text, nothing dropped.
* ``heartbeat_decode``: one typed row per distinct record, bad records set
  aside with a reason (:mod:`pulsewatch.functions.decode`).
* ``ingest_heartbeats``: the decode job - accepted rows to a typed table,
  rejects to a quarantine table, or a hard failure in strict mode.
* ``heartbeat_archive``: accepted rows landed as Parquet partitioned by
  application and event date, re-runnable without duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch import schemas
from pulsewatch.functions.decode import decode_heartbeats
from pulsewatch.functions.timecols import epoch_date, event_timestamp, millis_timestamp
from pulsewatch.operators.liveness import APP, valid_heartbeats
from pulsewatch.operators.settings import attach_settings, bounded_broadcast
from pulsewatch.session import input_tag, job_folder
from pulsewatch.sources import read_heartbeat_records, read_heartbeats, read_settings

# The offset comes first: rows are sorted by these columns, and it alone tells most of them apart.
RECORD_KEY = ["offset", "partition", "topic"]


class RejectedRecordsError(RuntimeError):
    """Raised by strict ingest when any record is rejected."""


def heartbeat_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw heartbeat record as keyed text, in arrival order, copies included."""
    return read_heartbeat_records(spark, base_dir).select(
        F.col("key").cast("string").alias(APP),
        F.col("value").cast("string").alias("value_text"),
        "partition",
        "offset",
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode raw records (copies of one record kept once) into typed rows with ``reject_reason``.

    ``key`` and ``value`` keep the raw bytes of rejected records only.
    """
    # Parsing costs far more than the shuffle that brings copies together.  Behind it, all cores
    # take part, however few files hold the records, and each record is parsed once.
    single = (
        records.select("topic", "partition", "offset", "timestamp", "key", "value")
        .repartition(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    )
    decoded = decode_heartbeats(single)
    rejected = F.col("reject_reason").isNotNull()
    return decoded.select(
        "topic", "partition", "offset", "timestamp",
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        APP, "instance_name", "heartbeat_epoch",
        F.col("offset").alias("seq"),
        "reject_reason",
    )


def accepted_heartbeats(decoded: DataFrame) -> DataFrame:
    """Typed heartbeats (``application_name, instance_name, heartbeat_epoch, seq``) of accepted records."""
    return decoded.where(F.col("reject_reason").isNull()).select(APP, "instance_name", "heartbeat_epoch", "seq")


def decoded_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_records(read_heartbeat_records(spark, base_dir))


def heartbeat_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per distinct heartbeat record, with the reason when it was rejected."""
    return decoded_topic(spark, base_dir).select(*schemas.DECODED_HEARTBEATS.fieldNames())


def ingest_heartbeats(records: DataFrame, out_path: str, strict: bool = False) -> None:
    """Decode ``records`` in one pass into a typed heartbeat table and a quarantine.

    ``<out_path>/status=accepted`` holds the typed heartbeats and
    ``<out_path>/status=rejected`` the raw key and value bytes of every bad
    record with its reason (read them with :func:`read_ingested` and
    :func:`read_quarantine`).  In strict mode any reject fails the job
    before anything is written.
    """
    decoded = decode_records(records)
    if strict:
        sample = decoded.where(F.col("reject_reason").isNotNull()).select(
            "partition", "offset", "reject_reason"
        ).limit(10).collect()
        if sample:
            listed = ", ".join(f"{r['partition']}/{r['offset']}: {r['reject_reason']}" for r in sample)
            raise RejectedRecordsError(f"strict ingest refused rejected records (first ones: {listed})")
    rejected = F.col("reject_reason").isNotNull()
    (
        decoded.select(
            "topic", "partition", "offset", "key", "value",
            APP, "instance_name", "heartbeat_epoch", "seq", "reject_reason",
            F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
        )
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(out_path)
    )


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
])


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """Typed heartbeats written by :func:`ingest_heartbeats`."""
    return spark.read.schema(schemas.HEARTBEATS).parquet(f"{out_path}/status=accepted")


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Rejected records (raw bytes and reason) written by :func:`ingest_heartbeats`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_path}/status=rejected")


def archive_rows(decoded: DataFrame) -> DataFrame:
    return accepted_heartbeats(decoded).withColumn("event_date", epoch_date(F.col("heartbeat_epoch")))


ARCHIVE_SCHEMA = T.StructType([
    *schemas.HEARTBEATS.fields,
    T.StructField("event_date", T.DateType()),
])


def write_archive(decoded: DataFrame, path: str) -> None:
    """Write accepted heartbeats partitioned by application and event date.

    Only the (application, date) partitions present in the input are
    replaced (dynamic partition overwrite), so re-running a load leaves no
    duplicates.  Rows are range-partitioned on (application, date, seq)
    first: a busy application-day is split over as many tasks and files as
    its size needs, while small ones share a task.  The name stays in the
    rows, too, as a folder cannot tell an empty one from none.
    """
    (
        archive_rows(decoded)
        .withColumn("application", F.col(APP))
        .repartitionByRange(F.col(APP), F.col("event_date"), F.col("seq"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("application", "event_date")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.fieldNames())


def heartbeat_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land accepted heartbeats as a partitioned Parquet archive and read it back."""
    # A folder for each run, so that nothing of an earlier input stays.
    path = job_folder(spark, "heartbeat_archive", input_tag(base_dir), uuid.uuid4().hex)
    write_archive(decoded_topic(spark, base_dir), path)
    return read_archive(spark, path)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per reason and key, with their offset range."""
    return (
        decoded_topic(spark, base_dir)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason", APP)
        .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    )


def heartbeat_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records and distinct instances per key and event-time hour."""
    hb = accepted_heartbeats(decoded_topic(spark, base_dir))
    return (
        hb.withColumn("hour_start", F.col("heartbeat_epoch") - F.pmod("heartbeat_epoch", F.lit(3600)))
        .groupBy(APP, "hour_start")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("instance_name").alias("instances"))
    )


def _folded(name: Column) -> Column:
    """Name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def unconfigured_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on the topic that match no configured application, with the name each probably meant."""
    settings = bounded_broadcast(read_settings(spark, base_dir).select(APP))
    hb = accepted_heartbeats(decoded_topic(spark, base_dir)).join(settings, APP, "left_anti")
    per_key = hb.groupBy(APP).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("instance_name").alias("instances")
    )
    near = settings.select(_folded(F.col(APP)).alias("_folded"), F.col(APP).alias("near_match")).groupBy(
        "_folded"
    ).agg(F.min("near_match").alias("near_match"))
    return (
        per_key.withColumn("_folded", _folded(F.col(APP)))
        .join(F.broadcast(near), "_folded", "left")
        .select(APP, "records", "instances", "near_match")
    )


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every heartbeat with a non-negative epoch, from its payload epoch.

    Milliseconds that do not fit 64 bits are null.
    """
    hb = read_heartbeats(spark, base_dir).where(F.col("heartbeat_epoch") >= 0)
    return hb.select(
        APP, "seq",
        F.try_multiply("heartbeat_epoch", F.lit(1000)).alias("event_ms"),
        event_timestamp(F.col("heartbeat_epoch")).alias("event_time"),
    )


# The application that application_filter keeps.
FILTER_APPLICATION = "checkout-api"


def application_filter(spark: SparkSession, base_dir: str, application: str = FILTER_APPLICATION) -> DataFrame:
    """Heartbeats of one application, matched exactly (case, spaces and code points count)."""
    return read_heartbeats(spark, base_dir).where(F.col(APP) == F.lit(application))


def application_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats of configured applications with their window, grace and sink."""
    return attach_settings(read_heartbeats(spark, base_dir), read_settings(spark, base_dir))


# Milliseconds sent as seconds: epochs at or above this are past year 5138 as seconds.
MILLISECOND_EPOCH_FLOOR = 100_000_000_000


def millisecond_epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats whose epoch looks like milliseconds sent as seconds (any application)."""
    hb = read_heartbeats(spark, base_dir).where(F.col("heartbeat_epoch") >= MILLISECOND_EPOCH_FLOOR)
    return hb.dropDuplicates([APP, "seq"]).select(
        APP, "seq", "instance_name", "heartbeat_epoch",
        millis_timestamp(F.col("heartbeat_epoch")).alias("read_as_ms"),
    )


def duplicate_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured application: repeated rows and re-sent heartbeats among valid rows."""
    valid = valid_heartbeats(read_heartbeats(spark, base_dir), read_settings(spark, base_dir))
    # Two distinct-count passes as plain aggregates: each shuffles on its own full key,
    # so a busy application is spread over many tasks.
    rows = valid.groupBy(APP, "instance_name", "heartbeat_epoch", "seq").count()
    beats = rows.groupBy(APP, "instance_name", "heartbeat_epoch").agg(
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("d")
    )
    return beats.groupBy(APP).agg(
        F.sum("n").alias("rows"), F.sum("d").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_beats")
    ).select(
        APP, "rows", "distinct_rows", "distinct_beats",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("distinct_beats")).alias("resent_beats"),
    )


# Longest instance name that is still a valid host name.
MAX_INSTANCE_NAME = 253


def instance_name_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance names that split or mislead liveness: spaces, non-ASCII, over-long, non-NFC, case twins."""
    from pulsewatch.functions.text import is_nfc

    pairs = read_heartbeats(spark, base_dir).where(F.col("instance_name").isNotNull()).select(
        APP, "instance_name"
    ).distinct()
    twins = pairs.groupBy(APP, F.lower("instance_name").alias("_lower")).agg(
        F.count(F.lit(1)).alias("_spellings")
    )
    name = F.col("instance_name")
    flagged = (
        pairs.withColumn("_lower", F.lower(name))
        .join(twins, [APP, "_lower"])
        .select(
            APP, "instance_name",
            name.rlike(r"(?U)^\s|\s$").alias("outer_space"),
            name.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
            (F.length(name) > MAX_INSTANCE_NAME).alias("too_long"),
            # Pure ASCII is always NFC; only other names go through Python.
            F.when(name.rlike(r"[^\x00-\x7F]"), ~is_nfc(name)).otherwise(F.lit(False)).alias("not_nfc"),
            (F.col("_spellings") > 1).alias("case_twin"),
        )
    )
    return flagged.where(
        F.col("outer_space") | F.col("non_ascii") | F.col("too_long") | F.col("not_nfc") | F.col("case_twin")
    )


_DECODE_CTE = """
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM heartbeat_records
), d AS (
  SELECT "partition", "offset", decode(key) AS application_name, decode(value) AS v,
         key IS NULL AS nk, value IS NULL AS nv,
         try(json(decode(value))) AS j
  FROM recs
), t AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.instanceName') AS it,
         json_type(j, '$.heartbeatEpoch') AS et,
         json_extract_string(j, '$.heartbeatEpoch') AS es
  FROM d
), e AS (
  SELECT *, CASE WHEN et IS NULL OR et = 'NULL' THEN 0
                 WHEN et IN ('UBIGINT', 'BIGINT') THEN try_cast(es AS BIGINT)
                 WHEN et = 'VARCHAR' AND regexp_full_match(es, '-?[0-9]+') THEN try_cast(es AS BIGINT)
            END AS ep
  FROM t
), r AS (
  SELECT *, CASE WHEN nk THEN 'null_key' WHEN nv THEN 'null_value'
                 WHEN j IS NULL OR jt <> 'OBJECT' THEN 'malformed_json'
                 WHEN it IS NULL OR it <> 'VARCHAR' THEN 'null_instance'
                 WHEN ep IS NULL OR ep < 0 THEN 'bad_epoch' END AS reject_reason
  FROM e
), decoded AS (
  SELECT "partition", "offset", application_name,
         CASE WHEN reject_reason IS NULL THEN json_extract_string(j, '$.instanceName') END AS instance_name,
         CASE WHEN reject_reason IS NULL THEN ep END AS heartbeat_epoch,
         "offset" AS seq, reject_reason
  FROM r
), accepted AS (
  SELECT application_name, instance_name, heartbeat_epoch, seq FROM decoded WHERE reject_reason IS NULL
)
"""

# Reference SQL (DuckDB) of the decode and the queries over decoded records.
HEARTBEAT_DECODE_SQL = _DECODE_CTE + "SELECT * FROM decoded"

HEARTBEAT_SCAN_SQL = """
SELECT decode(key) AS application_name, decode(value) AS value_text, "partition", "offset"
FROM heartbeat_records"""

REJECT_SUMMARY_SQL = _DECODE_CTE + """
SELECT reject_reason, application_name, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM decoded WHERE reject_reason IS NOT NULL GROUP BY ALL"""

HEARTBEAT_VOLUME_HOURLY_SQL = _DECODE_CTE + """
SELECT application_name, heartbeat_epoch - heartbeat_epoch % 3600 AS hour_start, count(*) AS records,
       count(DISTINCT instance_name) AS instances
FROM accepted GROUP BY ALL"""

UNCONFIGURED_APPLICATIONS_SQL = _DECODE_CTE + """
SELECT a.application_name, count(*) AS records, count(DISTINCT a.instance_name) AS instances,
       (SELECT min(s.application_name) FROM liveness_settings s
        WHERE lower(trim(s.application_name)) = lower(trim(a.application_name))) AS near_match
FROM accepted a
WHERE a.application_name NOT IN (SELECT application_name FROM liveness_settings)
GROUP BY a.application_name"""

HEARTBEAT_ARCHIVE_SQL = _DECODE_CTE + """
SELECT application_name, instance_name, heartbeat_epoch, seq,
       CASE WHEN heartbeat_epoch <= 253402300799
            THEN DATE '1970-01-01' + CAST(heartbeat_epoch // 86400 AS INTEGER) END AS event_date
FROM accepted"""

EVENT_TIME_SQL = """
SELECT application_name, seq, heartbeat_epoch * 1000 AS event_ms,
       CASE WHEN heartbeat_epoch <= 253402300799 THEN make_timestamp(heartbeat_epoch * 1000000) END
         AS event_time
FROM heartbeats WHERE heartbeat_epoch >= 0"""

APPLICATION_FILTER_SQL = """
SELECT application_name, instance_name, heartbeat_epoch, seq FROM heartbeats
WHERE application_name = 'checkout-api'"""

APPLICATION_SETTINGS_SQL = """
SELECT h.application_name, h.instance_name, h.heartbeat_epoch, h.seq, s.window_seconds,
       s.grace_seconds, s.sink_topic
FROM heartbeats h JOIN liveness_settings s USING (application_name)"""

MILLISECOND_EPOCHS_SQL = """
SELECT DISTINCT ON (application_name, seq) application_name, seq, instance_name, heartbeat_epoch,
       CASE WHEN heartbeat_epoch <= 253402300799999 THEN make_timestamp(heartbeat_epoch * 1000) END
         AS read_as_ms
FROM heartbeats WHERE heartbeat_epoch >= 100000000000"""

DUPLICATE_HEARTBEATS_SQL = """
WITH v AS (
  SELECT h.* FROM heartbeats h JOIN liveness_settings s USING (application_name)
  WHERE h.instance_name IS NOT NULL AND h.heartbeat_epoch >= 0
)
SELECT application_name, count(*) AS rows,
       count(DISTINCT (instance_name, heartbeat_epoch, seq)) AS distinct_rows,
       count(DISTINCT (instance_name, heartbeat_epoch)) AS distinct_beats,
       count(*) - count(DISTINCT (instance_name, heartbeat_epoch, seq)) AS repeated_rows,
       count(DISTINCT (instance_name, heartbeat_epoch, seq)) - count(DISTINCT (instance_name, heartbeat_epoch))
         AS resent_beats
FROM v GROUP BY application_name"""

INSTANCE_NAME_ANOMALIES_SQL = """
WITH p AS (
  SELECT DISTINCT application_name, instance_name FROM heartbeats WHERE instance_name IS NOT NULL
), f AS (
  SELECT application_name, instance_name,
         regexp_matches(instance_name, '^\\s|\\s$') AS outer_space,
         regexp_matches(instance_name, '[^\\x00-\\x7F]') AS non_ascii,
         length(instance_name) > 253 AS too_long,
         nfc_normalize(instance_name) <> instance_name AS not_nfc,
         count(*) OVER (PARTITION BY application_name, lower(instance_name)) > 1 AS case_twin
  FROM p
)
SELECT * FROM f WHERE outer_space OR non_ascii OR too_long OR not_nfc OR case_twin"""
