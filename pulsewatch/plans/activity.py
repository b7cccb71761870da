"""Heartbeat activity: lateness, staleness, sessions, gaps, noisy and silent senders.

These work on valid heartbeats (configured name, instance name present,
epoch >= 0) and mostly ignore acceptance: they describe what senders do,
not what the reports show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timecols import MAX_EPOCH_SECONDS, epoch_date
from pulsewatch.operators.liveness import APP, valid_heartbeats
from pulsewatch.operators.sequence import last_marked_at_or_before, with_previous
from pulsewatch.operators.settings import attach_settings
from pulsewatch.plans.rules import _CORE_CTE, archive_run
from pulsewatch.sources import read_heartbeats, read_settings

SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def _valid_with_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    settings = read_settings(spark, base_dir)
    return attach_settings(valid_heartbeats(read_heartbeats(spark, base_dir), settings), settings)


def approx_daily_distinct_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows and estimated distinct instances per application and UTC day, late rows included."""
    settings = read_settings(spark, base_dir)
    valid = valid_heartbeats(read_heartbeats(spark, base_dir), settings).where(
        F.col("heartbeat_epoch") <= MAX_EPOCH_SECONDS
    )
    return valid.groupBy(APP, epoch_date(F.col("heartbeat_epoch")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("instance_name", SKETCH_RSD).cast("bigint").alias("instances_estimate"),
    )


def lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, approximate 50/90/99th percentiles of how far behind its clock heartbeats arrive."""
    rows = archive_run(spark, base_dir).rows.withColumn("lateness", F.col("clock") - F.col("heartbeat_epoch"))
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(APP).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        APP, "rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# The moment stale_instances_asof looks at: 2026-03-09T12:00:00Z.
ASOF_EPOCH = 1773057600


def stale_instances_asof(spark: SparkSession, base_dir: str, asof: int = ASOF_EPOCH) -> DataFrame:
    """For each instance seen by ``asof``: seconds since its last heartbeat and whether that exceeds window plus grace."""
    rows = _valid_with_settings(spark, base_dir).where(F.col("heartbeat_epoch") <= asof)
    return (
        rows.groupBy(APP, "instance_name")
        .agg(
            F.max("heartbeat_epoch").alias("last_seen_epoch"),
            F.first("window_seconds").alias("_w"),
            F.first("grace_seconds").alias("_g"),
        )
        .select(
            APP, "instance_name", "last_seen_epoch",
            (F.lit(asof) - F.col("last_seen_epoch")).alias("silent_seconds"),
            (F.lit(asof) - F.col("last_seen_epoch") >= F.col("_w") + F.col("_g")).alias("stale"),
        )
    )


def _distinct_epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(application_name, instance_name, heartbeat_epoch, window_seconds, n)``: one row per distinct epoch."""
    return _valid_with_settings(spark, base_dir).groupBy(APP, "instance_name", "heartbeat_epoch").agg(
        F.count(F.lit(1)).alias("n"), F.first("window_seconds").alias("window_seconds")
    )


def instance_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uptime sessions: runs of an instance's heartbeats with no gap longer than its application's window.

    Previous epochs and session starts come from day buckets
    (:mod:`pulsewatch.operators.sequence`), so one chatty instance's whole
    history is never sorted in a single task.
    """
    keys = [APP, "instance_name"]
    epochs = with_previous(_distinct_epochs(spark, base_dir), keys, "heartbeat_epoch", "_prev")
    starts = epochs.withColumn(
        "_new", F.col("_prev").isNull() | (F.col("heartbeat_epoch") - F.col("_prev") > F.col("window_seconds"))
    )
    sessions = last_marked_at_or_before(starts, keys, "heartbeat_epoch", "_new", "session_start")
    return sessions.groupBy(APP, "instance_name", "session_start").agg(
        F.max("heartbeat_epoch").alias("session_end"),
        F.sum("n").alias("heartbeats"),
    )


# A gap is irregular when it exceeds this many times the instance's median gap.
IRREGULAR_GAP_FACTOR = 5
MIN_EPOCHS_FOR_GAPS = 3


def irregular_heartbeat_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between an instance's heartbeats far longer than its own lower-median gap."""
    gaps = (
        with_previous(_distinct_epochs(spark, base_dir), [APP, "instance_name"], "heartbeat_epoch", "_prev")
        .where(F.col("_prev").isNotNull())
        .select(
            APP, "instance_name", F.col("_prev").alias("gap_start"),
            (F.col("heartbeat_epoch") - F.col("_prev")).alias("gap_seconds"),
        )
    )
    # Lower median from the histogram of gap lengths: the window runs over an
    # instance's distinct gap lengths, which stay few for a regular sender.
    keys = [APP, "instance_name"]
    hist = gaps.groupBy(*keys, "gap_seconds").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("gap_seconds").rowsBetween(Window.unboundedPreceding, 0)
    totals = hist.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    medians = (
        hist.withColumn("_cum", F.sum("_c").over(upto))
        .join(totals, keys)
        .where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
        .groupBy(*keys)
        .agg(F.min("gap_seconds").alias("median_gap"), F.first("_n").alias("_n"))
    )
    return (
        gaps.join(medians, [APP, "instance_name"])
        .where(
            (F.col("_n") >= MIN_EPOCHS_FOR_GAPS - 1)
            & (F.col("median_gap") > 0)
            & (F.col("gap_seconds") > F.col("median_gap") * IRREGULAR_GAP_FACTOR)
        )
        .select(APP, "instance_name", "gap_start", "gap_seconds", "median_gap")
    )


TOP_INSTANCES = 5


def noisy_instances(spark: SparkSession, base_dir: str, top: int = TOP_INSTANCES) -> DataFrame:
    """Per application, the instances sending the most valid heartbeats (ties by name)."""
    settings = read_settings(spark, base_dir)
    counts = valid_heartbeats(read_heartbeats(spark, base_dir), settings).groupBy(APP, "instance_name").agg(
        F.count(F.lit(1)).alias("heartbeats")
    )
    order = Window.partitionBy(APP).orderBy(F.desc("heartbeats"), F.asc("instance_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(APP, "rank", "instance_name", "heartbeats")
    )


# End of the archived period: 2026-03-16T00:00:00Z.
SILENCE_CHECK_EPOCH = 1773619200


def silent_applications(spark: SparkSession, base_dir: str, at: int = SILENCE_CHECK_EPOCH) -> DataFrame:
    """Configured applications that fell silent for a whole window plus grace before ``at`` - the reports' blind spot."""
    settings = read_settings(spark, base_dir)
    clocks = valid_heartbeats(read_heartbeats(spark, base_dir), settings).groupBy(APP).agg(
        F.max("heartbeat_epoch").alias("final_clock")
    )
    return (
        settings.join(clocks, APP, "left")
        .where(
            F.col("final_clock").isNull()
            | (F.col("final_clock") + F.col("window_seconds") + F.col("grace_seconds") <= at)
        )
        .select(APP, "final_clock", (F.lit(at) - F.col("final_clock")).alias("silent_seconds"))
    )


_VALID_CTE = """
WITH v AS (
  SELECT h.*, s.window_seconds AS w, s.grace_seconds AS g
  FROM heartbeats h JOIN liveness_settings s USING (application_name)
  WHERE h.instance_name IS NOT NULL AND h.heartbeat_epoch >= 0
)
"""

# Reference SQL (DuckDB) of the exact activity queries.
STALE_INSTANCES_ASOF_SQL = _VALID_CTE + f"""
SELECT application_name, instance_name, max(heartbeat_epoch) AS last_seen_epoch,
       {ASOF_EPOCH} - max(heartbeat_epoch) AS silent_seconds,
       {ASOF_EPOCH} - max(heartbeat_epoch) >= any_value(w) + any_value(g) AS stale
FROM v WHERE heartbeat_epoch <= {ASOF_EPOCH} GROUP BY application_name, instance_name"""

INSTANCE_SESSIONS_SQL = _VALID_CTE + """
, e AS (
  SELECT application_name, instance_name, heartbeat_epoch, any_value(w) AS w, count(*) AS n
  FROM v GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN heartbeat_epoch - lag(heartbeat_epoch) OVER o > w
                   OR lag(heartbeat_epoch) OVER o IS NULL THEN 1 ELSE 0 END AS new
  FROM e WINDOW o AS (PARTITION BY application_name, instance_name ORDER BY heartbeat_epoch)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY application_name, instance_name ORDER BY heartbeat_epoch) AS sid FROM f
)
SELECT application_name, instance_name, min(heartbeat_epoch) AS session_start,
       max(heartbeat_epoch) AS session_end, sum(n) AS heartbeats
FROM s GROUP BY application_name, instance_name, sid"""

IRREGULAR_HEARTBEAT_GAPS_SQL = _VALID_CTE + """
, e AS (SELECT DISTINCT application_name, instance_name, heartbeat_epoch FROM v
), gp AS (
  SELECT application_name, instance_name, heartbeat_epoch AS gap_start,
         lead(heartbeat_epoch) OVER (PARTITION BY application_name, instance_name ORDER BY heartbeat_epoch)
           - heartbeat_epoch AS gap_seconds
  FROM e
), g AS (SELECT * FROM gp WHERE gap_seconds IS NOT NULL
), m AS (
  SELECT application_name, instance_name, count(*) AS n,
         list_sort(list(gap_seconds))[CAST(ceil(count(*) / 2) AS INTEGER)] AS median_gap
  FROM g GROUP BY ALL
)
SELECT g.application_name, g.instance_name, g.gap_start, g.gap_seconds, m.median_gap
FROM g JOIN m USING (application_name, instance_name)
WHERE m.n >= 2 AND m.median_gap > 0 AND g.gap_seconds > 5 * m.median_gap"""

NOISY_INSTANCES_SQL = _VALID_CTE + """
SELECT application_name, CAST(rank AS INTEGER) AS rank, instance_name, heartbeats FROM (
  SELECT application_name, instance_name, count(*) AS heartbeats,
         row_number() OVER (PARTITION BY application_name ORDER BY count(*) DESC, instance_name) AS rank
  FROM v GROUP BY application_name, instance_name)
WHERE rank <= 5"""

SILENT_APPLICATIONS_SQL = _VALID_CTE + f"""
SELECT s.application_name, f.final_clock, {SILENCE_CHECK_EPOCH} - f.final_clock AS silent_seconds
FROM liveness_settings s
LEFT JOIN (SELECT application_name, max(heartbeat_epoch) AS final_clock FROM v GROUP BY 1) f
  USING (application_name)
WHERE f.final_clock IS NULL
   OR f.final_clock + s.window_seconds + s.grace_seconds <= {SILENCE_CHECK_EPOCH}"""

# Exact values that the sketch queries are checked against (within their error bounds).
EXACT_DAILY_DISTINCT_INSTANCES_SQL = _VALID_CTE + """
SELECT application_name, DATE '1970-01-01' + CAST(heartbeat_epoch // 86400 AS INTEGER) AS day,
       count(*) AS rows, count(DISTINCT instance_name) AS instances
FROM v WHERE heartbeat_epoch < 253402300800 GROUP BY ALL"""

EXACT_LATENESS_SQL = _CORE_CTE + """
SELECT application_name, clock - heartbeat_epoch AS lateness FROM c"""
