"""The liveness rules step by step, and the batch report over the heartbeat archive.

Each query exposes one stage of :class:`pulsewatch.operators.liveness.LivenessRun`
over ``heartbeats`` and ``liveness_settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timecols import window_start
from pulsewatch.operators.liveness import APP, LivenessRun, live_sets, valid_heartbeats
from pulsewatch.operators.settings import attach_settings
from pulsewatch.operators.successor import first_point_at_or_after
from pulsewatch.sources import read_heartbeats, read_settings

HEARTBEAT_COLUMNS = [APP, "instance_name", "heartbeat_epoch", "seq"]


def archive_run(spark: SparkSession, base_dir: str, **kwargs) -> LivenessRun:
    """A run of the rules over the typed heartbeat archive with the active settings."""
    return LivenessRun(read_heartbeats(spark, base_dir), read_settings(spark, base_dir), **kwargs)


def _ms(col: str) -> F.Column:
    return (F.col(col) * 1000).alias(col.replace("ws", "start_ms").replace("we", "end_ms"))


def dead_instances_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dead-instance report per closed window per configured application."""
    return archive_run(spark, base_dir).reports


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid heartbeat with its application's epoch-aligned window bounds (ms)."""
    settings = read_settings(spark, base_dir)
    valid = valid_heartbeats(read_heartbeats(spark, base_dir), settings)
    ws = window_start(F.col("heartbeat_epoch"), F.col("window_seconds"))
    return attach_settings(valid, settings).select(
        APP, "instance_name", "seq",
        (ws * 1000).alias("start_ms"),
        ((ws + F.col("window_seconds")) * 1000).alias("end_ms"),
    )


def late_data_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid heartbeats that arrived before their window end plus grace under their application's clock."""
    return archive_run(spark, base_dir).accepted.select(*HEARTBEAT_COLUMNS)


def live_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live set of every window holding an accepted heartbeat, closed or open."""
    run = archive_run(spark, base_dir)
    return live_sets(run.presence, [APP]).select(APP, _ms("ws"), _ms("we"), "live_instances")


def _windows_with_sets(run: LivenessRun, closed: bool) -> DataFrame:
    keys = run.windows.where(F.col("closed") == closed).select(APP, "ws")
    presence = run.presence.join(keys, [APP, "ws"], "left_semi")
    return live_sets(presence, [APP]).select(APP, _ms("ws"), _ms("we"), "live_instances")


def closed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final live set of every window whose application's clock passed its end plus grace."""
    return _windows_with_sets(archive_run(spark, base_dir), closed=True)


def open_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows still open at the end of input, with their live sets so far."""
    return _windows_with_sets(archive_run(spark, base_dir), closed=False)


def previous_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each closed window with the live set of the application's previous closed window."""
    run = archive_run(spark, base_dir)
    sets = live_sets(run.closed_presence, [APP]).select(APP, "ws", "live_instances")
    prev = sets.select(APP, F.col("ws").alias("prev_ws"), F.col("live_instances").alias("previous_instances"))
    return (
        run.sequence.select(APP, "ws", "we", "prev_ws")
        .join(sets, [APP, "ws"])
        .join(prev, [APP, "prev_ws"], "left")
        .select(APP, _ms("ws"), _ms("we"), "live_instances", "previous_instances")
    )


def evicted_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per instance live in the previous closed window and missing from this one."""
    run = archive_run(spark, base_dir)
    return run.dead.select(APP, _ms("ws"), _ms("we"), "instance_name")


def report_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application and millisecond bounds of every reported window."""
    run = archive_run(spark, base_dir)
    return run.sequence.where(~F.col("carried")).select(APP, _ms("ws"), _ms("we"))


def last_seen_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each application's clock and the live set of its last reported window at the end of input."""
    run = archive_run(spark, base_dir)
    state = run.next_state()
    last = live_sets(state.presence.join(state.last_windows, [APP, "ws"], "left_semi"), [APP]).select(
        APP, (F.col("ws") * 1000).alias("last_start_ms"), F.col("live_instances").alias("last_live_instances")
    )
    return state.clocks.join(last, APP, "left").select(APP, "clock", "last_start_ms", "last_live_instances")


def late_heartbeat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application: valid heartbeats, those dropped as late, those saved only by grace."""
    return late_counts(archive_run(spark, base_dir).rows)


def late_counts(rows: DataFrame) -> DataFrame:
    """Late-data counts over clocked rows (``we``, ``grace_seconds``, ``clock``, ``accepted``)."""
    ended = F.col("we") <= F.col("clock")
    return rows.groupBy(APP).agg(
        F.count(F.lit(1)).alias("heartbeats"),
        F.count(F.when(~F.col("accepted"), 1)).alias("dropped_late"),
        F.count(F.when(F.col("accepted") & ended, 1)).alias("saved_by_grace"),
    )


def heartbeat_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted heartbeats per instance per window, repeats included."""
    run = archive_run(spark, base_dir)
    return run.accepted.groupBy(APP, "ws", "instance_name").agg(
        F.count(F.lit(1)).alias("heartbeats"),
        F.countDistinct("heartbeat_epoch").alias("distinct_epochs"),
    ).select(APP, _ms("ws"), "instance_name", "heartbeats", "distinct_epochs")


# The period that reports_for_period shows: 2026-03-09 00:00 to 2026-03-10 00:00 UTC, in ms.
PERIOD_START_MS = 1773014400000
PERIOD_END_MS = 1773100800000


def reports_for_period(
    spark: SparkSession, base_dir: str, start_ms: int = PERIOD_START_MS, end_ms: int = PERIOD_END_MS
) -> DataFrame:
    """Reports whose window starts in [start_ms, end_ms), computed from the whole history.

    Filtering the reports, never the heartbeats, keeps clocks and previous
    live sets right at the period's start.
    """
    reports = dead_instances_history(spark, base_dir)
    return reports.where((F.col("start_ms") >= start_ms) & (F.col("start_ms") < end_ms))


def detection_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reported window, the heartbeat whose clock first reached window end plus grace."""
    run = archive_run(spark, base_dir)
    # A clock value is first reached by the least seq carrying it; clocks rise with seq.
    points = run.rows.groupBy(APP, "clock").agg(F.min("seq").alias("close_seq"))
    probes = run.sequence.where(~F.col("carried")).join(
        run.settings.select(APP, "grace_seconds"), APP
    ).select(APP, "ws", "we", (F.col("we") + F.col("grace_seconds")).alias("due"))
    found = first_point_at_or_after(probes, "due", points, "clock", [APP])
    return found.select(
        APP, _ms("ws"), "close_seq", F.col("clock").alias("close_clock"),
        (F.col("clock") - F.col("we")).alias("delay_seconds"),
    )


def core_cte(
    settings: str = "liveness_settings", scenario: tuple[str, ...] = (), heartbeats: str = "heartbeats"
) -> str:
    """DuckDB CTEs of the liveness rules: v, c, acc, win, closed, paired, reports.

    ``settings`` is a relation with ``application_name, window_seconds,
    grace_seconds, sink_topic`` plus the ``scenario`` columns, each of which
    makes an independent run.
    """
    sc = "".join(f"s.{k}, " for k in scenario)
    by = "".join(f"{k}, " for k in scenario)
    return f"""
WITH v AS (
  SELECT {sc}h.application_name, h.instance_name, h.heartbeat_epoch, h.seq,
         s.window_seconds AS w, s.grace_seconds AS g, s.sink_topic
  FROM {heartbeats} h JOIN {settings} s USING (application_name)
  WHERE h.instance_name IS NOT NULL AND h.heartbeat_epoch >= 0
), c AS (
  SELECT *, heartbeat_epoch - heartbeat_epoch % w AS ws,
         heartbeat_epoch - heartbeat_epoch % w + w AS we,
         max(heartbeat_epoch) OVER (PARTITION BY {by}application_name ORDER BY seq
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock,
         max(heartbeat_epoch) OVER (PARTITION BY {by}application_name) AS final_clock
  FROM v
), acc AS (
  SELECT * FROM c WHERE we + g > clock
), win AS (
  SELECT {by}application_name, ws, we, any_value(g) AS g, any_value(final_clock) AS fc,
         any_value(sink_topic) AS sink_topic, list_sort(list(DISTINCT instance_name)) AS live
  FROM acc GROUP BY {by}application_name, ws, we
), closed AS (
  SELECT * FROM win WHERE we + g <= fc
), paired AS (
  SELECT *, lag(live) OVER (PARTITION BY {by}application_name ORDER BY ws) AS prev FROM closed
), reports AS (
  SELECT {by}application_name, ws * 1000 AS start_ms, we * 1000 AS end_ms,
         list_sort(list_filter(coalesce(prev, []::VARCHAR[]), lambda x: NOT list_contains(live, x)))
           AS dead_instances,
         sink_topic
  FROM paired
)
"""


_CORE_CTE = core_cte()

# Reference SQL (DuckDB) of the liveness rules over heartbeats and liveness_settings.
DEAD_INSTANCES_HISTORY_SQL = _CORE_CTE + "SELECT * FROM reports"

LIVE_INSTANCES_SQL = _CORE_CTE + """
SELECT application_name, ws * 1000 AS start_ms, we * 1000 AS end_ms, live AS live_instances FROM win"""

CLOSED_WINDOWS_SQL = _CORE_CTE + """
SELECT application_name, ws * 1000 AS start_ms, we * 1000 AS end_ms, live AS live_instances FROM closed"""

OPEN_WINDOWS_SQL = _CORE_CTE + """
SELECT application_name, ws * 1000 AS start_ms, we * 1000 AS end_ms, live AS live_instances
FROM win WHERE we + g > fc"""

PREVIOUS_WINDOW_SQL = _CORE_CTE + """
SELECT application_name, ws * 1000 AS start_ms, we * 1000 AS end_ms, live AS live_instances,
       prev AS previous_instances FROM paired"""

EVICTED_INSTANCES_SQL = _CORE_CTE + """
SELECT application_name, start_ms, end_ms, unnest(dead_instances) AS instance_name FROM reports"""

REPORT_WINDOW_SQL = _CORE_CTE + "SELECT application_name, start_ms, end_ms FROM reports"

LATE_DATA_FILTER_SQL = _CORE_CTE + """
SELECT application_name, instance_name, heartbeat_epoch, seq FROM acc"""

TUMBLING_WINDOW_SQL = _CORE_CTE + """
SELECT application_name, instance_name, seq, ws * 1000 AS start_ms, we * 1000 AS end_ms FROM c"""

LAST_SEEN_STATE_SQL = _CORE_CTE + """
, last AS (
  SELECT application_name, max(ws) AS ws FROM closed GROUP BY application_name
)
SELECT f.application_name, f.clock, l.ws * 1000 AS last_start_ms, cl.live AS last_live_instances
FROM (SELECT application_name, max(final_clock) AS clock FROM c GROUP BY application_name) f
LEFT JOIN last l USING (application_name)
LEFT JOIN closed cl ON cl.application_name = l.application_name AND cl.ws = l.ws"""

LATE_HEARTBEAT_COUNTS_SQL = _CORE_CTE + """
SELECT application_name, count(*) AS heartbeats,
       count(*) FILTER (WHERE we + g <= clock) AS dropped_late,
       count(*) FILTER (WHERE we + g > clock AND we <= clock) AS saved_by_grace
FROM c GROUP BY application_name"""

HEARTBEAT_COUNTS_SQL = _CORE_CTE + """
SELECT application_name, ws * 1000 AS start_ms, instance_name, count(*) AS heartbeats,
       count(DISTINCT heartbeat_epoch) AS distinct_epochs
FROM acc GROUP BY application_name, ws, instance_name"""

REPORTS_FOR_PERIOD_SQL = _CORE_CTE + f"""
SELECT * FROM reports WHERE start_ms >= {PERIOD_START_MS} AND start_ms < {PERIOD_END_MS}"""

DETECTION_DELAY_SQL = _CORE_CTE + """
, firsts AS (
  SELECT application_name, clock, min(seq) AS close_seq FROM c GROUP BY application_name, clock
)
SELECT r.application_name, r.ws * 1000 AS start_ms,
       arg_min(f.close_seq, f.clock) AS close_seq, min(f.clock) AS close_clock,
       min(f.clock) - r.we AS delay_seconds
FROM closed r JOIN firsts f ON f.application_name = r.application_name AND f.clock >= r.we + r.g
GROUP BY r.application_name, r.ws, r.we"""
