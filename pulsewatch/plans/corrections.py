"""Reports that were wrong or would change: late heartbeats, jumped clocks, new window sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP, LivenessRun
from pulsewatch.plans.rules import archive_run, core_cte
from pulsewatch.session import checkpoint_root
from pulsewatch.sources import read_heartbeats, read_settings

#: An epoch from here on (the year 5138 in seconds) was sent in milliseconds.
LEAST_MILLISECONDS = 100_000_000_000


def false_death_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths reported although the instance sent a heartbeat in that window, which came too late to count.

    ``grace_needed`` is the smallest grace that would have saved the instance.
    """
    run = archive_run(spark, base_dir, stage_shared=True)
    late = run.rows.where("not accepted").groupBy(APP, "ws", "instance_name").agg(
        F.countDistinct("seq").alias("late_heartbeats"), (F.min(F.col("clock") - F.col("we")) + 1).alias("grace_needed")
    )
    return run.dead.join(late, [APP, "ws", "instance_name"]).select(
        APP, (F.col("ws") * 1000).alias("start_ms"), "instance_name", "late_heartbeats", "grace_needed"
    )


def clock_jump_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that turn the reports into those without clock jumps from epochs sent in milliseconds.

    Only applications that sent such epochs are run again.
    """
    heartbeats, settings = read_heartbeats(spark, base_dir), read_settings(spark, base_dir)
    jumped = heartbeats.where(F.col("heartbeat_epoch") >= LEAST_MILLISECONDS).select(APP).distinct()
    heartbeats = heartbeats.join(jumped, APP, "left_semi")
    epoch = F.expr(f"if(heartbeat_epoch >= {LEAST_MILLISECONDS}, heartbeat_epoch div 1000, heartbeat_epoch)")
    actual = LivenessRun(heartbeats, settings).reports.alias("a")
    repaired = LivenessRun(heartbeats.withColumn("heartbeat_epoch", epoch), settings).reports.alias("r")
    change = (
        F.when(F.col("a.end_ms").isNull(), "add")
        .when(F.col("r.end_ms").isNull(), "retract")
        .when(F.col("a.dead_instances") != F.col("r.dead_instances"), "replace")
    )
    return (
        actual.join(repaired, [APP, "start_ms"], "full")
        .select(
            APP, "start_ms", F.coalesce("r.end_ms", "a.end_ms").alias("end_ms"), change.alias("change"),
            F.col("r.dead_instances").alias("dead_instances"),
            F.coalesce("r.sink_topic", "a.sink_topic").alias("sink_topic"),
        )
        .where("change is not null")
    )


def window_size_change_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application, the first report that would differ if its windows were twice as long.

    A longer window is compared with all deaths reported for the two windows
    that it spans.
    """
    checkpoint_root(spark)
    active = read_settings(spark, base_dir)
    settings = active.withColumn("scale", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn(
        "window_seconds", F.col("window_seconds") * F.col("scale")
    )
    run = LivenessRun(read_heartbeats(spark, base_dir), settings, scenario=("scale",))
    reports = run.reports.checkpoint()
    sizes = run.final_clocks.join(active, APP).select(APP, (F.col("window_seconds") * 2).alias("new_window_seconds"))
    before = (
        reports.where("scale = 1").join(sizes, APP)
        .select(APP, F.expr("start_ms - start_ms % (new_window_seconds * 1000)").alias("start_ms"), F.explode("dead_instances").alias("name"))
        .groupBy(APP, "start_ms").agg(F.sort_array(F.collect_set("name")).alias("active_dead"))
    )
    first = (
        reports.where("scale = 2").join(before, [APP, "start_ms"], "left")
        .withColumn("active_dead", F.coalesce("active_dead", F.array().cast("array<string>")))
        .where("active_dead != dead_instances")
        .groupBy(APP).agg(F.min(F.struct("start_ms", "active_dead", "dead_instances")).alias("first"))
    )
    return sizes.join(first, APP, "left").select(
        APP, "new_window_seconds", F.col("first.start_ms").alias("first_diff_start_ms"),
        F.col("first.active_dead").alias("active_dead"), F.col("first.dead_instances").alias("new_dead"),
    )


# Reference SQL (DuckDB) of these queries.
FALSE_DEATH_REPORTS_SQL = core_cte() + """
SELECT r.application_name, r.start_ms, c.instance_name, count(DISTINCT c.seq) AS late_heartbeats,
       min(c.clock - c.we) + 1 AS grace_needed
FROM reports r JOIN c ON c.application_name = r.application_name AND c.ws * 1000 = r.start_ms
WHERE list_contains(r.dead_instances, c.instance_name)
GROUP BY r.application_name, r.start_ms, c.instance_name"""

_REPAIRED_HEARTBEATS = f"""(
  SELECT application_name, instance_name, seq,
         CASE WHEN heartbeat_epoch >= {LEAST_MILLISECONDS} THEN heartbeat_epoch // 1000 ELSE heartbeat_epoch END
           AS heartbeat_epoch
  FROM heartbeats)"""

CLOCK_JUMP_REPAIR_SQL = f"""
WITH a AS ({core_cte()} SELECT * FROM reports),
r AS ({core_cte(heartbeats=_REPAIRED_HEARTBEATS)} SELECT * FROM reports)
SELECT application_name, start_ms, coalesce(r.end_ms, a.end_ms) AS end_ms,
       CASE WHEN a.end_ms IS NULL THEN 'add' WHEN r.end_ms IS NULL THEN 'retract' ELSE 'replace' END AS change,
       r.dead_instances, coalesce(r.sink_topic, a.sink_topic) AS sink_topic
FROM a FULL JOIN r USING (application_name, start_ms)
WHERE a.dead_instances IS DISTINCT FROM r.dead_instances"""

WINDOW_SIZE_CHANGE_REPLAY_SQL = f"""
WITH doubled AS (
  SELECT application_name, window_seconds * 2 AS window_seconds, grace_seconds, sink_topic FROM liveness_settings
), a AS ({core_cte()} SELECT * FROM reports),
n AS ({core_cte("doubled")} SELECT * FROM reports),
compared AS (
  SELECT n.application_name, n.start_ms, n.dead_instances AS new_dead,
         coalesce(list_sort(list_distinct(flatten(list(a.dead_instances)))), []) AS active_dead
  FROM n LEFT JOIN a ON a.application_name = n.application_name AND a.start_ms >= n.start_ms AND a.end_ms <= n.end_ms
  GROUP BY n.application_name, n.start_ms, n.dead_instances
), differing AS (
  SELECT * FROM compared WHERE active_dead != new_dead
  QUALIFY row_number() OVER (PARTITION BY application_name ORDER BY start_ms) = 1
)
SELECT d.application_name, d.window_seconds AS new_window_seconds, f.start_ms AS first_diff_start_ms,
       f.active_dead, f.new_dead
FROM doubled d LEFT JOIN differing f USING (application_name)
WHERE d.application_name IN (
  SELECT application_name FROM heartbeats WHERE instance_name IS NOT NULL AND heartbeat_epoch >= 0)"""
