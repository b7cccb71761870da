"""The rules over the shared events table read as heartbeats, against independently derived counts."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import settings_df
from pulsewatch.operators.liveness import LivenessRun

# Event types read as applications; the fifth type, "error", stays unconfigured.
EVENT_SETTINGS = [
    ("click", 3600, 0, "click.deadInstances"),
    ("view", 3600, 1800, "view.deadInstances"),
    ("purchase", 21600, 0, "purchase.deadInstances"),
    ("signup", 86400, 3600, "signup.deadInstances"),
]

# (scale, disordered) -> (reports, empty reports, dead-instance entries)
EXPECTED = {
    ("sf0.001", False): (469, 31, 619),
    ("sf0.001", True): (458, 31, 613),
    ("sf0.01", False): (1494, 7, 6469),
    ("sf0.01", True): (1489, 9, 6190),
}


def event_heartbeats(spark, base_dir, disordered):
    events = spark.read.parquet(f"{base_dir}/events.parquet")
    epoch = F.unix_seconds(F.col("ts").cast("timestamp"))
    if disordered:
        # Every seventh event arrives up to two hours late.
        epoch = epoch - F.when(F.col("event_id") % 7 == 0, (F.col("event_id") % 5) * 1800).otherwise(0)
    return events.select(
        F.col("event_type").alias("application_name"),
        F.col("user_id").cast("string").alias("instance_name"),
        epoch.alias("heartbeat_epoch"),
        F.col("event_id").alias("seq"),
    )


@pytest.mark.parametrize("scale,disordered", sorted(EXPECTED))
def test_event_table_report_counts(spark, data_root, scale, disordered):
    heartbeats = event_heartbeats(spark, os.path.join(data_root, scale), disordered)
    reports = LivenessRun(heartbeats, settings_df(spark, EVENT_SETTINGS)).reports
    row = reports.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.size("dead_instances") == 0, 1)).alias("empty"),
        F.sum(F.size("dead_instances")).alias("dead"),
    ).first()
    assert (row["n"], row["empty"], row["dead"]) == EXPECTED[(scale, disordered)]
