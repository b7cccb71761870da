"""Builders for small heartbeat tables used by the rule tests."""

from pulsewatch import schemas

HOUR = 3600


def heartbeats_df(spark, rows):
    """rows: (application_name, instance_name, heartbeat_epoch); seq is the arrival position."""
    return spark.createDataFrame(
        [(app, inst, epoch, seq) for seq, (app, inst, epoch) in enumerate(rows)], schemas.HEARTBEATS
    )


def settings_df(spark, rows):
    """rows: (application_name, window_seconds, grace_seconds, sink_topic)."""
    return spark.createDataFrame(rows, schemas.SETTINGS)


def reports_of(df):
    """{(app, start_s): sorted dead list} from a reports DataFrame."""
    return {
        (r["application_name"], r["start_ms"] // 1000): list(r["dead_instances"])
        for r in df.collect()
    }
