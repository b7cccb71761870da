"""Alerts for applications that have fallen silent altogether.

Reports never show this: without heartbeats an application's clock stands
still and none of its windows close.  Here time is the topic's: the latest
append time of any record.

An application's heartbeats form spans of activity: those less than its
window plus grace apart belong together.  The end of a span is the start of a
silence.  Spans merge in any order, so neither late partitions, records that
come again, nor the cuts between micro-batches change what is found in the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.decode import decode_heartbeats
from pulsewatch.operators.liveness import APP
from pulsewatch.operators.settings import bounded_broadcast, validate_settings
from pulsewatch.streaming.run_tables import RunTables

# Times are microseconds.  The row without application holds the topic's latest time.
SPANS = f"{APP} string, began long, ended long"


class OutageAlerts:
    """Silences of applications, brought up to date with each batch of the heartbeat topic.

    ``alert`` gets the outages that a batch changed: ``application_name``,
    ``silent_from``, ``resumed_at`` (null while the silence lasts) and
    ``withdrawn``, true if a partition that lagged behind brought heartbeats
    from within the supposed silence.  It may get them again after a crash.
    """

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame, alert: Callable[[DataFrame], None] | None = None):
        limit = (F.col("window_seconds") + F.col("grace_seconds")) * 1_000_000
        self.limits = bounded_broadcast(validate_settings(settings).select(APP, limit.alias("limit")))
        self.tables = RunTables(spark, root, {"spans": SPANS}, state=("spans",))
        self.alert = alert

    def run(self, records: DataFrame) -> None:
        """Take in a batch of raw heartbeat records."""
        attempt = self.tables.new_attempt()
        before = self.tables.part("spans", self.tables.last_attempt)
        spans = self.tables.write(merged_spans(before.unionByName(self._new_spans(records)), self.limits), "spans", attempt)
        if self.alert is not None:
            now, then = outages(spans, self.limits), outages(before, self.limits)
            gone = then.join(now, [APP, "silent_from"], "left_anti")
            self.alert(now.exceptAll(then).withColumn("withdrawn", F.lit(False)).union(gone.withColumn("withdrawn", F.lit(True))))
        self.tables.commit(attempt)

    def _new_spans(self, records: DataFrame) -> DataFrame:
        """Spans of the batch's accepted heartbeats, pre-aggregated where they are read, and its latest time."""
        time = F.unix_micros("timestamp")
        configured = records.select("key", "value", time.alias("time"), F.col("key").cast("string").alias(APP)).join(self.limits, APP)
        beats = decode_heartbeats(configured.drop(APP))
        # Heartbeats within the same stretch of the limit's length are closer to each other than the limit.
        stretch = F.floor(F.col("time") / F.col("limit"))
        # Rejected records drop out behind the aggregate: a filter before it would parse every record again.
        accepted = F.when(F.col("reject_reason").isNull(), F.col("time"))
        spans = beats.groupBy(APP, stretch.alias("stretch")).agg(
            F.min(accepted).alias("began"), F.max(accepted).alias("ended")
        ).where("began is not null")
        latest = records.agg(F.max(time).alias("began")).where("began is not null")
        return spans.drop("stretch").unionByName(latest.select(F.lit(None).cast("string").alias(APP), "began", F.col("began").alias("ended")))

    def outages(self) -> DataFrame:
        """All silences so far: ``(application_name, silent_from, resumed_at)``."""
        return outages(self.tables.part("spans", self.tables.last_attempt), self.limits)


def merged_spans(spans: DataFrame, limits: DataFrame) -> DataFrame:
    """Spans of an application that are less than its limit apart become one."""
    in_order = Window.partitionBy(APP).orderBy("began", "ended")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("before").isNull() | (F.col("began") - F.col("before") >= F.col("limit"))
    merged = (
        spans.join(limits, APP)
        .withColumn("before", before)
        .withColumn("number", F.sum(apart.cast("int")).over(in_order))
        .groupBy(APP, "number")
        .agg(F.min("began").alias("began"), F.max("ended").alias("ended"))
        .drop("number")
    )
    latest = spans.where(F.col(APP).isNull()).groupBy(APP).agg(F.max("began").alias("began"), F.max("ended").alias("ended"))
    return merged.unionByName(latest)


def outages(spans: DataFrame, limits: DataFrame) -> DataFrame:
    """The silences between and behind spans; the last one counts once the topic has gone on for the limit."""
    latest = F.broadcast(spans.where(F.col(APP).isNull()).agg(F.max("ended").alias("latest")))
    resumed = F.lead("began").over(Window.partitionBy(APP).orderBy("began"))
    return (
        spans.join(limits, APP)
        .withColumn("resumed", resumed)
        .join(latest, F.col("resumed").isNotNull() | (F.col("latest") - F.col("ended") >= F.col("limit")))
        .select(APP, F.timestamp_micros("ended").alias("silent_from"), F.timestamp_micros("resumed").alias("resumed_at"))
    )
