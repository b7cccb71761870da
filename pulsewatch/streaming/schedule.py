"""The report job under settings that change while it runs.

Settings are a table with start times.  When an application's settings
change, it begins a new generation: the liveness rules take it for another
application, with a clock and windows of its own.  So its first new report is
empty, its old open windows stay unreported, and no other application
notices.  A generation begins with the first heartbeat that was appended to
the topic at its start time or later, and takes all that follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP
from pulsewatch.operators.settings import bounded_broadcast
from pulsewatch.streaming.incremental import IncrementalReports


class ScheduledReports(IncrementalReports):
    """The report job with ``settings`` that have a ``valid_from`` timestamp (null: from the beginning).

    A row that repeats the application's settings before it changes nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: DataFrame, on_run: Callable[[int, dict[str, int]], None] | None = None
    ):
        self.generations = generations(settings)
        named = self.generations.select(F.col("generation").alias(APP), "window_seconds", "grace_seconds", "sink_topic")
        super().__init__(spark, root, named, on_run)

    @property
    def application(self) -> Column:
        return F.expr(f"substring({APP}, locate('/', {APP}) + 1)")

    def heartbeats(self, accepted: DataFrame) -> DataFrame:
        starts = bounded_broadcast(self.generations.select(APP, "began", "generation"))
        begun = (
            accepted.join(starts, APP).where(F.unix_micros("timestamp") >= F.col("began"))
            .groupBy(APP, "began", "generation").agg(F.min("seq").alias("first_seq"))
        )
        # Generations that earlier runs have begun have windows there.
        known = self.tables.part("windows", self.tables.last_attempt).select(F.col(APP).alias("generation")).distinct()
        earlier = starts.join(known, "generation").select(APP, "began", "generation", F.lit(-1).cast("long").alias("first_seq"))
        # As many entries as the application's settings have changed.
        of_application = begun.unionByName(earlier).groupBy(APP).agg(
            F.collect_list(F.struct("began", "generation", "first_seq")).alias("begun")
        )
        current = F.array_max(F.filter("begun", lambda g: g.first_seq <= F.col("seq")))
        return accepted.join(of_application, APP).withColumn(APP, current.generation).drop("begun")


def generations(settings: DataFrame) -> DataFrame:
    """``settings`` rows that change something, with ``began`` (microseconds) and a name for the ``generation``."""
    began = F.coalesce(F.unix_micros("valid_from"), F.lit(0))
    in_order = Window.partitionBy(APP).orderBy("began")
    values = F.struct("window_seconds", "grace_seconds", "sink_topic")
    return (
        settings.withColumn("began", began)
        .withColumn("before", F.lag(values).over(in_order))
        .where(~values.eqNullSafe(F.col("before")))
        .withColumn("generation", F.concat_ws("/", F.col("began").cast("string"), APP))
        .drop("before", "valid_from")
    )
