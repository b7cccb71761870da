"""The liveness rules as one lazily-built chain of DataFrames.

For each configured application (window W, grace G, both seconds):

* a heartbeat is *valid* if its name matches exactly, its instance name is
  not null and its epoch is >= 0 (and within 64 bits as milliseconds);
* it lies in the window ``[e - e mod W, that + W)``;
* it is *accepted* iff ``window end + G > clock`` (the application's clock
  at the heartbeat, see :mod:`pulsewatch.operators.clock`);
* a window exists only if it holds an accepted heartbeat, and is *closed*
  (reported) iff ``window end + G <= final clock``;
* each closed window reports the instances live in the application's
  previous closed window but not in this one; the first report is empty.

Instead of one array per window, live sets are kept as rows
``(application, window, instance)`` ("presence"), and each application's
closed windows are numbered.  An instance whose numbers have a gap died in the
first window of the gap, and arrived in the first one after it.  So no set has
to fit in one value, and one shuffle on (application, instance) finds all
deaths and arrivals.  Only the final report lists are arrays.

Extra *scenario* columns on the settings (a profile name, an alternative
grace, ...) turn one pass into many independent runs: every key below is
``(*scenario, application_name)``.  The clock does not depend on W or G, so
it is computed once per application before scenarios fan out.

A :class:`LivenessState` carries clocks, open windows and the last reported
window with its number and live set between runs, which makes the same chain serve incremental batch
runs and micro-batches of a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions.timecols import valid_epoch, window_start
from pulsewatch.operators.clock import DEFAULT_ROWS_PER_BUCKET, with_clock
from pulsewatch.operators.settings import bounded_broadcast, fits_broadcast
from pulsewatch.session import checkpoint_root

APP = "application_name"
PRESENCE_SCHEMA = T.StructType([
    T.StructField(APP, T.StringType()),
    T.StructField("ws", T.LongType()),
    T.StructField("we", T.LongType()),
    T.StructField("instance_name", T.StringType()),
])
CLOCK_SCHEMA = T.StructType([
    T.StructField(APP, T.StringType()),
    T.StructField("clock", T.LongType()),
])


@dataclass
class LivenessState:
    """State carried from one run to the next.

    clocks:        ``(application_name, clock)``
    presence:      ``(application_name, ws, we, instance_name)`` of open windows and of each last reported one
    last_windows:  ``(application_name, ws, number)`` of each application's last reported window
    """

    clocks: DataFrame
    presence: DataFrame
    last_windows: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> "LivenessState":
        return LivenessState(
            clocks=spark.createDataFrame([], CLOCK_SCHEMA),
            presence=spark.createDataFrame([], PRESENCE_SCHEMA),
            last_windows=spark.createDataFrame([], f"{APP} string, ws long, number long"),
        )


def valid_heartbeats(heartbeats: DataFrame, settings: DataFrame) -> DataFrame:
    """Heartbeats of configured applications with an instance name and a non-negative epoch."""
    apps = bounded_broadcast(settings.select(APP).distinct())
    return heartbeats.where(
        F.col("instance_name").isNotNull() & valid_epoch(F.col("heartbeat_epoch"))
    ).join(apps, APP, "left_semi")


class LivenessRun:
    """All intermediate tables of one run of the liveness rules (built lazily)."""

    def __init__(
        self,
        heartbeats: DataFrame,
        settings: DataFrame,
        scenario: tuple[str, ...] = (),
        state: LivenessState | None = None,
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
        materialize: bool = True,
        stage_shared: bool = False,
        small_settings: bool | None = None,
        stage: Callable[[DataFrame, str], DataFrame] | None = None,
    ):
        if state is not None and scenario:
            raise ValueError("carried state is supported for plain (single-scenario) runs only")
        self.heartbeats = heartbeats.select(APP, "instance_name", "heartbeat_epoch", "seq")
        self.scenario = tuple(scenario)
        self.keys = [*self.scenario, APP]
        self.state = state
        self.rows_per_bucket = rows_per_bucket
        self.materialize = materialize
        self.stage_shared = stage_shared
        self.stage = stage
        settings = settings.select(*self.keys, "window_seconds", "grace_seconds", "sink_topic")
        # Callers that already checked the size pass small_settings and skip the count.
        self.small_settings = fits_broadcast(settings) if small_settings is None else small_settings
        self.settings = F.broadcast(settings) if self.small_settings else settings

    # stage_shared also stages the clocked rows and the dead rows, for callers
    # that read them several times (incremental runs write many outputs).
    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to shared storage and continue from there.

        Everything downstream of the clock reads the staged presence and
        window tables, so the heartbeat-level plan runs once instead of once
        per use, and adaptive execution sizes later joins from real sizes.
        The caller's ``stage`` writes a table and reads it back; without one,
        tables are checkpointed under ``spark.checkpoint.dir``.
        """
        if not self.materialize:
            return df
        if self.stage is not None:
            return self.stage(df, name)
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    # -- heartbeat level -------------------------------------------------
    @cached_property
    def valid(self) -> DataFrame:
        return self.heartbeats.where(
            F.col("instance_name").isNotNull() & valid_epoch(F.col("heartbeat_epoch"))
        ).join(self._hint(self.settings.select(APP).distinct()), APP, "left_semi")

    def _hint(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small_settings else df

    @cached_property
    def _clocked(self) -> tuple[DataFrame, DataFrame]:
        seed = self.state.clocks if self.state is not None else None
        return with_clock(
            self.valid, seed=seed, rows_per_bucket=self.rows_per_bucket, few_applications=self.small_settings
        )

    @cached_property
    def final_clocks(self) -> DataFrame:
        """``(application_name, final_clock)``: largest valid epoch (or carried clock)."""
        # With a caller's own staging, the clocks are kept once, with the windows.
        return self._clocked[1] if self.stage is not None else self._stage(self._clocked[1], "final_clocks")

    @cached_property
    def rows(self) -> DataFrame:
        """Valid heartbeats with ``clock``, settings, window ``ws``/``we`` and ``accepted``."""
        clocked = self._clocked[0]
        w, g = F.col("window_seconds"), F.col("grace_seconds")
        rows = (
            clocked.join(self.settings.drop("sink_topic"), APP)
            .withColumn("ws", window_start(F.col("heartbeat_epoch"), w))
            .withColumn("we", F.col("ws") + w)
            .withColumn("accepted", F.col("we") + g > F.col("clock"))
        )
        return self._stage(rows, "rows") if self.stage_shared else rows

    @cached_property
    def accepted(self) -> DataFrame:
        return self.rows.where("accepted")

    # -- window level ----------------------------------------------------
    @cached_property
    def presence(self) -> DataFrame:
        """Distinct ``(*keys, ws, we, instance_name)`` of accepted heartbeats and of carried windows."""
        fresh = self.accepted.select(*self.keys, "ws", "we", "instance_name")
        if self.state is not None:
            fresh = fresh.unionByName(self.state.presence)
        return self._stage(fresh.distinct(), "presence")

    @cached_property
    def windows(self) -> DataFrame:
        """Every window with an accepted heartbeat: live_count, grace, sink, final clock, ``closed``, ``number``.

        Closed windows are numbered from 1 per application, over all runs.
        ``carried`` marks the last window of an earlier run, which is only a
        predecessor and is not reported again.
        """
        windows = (
            self.presence.groupBy(*self.keys, "ws", "we").agg(F.count(F.lit(1)).alias("live_count"))
            .join(self.settings.drop("window_seconds"), self.keys)
            .join(self.final_clocks, APP)
        )
        if self.state is not None:
            windows = windows.join(self.state.last_windows.withColumnRenamed("number", "_last"), [*self.keys, "ws"], "left")
        else:
            windows = windows.withColumn("_last", F.lit(None).cast("long"))
        order = Window.partitionBy(*self.keys).orderBy("ws")
        closed = F.col("carried") | (F.col("we") + F.col("grace_seconds") <= F.col("final_clock"))
        numbered = (
            windows.withColumn("carried", F.col("_last").isNotNull())
            .withColumn("closed", closed)
            .withColumn("number", F.when(F.col("closed"), (
                F.count(F.when(F.col("closed") & ~F.col("carried"), 1)).over(order)
                + F.coalesce(F.max("_last").over(Window.partitionBy(*self.keys)), F.lit(0))
            )))
            .drop("_last")
        )
        return self._stage(numbered, "windows")

    @cached_property
    def closed_presence(self) -> DataFrame:
        """Presence rows of closed windows, the carried last reported one included."""
        return self.presence.join(self.windows.where("closed").select(*self.keys, "ws"), [*self.keys, "ws"], "left_semi")

    @cached_property
    def sequence(self) -> DataFrame:
        """Closed windows in order with their neighbours: ``prev_ws``, ``prev_count``, ``next_ws``, ``next_we``."""
        order = Window.partitionBy(*self.keys).orderBy("ws")
        return (
            self.windows.where("closed")
            .select(*self.keys, "ws", "we", "live_count", "sink_topic", "carried", "number")
            .withColumn("prev_ws", F.lag("ws").over(order))
            .withColumn("prev_count", F.lag("live_count").over(order))
            .withColumn("next_ws", F.lead("ws").over(order))
            .withColumn("next_we", F.lead("we").over(order))
        )

    @cached_property
    def _appearances(self) -> DataFrame:
        """Closed presence with the numbers of the windows in which the instance was seen before and after."""
        seen = Window.partitionBy(*self.keys, "instance_name").orderBy("number")
        return (
            self.presence.join(
                self.sequence.select(*self.keys, "ws", "number", "prev_ws", "next_ws", "next_we", "carried"), [*self.keys, "ws"]
            )
            .withColumn("before", F.lag("number").over(seen))
            .withColumn("after", F.lead("number").over(seen))
        )

    @cached_property
    def dead(self) -> DataFrame:
        """``(*keys, ws, we, instance_name)``: live in the previous closed window, absent from window ws."""
        gone = F.col("after").isNull() | (F.col("after") > F.col("number") + 1)
        dead = self._appearances.where(F.col("next_ws").isNotNull() & gone).select(
            *self.keys, F.col("next_ws").alias("ws"), F.col("next_we").alias("we"), "instance_name"
        )
        return self._stage(dead, "dead") if self.stage_shared else dead

    @cached_property
    def arrivals(self) -> DataFrame:
        """``(*keys, ws, instance_name)``: live in closed window ws, absent from the previous closed window."""
        new = F.col("before").isNull() | (F.col("before") < F.col("number") - 1)
        return self._appearances.where(F.col("prev_ws").isNotNull() & ~F.col("carried") & new).select(
            *self.keys, "ws", "instance_name"
        )

    @cached_property
    def report_windows(self) -> DataFrame:
        """Reported windows with neighbours and ``dead_instances`` (sorted by code point, empty if none)."""
        dead_lists = self.dead.groupBy(*self.keys, "ws").agg(
            F.sort_array(F.collect_list("instance_name")).alias("dead_instances")
        )
        return (
            self.sequence.where(~F.col("carried"))
            .join(dead_lists, [*self.keys, "ws"], "left")
            .withColumn("dead_instances", F.coalesce("dead_instances", F.array().cast("array<string>")))
        )

    @cached_property
    def reports(self) -> DataFrame:
        """One row per reported window: ``(*scenario, application_name, start_ms, end_ms, dead_instances, sink_topic)``."""
        return self.report_windows.select(
            *self.keys,
            (F.col("ws") * 1000).alias("start_ms"),
            (F.col("we") * 1000).alias("end_ms"),
            "dead_instances",
            "sink_topic",
        )

    # -- carried state ---------------------------------------------------
    def next_state(self) -> LivenessState:
        """State for the next run (lazy; write it out to cut lineage)."""
        return state_after(self.presence, self.windows)


def state_after(presence: DataFrame, windows: DataFrame) -> LivenessState:
    """The state that a run leaves in its ``presence`` and ``windows``.

    Every application has an open window, that of its latest heartbeat, so
    the windows hold all clocks.
    """
    last = windows.where("closed").groupBy(APP).agg(F.max_by("ws", "number").alias("ws"), F.max("number").alias("number"))
    kept = windows.where("not closed").select(APP, "ws").union(last.select(APP, "ws"))
    return LivenessState(
        clocks=windows.groupBy(APP).agg(F.max("final_clock").alias("clock")),
        presence=presence.join(kept, [APP, "ws"], "left_semi").select(PRESENCE_SCHEMA.fieldNames()),
        last_windows=last,
    )


def live_sets(presence: DataFrame, keys: list[str]) -> DataFrame:
    """Group presence rows into ``live_instances`` arrays sorted by code point."""
    return presence.groupBy(*keys, "ws", "we").agg(
        F.sort_array(F.collect_list("instance_name")).alias("live_instances")
    )
