"""Slice-by-slice runs of the liveness rules with durable carried state.

Every run takes the next records of the heartbeat topic and writes five tables
(see :mod:`pulsewatch.streaming.run_tables` for how they become visible)::

    records      decoded records, rejected ones with their raw bytes and reason
    heartbeats   valid heartbeats with their clock and window; late ones are not accepted
    presence     live sets of open windows and of each last reported one: the carried state
    windows      all windows of the run, numbered, with the application's clock: the carried state
    reports      reports of the windows that the run closed, in the wire format, with fleet sizes

All else - quarantine, late data, fleet sizes, audit counts - is read from these.
Runs must be fed in arrival order: every application's ``seq`` values in a run
follow those of earlier runs.  Feeding a slice again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP, LivenessRun, LivenessState, state_after
from pulsewatch.operators.settings import fits_broadcast, validate_settings
from pulsewatch.plans.ingest import decode_records
from pulsewatch.plans.reports import audit_counts, encode_reports
from pulsewatch.plans.rules import late_counts
from pulsewatch.streaming.run_tables import PLACE, RunTables

TABLES = {
    "records": (
        f"topic string, partition int, offset long, timestamp timestamp, key binary, value binary, {APP} string, instance_name string, "
        "heartbeat_epoch long, seq long, reject_reason string"
    ),
    "heartbeats": (
        f"{APP} string, instance_name string, heartbeat_epoch long, seq long, clock long, grace_seconds long, "
        "ws long, we long, accepted boolean"
    ),
    "presence": f"{APP} string, ws long, we long, instance_name string",
    "windows": (
        f"{APP} string, ws long, we long, live_count long, grace_seconds long, sink_topic string, final_clock long, "
        "carried boolean, closed boolean, number long"
    ),
    "reports": (
        f"{APP} string, start_ms long, end_ms long, dead_instances array<string>, sink_topic string, number long, "
        "live_count long, previous_count long, key string, value string"
    ),
}
STATE = ("presence", "windows")


class IncrementalReports:
    """The report job over consecutive slices of the heartbeat topic.

    ``on_run`` gets each run's number and counts as it ends: records, reports
    and dead_rows.
    """

    tables_of_runs = TABLES
    state_tables = STATE

    def __init__(
        self, spark: SparkSession, root: str, settings: DataFrame, on_run: Callable[[int, dict[str, int]], None] | None = None
    ):
        self.spark = spark
        self.on_run = on_run
        # Validated and size-checked once; every run then broadcasts it without counting again.
        self.settings = validate_settings(settings)
        self.small_settings = fits_broadcast(self.settings)
        self.tables = RunTables(spark, root, self.tables_of_runs, self.state_tables)

    def run(self, records: DataFrame) -> DataFrame | None:
        """Process the records that no earlier run has taken, and return the reports of the windows they closed.

        Without such records no run is made, and the result is None.
        """
        attempt, counted, closed = self.tables.new_attempt(), Observation(), Observation()
        decoded = decode_records(self.tables.unseen(records)).observe(counted, F.count(F.lit(1)).alias("records"))
        decoded = self.tables.write(decoded, "records", attempt)
        if not counted.get.get("records"):
            return None
        liveness = LivenessRun(
            self.heartbeats(decoded.where("reject_reason is null")), self.settings, state=self.state(), stage_shared=True,
            small_settings=self.small_settings, stage=lambda rows, name: self._stage(rows, name, attempt),
        )
        reports = self.tables.write(
            closed_reports(liveness, self.application).observe(
                closed,
                F.count(F.lit(1)).alias("reports"),
                F.coalesce(F.sum(F.size("dead_instances")), F.lit(0)).alias("dead_rows"),
            ),
            "reports", attempt,
        )
        self.follow_up(reports, attempt)
        offsets = decoded.groupBy(*PLACE).agg(F.max("offset").alias("last_offset"))
        run = self.tables.commit(attempt, offsets)
        if self.on_run is not None:
            self.on_run(run, {"reports": 0, "dead_rows": 0} | counted.get | closed.get)
        return reports

    def _stage(self, rows: DataFrame, name: str, attempt: str) -> DataFrame:
        name = {"rows": "heartbeats"}.get(name, name)
        return self.tables.write(rows, name, attempt) if name in TABLES else rows

    @property
    def application(self) -> Column:
        """The name to report for a run's ``application_name``."""
        return F.col(APP)

    def heartbeats(self, accepted: DataFrame) -> DataFrame:
        """Accepted heartbeats as the liveness rules get them."""
        return accepted

    def follow_up(self, reports: DataFrame, attempt: str) -> None:
        """Tables that a subclass derives from the run's reports, before the run commits."""

    def state(self) -> LivenessState:
        last = self.tables.last_attempt
        if last is None:
            return LivenessState.empty(self.spark)
        return state_after(self.tables.part("presence", last), self.tables.part("windows", last))

    # -- results ---------------------------------------------------------
    def reports(self) -> DataFrame:
        """The report table: one row per reported window over all committed runs."""
        return self.tables.read("reports").select(APP, "start_ms", "end_ms", "dead_instances", "sink_topic")

    def fleet(self) -> DataFrame:
        """Fleet size, arrivals and departures of each reported window."""
        departures = F.size("dead_instances").cast("long")
        return self.tables.read("reports").select(
            APP, "start_ms", "live_count", "previous_count",
            (F.col("live_count") - F.coalesce("previous_count", F.lit(0)) + departures).alias("arrivals"),
            departures.alias("departures"),
        )

    def run_counts(self) -> DataFrame:
        """Report counts of each committed run (a stream's micro-batch) and application."""
        return audit_counts(self.tables.read("reports"), "run")

    def audit_totals(self) -> DataFrame:
        return audit_counts(self.tables.read("reports"))

    def late_totals(self) -> DataFrame:
        return late_counts(self.tables.read("heartbeats"))

    def late_heartbeats(self) -> DataFrame:
        """The late-data table: valid heartbeats that came after their window had closed."""
        return self.tables.read("heartbeats").where("not accepted").select(
            APP, "instance_name", "heartbeat_epoch", "seq", "clock", "run"
        )

    def quarantine(self) -> DataFrame:
        """Rejected records with their raw bytes and reason."""
        return self.tables.read("records").where("reject_reason is not null").select(*PLACE, "offset", "key", "value", "reject_reason")


def closed_reports(run: LivenessRun, application: Column) -> DataFrame:
    """The run's reports in the wire format, with the numbers and fleet sizes of their windows."""
    return encode_reports(
        run.report_windows.select(
            application.alias(APP), (F.col("ws") * 1000).alias("start_ms"), (F.col("we") * 1000).alias("end_ms"), "dead_instances",
            "sink_topic", "number", "live_count", F.col("prev_count").alias("previous_count"),
        )
    )
