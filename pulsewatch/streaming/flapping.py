"""How often each instance died of late, counted as its deaths are reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP
from pulsewatch.streaming.incremental import STATE, TABLES, IncrementalReports

# Reports of an application over which an instance's deaths are counted.
LAST_REPORTS = 12


class FlapRates(IncrementalReports):
    """The report job, which also counts each dead instance's deaths in its application's last 12 reports.

    Reports are numbered, so the count needs only the deaths of the last 11
    reports from earlier runs, carried as ``recent_deaths``.
    """

    tables_of_runs = TABLES | {
        "flaps": f"{APP} string, start_ms long, instance_name string, deaths long",
        "recent_deaths": f"{APP} string, instance_name string, number long",
    }
    state_tables = (*STATE, "recent_deaths")

    def follow_up(self, reports: DataFrame, attempt: str) -> None:
        new = reports.select(APP, "start_ms", F.explode("dead_instances").alias("instance_name"), "number")
        recent = self.tables.part("recent_deaths", self.tables.last_attempt)
        deaths = new.unionByName(recent, allowMissingColumns=True)
        lately = Window.partitionBy(APP, "instance_name").orderBy("number").rangeBetween(1 - LAST_REPORTS, 0)
        self.tables.write(
            deaths.withColumn("deaths", F.count(F.lit(1)).over(lately)).where("start_ms is not null"), "flaps", attempt
        )
        newest = self.tables.part("windows", attempt).groupBy(APP).agg(F.max("number").alias("newest"))
        kept = deaths.join(newest, APP).where(F.col("number") > F.col("newest") + 1 - LAST_REPORTS)
        self.tables.write(kept, "recent_deaths", attempt)

    def flaps(self) -> DataFrame:
        """``(application_name, start_ms, instance_name, deaths)``: one row for each reported death, never revised."""
        return self.tables.read("flaps").drop("run")
