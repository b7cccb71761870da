"""Structured Streaming jobs on the heartbeat topic, and incremental batch runs.

* :func:`start_report_stream` - the whole report job as a stream: each
  micro-batch is one run of :class:`IncrementalReports` inside
  ``foreachBatch``, and its reports go to their destinations.
* :func:`start_decode_stream` - continuous decode into a typed table and a
  quarantine.
* :func:`start_outage_stream` - alerts when a whole application falls silent.
* :func:`run_incremental` - the report job as repeated batch runs over
  consecutive offset ranges.

Records the topic delivers twice (same topic, partition and offset) count
once: copies within a micro-batch are dropped there, and records up to the
last offset taken from their partition by earlier batches are skipped.  No
record is dropped for being old.  So a batch that a restarted query repeats
adds nothing if it had been committed, and everything if not.

Every heartbeat of one application must reach the job in ``seq`` order
across micro-batches; Kafka guarantees it when an application's key always
maps to one partition.  The ``*_replay`` helpers feed a static dump of the
topic to these jobs in offset order, stopping and restarting the query
between slices, which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewatch import schemas
from pulsewatch.plans.ingest import QUARANTINE_SCHEMA, decode_records
from pulsewatch.session import input_tag, job_folder
from pulsewatch.sources import read_heartbeat_records, read_settings
from pulsewatch.streaming.flapping import FlapRates
from pulsewatch.streaming.incremental import IncrementalReports
from pulsewatch.streaming.outages import OutageAlerts
from pulsewatch.streaming.publishing import ReportPublisher
from pulsewatch.streaming.run_tables import PLACE, RunTables

REPLAY_SLICES = 3


def _start(records_stream: DataFrame, process: Callable[[DataFrame], None], name: str, root: str, trigger: dict | None) -> StreamingQuery:
    """Call ``process`` with every micro-batch; offsets are kept under ``root``."""
    writer = (
        records_stream.writeStream.foreachBatch(lambda batch, _: process(batch))
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def start_report_stream(
    records_stream: DataFrame,
    settings: DataFrame,
    root: str,
    trigger: dict | None = None,
    deliver: Callable[[DataFrame], None] | None = None,
    on_run: Callable[[int, dict[str, int]], None] | None = None,
    job: type[IncrementalReports] = IncrementalReports,
) -> StreamingQuery:
    """Start the report job on a stream of raw heartbeat records; outputs and checkpoint live under ``root``.

    Each report is appended to ``<root>/destinations/topic=<sink_topic>`` once,
    an application's oldest window first.  ``deliver`` is called with the same
    records (``topic``, ``key``, ``value``), for example to write them to Kafka;
    after a crash it may get some again.  ``on_run`` gets the number and the
    counts of each micro-batch as it ends.  ``job`` may be a variant of the
    report job, such as :class:`ScheduledReports` for settings that change
    while the stream runs.
    """
    spark = records_stream.sparkSession
    engine = job(spark, f"{root}/tables", settings, on_run=on_run)
    publisher = ReportPublisher(spark, f"{root}/destinations", deliver)
    # What the last query had closed, but not published when it stopped.
    publisher.catch_up(engine.tables.read("reports"))

    def process(batch: DataFrame) -> None:
        reports = engine.run(batch)
        if reports is not None:
            publisher.publish(reports)

    return _start(records_stream, process, "liveness_reports", root, trigger)


def start_outage_stream(
    records_stream: DataFrame,
    settings: DataFrame,
    root: str,
    trigger: dict | None = None,
    alert: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start watching for silent applications; ``alert`` gets the outages that each micro-batch changed."""
    watch = OutageAlerts(records_stream.sparkSession, f"{root}/tables", settings, alert)
    return _start(records_stream, watch.run, "application_outages", root, trigger)


class DecodedTable:
    """Typed heartbeats and quarantine written by :func:`start_decode_stream`."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = RunTables(spark, root, {"heartbeats": schemas.DECODED_HEARTBEATS, "quarantine": QUARANTINE_SCHEMA})

    def write_batch(self, batch: DataFrame) -> None:
        decoded, attempt = decode_records(self.tables.unseen(batch)).persist(), self.tables.new_attempt()
        try:
            if decoded.isEmpty():
                return
            self.tables.write(decoded.where("reject_reason is null"), "heartbeats", attempt)
            self.tables.write(decoded.where("reject_reason is not null"), "quarantine", attempt)
            self.tables.commit(attempt, decoded.groupBy(*PLACE).agg(F.max("offset").alias("last_offset")))
        finally:
            decoded.unpersist()

    def decoded(self) -> DataFrame:
        """Accepted and rejected rows (``heartbeat_decode`` columns) of all committed batches."""
        rejected = self.tables.read("quarantine").select(
            "partition", "offset", F.col("key").cast("string").alias("application_name"), F.col("offset").alias("seq"), "reject_reason"
        )
        accepted = self.tables.read("heartbeats").drop("run")
        return accepted.unionByName(rejected, allowMissingColumns=True)


def start_decode_stream(records_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the continuous decode: typed heartbeats and quarantine under ``root``."""
    table = DecodedTable(records_stream.sparkSession, f"{root}/tables")
    return _start(records_stream, table.write_batch, "heartbeat_decode", root, trigger)


# -- replaying a static dump -------------------------------------------------
def offset_slices(records: DataFrame, slices: int) -> list[DataFrame]:
    """Cut records into ``slices`` consecutive offset ranges (copies of a record stay together).

    Only the ``slices - 1`` cut points reach the driver.
    """
    probs = [i / slices for i in range(1, slices)]
    cuts = records.agg(F.percentile_approx("offset", probs, 10_000).alias("q")).first()["q"] if probs else []
    cuts = cuts or []  # no records at all
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("offset") >= lo)
        if hi is not None:
            cond = cond & (F.col("offset") < hi)
        parts.append(records.where(cond))
    return parts


def replay(spark: SparkSession, records: DataFrame, root: str, start, slices: int = REPLAY_SLICES) -> None:
    """Feed ``records`` to a file-sourced stream slice by slice, restarting the query for each slice.

    ``start(stream_df, root)`` starts the streaming query; each slice is
    appended to the source folder and processed with an ``availableNow``
    trigger, then the query stops and the next slice restarts it from its
    checkpoint.
    """
    source = f"{root}/source"
    for part in offset_slices(records, slices):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.HEARTBEAT_RECORDS).parquet(source)
        query = start(stream, root)
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def report_stream_replay(
    spark: SparkSession, base_dir: str, slices: int = REPLAY_SLICES, job: type[IncrementalReports] = IncrementalReports
) -> str:
    """Run the streaming report job over the heartbeat dump; return its folder."""
    settings = read_settings(spark, base_dir)
    root = job_folder(spark, "report_stream", input_tag(base_dir), uuid.uuid4().hex)

    def start(stream: DataFrame, folder: str) -> StreamingQuery:
        return start_report_stream(stream, settings, folder, trigger={"availableNow": True}, job=job)

    replay(spark, read_heartbeat_records(spark, base_dir), root, start, slices)
    return root


def _replayed(spark: SparkSession, base_dir: str, job: type[IncrementalReports] = IncrementalReports) -> IncrementalReports:
    root = report_stream_replay(spark, base_dir, job=job)
    return job(spark, f"{root}/tables", read_settings(spark, base_dir))


def dead_instance_reports_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of the streaming job after the whole topic has been processed."""
    return _replayed(spark, base_dir).reports()


def report_publish_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wire-format records that all destinations hold after the whole topic has been processed."""
    root = report_stream_replay(spark, base_dir)
    return ReportPublisher(spark, f"{root}/destinations").published().select("topic", "key", "value")


def instance_flap_rate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reported death, how many of the application's last 12 reports list the instance as dead."""
    return _replayed(spark, base_dir, FlapRates).flaps()


def application_outages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each application fell silent as a whole, and when it came back."""
    settings = read_settings(spark, base_dir)
    root = job_folder(spark, "outages", input_tag(base_dir), uuid.uuid4().hex)

    def start(stream: DataFrame, folder: str) -> StreamingQuery:
        return start_outage_stream(stream, settings, folder, trigger={"availableNow": True})

    replay(spark, read_heartbeat_records(spark, base_dir), root, start)
    return OutageAlerts(spark, f"{root}/tables", settings).outages()


def fleet_size_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet size rows the streaming job emitted as windows closed."""
    return _replayed(spark, base_dir).fleet()


def late_heartbeats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-data counts per application accumulated over the stream's micro-batches."""
    return _replayed(spark, base_dir).late_totals()


def report_audit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running audit totals of the streaming job's reports."""
    return _replayed(spark, base_dir).audit_totals()


def heartbeat_decode_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed heartbeats and rejects of the continuous decode, after the whole topic."""
    root = job_folder(spark, "decode_stream", input_tag(base_dir), uuid.uuid4().hex)

    def start(stream: DataFrame, folder: str) -> StreamingQuery:
        return start_decode_stream(stream, folder, trigger={"availableNow": True})

    replay(spark, read_heartbeat_records(spark, base_dir), root, start)
    return DecodedTable(spark, f"{root}/tables").decoded()


def run_incremental(
    spark: SparkSession, records: DataFrame, settings: DataFrame, root: str, slices: int = REPLAY_SLICES
) -> IncrementalReports:
    """Run the report job as ``slices`` batch runs over consecutive offset ranges."""
    engine = IncrementalReports(spark, root, settings)
    for part in offset_slices(records, slices):
        engine.run(part)
    return engine


def dead_instance_reports_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report table after repeated batch runs over offset ranges of the topic."""
    root = job_folder(spark, "report_incremental", input_tag(base_dir), uuid.uuid4().hex)
    engine = run_incremental(spark, read_heartbeat_records(spark, base_dir), read_settings(spark, base_dir), root)
    return engine.reports()
