"""Incremental runs and the streaming job must equal one batch run however the input is cut."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from pulsewatch.plans.reports import topic_reports
from pulsewatch.sources import read_heartbeat_records, read_settings
from pulsewatch.streaming.jobs import (
    DecodedTable,
    offset_slices,
    replay,
    run_incremental,
    start_decode_stream,
    start_report_stream,
)
from pulsewatch.streaming.flapping import FlapRates
from pulsewatch.streaming.incremental import IncrementalReports
from pulsewatch.streaming.outages import OutageAlerts
from pulsewatch.streaming.publishing import ReportPublisher
from pulsewatch.streaming.run_tables import RunTables
from pulsewatch.plans.ingest import heartbeat_decode


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def batch_reports(spark, small):
    return as_bag(topic_reports(spark, small).collect())


@pytest.mark.parametrize("slices", [1, 4])
def test_incremental_runs_equal_one_batch_run(spark, small, batch_reports, slices, tmp_path):
    engine = run_incremental(
        spark, read_heartbeat_records(spark, small), read_settings(spark, small), str(tmp_path), slices
    )
    assert as_bag(engine.reports().collect()) == batch_reports


def test_interrupted_and_repeated_runs_change_nothing(spark, small, batch_reports, tmp_path, monkeypatch):
    settings, parts = read_settings(spark, small), offset_slices(read_heartbeat_records(spark, small), 3)
    engine = IncrementalReports(spark, str(tmp_path), settings)
    engine.run(parts[0])
    before = as_bag(engine.reports().collect())
    write = RunTables.write

    def failing(self, rows, table, attempt):
        written = write(self, rows, table, attempt)
        if table == "reports":
            raise RuntimeError("the job dies after its reports were written")
        return written

    monkeypatch.setattr(RunTables, "write", failing)
    with pytest.raises(RuntimeError):
        engine.run(parts[1])
    monkeypatch.undo()
    # Nothing of the failed run shows, neither here nor to a job that starts again.
    assert as_bag(engine.reports().collect()) == before
    engine = IncrementalReports(spark, str(tmp_path), settings)
    assert as_bag(engine.reports().collect()) == before
    engine.run(parts[1])
    assert engine.run(parts[0]) is None
    engine.tables.merge()
    engine.run(parts[2])
    assert engine.run(parts[1].union(parts[2])) is None
    assert as_bag(engine.reports().collect()) == batch_reports
    assert engine.tables.replaced_attempts().count() == 2


def test_empty_topic_gives_empty_tables(spark, small, tmp_path):
    nothing = read_heartbeat_records(spark, small).limit(0)
    engine = run_incremental(spark, nothing, read_settings(spark, small), str(tmp_path))
    assert engine.reports().collect() == engine.fleet().collect() == engine.late_totals().collect() == []
    assert engine.reports().columns == ["application_name", "start_ms", "end_ms", "dead_instances", "sink_topic"]


def test_stream_with_restarts_equals_batch(spark, small, batch_reports, tmp_path):
    settings = read_settings(spark, small)
    root = str(tmp_path)

    def start(stream, folder):
        return start_report_stream(stream, settings, folder, trigger={"availableNow": True})

    replay(spark, read_heartbeat_records(spark, small), root, start, slices=3)
    engine = IncrementalReports(spark, f"{root}/tables", settings)
    assert as_bag(engine.reports().collect()) == batch_reports
    # One report per window key, never revised: no key appears in two runs.
    per_key = engine.tables.read("reports").groupBy("application_name", "start_ms").count()
    assert per_key.where(F.col("count") > 1).count() == 0


def test_decode_stream_equals_batch_decode(spark, small, tmp_path):
    root = str(tmp_path)

    def start(stream, folder):
        return start_decode_stream(stream, folder, trigger={"availableNow": True})

    replay(spark, read_heartbeat_records(spark, small), root, start, slices=2)
    got = as_bag(DecodedTable(spark, f"{root}/tables").decoded().collect())
    assert got == as_bag(heartbeat_decode(spark, small).collect())


def scenario_records(spark, rows):
    """Raw topic records for (application, instance, epoch) rows, offsets in arrival order."""
    from datetime import datetime, timezone

    from pulsewatch import schemas

    base = datetime(2022, 8, 14, tzinfo=timezone.utc)
    records = [
        (app.encode(), f'{{"instanceName":"{inst}","heartbeatEpoch":{epoch}}}'.encode(),
         "liveness.heartbeat.v1", 0, offset, base, 1)
        for offset, (app, inst, epoch) in enumerate(rows)
    ]
    return spark.createDataFrame(records, schemas.HEARTBEAT_RECORDS)


def test_stream_reproduces_the_two_application_scenario(spark, tmp_path):
    from test_rules import W1, W2, W3, beats
    from helpers import settings_df

    # application1 advances to the third hour, application2 stops after the second.
    rows = beats("application1", W1) + beats("application2", W1) + beats("application1", W2)
    rows += beats("application2", W2) + beats("application1", W3[:1])
    settings = settings_df(spark, [(a, 3600, 0, f"{a}.deadInstances") for a in ("application1", "application2")])
    root, delivered, counts = str(tmp_path), [], []

    def start(stream, folder):
        return start_report_stream(
            stream, settings, folder, trigger={"availableNow": True},
            deliver=lambda batch: delivered.extend(tuple(r) for r in batch.collect()),
            on_run=lambda run, found: counts.append((run, found)),
        )

    replay(spark, scenario_records(spark, rows), root, start, slices=3)
    engine = IncrementalReports(spark, f"{root}/tables", settings)
    got = {
        (r.application_name, r.start_ms, r.end_ms, r.sink_topic): list(r.dead_instances)
        for r in engine.reports().collect()
    }
    assert got == {
        ("application1", 1660453200000, 1660456800000, "application1.deadInstances"): [],
        ("application1", 1660456800000, 1660460400000, "application1.deadInstances"): ["instance2"],
        ("application2", 1660453200000, 1660456800000, "application2.deadInstances"): [],
    }
    # Each destination holds exactly its own application's reports, once, across restarts.
    publisher = ReportPublisher(spark, f"{root}/destinations")
    published = publisher.published().collect()
    assert sorted((r.topic, r.start_ms) for r in published) == sorted((topic, start) for _, start, _, topic in got)
    assert all(r.topic == f"{r.application_name}.deadInstances" for r in published)
    assert sorted((r.topic, r.key, r.value) for r in published) == sorted(delivered)
    assert [run for run, _ in counts] == [0, 1, 2]
    assert sum(found["records"] for _, found in counts) == len(rows)
    assert sum(found["reports"] for _, found in counts) == 3 and sum(found["dead_rows"] for _, found in counts) == 1


def test_reports_missing_from_their_destination_are_published_once_and_in_order(spark, tmp_path):
    reports = spark.createDataFrame(
        [("app", number, f"k{number}", "v", topic) for number, topic in [(3, "x"), (1, "x"), (2, "x"), (4, "x")]]
        + [("other", 1, "o1", "v", "x"), ("far", 1, "f1", "v", "y")],
        "application_name string, start_ms long, key string, value string, sink_topic string",
    )
    sent = []
    publisher = ReportPublisher(spark, str(tmp_path / "out"), lambda batch: sent.extend(r.key for r in batch.collect()))
    publisher.publish(reports.where("key in ('k1', 'f1')"))
    publisher.catch_up(reports)
    publisher.catch_up(reports)
    assert [key for key in sent if key.startswith("k")] == ["k1", "k2", "k3", "k4"]
    assert sorted(r.key for r in publisher.published().collect()) == ["f1", "k1", "k2", "k3", "k4", "o1"]


def test_flap_rates_look_back_over_the_last_reports_across_runs(spark, tmp_path):
    from helpers import settings_df

    # Made up: "b" is there in every second window, "c" in windows 0 and 20 only; "a" always.
    rows = [
        ("app", name, 10 * window)
        for window in range(31)
        for name in ["a"] + ["b"] * (window % 2 == 0) + ["c"] * (window in (0, 20))
    ]
    settings = settings_df(spark, [("app", 10, 0, "x")])
    engine = FlapRates(spark, str(tmp_path), settings)
    for part in offset_slices(scenario_records(spark, rows), 4):
        engine.run(part)
    got = {(r.start_ms // 10_000, r.instance_name): r.deaths for r in engine.flaps().collect()}
    want = {(window, "b"): min(window // 2 + 1, 6) for window in range(1, 30, 2)} | {(1, "c"): 1, (21, "c"): 1}
    assert got == want


def test_outage_watch_parses_each_record_once(spark, small, tmp_path):
    watch = OutageAlerts(spark, str(tmp_path), read_settings(spark, small))
    plan = watch._new_spans(read_heartbeat_records(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_outages_are_raised_while_they_last_and_corrected(spark, tmp_path):
    from datetime import datetime, timedelta

    from helpers import settings_df
    from pulsewatch import schemas

    base = datetime(2026, 3, 2)

    def records(*rows):
        """Heartbeats (application, partition, seconds); no application makes a rejected record."""
        value = b'{"instanceName":"i","heartbeatEpoch":5}'
        return spark.createDataFrame(
            [(app and app.encode(), value, "t", partition, at, base + timedelta(seconds=at), 1) for app, partition, at in rows],
            schemas.HEARTBEAT_RECORDS,
        )

    alerts = []

    def alert(changed):
        alerts.append(sorted(
            (r.application_name, (r.silent_from - base).seconds, r.resumed_at and (r.resumed_at - base).seconds, r.withdrawn)
            for r in changed.collect()
        ))

    settings = settings_df(spark, [("a", 8, 2, "x"), ("b", 8, 2, "x"), ("never", 8, 2, "x")])
    batches = [
        records(("a", 0, 0), ("a", 0, 9), ("b", 1, 1), (None, 2, 10)),
        records((None, 2, 20)),  # both silent for ten seconds; only a rejected record tells the time
        records(("b", 1, 9), ("b", 1, 18), ("a", 0, 30)),  # the partition of b had lagged behind
        records(("a", 0, 30), ("a", 0, 39)),
    ]
    for batch in batches:  # a new job each time
        OutageAlerts(spark, str(tmp_path / "cut"), settings, alert).run(batch)
    assert alerts == [
        [], [("a", 9, None, False), ("b", 1, None, False)],
        [("a", 9, 30, False), ("b", 1, None, True), ("b", 18, None, False)], [],
    ]
    whole = OutageAlerts(spark, str(tmp_path / "whole"), settings)
    whole.run(batches[3].union(batches[2]).union(batches[1]).union(batches[0]))
    cut = OutageAlerts(spark, str(tmp_path / "cut"), settings)
    assert as_bag(cut.outages().collect()) == as_bag(whole.outages().collect())


def test_changed_settings_start_one_application_afresh(spark, tmp_path):
    from datetime import datetime, timedelta

    from pulsewatch import schemas
    from pulsewatch.streaming.schedule import ScheduledReports

    base = datetime(2026, 3, 2)
    beats = [(0, "a"), (1, "b"), (12, "a"), (23, "a"), (31, "a"), (33, "b"), (41, "a"), (45, "a"), (61, "a"), (82, "a")]
    rows = [
        (app.encode(), f'{{"instanceName":"{name}","heartbeatEpoch":{at}}}'.encode(), "t", 0, 2 * at + k, base + timedelta(seconds=at), 1)
        for at, name in beats
        for k, app in enumerate(["same", "new"])
    ]
    always = [(app, 10, 0, "x", None) for app in ("same", "new")]
    later = [("same", 10, 0, "x", base + timedelta(seconds=30)), ("new", 20, 0, "x", base + timedelta(seconds=30))]
    settings = spark.createDataFrame(
        always + later, "application_name string, window_seconds long, grace_seconds long, sink_topic string, valid_from timestamp"
    )
    engine = ScheduledReports(spark, str(tmp_path), settings)
    for part in offset_slices(spark.createDataFrame(rows, schemas.HEARTBEAT_RECORDS), 3):
        engine.run(part)
    got = {(r.application_name, r.start_ms // 1000, r.end_ms // 1000): list(r.dead_instances) for r in engine.reports().collect()}
    same = {(0, 10): [], (10, 20): ["b"], (20, 30): [], (30, 40): [], (40, 50): ["b"], (60, 70): []}
    # Its window from 20 to 30 was still open; the window from 20 to 40 is its first new one.
    new = {(0, 10): [], (10, 20): ["b"], (20, 40): [], (40, 60): ["b"], (60, 80): []}
    assert got == {("same", *k): v for k, v in same.items()} | {("new", *k): v for k, v in new.items()}
