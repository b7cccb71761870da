"""Operators against brute-force versions, wire round trips, settings checks and plan shape."""

import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import heartbeats_df, settings_df
from pulsewatch import schemas
from pulsewatch.functions.wire import parse_report_key, parse_report_value
from pulsewatch.operators.clock import with_clock
from pulsewatch.operators.settings import SettingsError, validate_settings
from pulsewatch.operators.successor import first_point_at_or_after
from pulsewatch.plans import ingest, reports, rules
from pulsewatch.sources import read_settings


def test_bucketed_clock_equals_running_max(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        app = rng.choice(["hot", "hot", "hot", "cold"])
        rows.append((app, "i", rng.randint(0, 1000), rng.randint(0, 120)))  # repeated seqs included
    df = spark.createDataFrame(rows, schemas.HEARTBEATS)
    clocked, final = with_clock(df, rows_per_bucket=17)
    brute = df.withColumn(
        "want",
        F.max("heartbeat_epoch").over(
            Window.partitionBy("application_name").orderBy("seq").rangeBetween(Window.unboundedPreceding, 0)
        ),
    )
    bad = clocked.join(brute, ["application_name", "instance_name", "heartbeat_epoch", "seq"]).where(
        F.col("clock") != F.col("want")
    )
    assert bad.count() == 0
    assert {r[0]: r[1] for r in final.collect()} == {
        r[0]: r[1] for r in df.groupBy("application_name").agg(F.max("heartbeat_epoch")).collect()
    }


def test_heartbeats_of_an_application_never_meet_in_one_task(spark):
    df = heartbeats_df(spark, [("a", "x", 5), ("a", "x", 3), ("b", "y", 4)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to every task
    try:
        plan = _plan(with_clock(df, few_applications=True)[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_by = re.findall(r"SortMergeJoin \[([^\]]*)\]", plan)
    assert joined_by and all("_bucket" in keys for keys in joined_by)


def test_clock_sorts_heartbeats_once(spark):
    df = heartbeats_df(spark, [("a", "x", 5), ("b", "x", 3)])
    plan = _plan(with_clock(df, few_applications=True)[0])
    assert plan.count("Window [max(heartbeat_epoch") == 1


def test_clock_seeded_from_earlier_run(spark):
    df = heartbeats_df(spark, [("a", "x", 5), ("a", "x", 3)])
    seed = spark.createDataFrame([("a", 10), ("b", 7)], "application_name string, clock long")
    clocked, final = with_clock(df, seed=seed)
    assert sorted(r["clock"] for r in clocked.collect()) == [10, 10]
    assert dict(final.collect()) == {"a": 10, "b": 7}


def test_first_point_at_or_after_equals_brute_force(spark):
    rng = random.Random(3)
    points = sorted({(k, rng.randint(0, 500_000)) for k in "ab" for _ in range(60)})
    probes = [(k, rng.randint(0, 520_000), i) for i, k in enumerate("abab" * 30)]
    pdf = spark.createDataFrame([(k, v, v * 2) for k, v in points], "k string, v long, payload long")
    qdf = spark.createDataFrame(probes, "k string, due long, id long")
    got = {
        r["id"]: r["v"]
        for r in first_point_at_or_after(qdf, "due", pdf, "v", ["k"], bucket_width=10_000).collect()
    }
    for k, due, i in probes:
        later = [v for kk, v in points if kk == k and v >= due]
        assert got.get(i) == (min(later) if later else None)


def test_first_point_lookup_takes_one_step_for_each_row(spark, capsys):
    values = spark.range(10).select(F.lit("a").alias("k"), F.col("id").alias("v"))
    first_point_at_or_after(values.withColumnRenamed("v", "due"), "due", values, "v", ["k"]).explain()
    plan = capsys.readouterr().out.lower()
    # A frame that reaches to the last row is read to its end for every row.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_report_wire_format_round_trips(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    encoded = reports.encode_reports(rules.dead_instances_history(spark, base))
    parsed = encoded.select(
        "application_name", "start_ms", "end_ms", "dead_instances",
        parse_report_key(F.col("key")).alias("k"), parse_report_value(F.col("value")).alias("names"),
    )
    mismatched = parsed.where(
        (F.col("k.application_name") != F.col("application_name"))
        | (F.col("k.start_ms") != F.col("start_ms"))
        | (F.col("k.end_ms") != F.col("end_ms"))
        | (F.col("names") != F.col("dead_instances"))
    )
    assert mismatched.count() == 0
    sample = encoded.first()
    assert sample["key"].startswith('{"applicationName":') and " " not in sample["value"]


def test_non_ascii_names_are_written_as_themselves(spark):
    df = spark.createDataFrame([("édition-wörker", 0, 1000, ["nœud-1", 'a"b'])],
                               "application_name string, start_ms long, end_ms long, dead_instances array<string>")
    row = reports.encode_reports(df).first()
    assert row["key"] == '{"applicationName":"édition-wörker","startMs":0,"endMs":1000}'
    assert row["value"] == '{"instanceNames":["a\\"b","nœud-1"]}'


@pytest.mark.parametrize("bad_rows,problem", [
    ([("a", 10, 0, "t"), ("a", 20, 0, "t")], "duplicate_application"),
    ([("a", 0, 0, "t")], "bad_window"),
    ([("a", 10, -1, "t")], "bad_grace"),
    ([("a", 10, 0, None)], "null_sink"),
])
def test_invalid_settings_are_refused(spark, bad_rows, problem):
    with pytest.raises(SettingsError, match=problem):
        validate_settings(settings_df(spark, bad_rows))


def test_case_variants_are_not_duplicates(spark):
    ok = validate_settings(settings_df(spark, [("app", 10, 0, "t"), ("App", 10, None, "t"), (" app", 10, 0, "t")]))
    assert ok.where("grace_seconds = 0").count() == 3


def test_archive_rerun_leaves_no_duplicates(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "archive")
    ingest.write_archive(ingest.decoded_topic(spark, base), path)
    ingest.write_archive(ingest.decoded_topic(spark, base), path)
    archive = ingest.read_archive(spark, path)
    assert archive.count() == archive.select("seq").distinct().count() == ingest.heartbeat_archive(spark, base).count()


def test_routing_keeps_destinations_apart(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    routed = reports.report_routing(spark, base)
    settings = read_settings(spark, base)
    strays = routed.join(settings.withColumnRenamed("sink_topic", "topic"), ["application_name", "topic"], "left_anti")
    assert strays.count() == 0
    shared = routed.where("topic = 'liveness.shared.dead-instances'").select("application_name").distinct().count()
    assert shared <= 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plan_is_jvm_only_and_broadcasts_settings(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    run = rules.archive_run(spark, base, materialize=False)
    plan = _plan(run.reports)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filter_and_columns_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = ingest.application_filter(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(application_name), EqualTo(application_name,checkout-api)]" in plan
    scan = rules.late_data_filter(spark, base)
    assert "ReadSchema: struct<application_name:string,instance_name:string,heartbeat_epoch:bigint,seq:bigint>" in _plan(scan)


def test_catalog_resolves_every_query():
    from pulsewatch.catalog import names, query

    assert len(names()) == len(set(names()))
    assert all(callable(query(n)) for n in names())


def test_bucketed_sequence_helpers_equal_plain_windows(spark):
    from pulsewatch.operators.sequence import last_marked_at_or_before, with_previous

    rng = random.Random(9)
    rows = sorted({(rng.choice("ab"), rng.randint(0, 5000)) for _ in range(300)})
    df = spark.createDataFrame([(k, t, rng.random() < 0.2) for k, t in rows], "k string, t long, m boolean")
    got = last_marked_at_or_before(with_previous(df, ["k"], "t", "prev", bucket_width=97), ["k"], "t", "m", "lm", 97)
    order = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("prev", F.lag("t").over(order)).withColumn(
        "lm", F.max(F.when(F.col("m"), F.col("t"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    assert sorted(map(tuple, got.select("k", "t", "prev", "lm").collect())) == sorted(
        map(tuple, want.select("k", "t", "prev", "lm").collect())
    )


def test_command_line_writes_a_query_result(spark, data_root, tmp_path):
    from pulsewatch.__main__ import main

    out = str(tmp_path / "silent")
    main(["silent_applications", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["application_name", "final_clock", "silent_seconds"]


def test_report_job_appends_audit_rows_per_run(spark, data_root, tmp_path):
    from pulsewatch.sources import read_heartbeat_records

    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "job")
    records, settings = read_heartbeat_records(spark, base), read_settings(spark, base)
    first = reports.run_report_job(spark, records, settings, out).count()
    reports.run_report_job(spark, records, settings, out)
    audit = spark.read.parquet(f"{out}/audit")
    apps = audit.select("application_name").distinct().count()
    assert audit.count() == 2 * apps
    assert audit.select("run_time").distinct().count() == 2
    assert audit.groupBy("run_time").sum("reports").collect()[0][1] == first
    assert spark.read.parquet(f"{out}/ingest/status=rejected").count() > 0


def test_encoded_reports_read_back_unchanged(spark, data_root):
    from pulsewatch.plans.report_topics import current_reports, parsed_report_records

    base = os.path.join(data_root, "sf0.001")
    original = rules.dead_instances_history(spark, base)
    published = reports.encode_reports(original).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("sink_topic").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
    back = current_reports(parsed_report_records(published))
    want = original.select("application_name", "start_ms", "end_ms", "dead_instances", F.col("sink_topic").alias("topic"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_clock_buckets_stay_even_when_one_position_is_far_off(spark):
    from pulsewatch.operators.clock import SKETCH_SIZE, bucket_of, bucket_starts

    rows = spark.range(20_000).select(
        F.lit("a").alias("application_name"), F.when(F.col("id") == 77, F.lit(10**15)).otherwise(F.col("id")).alias("seq")
    )
    stats = rows.groupBy("application_name").agg(
        F.count("*").alias("_n"), F.kll_sketch_agg_bigint("seq", SKETCH_SIZE).alias("_sketch")
    )
    dealt = rows.join(bucket_starts(stats, 1000), "application_name").groupBy(bucket_of(F.col("seq"), F.col("_starts")).alias("b"))
    counts = {r["b"]: r["count"] for r in dealt.count().collect()}
    assert set(counts) == set(range(20))
    assert all(900 <= n <= 1100 for n in counts.values())


def test_nanosecond_epochs_leave_other_reports_unchanged(spark):
    from helpers import heartbeats_df, reports_of, settings_df
    from pulsewatch.operators.liveness import LivenessRun

    rows = [("app", "a", 1), ("app", "b", 2), ("app", "a", 11), ("app", "a", 20)]
    wrong = [("nano", "a", 1_772_409_601 * 10**9), ("nano", "a", 1_772_409_701 * 10**9), ("app", "c", 10**18)]
    settings = settings_df(spark, [("app", 10, 0, "x"), ("nano", 10, 0, "x")])
    assert reports_of(LivenessRun(heartbeats_df(spark, wrong + rows), settings).reports) == {("app", 0): [], ("app", 10): ["b"]}
