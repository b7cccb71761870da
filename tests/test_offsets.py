"""Redelivered and very old records of the heartbeat topic."""

from datetime import datetime

from pyspark.sql import functions as F

from pulsewatch import schemas
from pulsewatch.functions.decode import decode_heartbeats
from pulsewatch.plans.ingest import decode_records
from pulsewatch.streaming.jobs import DecodedTable


def test_old_records_stay_and_redelivered_ones_count_once(spark, tmp_path):
    def record(partition, offset, hour):
        value = b'{"instanceName":"a","heartbeatEpoch":5}'
        return (b"app", value, "t", partition, offset, datetime(2026, 3, 2, hour), 1)

    table = DecodedTable(spark, str(tmp_path))
    batches = [
        [record(0, 1, 12), record(0, 1, 12), record(0, 2, 12)],
        # Partition 1 lags ten hours behind; offset 2 of partition 0 comes again.
        [record(1, 1, 2), record(0, 2, 12), record(0, 3, 13)],
    ]
    for rows in batches:
        table.write_batch(spark.createDataFrame(rows, schemas.HEARTBEAT_RECORDS))
    got = sorted((r["partition"], r["offset"]) for r in table.decoded().collect())
    assert got == [(0, 1), (0, 2), (0, 3), (1, 1)]


def test_json_objects_and_integers(spark):
    cases = {
        '{"instanceName":"a","x":1,"x":2,"heartbeatEpoch":5}': None,
        '{"instanceName":"b","instanceName":"a","heartbeatEpoch":5}': None,
        '{"instanceName":"a","heartbeatEpoch":5} x': "malformed_json",
        '{"instanceName":"a"},{"instanceName":"a"}': "malformed_json",
        '[{"instanceName":"a"}]': "malformed_json",
        '{"instanceName":"a","heartbeatEpoch":5}] x': "malformed_json",
        '{"instanceName":"a","heartbeatEpoch":5}],[': "malformed_json",
        '{"instanceName":"a","heartbeatEpoch":5},7] x': "malformed_json",
        '{"instanceName":"a","heartbeatEpoch":5} ]': "malformed_json",
        '{"instanceName":"a","heartbeatEpoch":5.0}': "bad_epoch",
        '{"instanceName":"a","heartbeatEpoch":1e3}': "bad_epoch",
        '{"instanceName":"a","heartbeatEpoch":"5\\n"}': "bad_epoch",
        '{"instanceName":"a","heartbeatEpoch":"5"}': None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select(
        "text", F.lit(b"app").alias("key"), F.col("text").cast("binary").alias("value")
    )
    got = {r["text"]: (r["reject_reason"], r["instance_name"]) for r in decode_heartbeats(rows).collect()}
    assert got == {text: (reason, None if reason else "a") for text, reason in cases.items()}


def test_values_in_wire_format_and_close_to_it(spark):
    # Made-up values: in wire format, with an escape or a control character, broken UTF-8, or numbers written otherwise.
    cases = {
        b'{"instanceName":"a:}","heartbeatEpoch":5}': ("a:}", 5, None),
        b'{"instanceName":"","heartbeatEpoch":-3}': (None, None, "bad_epoch"),
        b'{"instanceName":"\\u0041","heartbeatEpoch":5}': ("A", 5, None),
        b'{"instanceName":"a\tb","heartbeatEpoch":5}': (None, None, "malformed_json"),
        b'{"instanceName":"\xff","heartbeatEpoch":5}': ("�", 5, None),
        b'{"instanceName":"a","heartbeatEpoch":05}': (None, None, "malformed_json"),
        b'{"instanceName":"a","heartbeatEpoch":5}}': (None, None, "malformed_json"),
    }
    rows = spark.createDataFrame([(b"app", value) for value in cases], "key binary, value binary")
    got = {bytes(r["value"]): (r["instance_name"], r["heartbeat_epoch"], r["reject_reason"]) for r in decode_heartbeats(rows).collect()}
    assert got == cases


def test_records_are_parsed_behind_the_shuffle(spark):
    records = spark.createDataFrame([], schemas.HEARTBEAT_RECORDS).coalesce(1)
    plan = decode_records(records)._jdf.queryExecution().executedPlan().toString().lower()
    # The plan lists the last step first.
    assert 0 < plan.rindex("parsejson") < plan.index("exchange")
