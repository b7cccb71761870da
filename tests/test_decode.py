"""Decoding raw heartbeat records: reject reasons and the laws of the JSON format."""

import pytest

from pulsewatch import schemas
from pulsewatch.plans.ingest import (
    RejectedRecordsError,
    decode_records,
    ingest_heartbeats,
    read_ingested,
    read_quarantine,
)

TOPIC = "liveness.heartbeat.v1"

# Made-up records, some deliberately corrupted, with the outcome each must get.
CASES = [
    (None, b'{"instanceName":"a","heartbeatEpoch":5}', ("null_key", None, None)),
    (b"app", None, ("null_value", None, None)),
    (b"app", b"{bad", ("malformed_json", None, None)),
    (b"app", b"[1,2]", ("malformed_json", None, None)),
    (b"app", b'"text"', ("malformed_json", None, None)),
    (b"app", b'{"heartbeatEpoch":5}', ("null_instance", None, None)),
    (b"app", b'{"instanceName":null,"heartbeatEpoch":5}', ("null_instance", None, None)),
    (b"app", b'{"instanceName":7,"heartbeatEpoch":5}', ("null_instance", None, None)),
    (b"app", b'{"instanceName":{"x":1},"heartbeatEpoch":5}', ("null_instance", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":-1}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":"x"}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":""}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":"NaN"}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":"17e"}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":99999999999999999999}', ("bad_epoch", None, None)),
    (b"app", b'{"instanceName":"a"}', (None, "a", 0)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":null}', (None, "a", 0)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":"5"}', (None, "a", 5)),
    (b"app", b'{"instanceName":"a","heartbeatEpoch":5,"z":1,"meta":{"k":[1]}}', (None, "a", 5)),
    (b"app", b'{"heartbeatEpoch":5,"instanceName":" a "}', (None, " a ", 5)),
    (b"app", b'{ "instanceName" :\n "\\u00e9t\\u00e9" , "heartbeatEpoch" : 1772409601 }', (None, "été", 1772409601)),
    (" App ".encode(), b'{"instanceName":"a","heartbeatEpoch":5}', (None, "a", 5)),
]


def records(spark, rows):
    return spark.createDataFrame(
        [(k, v, TOPIC, 0, i, None, 1) for i, (k, v) in enumerate(rows)], schemas.HEARTBEAT_RECORDS
    )


def test_reject_reasons_and_values(spark):
    out = {r["offset"]: r for r in decode_records(records(spark, [(k, v) for k, v, _ in CASES])).collect()}
    for i, (key, _, (reason, instance, epoch)) in enumerate(CASES):
        row = out[i]
        assert (row["reject_reason"], row["instance_name"], row["heartbeat_epoch"]) == (reason, instance, epoch), i
        assert row["application_name"] == (key.decode() if key is not None else None)
        assert row["seq"] == i


def test_copies_of_a_record_count_once(spark):
    df = records(spark, [(b"app", b'{"instanceName":"a","heartbeatEpoch":5}')] * 1)
    assert decode_records(df.unionByName(df)).count() == 1


@pytest.mark.parametrize("payload", [
    b'{"instanceName":"w\\u00f6rker","heartbeatEpoch":42}',
    b'{"heartbeatEpoch":42,"instanceName":"w\xc3\xb6rker"}',
    b'{\n  "heartbeatEpoch" : 42 ,\t"instanceName":"w\xc3\xb6rker"\n}',
])
def test_field_order_space_and_escapes_do_not_matter(spark, payload):
    row = decode_records(records(spark, [(b"app", payload)])).first()
    assert (row["reject_reason"], row["instance_name"], row["heartbeat_epoch"]) == (None, "wörker", 42)


def test_ingest_writes_typed_table_and_quarantine(spark, tmp_path):
    df = records(spark, [(k, v) for k, v, _ in CASES])
    ingest_heartbeats(df, str(tmp_path / "ingest"))
    accepted = read_ingested(spark, str(tmp_path / "ingest"))
    quarantine = read_quarantine(spark, str(tmp_path / "ingest"))
    n_rejects = sum(1 for _, _, (reason, _, _) in CASES if reason)
    assert accepted.count() == len(CASES) - n_rejects
    assert quarantine.count() == n_rejects
    assert quarantine.where("value IS NULL").count() == 1  # the null_value record keeps its raw (null) bytes
    assert accepted.schema == schemas.HEARTBEATS


def test_strict_ingest_fails_on_any_reject(spark, tmp_path):
    with pytest.raises(RejectedRecordsError):
        ingest_heartbeats(records(spark, [(b"app", b"{bad")]), str(tmp_path / "strict"), strict=True)


def test_random_json_renderings_decode_to_the_same_heartbeat(spark):
    import json
    import random

    rng = random.Random(17)
    alphabet = "abcXYZ-_.0123 éü名\"\\/\t"
    cases, expected = [], {}
    for offset in range(300):
        name = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))
        epoch = rng.randint(0, 2**40)
        fields = [("instanceName", name), ("heartbeatEpoch", epoch if rng.random() < 0.8 else str(epoch))]
        if rng.random() < 0.3:
            fields.append(("extra", {"nested": [1, "x"]}))
        rng.shuffle(fields)
        text = json.dumps(
            dict(fields),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 0, 2]),
            separators=rng.choice([(",", ":"), (", ", ": "), (" ,", " : ")]),
        )
        cases.append((b"app", text.encode()))
        expected[offset] = (name, epoch)
    got = {r["offset"]: (r["instance_name"], r["heartbeat_epoch"]) for r in decode_records(records(spark, cases)).collect()}
    assert got == expected


def test_archive_keeps_empty_names_and_replaces_its_partitions(spark, tmp_path):
    from pulsewatch.plans.ingest import read_archive, write_archive

    heartbeat = b'{"instanceName":"a","heartbeatEpoch":5}'
    decoded = decode_records(records(spark, [(b"", heartbeat), (b"app", heartbeat), (b" app ", heartbeat)]))
    for _ in range(2):
        write_archive(decoded, str(tmp_path))
    assert sorted(r["application_name"] for r in read_archive(spark, str(tmp_path)).collect()) == ["", " app ", "app"]
