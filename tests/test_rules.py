"""The liveness rules on hand-made two-application scenarios and on edge cases."""

import pytest

from helpers import HOUR, heartbeats_df, reports_of, settings_df
from pulsewatch.operators.liveness import LivenessRun

# Four groups of heartbeats, one second apart, in consecutive UTC hours of 2022-08-14
# (05:00, 06:00, 08:00, 09:00; the 07:00 hour is empty).
W1 = [(n, 1660455801 + i) for i, n in enumerate([1, 2, 3, 4, 5])]
W2 = [(n, 1660460001 + i) for i, n in enumerate([1, 3, 4, 5])]
W3 = [(n, 1660464201 + i) for i, n in enumerate([1, 2, 3])]
W4 = [(n, 1660468401 + i) for i, n in enumerate([1, 2, 3, 4])]


def beats(app, group):
    return [(app, f"instance{n}", e) for n, e in group]


def run(spark, rows, apps=("application",), window=HOUR, grace=0):
    settings = settings_df(spark, [(a, window, grace, f"{a}.deadInstances") for a in apps])
    return LivenessRun(heartbeats_df(spark, rows), settings, rows_per_bucket=3)


def test_first_window_reports_empty_set(spark):
    got = reports_of(run(spark, beats("application", W1) + beats("application", W2[:1])).reports)
    assert got == {("application", 1660453200): []}


def test_second_window_reports_missing_instance(spark):
    rows = beats("application", W1 + W2 + W3[:1])
    got = reports_of(run(spark, rows).reports)
    assert got == {("application", 1660453200): [], ("application", 1660456800): ["instance2"]}


def test_comparison_skips_empty_hour(spark):
    rows = beats("application", W1 + W2 + W3 + W4)
    got = reports_of(run(spark, rows).reports)
    assert got == {
        ("application", 1660453200): [],
        ("application", 1660456800): ["instance2"],
        ("application", 1660464000): ["instance4", "instance5"],
    }


def test_report_keys_and_sink(spark):
    rows = beats("application", W1 + W2 + W3 + W4)
    out = run(spark, rows).reports.orderBy("start_ms").collect()
    assert [(r.start_ms, r.end_ms, r.sink_topic) for r in out] == [
        (1660453200000, 1660456800000, "application.deadInstances"),
        (1660456800000, 1660460400000, "application.deadInstances"),
        (1660464000000, 1660467600000, "application.deadInstances"),
    ]


def interleave(groups_a, groups_b):
    rows = []
    for ga, gb in zip(groups_a, groups_b):
        rows += beats("application1", ga) + beats("application2", gb)
    return rows


def test_two_applications_each_get_first_report(spark):
    rows = interleave([W1, W2[:1]], [W1, W2[:1]])
    got = reports_of(run(spark, rows, apps=("application1", "application2")).reports)
    assert got == {("application1", 1660453200): [], ("application2", 1660453200): []}


def test_one_application_never_closes_another_window(spark):
    rows = beats("application1", W1) + beats("application2", W1) + beats("application1", W2[:1])
    got = reports_of(run(spark, rows, apps=("application1", "application2")).reports)
    assert got == {("application1", 1660453200): []}


def test_two_applications_report_same_death(spark):
    rows = interleave([W1, W2, W3[:1]], [W1, W2, W3[:1]])
    got = reports_of(run(spark, rows, apps=("application1", "application2")).reports)
    for app in ("application1", "application2"):
        assert got[(app, 1660456800)] == ["instance2"]
    assert len(got) == 4


def test_only_advanced_application_gets_second_report(spark):
    rows = interleave([W1, W2, W3[:1]], [W1, W2, []])
    got = reports_of(run(spark, rows, apps=("application1", "application2")).reports)
    assert got == {
        ("application1", 1660453200): [],
        ("application1", 1660456800): ["instance2"],
        ("application2", 1660453200): [],
    }


# Edge cases: one application, 10 s window; input is instance@epoch in arrival order.
EDGE_CASES = [
    ("end is exclusive", 0, "a@0 b@9 a@10 a@20", {0: [], 10: ["b"]}),
    ("empty windows are skipped", 0, "a@1 b@2 a@51 a@60", {0: [], 50: ["b"]}),
    ("late heartbeat is dropped", 0, "a@1 b@2 a@11 a@20 b@19", {0: [], 10: ["b"]}),
    ("grace saves it", 5, "a@1 b@2 a@11 a@24 b@19 a@25", {0: [], 10: []}),
    ("end plus grace is too late", 5, "a@1 b@2 a@11 a@25 b@19", {0: [], 10: ["b"]}),
    ("disorder inside an open window", 0, "a@1 b@2 a@19 b@11 a@20", {0: [], 10: []}),
    ("repeats collapse", 0, "a@1 b@2 b@2 a@11 a@21 a@30", {0: [], 10: ["b"], 20: []}),
    ("one heartbeat closes several windows", 25, "a@1 b@11 c@21 a@100", {0: [], 10: ["a"], 20: ["b"]}),
    ("total silence is never reported", 0, "a@1 b@2", {}),
    ("negative time is skipped", 0, "b@-1 a@1 a@10", {0: []}),
    ("older window opens after newer", 5, "a@11 b@9 a@25", {0: [], 10: ["b"]}),
]


@pytest.mark.parametrize("name,grace,stream,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, grace, stream, expected):
    rows = [("app", t.split("@")[0], int(t.split("@")[1])) for t in stream.split()]
    got = reports_of(run(spark, rows, apps=("app",), window=10, grace=grace).reports)
    assert got == {("app", k): v for k, v in expected.items()}


def test_unconfigured_and_case_variants_are_ignored(spark):
    # Made-up traffic: a case variant and an unconfigured key must not move the clock.
    rows = [("app", "a", 1), ("App", "x", 500), ("other", "y", 900), ("app", "a", 11)]
    got = reports_of(run(spark, rows, apps=("app",), window=10).reports)
    assert got == {("app", 0): []}


def test_null_instance_names_are_ignored(spark):
    rows = [("app", "a", 1), ("app", None, 2), ("app", "a", 11), ("app", None, 25)]
    got = reports_of(run(spark, rows, apps=("app",), window=10).reports)
    assert got == {("app", 0): []}
