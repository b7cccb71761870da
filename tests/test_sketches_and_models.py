"""Queries without an exact answer: sketch estimates within their bounds, and the risk model's held-out skill."""

import os
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import duck_rows
from pulsewatch.plans import activity, risk


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_daily_distinct_estimates(spark, base):
    exact = {(a, d): (n, i) for a, d, n, i in duck_rows(base, activity.EXACT_DAILY_DISTINCT_INSTANCES_SQL)}
    got = activity.approx_daily_distinct_instances(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, instances = exact[(r["application_name"], r["day"])]
        assert r["rows"] == rows
        assert within(r["instances_estimate"], instances)


def test_lateness_quantiles_rank_error(spark, base):
    lateness = defaultdict(list)
    for app, value in duck_rows(base, activity.EXACT_LATENESS_SQL):
        lateness[app].append(value)
    got = activity.lateness_quantiles(spark, base).collect()
    assert {r["application_name"] for r in got} == set(lateness)
    for r in got:
        values = lateness[r["application_name"]]
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_risk_model_beats_chance_on_held_out_windows(spark, base):
    scored = risk.death_risk_model(spark, base).withColumn("y", F.col("reported_dead_next").cast("double"))
    assert scored.where("risk < 0 OR risk > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="y").evaluate(scored)
    assert auc > 0.6
