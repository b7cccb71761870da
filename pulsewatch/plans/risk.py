"""Death-risk model: which live instances will be reported dead in the next closed window.

Every (application, reported window, live instance) becomes one example.
Its features describe how the instance behaved inside the window - how
many heartbeats it sent, how early it appeared and how long before the
window end it went quiet, each also against the instance's own usual
rate - plus its death history and the fleet size.  The
label says whether the next reported window listed it as dead.

Examples are split by time: windows starting before the ``train_share``
quantile of window starts train a logistic regression (Spark ML), later
windows are held out and scored, so the returned scores are honest
out-of-sample warnings.  All features come from joins and aggregates on
(application, window, instance) rows; nothing is collected to the driver
except the single time cut.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.operators.liveness import APP, LivenessRun
from pulsewatch.plans.rules import archive_run
from pulsewatch.session import checkpoint_root

FEATURES = [
    "quiet_share", "first_share", "log_beats", "log_fleet", "prior_deaths", "died_last_time",
    "beats_vs_usual", "quiet_vs_interval",
]
TRAIN_SHARE = 0.7


def risk_examples(run: LivenessRun) -> DataFrame:
    """One row per (application, reported window with a successor, live instance): features and label."""
    windows = run.sequence.where(~F.col("carried") & F.col("next_ws").isNotNull()).select(
        APP, "ws", "we", "next_ws", "live_count"
    )
    activity = run.accepted.groupBy(APP, "ws", "instance_name").agg(
        F.count(F.lit(1)).alias("beats"),
        F.min("heartbeat_epoch").alias("first_beat"),
        F.max("heartbeat_epoch").alias("last_beat"),
        F.first("window_seconds").alias("window_seconds"),
    )
    deaths = run.dead.select(APP, "instance_name", F.col("ws").alias("next_ws"), F.lit(1).alias("label"))
    history = Window.partitionBy(APP, "instance_name").orderBy("ws").rowsBetween(Window.unboundedPreceding, 0)
    died_in = run.dead.select(APP, "ws", "instance_name", F.lit(1).alias("_died_here"))
    examples = (
        run.closed_presence.drop("we").join(windows, [APP, "ws"])
        .join(activity, [APP, "ws", "instance_name"])
        .join(deaths, [APP, "instance_name", "next_ws"], "left")
        .join(died_in, [APP, "ws", "instance_name"], "left")
    )
    w = F.col("window_seconds").cast("double")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    interval = (F.col("last_beat") - F.col("first_beat")) / F.greatest(F.col("beats") - 1, F.lit(1))
    return examples.select(
        APP, "ws", "instance_name",
        ((F.col("we") - F.col("last_beat")) / w).alias("quiet_share"),
        ((F.col("first_beat") - F.col("ws")) / w).alias("first_share"),
        F.log1p("beats").alias("log_beats"),
        F.log1p("live_count").alias("log_fleet"),
        F.sum(F.coalesce("_died_here", F.lit(0))).over(history).cast("double").alias("prior_deaths"),
        F.coalesce("_died_here", F.lit(0)).cast("double").alias("died_last_time"),
        # How this window compares with the instance's own habits.
        (F.col("beats") / F.coalesce(F.avg("beats").over(earlier), F.col("beats"))).alias("beats_vs_usual"),
        F.log1p((F.col("we") - F.col("last_beat")) / F.greatest(interval, F.lit(1.0))).alias("quiet_vs_interval"),
        F.coalesce("label", F.lit(0)).cast("double").alias("label"),
    )


def fit_and_score(examples: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Train on early windows, score later ones: ``(application_name, start_ms, instance_name, risk, reported_dead_next)``."""
    checkpoint_root(examples.sparkSession)
    examples = examples.checkpoint()
    cut = examples.agg(F.percentile_approx("ws", train_share, 10_000).alias("cut")).first()["cut"]
    train = examples.where(F.col("ws") < cut)
    held_out = examples.where(F.col("ws") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    # The fitted model as one column expression: the result needs nothing but built-in functions.
    scaler, fitted = model.stages[1:]
    score = F.lit(float(fitted.intercept))
    for name, weight, spread in zip(FEATURES, fitted.coefficients.toArray(), scaler.std.toArray(), strict=True):
        score += F.col(name) * float(weight / spread if spread else 0.0)
    return held_out.select(
        APP,
        (F.col("ws") * 1000).alias("start_ms"),
        "instance_name",
        (1 / (1 + F.exp(-score))).alias("risk"),
        (F.col("label") == 1).alias("reported_dead_next"),
    )


def death_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out death-risk scores for live instances of the heartbeat archive."""
    return fit_and_score(risk_examples(archive_run(spark, base_dir)))
