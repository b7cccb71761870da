"""Per-application event-time clock without a per-application task.

An application's clock at a heartbeat is the largest event time among the
application's heartbeats that arrived no later (``seq`` at most its own).
The obvious ``max().over(partitionBy(app).orderBy(seq))`` sends every
heartbeat of an application to one task; one busy application then holds a
large share of all rows in a single sort.  Instead ``seq`` is cut into
ranges ("buckets") of about ``rows_per_bucket`` rows per application:

1. a small aggregate gives each application's row count and a quantile
   sketch of its ``seq``, from which ranges of equal row counts follow, however
   unevenly ``seq`` is spread;
2. the running maximum is taken inside each (application, bucket) only;
3. the maximum of each bucket is prefix-maximised over the (small) bucket
   table, and joined back;
4. clock = greatest(running max in the bucket, max of earlier buckets,
   clock carried from an earlier run).

Buckets are contiguous seq ranges, so the result is exact.  With few
applications, their bucket bounds go to every task, and heartbeats are shuffled
once, by (application, bucket); joined by application alone, all of a busy
one's would meet in one task again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 500_000
# An application has at most this many buckets; beyond it (128 million heartbeats) they hold more rows.
MOST_BUCKETS = 256
# Size of the quantile sketch; its ranks are right to about 0.1 %.
SKETCH_SIZE = 4000


# Ranks that cut an application's heartbeats into MOST_BUCKETS equal parts; the sketch wants them as one constant.
RANKS = "array(" + ", ".join(f"{i / MOST_BUCKETS}D" for i in range(1, MOST_BUCKETS)) + ")"


def bucket_starts(stats: DataFrame, rows_per_bucket: int) -> DataFrame:
    """``stats`` with ``_starts``: the first ``seq`` of every bucket but the first, from ``_n`` and ``_sketch``."""
    buckets = F.least(F.lit(MOST_BUCKETS), F.ceil(F.col("_n") / rows_per_bucket)).cast("int")
    picked = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("_buckets") - 1, F.lit(1))),
        lambda i: F.get("_quantiles", F.floor(i * MOST_BUCKETS / F.col("_buckets")).cast("int") - 1),
    )
    return (
        stats.withColumns({"_buckets": buckets, "_quantiles": F.expr(f"kll_sketch_get_quantile_bigint(_sketch, {RANKS})")})
        .withColumn("_starts", F.when(F.col("_buckets") > 1, picked).otherwise(F.array().cast("array<bigint>")))
        .drop("_buckets", "_quantiles", "_sketch")
    )


def bucket_of(seq: Column, starts: Column) -> Column:
    """How many of the ascending ``starts`` are at most ``seq``, by binary search."""
    steps = F.array(*[F.lit(MOST_BUCKETS >> k) for k in range(1, MOST_BUCKETS.bit_length())])
    found = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= seq, at + step).otherwise(at)
    )
    return F.when(F.size(starts) == 0, F.lit(0)).otherwise(found)


def with_clock(
    rows: DataFrame,
    seed: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    few_applications: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add column ``clock`` to heartbeat rows; also return per-application final clocks.

    ``rows`` needs ``application_name``, ``heartbeat_epoch`` and ``seq``.
    ``seed`` (``application_name``, ``clock``) carries clocks from earlier
    runs; every carried application appears in the returned final clocks
    ``(application_name, final_clock)`` even when it has no new rows.
    ``few_applications`` says that one row for each fits into every task.
    """
    stats = rows.groupBy("application_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.kll_sketch_agg_bigint("seq", SKETCH_SIZE).alias("_sketch"),
        F.max("heartbeat_epoch").alias("_top"),
    )
    if seed is not None:
        seed = seed.select("application_name", F.col("clock").alias("_seed"))
        stats = stats.join(seed, "application_name", "left")
    else:
        stats = stats.withColumn("_seed", F.lit(None).cast("bigint"))
    starts = bucket_starts(stats, rows_per_bucket).select("application_name", "_starts", "_seed")
    bucketed = (
        rows.join(F.broadcast(starts) if few_applications else starts, "application_name")
        .withColumn("_bucket", bucket_of(F.col("seq"), F.col("_starts")))
        .drop("_starts")
    )
    in_bucket = (
        Window.partitionBy("application_name", "_bucket")
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = Window.partitionBy("application_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Bucket maxima need no order: each task sends one row for each of its buckets.
    prefix = (
        bucketed.groupBy("application_name", "_bucket")
        .agg(F.max("heartbeat_epoch").alias("_bmax"))
        .withColumn("_before", F.max("_bmax").over(earlier))
        .drop("_bmax")
    )
    # The join may leave an application's rows in one partition, which would serve the window, too.
    windowed = bucketed.repartition("application_name", "_bucket").withColumn("_run", F.max("heartbeat_epoch").over(in_bucket))
    clocked = (
        windowed.join(prefix, ["application_name", "_bucket"])
        .withColumn("clock", F.greatest("_run", "_before", "_seed"))
        .drop("_seed", "_bucket", "_run", "_before")
    )
    final = stats.select("application_name", F.greatest("_top", "_seed").alias("final_clock"))
    if seed is not None:
        final = final.join(seed, "application_name", "full").select(
            "application_name", F.coalesce("final_clock", "_seed").alias("final_clock")
        )
    return clocked, final
