"""As-of lookup: for each probe value, the first point at or after it.

Spark has no as-of join.  For each probe ``(keys, v)`` we want the point
``(keys, p)`` with the least ``p >= v``.  Both sides are cut into value
buckets of width ``bucket_width``.  Inside a bucket, a sort over the union
of probes and points finds the next point; a probe whose bucket holds no
later point takes the first point of the nearest following bucket, found by
a suffix minimum over the small per-bucket table.  No key ever has to fit
in one task, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 86400


def first_point_at_or_after(
    probes: DataFrame,
    probe_col: str,
    points: DataFrame,
    point_col: str,
    keys: list[str],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Join each probe row with the point row of least ``point_col >= probe_col`` (same keys).

    Probes with no such point are dropped.  ``points`` must be unique per
    ``(keys, point_col)``; its other columns are carried over.
    """
    payload = [c for c in points.columns if c not in keys and c != point_col]
    probe_cols = [c for c in probes.columns if c not in keys]

    def bucket(c: str) -> F.Column:
        return F.floor(F.col(c) / F.lit(bucket_width)).cast("bigint")

    pt = points.select(*keys, F.col(point_col).alias("_v"), *payload).withColumn("_b", bucket("_v"))
    pr = probes.withColumn("_v", F.col(probe_col)).withColumn("_b", bucket("_v"))

    # Inside a bucket: sort probes and points together by value; at equal
    # values points come first, and a point equal to the probe qualifies.
    tagged = pr.withColumn("_is_point", F.lit(False)).unionByName(
        pt.select(*keys, "_v", "_b", F.lit(True).alias("_is_point")), allowMissingColumns=True
    )
    # From the greatest value down: such a running minimum takes one step for
    # each row, while a frame that ends at the last row is read anew for each.
    ahead = (
        Window.partitionBy(*keys, "_b").orderBy(F.desc("_v"), F.desc("_is_point"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = tagged.withColumn("_next", F.min(F.when(F.col("_is_point"), F.col("_v"))).over(ahead)).where(
        ~F.col("_is_point")
    )
    # Otherwise the first point of the nearest later bucket that holds one
    # (computed over the small table of buckets).
    later = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = pr.select(*keys, "_b").distinct().join(
        pt.groupBy(*keys, "_b").agg(F.min("_v").alias("_first")), [*keys, "_b"], "full"
    ).withColumn("_later_first", F.min("_first").over(later)).select(*keys, "_b", "_later_first")
    return (
        in_bucket.join(buckets, [*keys, "_b"], "left")
        .withColumn("_hit", F.coalesce("_next", "_later_first"))
        .where(F.col("_hit").isNotNull())
        .select(*keys, *probe_cols, "_hit")
        .join(pt.select(*keys, F.col("_v").alias("_hit"), *payload), [*keys, "_hit"])
        .withColumnRenamed("_hit", point_col)
    )
