"""Neighbours and runs inside very long per-key sequences, without a per-key task.

``lag`` or a running sum over ``partitionBy(key).orderBy(t)`` sorts a key's
whole history in one task.  Here ``t`` is cut into buckets of
``bucket_width``; the window runs inside (key, bucket) only, and the value
needed from earlier buckets comes from a small per-bucket table.  Results
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 86400


def with_previous(df: DataFrame, keys: list[str], t: str, out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out`` = the previous ``t`` of the same keys (null for the first); ``t`` unique per keys."""
    bucketed = df.withColumn("_b", F.floor(F.col(t) / F.lit(bucket_width)).cast("bigint"))
    inside = Window.partitionBy(*keys, "_b").orderBy(t)
    last_of_earlier = (
        bucketed.groupBy(*keys, "_b").agg(F.max(t).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
        .drop("_last")
    )
    return (
        bucketed.withColumn("_prev_in", F.lag(t).over(inside))
        .join(last_of_earlier, [*keys, "_b"])
        .withColumn(out, F.coalesce("_prev_in", "_carry"))
        .drop("_b", "_prev_in", "_carry")
    )


def last_marked_at_or_before(
    df: DataFrame, keys: list[str], t: str, mark: str, out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add ``out`` = the greatest ``t`` at or before this row (same keys) whose ``mark`` is true."""
    bucketed = df.withColumn("_b", F.floor(F.col(t) / F.lit(bucket_width)).cast("bigint"))
    marked_t = F.when(F.col(mark), F.col(t))
    inside = Window.partitionBy(*keys, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        bucketed.groupBy(*keys, "_b").agg(F.max(marked_t).alias("_m"))
        .withColumn("_carry", F.max("_m").over(earlier))
        .drop("_m")
    )
    return (
        bucketed.withColumn("_in", F.max(marked_t).over(inside))
        .join(carry, [*keys, "_b"])
        .withColumn(out, F.coalesce("_in", "_carry"))
        .drop("_b", "_in", "_carry")
    )
