"""Sharding of tables whose columns have any names."""

from pyspark.sql import functions as F

from pulsewatch.llm.sharding import shard_rows


def test_any_column_name_may_stand_beside_the_key(spark):
    names = ["low", "high", "first", "shard", "slot", "given", "_cell", "_chunk", "_row", "_rank", "_before", "_key", "n", "a.b"]
    rows = spark.range(100).select("id", F.xxhash64("id").alias("key"), *[F.col("id").alias(name) for name in names])
    got = shard_rows(rows, "key", 4)
    kept = [name for name in names if name not in ("shard", "slot")]
    assert got.columns == ["id", "key", *kept, "shard", "slot"]
    result = got.collect()
    assert all(row[name] == row["id"] for row in result for name in kept)
    assert sorted((row["shard"], row["slot"]) for row in result) == [(shard, slot) for shard in range(4) for slot in range(25)]
