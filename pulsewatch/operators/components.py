"""Connected components on DataFrames, by hooking and pointer jumping.

Every node points at a smaller node of its component.  In each round a node
takes the least grandparent among its neighbours, passes it on to its own
parent, and skips one level of pointers, so even long chains settle in about
log(length) rounds.  Rounds are checkpointed: lineage stays short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.session import checkpoint_root


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the least node it is connected with.

    Nodes may be of any orderable type.  Links with a null end count for nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    links = links.union(links.select("other", "node")).distinct().checkpoint()
    parents = links.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")).checkpoint()
    while True:
        upper = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grands = parents.join(upper, "parent").select("node", "parent", "grand")
        near = links.join(grands.select(F.col("node").alias("other"), F.col("grand").alias("near")), "other")
        near = near.groupBy("node").agg(F.min("near").alias("near"))
        offers = grands.join(near, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.least("grand", "near").alias("parent"), F.col("parent").alias("old")),
                    F.struct(F.col("parent").alias("node"), F.least("grand", "near").alias("parent"),
                             F.lit(None).cast(parents.schema["node"].dataType).alias("old")),
                )
            ).alias("o")
        )
        fresh = (
            offers.groupBy("o.node").agg(F.min("o.parent").alias("parent"), F.max("o.old").alias("old")).checkpoint()
        )
        parents = fresh.select("node", "parent")
        if fresh.where("parent < old").isEmpty():
            return parents.withColumnRenamed("parent", "component")


def component_labels(members: DataFrame, keys: list[str], member: str, group: str) -> DataFrame:
    """``(*keys, member, label)``: least member of the component containing each member.

    ``members`` has one row per (keys, group, member); members sharing a
    group are connected, and connection is transitive.
    """
    least = members.groupBy(*keys, group).agg(F.min(member).alias("least"))
    node = F.struct(*keys, F.col(member).alias("member"))
    links = members.join(least, [*keys, group]).select(
        node.alias("a"), F.struct(*keys, F.col("least").alias("member")).alias("b")
    )
    return linked_components(links, "a", "b").select(
        *[F.col(f"node.{k}").alias(k) for k in keys],
        F.col("node.member").alias(member),
        F.col("component.member").alias("label"),
    )
