"""Groups of vectors that point almost the same way, among rows with the same label.

Spherical k-means gives every label cells of about 2048 vectors.  A vector is
held in the cell of its nearest centre and also looks into each cell whose
border it is close to, so a pair parted by a border is still found.  Within a
cell, vectors meet in blocks: one matrix product gives the cosines of two
blocks, from which only link counts and a spanning forest of the links leave
the task, never the pairs themselves.  Equal vectors are compared once, with
their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.operators.components import linked_components
from pulsewatch.session import checkpoint_root

SIMILAR = 0.98
CELL_ROWS = 2048
#: Cells of all labels together, which bounds the table of centres that every task gets.
MOST_CELLS = 4096
#: Rows of a label from which its centres are learned.
TRAINING_ROWS = 32768
TRAINING_STEPS = 8
#: How far over a border a vector looks, as a share of the farthest that a linked one can lie.  1 finds every link;
#: a difference in a random direction passes half of that reach about once in 30,000 times in 64 dimensions.
REACH = 0.5


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and the kept representative of every vector."""
    return group_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def group_vectors(vectors: DataFrame, similar: float = SIMILAR, reach: float = REACH, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vec_id, embedding, label``.

    ``n_links`` counts the other vectors with the same label and a cosine of
    at least ``similar``; ``component_id`` is the least vec_id that a vector
    is connected with, and that one is kept.  Vectors that are null, zero or
    hold null or non-finite numbers, those without label, and vectors of
    different lengths are linked with nothing.  Rows without vec_id are linked
    with nothing and kept.  Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        # Rows without label meet no others.
        F.when(F.col("vec_id").isNotNull(), F.col("label")).alias("label"),
    )
    usable = rows.where(F.col("label").isNotNull() & _has_direction(F.col("embedding")))
    # Equal vectors become one row with their number, before anything is compared.
    alike = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    alike = alike.withColumn("part", F.struct("label", F.size("embedding").alias("size"))).checkpoint()
    found = _compared(_in_cells(alike, reach, similar, cell_rows), similar, cell_rows).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = linked_components(found.where("id != root"), "id", "root").withColumnRenamed("node", "id")
    judged = alike.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return (
        rows.join(judged, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _has_direction(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_cells(alike: DataFrame, reach: float, similar: float, cell_rows: int) -> DataFrame:
    """``alike`` with the ``cell`` that holds each vector, and the cells that it ``visits``, its own included."""
    centres = _centres(alike, cell_rows)
    shared = alike.sparkSession.sparkContext.broadcast(centres)
    # Linked vectors of length one are at most this far apart.
    apart = reach * float(np.sqrt(max(0.0, 2 - 2 * similar)))

    @F.pandas_udf("struct<cell:int,visits:array<int>>")
    def place(part: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        cells, visits = np.zeros(len(part), np.int32), [[0]] * len(part)
        for key, rows in part.groupby(part).indices.items():
            if key in shared.value:
                middle = shared.value[key]
                near = _directions(vectors.iloc[rows]) @ middle.T
                best = near.argmax(axis=1)
                between = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle.T))
                close = near.max(axis=1, keepdims=True) - near <= apart * between[best]
                cells[rows] = best
                for row, own in zip(rows, close, strict=True):
                    visits[row] = np.flatnonzero(own).tolist()
        return pd.DataFrame({"cell": cells, "visits": visits})

    return alike.withColumn("placed", place(F.to_json("part"), "embedding")).select("*", "placed.*").drop("placed")


def _centres(alike: DataFrame, cell_rows: int) -> dict[str, np.ndarray]:
    """Cell centres of every label that fills more than one cell."""
    sizes = alike.groupBy("part").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 1
    cells = F.least(F.ceil(F.col("n") / cell_rows), F.floor(F.col("n") * MOST_CELLS / total))
    split = sizes.withColumn("cells", cells.cast("int")).where("cells > 1")
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = alike.join(split, "part").where(chance < F.lit(TRAINING_ROWS) / F.col("n"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        middle = spherical_means(_directions(rows.sort_values("id")["embedding"]), int(rows["cells"].iat[0]))
        return pd.DataFrame({"key": [rows["key"].iat[0]], "middle": [middle.ravel().tolist()], "cells": [len(middle)]})

    learned = sample.select(F.to_json("part").alias("key"), "id", "embedding", "cells").groupBy("key").applyInPandas(
        learn, "key string, middle array<double>, cells int"
    )
    return {row["key"]: np.array(row["middle"]).reshape(row["cells"], -1) for row in learned.collect()}


def spherical_means(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Centres of length one; each step moves them to the mean direction of the vectors nearest to them."""
    middle = vectors[np.random.default_rng(12).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(TRAINING_STEPS):
        nearest = (vectors @ middle.T).argmax(axis=1)
        sums = np.zeros_like(middle)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        middle = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), middle)
    return middle


def _directions(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows, scaled to length one."""
    rows = np.array(vectors.tolist(), np.float64)
    # Scaled by the largest number first, so that no square overflows or vanishes.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compared(placed: DataFrame, similar: float, cell_rows: int) -> DataFrame:
    """``(id, links, root)``: links that a vector has in one block, and a vector that it is connected with there."""
    held = placed.select("part", "cell", "id", "embedding", "copies")
    visiting = placed.select("part", F.explode("visits").alias("cell"), "id", "embedding").toDF("part", "cell", "id", "embedding")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part", "cell").agg(F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias(name))

    counts = blocks(held, "held_blocks").join(blocks(visiting, "visiting_blocks"), ["part", "cell"])

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # Each block of one side meets each block of the other.
        return rows.join(counts, ["part", "cell"]).select(
            *rows.columns,
            F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    keys = ["part", "cell", "held_block", "visiting_block"]

    def compare(visitors: pa.Table, holders: pa.Table) -> pa.Table:
        ids, other = visitors["id"].to_numpy(), holders["id"].to_numpy()
        if not len(ids) or not len(other):
            return pa.table({"id": ids[:0], "links": ids[:0], "root": ids[:0]})
        cosines = _directions(visitors["embedding"].to_pandas()) @ _directions(holders["embedding"].to_pandas()).T
        linked = (cosines >= similar) & (ids[:, None] != other)
        links = linked @ holders["copies"].to_numpy()
        ends, roots = map(np.array, zip(*_forest(linked, ids, other), strict=True)) if linked.any() else (ids[:0], ids[:0])
        return pa.table({
            "id": np.concatenate([ids, ends]),
            "links": np.concatenate([links, np.zeros(len(ends), np.int64)]),
            "root": np.concatenate([ids, roots]),
        })

    return (
        dealt(visiting, "visiting", "held").groupBy(*keys)
        .cogroup(dealt(held, "held", "visiting").groupBy(*keys))
        .applyInArrow(compare, "id long, links long, root long")
    )


def _forest(linked: np.ndarray, ids: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each linked vector with one vector of its group, as far as this block connects them."""
    left = linked.any(axis=1)
    while left.any():
        root = int(left.argmax())
        rows, columns = np.zeros(len(ids), bool), np.zeros(len(other), bool)
        fresh = np.array([root])
        while len(fresh):
            rows[fresh] = True
            new = linked[fresh].any(axis=0) & ~columns
            columns |= new
            fresh = np.flatnonzero(linked[:, new].any(axis=1) & ~rows)
        left &= ~rows
        for end in {*ids[rows].tolist(), *other[columns].tolist()}:
            yield end, int(ids[root])
