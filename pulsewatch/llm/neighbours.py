"""Approximate nearest neighbours by collision counting on single projections.

Each block of vectors keeps one sorted array per random projection.  A query
opens a window around its own projection in every array and widens all of
them step by step (virtual rehashing).  A vector that lies inside enough
windows is a candidate, and its true distance is computed.  The search of a
block ends when the k best distances are well inside the windows' reach, or
when every vector has been looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
PROJECTIONS = 48
#: Share of its windows in which a candidate lies; and the share in which a vector at the search's final distance lies on average.
THRESHOLD = 0.6
EXPECTED = 0.75
GROWTH = 1.3
#: Queries sent to all tasks at once, and vectors indexed together; both bound memory, not the search.
QUERY_BLOCK = 8192
INDEX_BLOCK = 16384


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k nearest found of each query, by Euclidean distance.

    Both tables have vec_id and embedding.  A vector is no neighbour of a
    query with the same vec_id.  Vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do those without vec_id, nor
    vectors whose length is not that of the query.  Rows that repeat a vec_id
    count once, with their nearest vector.
    """
    vectors, queries = _usable(vectors), _usable(queries).dropDuplicates(["vec_id"])
    found = None
    for block in _query_blocks(queries):
        part = vectors.mapInArrow(_search(vectors.sparkSession, block, k), "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Ids and vectors of up to 8192 queries at a time, by length of the vector."""
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            yield _by_length(rows)
            rows = []
    if rows:
        yield _by_length(rows)


def _by_length(rows: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    sizes = {len(row["embedding"]) for row in rows}
    return {
        size: tuple(
            np.array([row[c] for row in rows if len(row["embedding"]) == size]) for c in ("vec_id", "embedding")
        )
        for size in sizes
    }


def _search(spark: SparkSession, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    shared = spark.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in set(lengths.tolist()) & set(shared.value):
                part = batch.filter(pa.array(lengths == size))
                block = held.setdefault(size, [])
                block.append((part.column("vec_id").to_numpy(), part.column("embedding").flatten().to_numpy().reshape(-1, size)))
                if sum(len(ids) for ids, _ in block) >= INDEX_BLOCK:
                    yield from search_block(*map(np.concatenate, zip(*held.pop(size), strict=True)), *shared.value[size], k)
        for size, block in held.items():
            yield from search_block(*map(np.concatenate, zip(*block, strict=True)), *shared.value[size], k)

    return run


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """The k nearest found of every query within one block of vectors."""
    directions = np.random.default_rng(6).normal(size=(vectors.shape[1], PROJECTIONS))
    places = vectors @ directions
    order = np.argsort(places, axis=0, kind="stable").T.copy()
    places = np.take_along_axis(places, order.T, axis=0).T.copy()
    centres = queries @ directions
    needed = int(np.ceil(THRESHOLD * PROJECTIONS))
    # The first windows hold about k vectors each.
    width = np.median(np.abs(places[:, -1] - places[:, 0])) * min(1.0, 4 * k / len(ids)) / 2 + 1e-12
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, centre in zip(query_ids, queries, centres, strict=True):
        hits = np.zeros(len(ids), np.int64)
        reach, low, high = width, None, None
        checked, distances = np.zeros(len(ids), bool), np.full(len(ids), np.inf)
        checked[ids == query_id] = True
        left = len(ids) - int(checked.sum())
        while left:
            new_low = [int(np.searchsorted(p, c - reach, "left")) for p, c in zip(places, centre, strict=True)]
            new_high = [int(np.searchsorted(p, c + reach, "right")) for p, c in zip(places, centre, strict=True)]
            if low is None:
                low, high = new_low, new_low
            fresh = [part for o, a, b, c, d in zip(order, new_low, low, high, new_high, strict=True) for part in (o[a:b], o[c:d])]
            hits += np.bincount(np.concatenate(fresh), minlength=len(ids))
            low, high = new_low, new_high
            picked = np.flatnonzero((hits >= needed) & ~checked)
            checked[picked] = True
            left -= len(picked)
            distances[picked] = np.sqrt(((vectors[picked] - query) ** 2).sum(axis=1))
            # Projections of a difference spread with its length: within this distance, most windows are met.
            if np.count_nonzero(distances <= reach / _reach_at(EXPECTED)) >= k:
                break
            reach *= GROWTH
        best = np.lexsort((ids, distances))[:k]
        best = best[np.isfinite(distances[best])]
        out.append((np.full(len(best), query_id), ids[best], distances[best]))
    if out:
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _reach_at(share: float) -> float:
    """How many standard deviations hold this share of a normal distribution."""
    return NormalDist().inv_cdf((1 + share) / 2)
