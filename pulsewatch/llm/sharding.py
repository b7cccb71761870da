"""Even shards from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells; a text belongs to the
next node clockwise from its hash.  A shard takes no more than its capacity:
what overflows continues clockwise to the next shard with room.  So shards
are balanced whatever the keys, equal texts mostly stay together, and another
shard or more documents move only what has to move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.session import checkpoint_root

SHARDS = 16
VIRTUAL_NODES = 64
CELL_BITS = 12
CHUNK_BITS = 16


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 16 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return shard_rows(docs, "key", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_rows(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard).

    ``key`` is a 64-bit hash of what should stay together; rows with a null
    key share one place on the ring.  A shard takes at most (1 + ``slack``)
    times the mean number of rows; without slack, counts differ by one at
    most, with more slack fewer rows move when shards are added.  Repeated
    rows are separate rows.  Columns named ``shard`` or ``slot`` are replaced.
    """
    checkpoint_root(rows.sparkSession)
    number = F.monotonically_increasing_id()
    # The caller's columns travel as one, so that their names meet no others.
    own = F.struct(*[f"`{c}`" for c in rows.columns if c not in ("shard", "slot")])
    placed = rows.select(own.alias("given"), F.coalesce(key, F.lit(0)).alias("_key")).withColumns(
        {
            "_cell": F.shiftrightunsigned("_key", 64 - CELL_BITS).cast("int"),
            # Runs of at most 2**16 rows as read: however many rows share a cell, they are numbered in parts.
            "_chunk": F.shiftright(number, CHUNK_BITS),
            "_row": number,
        }
    ).drop("_key").checkpoint()
    counts = placed.groupBy("_cell", "_chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("_cell").orderBy("_chunk")) - F.col("n")
    counts = counts.withColumn("_before", before).checkpoint()
    # One row for each of the 4096 cells at most.
    in_cell = {r["_cell"]: r["n"] for r in counts.groupBy("_cell").agg(F.sum("n").alias("n")).collect()}
    spans = rows.sparkSession.createDataFrame(
        assign_cells(in_cell, shards, slack), "_cell int, low long, high long, shard int, first long"
    )
    rank = F.row_number().over(Window.partitionBy("_cell", "_chunk").orderBy("_row")) - 1
    ranked = placed.withColumn("_rank", rank).join(counts.drop("n"), ["_cell", "_chunk"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    inside = (ranked["_cell"] == spans["_cell"]) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    return (
        ranked.join(F.broadcast(spans), inside)
        .withColumn("slot", F.col("_rank") - F.col("low") + F.col("first"))
        .select("given.*", "shard", "slot")
    )


def ring(shards: int) -> dict[int, int]:
    """The shard of each cell that holds a virtual node."""
    nodes: dict[int, int] = {}
    for node in range(VIRTUAL_NODES):
        for shard in range(shards):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard)
    return nodes


def assign_cells(in_cell: dict[int, int], shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Spans ``(cell, first rank, end rank, shard, first slot)`` that cover all rows of all cells."""
    total, cells = sum(in_cell.values()), 1 << CELL_BITS
    if slack:
        room = [int((1 + slack) * total / shards) + 1] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, nodes, spans = [0] * shards, ring(shards), []
    waiting: list[list[int]] = []
    # The second time round, only what overflowed in the first is left.
    for step in range(2 * cells):
        cell = step % cells
        if step < cells and in_cell.get(cell):
            waiting.append([cell, 0, in_cell[cell]])
        shard = nodes.get(cell)
        while waiting and shard is not None and filled[shard] < room[shard]:
            # Latest first: a shard serves the keys next to it before those that come from afar.
            span = waiting[-1]
            taken = min(span[2] - span[1], room[shard] - filled[shard])
            spans.append((span[0], span[1], span[1] + taken, shard, filled[shard]))
            filled[shard] += taken
            span[1] += taken
            if span[1] == span[2]:
                waiting.pop()
    # A shard without any virtual node of its own cell takes what is still left.
    for cell, low, high in waiting:
        for shard in range(shards):
            taken = min(high - low, room[shard] - filled[shard])
            if taken > 0:
                spans.append((cell, low, low + taken, shard, filled[shard]))
                filled[shard] += taken
                low += taken
    return spans
