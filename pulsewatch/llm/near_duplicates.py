"""Near-duplicate documents: an exact Jaccard join on 5-word shingles.

Two documents link when they share at least 75 % of the union of their
shingles.  The join follows prefix filtering: with all shingles in one
order, rare ones first, two linked documents have a shingle in common among
the first quarter of each.  So only those prefixes are joined.

1. One pass finds each document's shingle set, its size and hash, and counts
   the shingles that come again and again within a stretch of documents.
   Documents with equal sets form one class and go on as one.
2. A second pass emits each class's prefix, ordered by these counts (any
   common order gives right results; rare first keeps buckets small).
   Shingles that only one class has are dropped.
3. Pairs must pass the length filter, the positional filter (what follows the
   common shingle must be long enough for the needed overlap) and the suffix
   filter (sizes of hashed parts of both sets bound their difference).  The
   texts of what is left are compared exactly, each pair once.

A large group of near copies is not expanded into all its pairs.  First,
every prefix bucket compares its members with a few common hubs; then only
pairs that no chain of links connects yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm.words import mix, shingle_sets
from pulsewatch.operators.components import linked_components
from pulsewatch.session import checkpoint_root

PERCENT = 75
#: Counts of frequent shingles are kept by the first bits of their hashes.
SLOT_BITS = 22
SLICE_BITS = 13
#: Shingles are counted over stretches of about so many; those of fewer documents than FREQUENT count as rare.
STRETCH = 4_000_000
FREQUENT = 3
HUB_FAMILIES = 4
#: Up to so many doc_ids are sent to the documents to find their texts; for more, the texts are shuffled.
SENT_IDS = 1_000_000


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group every document with its near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id reachable by links.  Null texts
    and texts without words have no shingles and link with nothing; a text of
    one to four words has one shingle, the whole sequence.  Repeated rows are
    returned as often as they come.  Rows without doc_id are grouped by equal
    shingle sets only.
    """
    checkpoint_root(docs.sparkSession)
    # Every step ends in a checkpoint; the shuffle files behind it need not pile up until the last one.
    docs.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = docs.mapInArrow(
        _summaries, "doc_id long, size int, set_id long, slot int, count long"
    ).checkpoint()
    levels = _levels(summaries.where("slot is not null"))
    rows = summaries.where("slot is null").select("doc_id", "size", "set_id")
    classes = (
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("least"))
        .checkpoint()
    )
    shared = _shared_prefixes(docs, levels).checkpoint()

    hubs = shared.where((F.col("set_id") != F.col("hub.set_id")) & _may_link("size", "place", "hub.size", "hub.place"))
    hubs = _unordered(hubs, "set_id", "hub.set_id").checkpoint()
    links = _linked(hubs, classes, docs).checkpoint()
    groups = linked_components(links, "a", "b")

    open_buckets = (
        shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("shingle", "set_id", "size", "place", F.coalesce("component", "set_id").alias("component"))
        .withColumns(
            {k: f("component").over(Window.partitionBy("shingle")) for k, f in (("low", F.min), ("high", F.max))}
        )
        .where("low < high")
        .drop("low", "high")
    )
    x, y = open_buckets.alias("x"), open_buckets.alias("y")
    rest = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") < F.col("y.component"))
        & _may_start("x.size", "x.place", "y.size", "y.place"),
    )
    rest = _unordered(rest, "x.set_id", "y.set_id").join(hubs, ["a", "b"], "left_anti")
    links = links.union(_linked(rest, classes, docs))
    groups = linked_components(links, "a", "b").withColumnRenamed("node", "set_id")

    names = classes.select("set_id", "least").join(groups, "set_id", "left")
    names = names.withColumn("component", F.coalesce("component", "set_id"))
    names = names.join(
        names.groupBy("component").agg(F.min("least").alias("component_id")), "component"
    ).select("set_id", "component_id")
    return rows.join(names, "set_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and hash; per stretch of documents the counts of frequent shingles."""
    stretch: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        sizes, ids = [], []
        for shingles in shingle_sets(batch.column("text")):
            own = _set_id(shingles)
            sizes.append(len(shingles))
            ids.append(own)
            if own is not None and own not in stretch:
                stretch[own] = shingles
                held += len(shingles)
            if held > STRETCH:
                yield _frequent(stretch)
                stretch, held = {}, 0
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())],
            names=["doc_id", "size", "set_id", "slot", "count"],
        )
    if stretch:
        yield _frequent(stretch)


def _frequent(stretch: dict[int, np.ndarray]) -> pa.RecordBatch:
    shingles = np.sort(np.concatenate(list(stretch.values())))
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    counts = np.diff(np.append(starts, len(shingles)))
    often = counts >= FREQUENT
    slots, counts = (shingles[starts[often]] >> np.uint64(64 - SLOT_BITS)).astype(np.int32), counts[often]
    n = len(slots)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.array(slots), pa.array(counts, pa.int64())],
        names=["doc_id", "size", "set_id", "slot", "count"],
    )


def _levels(counts: DataFrame) -> np.ndarray:
    """For each slot how frequent its shingles are, in half powers of two; a byte a slot reaches the driver."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(1 << SLICE_BITS, np.uint8)
        part[group["slot"] % len(part)] = 2 * np.log2(group["count"])
        return pd.DataFrame({"slice": [group["slot"].iat[0] >> SLICE_BITS], "part": [part.tobytes()]})

    counts = counts.groupBy("slot").agg(F.sum("count").alias("count"))
    slices = counts.groupBy(F.shiftright("slot", SLICE_BITS)).applyInPandas(pack, "slice int, part binary")
    levels = np.zeros((1 << (SLOT_BITS - SLICE_BITS), 1 << SLICE_BITS), np.uint8)
    for row in slices.collect():
        levels[row["slice"]] = np.frombuffer(row["part"], np.uint8)
    return levels.reshape(-1)


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a shingle set; none for the empty set."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def _shared_prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``(shingle, set_id, size, place, hub)`` of all prefix shingles that two classes or more have."""
    levels = docs.sparkSession.sparkContext.broadcast(levels)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            out: list[tuple[np.ndarray, int, int]] = []
            held = 0
            for shingles in shingle_sets(batch.column("text")):
                n, own = len(shingles), _set_id(shingles)
                if own is None or own in seen:
                    continue
                seen.add(own)
                level = levels.value[(shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                first = shingles[np.argsort(level, kind="stable")[: n - -(-PERCENT * n // 100) + 1]]
                out.append((first, own, n))
                held += len(first)
                if held > 500_000:
                    yield _prefix_rows(out)
                    out, held = [], 0
            if out:
                yield _prefix_rows(out)

    rows = docs.select("text").mapInArrow(prefixes, "shingle long, set_id long, size int, place int")
    # Where a common shingle comes early, a text has little of its own: it is nearest to the others.
    hub = F.min(F.struct("place", F.xxhash64("set_id", F.pmod("shingle", F.lit(HUB_FAMILIES))).alias("order"), "set_id", "size"))
    return (
        rows.withColumns(
            {
                "low": F.min("set_id").over(Window.partitionBy("shingle")),
                "high": F.max("set_id").over(Window.partitionBy("shingle")),
                "hub": hub.over(Window.partitionBy("shingle")),
            }
        )
        .where("low < high")
        .drop("low", "high")
    )


def _prefix_rows(out: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    lengths = [len(first) for first, _, _ in out]
    place = np.arange(sum(lengths)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([first for first, _, _ in out]).view(np.int64)),
            pa.array(np.repeat(np.array([own for _, own, _ in out], np.int64), lengths)),
            pa.array(np.repeat(np.array([n for _, _, n in out], np.int32), lengths)),
            pa.array(place.astype(np.int32)),
        ],
        names=["shingle", "set_id", "size", "place"],
    )


def _may_link(size_a: str, place_a: str, size_b: str, place_b: str) -> Column:
    """Length and positional filter for two sets with a common shingle at these places."""
    common = F.expr(f"least({size_a} - {place_a}, {size_b} - {place_b}) + least({place_a}, {place_b})")
    return _large_enough(common, size_a, size_b)


def _may_start(size_a: str, place_a: str, size_b: str, place_b: str) -> Column:
    """The same filter if the shingle is the first that the sets have in common.

    Every pair has such a shingle, so a join on all common shingles may use it without losing a link.
    """
    return _large_enough(F.expr(f"least({size_a} - {place_a}, {size_b} - {place_b})"), size_a, size_b)


def _large_enough(common: Column, size_a: str, size_b: str) -> Column:
    """Whether sets of these sizes can link when they share at most ``common`` shingles."""
    needed = F.expr(f"{PERCENT} * ({size_a} + {size_b}) / {100 + PERCENT}.0D") - 1e-6
    return F.expr(f"100 * least({size_a}, {size_b}) >= {PERCENT} * greatest({size_a}, {size_b})") & (common >= needed)


def _unordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs of classes whose shingle sets really are that similar."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_id").alias(end), F.col("least").alias(f"{end}_doc")), end)
    pairs = pairs.checkpoint()
    parts = _texts_of(pairs, docs).mapInArrow(_part_sizes, "doc_id long, set_id long, parts binary").distinct().checkpoint()
    for end in ("a", "b"):
        pairs = pairs.join(parts.select(F.col("set_id").alias(end), F.col("doc_id").alias(f"{end}_doc"), F.col("parts").alias(f"{end}_parts")), [end, f"{end}_doc"])
    pairs = pairs.mapInArrow(_suffix_filter, "a long, b long, a_doc long, b_doc long").checkpoint()
    texts = _texts_of(pairs, docs)
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(f"{end}_doc"), F.col("text").alias(f"{end}_text")), f"{end}_doc")
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(_compare, "a long, b long").distinct()


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that stand for the classes of ``pairs``."""
    wanted = pairs.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id")).distinct().checkpoint()
    return docs.join(F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted, "doc_id", "left_semi")


def _part_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each set by hash into about twice as many parts as it has shingles, and give their sizes."""
    for batch in batches:
        ids, parts = [], []
        for shingles in shingle_sets(batch.column("text")):
            count = 1 << (2 * len(shingles)).bit_length()
            sizes = np.bincount((shingles & np.uint64(count - 1)).astype(np.int64), minlength=count)
            ids.append(_set_id(shingles))
            parts.append(np.minimum(sizes, 255).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "set_id", "parts"]
        )


def _suffix_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sets differ too much already in the sizes of their parts."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a_parts").to_pylist(), batch.column("b_parts").to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
            count = min(len(a), len(b))
            a, b = a.reshape(-1, count).sum(axis=0), b.reshape(-1, count).sum(axis=0)
            total = int(a.sum() + b.sum())
            # |A| + |B| - 2 overlap is the number of differing shingles; a part over 255 makes it no larger.
            keep.append((100 + PERCENT) * (total - int(np.abs(a - b).sum())) >= 2 * PERCENT * total or max(a.max(), b.max()) >= 255)
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b", "a_doc", "b_doc"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        ends = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
        sets = zip(shingle_sets(batch.column("a_text")), shingle_sets(batch.column("b_text")), strict=True)
        for (a, b), (x, y) in zip(ends, sets, strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            # A doc_id may come again with another text: only the texts of these classes count.
            same = _set_id(x) == a and _set_id(y) == b
            keep.append(same and 100 * common >= PERCENT * (len(x) + len(y) - common))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
