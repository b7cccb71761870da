"""Find passages of a benchmark in documents, also slightly altered ones.

A document leaks an item if some stretch of its words turns into the item by
few word edits.  Comparing every stretch with every item is out of reach, so
a random walk (the CGK embedding) first maps edit distance to Hamming
distance: the walk reads a word sequence step by step, and a random bit of
the word it stands on says whether it moves on.  Two sequences with few edits
soon walk in step again and read the same words.  Of each walk a few steps
are sampled as a hash key; several walks with other bits reach the recall
wanted.  Each word of a document, and each word of an item, starts one
window, as long as the shortest items.  What agrees in any key is verified by
exact edit distance against the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.words import mix, word_hashes

STEPS = 15
SAMPLED = 5
MIN_WORDS = 8
WALKS = 8
MAX_EDITS = 0.25
#: Words of a benchmark searched in one pass over the documents; this bounds what is broadcast.
BLOCK_WORDS = 1 << 17
LEAKS = "doc_id long, item_id long, edits int, item_words int, start_word int"


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return find_leaks(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``(doc_id, item_id, edits, item_words, start_word)``: one row per document row and item found in it.

    ``edits`` is the least number of words inserted, deleted or changed
    between the item and a stretch of the document; at most ``max_edits``
    times the item's length.  ``start_word`` is about where the stretch
    begins.  Null and empty texts match nothing, and neither do items of
    fewer than 8 words, which ordinary text contains by chance.  An item
    listed twice is reported twice only if its item_id differs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for items in _blocks(benchmark):
        part = docs.mapInArrow(_search(docs.sparkSession, items, max_edits), LEAKS)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], LEAKS)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Runs of (item_id, word hashes) with a bounded number of words."""
    block, held = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    for item_id, text in items.toLocalIterator():
        for _, words, _ in word_hashes(pa.array([text], pa.string())):
            if len(words) >= MIN_WORDS:
                block.append((item_id, words))
                held += len(words)
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


class _Walk:
    """One random walk with its sampled steps and, per sampled step, the benchmark's keys so far."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.salt = rng.integers(1, 2**63, dtype=np.uint64)
        self.bits = rng.permutation(64)[:STEPS].astype(np.uint64)
        # One step from each fifth of the walk, so that a key seldom reads one word twice.
        self.sampled = (np.arange(SAMPLED) * (STEPS // SAMPLED) + rng.integers(0, STEPS // SAMPLED, SAMPLED)).tolist()
        self.known: list[np.ndarray] = []
        self.keys = np.zeros(0, np.uint64)
        self.windows = np.zeros(0, np.int64)

    def run(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows whose key may be one of the benchmark's: first word, key, and last word read."""
        coins = mix(words ^ self.salt)
        start = np.arange(len(words) - STEPS)
        at, key = start.copy(), np.zeros(len(start), np.uint64)
        sampled = 0
        for step in range(STEPS):
            if step in self.sampled:
                key = (key ^ words[at]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
                if self.known:
                    table = self.known[sampled]
                    keep = np.flatnonzero(table[(key >> np.uint64(11)) & np.uint64(len(table) - 1)])
                    start, at, key = start[keep], at[keep], key[keep]
                else:
                    self.seen.append(key.copy())
                sampled += 1
            if sampled == SAMPLED:
                return start, key, at
            at = at + ((coins[at] >> self.bits[step]) & np.uint64(1)).astype(np.int64)
        return start, key, at

    def learn(self, words: np.ndarray, item_end: np.ndarray) -> None:
        """Take the keys of the windows of ``words`` that lie inside an item (``item_end``: of each word's item)."""
        self.seen: list[np.ndarray] = []
        windows, keys, last = self.run(words)
        inside = last < item_end[windows]
        order = np.argsort(keys[inside], kind="stable")
        self.keys, self.windows = keys[inside][order], windows[inside][order]
        size = 1 << int(16 * inside.sum()).bit_length()
        for key in self.seen:
            table = np.zeros(size, bool)
            table[(key[inside] >> np.uint64(11)) & np.uint64(size - 1)] = True
            self.known.append(table)
        del self.seen

    def match(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window of ``words``, window of the benchmark) with equal keys."""
        windows, keys, _ = self.run(words)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = high - low
        picked = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(windows, many), self.windows[picked]


def _search(spark: SparkSession, items: list[tuple[int, np.ndarray]], max_edits: float):
    lengths = np.array([len(words) for _, words in items])
    firsts = np.cumsum(lengths) - lengths
    words = np.concatenate([*(words for _, words in items), np.zeros(STEPS, np.uint64)])
    item_of = np.repeat(np.arange(len(items)), lengths)
    offset = np.arange(len(item_of)) - firsts[item_of]
    walks = [_Walk(seed) for seed in range(WALKS)]
    for walk in walks:
        walk.learn(words, (firsts + lengths)[item_of])
    ids = np.array([item_id if item_id is not None else -1 for item_id, _ in items])
    shared = spark.sparkContext.broadcast((words, walks, ids, lengths, firsts, item_of, offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_words, walks, ids, lengths, firsts, item_of, offset = shared.value
        for batch in batches:
            for row, words, first in word_hashes(batch.column("text")):
                padded = np.concatenate([words, np.zeros(STEPS, np.uint64)])
                pairs = [walk.match(padded) for walk in walks]
                at, window = (np.concatenate(side) for side in zip(*pairs, strict=True))
                if not len(at):
                    continue
                doc = np.searchsorted(first, at, "right") - 1
                item, begin = item_of[window], at - offset[window]
                # One candidate per document, item and alignment.
                found = np.unique(np.stack([doc, item, begin]), axis=1)
                edits = _edit_distances(item_words, firsts[found[1]], lengths[found[1]], words, found[2], first[found[0]], first[found[0] + 1], max_edits)
                near = np.flatnonzero(edits <= max_edits * lengths[found[1]])
                order = near[np.lexsort((edits[near], found[1, near], found[0, near]))]
                doc, item = found[0, order], found[1, order]
                best = order[np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))[: len(order)]]
                doc, item, begin = found[:, best]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row + doc)),
                        pa.array(ids[item], pa.int64()),
                        pa.array(edits[best].astype(np.int32)),
                        pa.array(lengths[item].astype(np.int32)),
                        pa.array(np.maximum(begin - first[doc], 0).astype(np.int32)),
                    ],
                    names=["doc_id", "item_id", "edits", "item_words", "start_word"],
                )

    return run


def _edit_distances(
    items: np.ndarray, item_first: np.ndarray, item_length: np.ndarray,
    words: np.ndarray, begin: np.ndarray, low: np.ndarray, high: np.ndarray, max_edits: float, block: int = 4096,
) -> np.ndarray:
    """Least word edits between each item and any stretch around its place in the document."""
    out = np.zeros(len(begin), np.int64)
    by_length = np.argsort(item_length, kind="stable")
    for k in range(0, len(begin), block):
        rows = by_length[k : k + block]
        slack = int(max_edits * item_length[rows].max()) + 1
        place = begin[rows, None] - slack + np.arange(item_length[rows].max() + 2 * slack)
        outside = (place < low[rows, None]) | (place >= high[rows, None])
        near = words[np.clip(place, 0, len(words) - 1)]
        column = np.arange(near.shape[1] + 1)
        costs = np.zeros((len(rows), near.shape[1] + 1), np.int64)
        for step in range(int(item_length[rows].max())):
            word = items[np.minimum(item_first[rows] + step, len(items) - 1)]
            differs = outside | (near != word[:, None])
            fresh = costs + 1
            fresh[:, 1:] = np.minimum(fresh[:, 1:], costs[:, :-1] + differs)
            costs = np.minimum.accumulate(fresh - column, axis=1) + column
            done = item_length[rows] == step + 1
            out[rows[done]] = costs[done].min(axis=1)
    return out
