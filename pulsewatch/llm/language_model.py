"""Log-probabilities of texts under a hashed maximum-entropy language model.

The probability of a word given the words before it is factored: first its
class, by eight two-way decisions down a tree of all classes, then the word
within its class, by eight more down a tree of that class.  Each decision is
a maximum-entropy model.  For the class it has four contexts: the word
before, the two words before as a pair, and the words two and three places
back (skips); within a class it has the word before.  Frequent words are
classes of their own; others share a class with words of the same ending.
The few words that end up in one leaf follow their counts.

There are as many weights as the corpus has contexts to tell apart: their
number is estimated in training and sets the size of the table.  The table is
cut into parts of fixed size, and no task holds more than one.  Documents are
worked on in blocks.

Training starts with all weights at zero, where the expected turns follow from
word counts alone.  So blocks need not ask for weights: they send each part
how often each decision was made in each context, added up per block, and
each part moves its weights by the gradient, observed against expected turns.
Every training document counts in this update.  In scoring, a block asks each
part, once for each distinct context and decision, for the weights it needs;
the answers meet its tokens again in one task.

Word counts are exact.  The most frequent words travel with the model, in a
table of bounded size; all others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.words import hash_spans, mix, text_chunks, word_spans
from pulsewatch.session import checkpoint_root

DEPTH = 8
CLASSES = 1 << DEPTH
OWN_CLASS = 160
KINDS = 4
#: Trees of decisions: one for the class, and one for the words of each shared class.
TREES = 1 + CLASSES - OWN_CLASS
#: Texts are scored in slices, so that what is staged at a time stays small beside a large corpus.
SLICE_TOKENS = 1 << 20
MOST_SLICES = 8
BLOCK_TOKENS = 1 << 19
#: Weights for each distinct context, and in each part of their table.
CONTEXT_WEIGHTS = 8
PART_WEIGHTS = 1 << 20
#: Contexts are counted in a sample of one in so many hashes, a power of two.
SAMPLED = 64
#: Weights are whole numbers, of one in so many, and take a byte each.
SCALE = 10
FREQUENT_WORDS = 1 << 18
#: Turns that each weight counts as seen and expected beforehand.
PRIOR = 1.0
#: How far one context's weight moves the choice of a class, beside three others, and the choice within it, alone.
CLASS_RATE = 0.4
WORD_RATE = 0.6
#: Questions that a part merges at a time, and paths of eight decisions that stay in a core's cache.
ADDED = 1 << 21
CACHED = 1 << 13
#: Words lie in the tree of their class by the eight bits of their hash above these.
CODE_BITS = 30
END = np.uint64(1)
_BEFORE = np.uint64(2)
_MESSAGE = "part int, block long, sender int, data binary"

_level = np.arange(DEPTH)
#: For each class the tree nodes on its path, and which way it goes there.
_NODES = (1 << _level) | (np.arange(CLASSES)[:, None] >> (DEPTH - _level))
_TURNS = (np.arange(CLASSES)[:, None] >> (DEPTH - 1 - _level)) & 1
_SIGNS = (1 - 2 * _TURNS).astype(np.float32)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen a seventh of them.

    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        "text",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"),
    )
    model = fit_language_model(docs.where("not held_out"))
    return score_documents(docs, model)


@dataclass
class LanguageModel:
    """Counts of all training words, and the weights of the class decisions."""

    counts: DataFrame | None
    #: ``(part, weights)``: the parts of the table of weights.
    weights: DataFrame | None
    parts: int
    part_weights: int
    tokens: int
    words: int
    #: The most frequent words, sorted by hash, with count and own class (-1: by ending).
    frequent: np.ndarray
    frequent_count: np.ndarray
    frequent_class: np.ndarray
    #: Training tokens plus distinct words plus one, for each leaf of each tree.
    size: np.ndarray
    #: For each node of each tree the log-odds of its turns without any context.
    bias: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: first row, word hashes with an end after each text, classes by ending, row starts."""
    for row, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        words = hash_spans(data, starts, ends) | np.uint64(4)
        final = data[ends - 1].astype(np.int64) | 32
        final += 256 * np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)].astype(np.int64) | 32, 0)
        ending = OWN_CLASS + final * 40503 % 65521 % (CLASSES - OWN_CLASS)
        yield (
            row,
            np.insert(words, first[1:], END),
            np.insert(ending, first[1:], OWN_CLASS),
            first + np.arange(len(first)),
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the column ``text``; nulls are empty texts, which still have an end."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Every step ends in a checkpoint; the shuffle files behind it need not pile up until the last one.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    texts = docs.select(F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, ending, first in _blocks(batch):
                order = np.argsort(words)
                word = words[order]
                at = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                word, n, at = word[at], np.diff(np.append(at, len(words))), order[at]
                contexts = [c[c & np.uint64(SAMPLED - 1) == 0] for c in _contexts(words, first)]
                contexts = np.unique(np.concatenate(contexts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([word, contexts]).view(np.int64)),
                        pa.array(np.concatenate([ending[at], np.full(len(contexts), -1)]).astype(np.int32)),
                        pa.array(np.concatenate([n, np.zeros(len(contexts), np.int64)])),
                    ],
                    names=["word", "ending", "n"],
                )

    counted = (
        texts.mapInArrow(count, "word long, ending int, n long")
        .groupBy("word", (F.col("ending") < 0).alias("context"))
        .agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
        .checkpoint()
    )
    contexts = counted.where("context").count() * SAMPLED
    counts = counted.where("not context").drop("context")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts)
    classes = np.full(len(top), -1)
    classes[:OWN_CLASS] = np.arange(min(OWN_CLASS, len(top)))
    # A leaf has as many tokens and words as its endings, but for the words with classes of their own.
    size = np.ones((TREES, CLASSES))
    leaf = F.shiftrightunsigned("word", CODE_BITS).bitwiseAND(CLASSES - 1)
    for ending, code, n, words_there in counts.groupBy("ending", leaf).agg(F.sum("n"), F.count("*")).collect():
        size[ending - OWN_CLASS + 1, code] += n + words_there
    own = top.iloc[:OWN_CLASS]
    np.subtract.at(size, (own["ending"] - OWN_CLASS + 1, _codes(own["word"].to_numpy().view(np.uint64))), own["n"] + 1)
    size[0, OWN_CLASS:] = size[1:].sum(axis=1)
    size[0, : len(own)] += own["n"] + 1
    turns = np.zeros((2, TREES, CLASSES))
    for way in range(2):
        for tree in range(TREES):
            np.add.at(turns[way, tree], _NODES, size[tree][:, None] * (_TURNS == way))
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    needed = max(CONTEXT_WEIGHTS * contexts, 1 << 16)
    parts = -(-needed // PART_WEIGHTS)
    model = LanguageModel(
        counts, None, parts, -(-needed // parts),
        tokens, words, top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order], classes[order], size,
        np.log(np.maximum(turns[1], 1) / np.maximum(turns[0], 1)).astype(np.float32),
    )
    model.weights = _learned(model, texts).checkpoint()
    return model


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """At most FREQUENT_WORDS words, most frequent first: all that are counted more often than some bound.

    The bound comes from a histogram of the counts, so only these words travel.
    """
    bucket = F.floor(F.log2("n") * 16)
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    within = np.cumsum([n for _, n in histogram]) <= FREQUENT_WORDS
    least = min((b for (b, _), fits in zip(histogram, within, strict=True) if fits), default=0)
    return counts.where(bucket >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def _codes(words: np.ndarray) -> np.ndarray:
    """Where the tree of its class has each word."""
    return ((words >> np.uint64(CODE_BITS)) & np.uint64(CLASSES - 1)).astype(np.int64)


def _slice(texts: DataFrame, k: int, slices: int) -> DataFrame:
    """One of ``slices`` shares of the rows, with an id that no other row has."""
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).withColumn(
        "row", F.monotonically_increasing_id() * slices + k
    )


def _contexts(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The hashed contexts of each token, by kind; places before the text count as one special word."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    back = [_BEFORE * np.ones(len(words), np.uint64) for _ in range(3)]
    for k, word in enumerate(back, 1):
        word[k:] = np.where(place[k:] >= k, words[:-k], _BEFORE)
    pair = mix(back[0] * np.uint64(3) + back[1])
    return [mix(back[0]), pair, mix(back[1] + np.uint64(7)), mix(back[2] + np.uint64(9))]


def _look_up(model: LanguageModel, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and its count if it is a frequent one (else -1)."""
    if not len(model.frequent):
        return ending, np.full(len(words), -1)
    at = _first_not_below(model.frequent, words)
    found = model.frequent[at] == words
    own = np.where(found, model.frequent_class[at], -1)
    return np.where(own >= 0, own, ending), np.where(found, model.frequent_count[at], -1)


def _first_not_below(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where sorted ``hashes`` reach each word; the last place for words above all.

    Hashes are spread evenly, so their upper bits lead to the place, or a few before it.
    """
    bits = max(len(hashes).bit_length(), 1)
    upper = np.uint64(64 - bits)
    below = np.zeros((1 << bits) + 1, np.int64)
    np.cumsum(np.bincount((hashes >> upper).astype(np.int64), minlength=1 << bits), out=below[1:])
    at = np.minimum(below, len(hashes) - 1)[(words >> upper).astype(np.int64)]
    behind = np.flatnonzero(hashes[at] < words)
    while len(behind):
        behind = behind[at[behind] < len(hashes) - 1]
        at[behind] += 1
        behind = behind[hashes[at[behind]] < words[behind]]
    return at


def _without_tables(model: LanguageModel) -> LanguageModel:
    """What tasks need of the model."""
    return LanguageModel(**{**model.__dict__, "counts": None, "weights": None})


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about BLOCK_TOKENS tokens: rows, words, endings and row starts."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    begin = tokens = rows = 0
    for _, words, ending, first in _tokens(batch.column("text")):
        held.append((words, ending, first[:-1] + tokens))
        tokens += len(words)
        rows += len(first) - 1
        if tokens >= BLOCK_TOKENS or begin + rows == batch.num_rows:
            words, ending, first = (np.concatenate(x) for x in zip(*held, strict=True))
            yield batch.slice(begin, rows), words, ending, np.append(first, tokens)
            begin, held, tokens, rows = begin + rows, [], 0, 0


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length, of each first all first bytes, then all second ones: this compresses well."""
    return b"".join((a >> 8 * k).astype(np.uint8).tobytes() for a in arrays for k in range(a.itemsize))


def _unpack(data: bytes, *widths: int) -> list[np.ndarray]:
    """The packed arrays, with so many bytes a row: one byte, or one or more whole numbers of four."""
    n, at, out = len(data) // sum(widths), 0, []
    for width in widths:
        rows = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        if width % 4 == 0:
            planes = rows.reshape(-1, 4, n)
            rows = planes[:, 3].astype(np.uint32)
            for k in (2, 1, 0):
                rows <<= 8
                rows |= planes[:, k]
        out.append(rows[0] if len(rows) == 1 else rows)
        at += n * width
    return out


def _messages(part: list[int], block: list[int], sender: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(block, pa.int64()), pa.array(sender, pa.int32()), pa.array(data, pa.binary())],
        names=["part", "block", "sender", "data"],
    )


def _questions(model: LanguageModel, words: np.ndarray, first: np.ndarray, own: np.ndarray) -> np.ndarray:
    """What each token needs weights for, each as one number.

    First come the choices of a class, one for each kind of context and
    token, then those within the class, for each token of a shared class.  The upper bits of the number name the part, the next 25 the
    context in it, then 7 the tree, and the last 8 the leaf.
    """
    contexts = _contexts(words, first)
    inner = np.flatnonzero(own >= OWN_CLASS)
    tree = (own[inner] - OWN_CLASS + 1).astype(np.uint64)
    within = mix(contexts[0][inner] ^ (tree * np.uint64(0x9E3779B97F4A7C15)))
    outer = own.astype(np.uint64)
    out = np.empty(KINDS * len(own) + len(inner), np.uint64)
    at = 0
    for asked, below in (*((c, outer) for c in contexts), (within, (tree << np.uint64(8)) | _codes(words[inner]).astype(np.uint64))):
        number = out[at : at + len(asked)]
        np.right_shift(asked, np.uint64(40), out=number)
        number *= np.uint64(model.parts)
        number >>= np.uint64(24)
        number <<= np.uint64(40)
        asked &= np.uint64(0xFFFFFF80)
        asked <<= np.uint64(8)
        number |= asked
        number |= below
        at += len(asked)
    return out


def _distinct(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Questions in the order of their parts, without repeats, and for each one asked its place among them.

    Each is sorted as one number with its place.  Where both do not fit,
    the lowest bits of the context give way; a question may then, rarely, stay twice.
    """
    if not len(asked):
        return asked, np.zeros(0, np.uint32)
    places = np.uint64(len(asked).bit_length())
    # A context within a class belongs to one tree, so that leaf and tree can share their bits.
    spare = 64 - int(places) - 8
    dropped = np.uint64(15 + max(int(asked.max()).bit_length() - 15 - spare, 0))
    order = asked >> dropped
    order <<= np.uint64(8)
    order |= (asked ^ (asked >> np.uint64(8))) & np.uint64(255)
    order <<= places
    order |= np.arange(len(asked), dtype=np.uint64)
    order.sort()
    order &= (np.uint64(1) << places) - np.uint64(1)
    order = order.view(np.int64)
    found = asked.take(order)
    new = np.append(True, found[1:] != found[:-1])
    which = np.empty(len(asked), np.uint32)
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return found[new], which


def _by_part(model: LanguageModel, asked: np.ndarray, *more: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Sorted questions, with what belongs to them, as one message for each part."""
    cuts = np.searchsorted(asked, np.arange(model.parts + 1, dtype=np.uint64) << np.uint64(40))
    columns = ((asked >> np.uint64(8)).astype(np.uint32), asked.astype(np.uint8), *more)
    to = np.flatnonzero(np.diff(cuts)).tolist()
    return to, [_pack(*(c[cuts[p] : cuts[p + 1]] for c in columns)) for p in to]


def _with_weights(texts: DataFrame, model: LanguageModel, shared, describe) -> DataFrame:
    """The messages of all blocks: what ``describe`` tells of its rows, its tokens, and the parts' answers.

    Of the sender -3 are the rows; of -2 and -1 the tokens' choices of a
    class and within it: for each context which of the block's questions it
    asked, and the leaf.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, words, ending, first in _blocks(batch):
                own, count = _look_up(model, words, ending)
                asked, which = _distinct(_questions(model, words, first, own))
                to, data = _by_part(model, asked)
                block = rows.column("row")[0].as_py()
                data.append(describe(rows, words, first, own, count))
                tokens = KINDS * len(own)
                data.append(_pack(*which[:tokens].reshape(KINDS, -1), own.astype(np.uint8)))
                data.append(_pack(which[tokens:], _codes(words[own >= OWN_CLASS]).astype(np.uint8)))
                by = block % model.parts
                yield _messages([*to, by, by, by], [block] * len(data), [*to, -3, -2, -1], data)

    def answer(asked: pa.Table, weights: pa.Table) -> pa.Table:
        table = _part(shared.value, weights)
        data = []
        for sender, message in zip(asked.column("sender").to_pylist(), asked.column("data").to_pylist(), strict=True):
            if sender >= 0:
                context, leaf = _unpack(message, 4, 1)
                found, place = np.empty((len(leaf), DEPTH), np.int8), _place(shared.value, context)
                for k in range(0, len(leaf), CACHED):
                    found[k : k + CACHED] = table.take(place[k : k + CACHED, None] + _NODES.take(leaf[k : k + CACHED], 0))
                message = found.tobytes()
            data.append(message)
        return asked.set_column(asked.column_names.index("data"), "data", pa.array(data, pa.binary()))

    asked = texts.mapInArrow(ask, _MESSAGE)
    return asked.groupBy("part").cogroup(model.weights.groupBy("part")).applyInArrow(answer, _MESSAGE)


def _part(model: LanguageModel, weights: pa.Table) -> np.ndarray:
    """A part's weights; the nodes of the last contexts reach past its end."""
    size = model.part_weights + CLASSES
    data = weights.column("weights")[0].as_py() if weights.num_rows else b""
    return np.frombuffer(pa.decompress(data, size, "zstd"), np.int8) if data else np.zeros(size, np.int8)


def _place(model: LanguageModel, context: np.ndarray) -> np.ndarray:
    """Where in its part the weights of a context begin."""
    return ((context.astype(np.uint64) * np.uint64(model.part_weights)) >> np.uint64(32)).astype(np.int64)


def _learned(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """``(part, weights)`` after the update from zero: each moves by how observed and expected turns at its node differ."""
    shared = texts.sparkSession.sparkContext.broadcast(_without_tables(model))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for _, words, ending, first in _blocks(batch):
                own, _ = _look_up(model, words, ending)
                asked, n = np.unique(_questions(model, words, first, own), return_counts=True)
                to, data = _by_part(model, asked, n.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(to, pa.int32()),
                        pa.array([len(d) for d in data], pa.int32()),
                        pa.array([pa.compress(d, "zstd", asbytes=True) for d in data], pa.binary()),
                    ],
                    names=["part", "size", "data"],
                )

    def move(found: pa.Table) -> pa.Table:
        model = shared.value
        chance = 1 / (1 + np.exp(-model.bias))
        # By level, for each leaf of each tree: the chances on its path; nodes with turns, which have two numbers each.
        chance = np.ascontiguousarray(chance[:, _NODES].reshape(-1, DEPTH).T, np.float64)
        nodes, turned = _NODES.T.copy(), (2 * _NODES + _TURNS).T.copy()
        turns, expected = np.zeros((model.part_weights + CLASSES, 2)), np.zeros(model.part_weights + CLASSES)

        def add(context: np.ndarray, leaf: np.ndarray, n: np.ndarray) -> None:
            """Add questions asked ``n`` times, equal ones as one, in the order of their places in the table."""
            asked = (context.astype(np.uint64) << np.uint64(32)) | (leaf.astype(np.uint64) << np.uint64(24))
            asked |= np.arange(len(asked), dtype=np.uint64)
            asked.sort()
            n = n.take((asked & np.uint64((1 << 24) - 1)).view(np.int64)).astype(np.float64)
            asked >>= np.uint64(24)
            at = np.flatnonzero(np.append(True, asked[1:] != asked[:-1]))
            asked, n = asked[at], np.add.reduceat(n, at)
            place = _place(model, asked >> np.uint64(8))
            path = (asked & np.uint64((128 << DEPTH) - 1)).view(np.int64)
            for k in range(0, len(asked), CACHED):
                here, way, times = (x[k : k + CACHED] for x in (place, path, n))
                begin, end = here[0], here[-1] + CLASSES
                here, leaf = here - begin, way & (CLASSES - 1)
                to = (turned.take(leaf, 1) + 2 * here).reshape(-1)
                turns[begin:end] += np.bincount(to, np.tile(times, DEPTH), 2 * (end - begin)).reshape(-1, 2)
                to = (nodes.take(leaf, 1) + here).reshape(-1)
                expected[begin:end] += np.bincount(to, (chance.take(way, 1) * times).reshape(-1), end - begin)

        held, size = [], 0
        for k, (length, message) in enumerate(zip(found.column("size"), found.column("data"), strict=True), 1):
            held.append(_unpack(pa.decompress(message.as_py(), length.as_py(), "zstd"), 4, 1, 4))
            size += len(held[-1][0])
            if size >= ADDED or k == found.num_rows:
                merged = [np.concatenate(x) for x in zip(*held, strict=True)]
                for k in range(0, size, ADDED):
                    add(*(x[k : k + ADDED] for x in merged))
                held, size = [], 0
        total, observed = turns.sum(axis=1), turns[:, 1]
        ratio = (observed + PRIOR) / (expected + PRIOR) * (total - expected + PRIOR) / (total - observed + PRIOR)
        table = np.clip(np.rint(SCALE * np.log(ratio)), -127, 127).astype(np.int8)
        data = pa.compress(table.tobytes(), "zstd", asbytes=True)
        return pa.table({"part": found.column("part")[:1], "weights": pa.array([data], pa.binary())})

    return texts.mapInArrow(decide, "part int, size int, data binary").groupBy("part").applyInArrow(move, "part int, weights binary")


def _log_chances(bias: np.ndarray, weights: np.ndarray, tokens: bytes, contexts: int, rate: float, tree: np.ndarray) -> np.ndarray:
    """The log10 probability of each token's way down its tree."""
    which, leaf = _unpack(tokens, 4 * contexts, 1)
    which, path, bias = which.reshape(contexts, -1), tree * CLASSES + leaf, bias[:, _NODES].reshape(-1, DEPTH)
    chance = np.empty(len(leaf))
    for k in range(0, len(leaf), CACHED):
        here = slice(k, k + CACHED)
        total = np.zeros((len(leaf[here]), DEPTH), np.int16)
        for asked in which[:, here]:
            total += weights.take(asked).view(np.int8).reshape(-1, DEPTH)
        against = np.exp((bias.take(path[here], 0) + total * np.float32(rate / SCALE)) * _SIGNS.take(leaf[here], 0))
        chance[here] = (1 + against).prod(axis=1, dtype=np.float64)
    return -np.log10(chance)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with their log10 probabilities.

    ``base_score`` is that of a word-count model with one added to each
    count; ``score`` that of the maximum-entropy model.  Both include the end
    of the text, and one place for all unknown words (here, one per leaf).
    Repeated rows are scored each; null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_without_tables(model))

    def describe(rows: pa.RecordBatch, words: np.ndarray, first: np.ndarray, own: np.ndarray, count: np.ndarray) -> bytes:
        n = rows.num_rows
        of = np.repeat(np.arange(n), np.diff(first))
        rare = np.flatnonzero(count < 0)
        within = np.log10(np.maximum(count, 0) + 1.0)
        shares = own >= OWN_CLASS
        size = shared.value.size[np.where(shares, own - OWN_CLASS + 1, 0), np.where(shares, _codes(words), own)]
        told = pa.RecordBatch.from_arrays(
            [
                *(rows.column(c) for c in ("row", "doc_id", "held_out")),
                pa.array(np.diff(first)),
                pa.array(np.bincount(of, count >= 0, n).astype(np.int64)),
                pa.array(np.bincount(of, within, n)),
                pa.array(np.bincount(of, -np.log10(size), n)),
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(of[rare], np.arange(n + 1)), pa.int32()), pa.array(words[rare].view(np.int64))
                ),
            ],
            names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent", "context", "rare"],
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, told.schema) as stream:
            stream.write_batch(told)
        return sink.getvalue().to_pybytes()

    def score(block: pa.Table) -> pa.Table:
        data = dict(zip(block.column("sender").to_pylist(), block.column("data").to_pylist(), strict=True))
        told, outer, inner = pa.ipc.open_stream(data.pop(-3)).read_all(), data.pop(-2), data.pop(-1)
        # The eight weights of a question are fetched as one number.
        weights = np.frombuffer(b"".join(data[part] for part in sorted(data)), np.int64)
        own = np.frombuffer(outer, np.uint8)[4 * KINDS * (len(outer) // (4 * KINDS + 1)) :].astype(np.int64)
        chance = _log_chances(shared.value.bias, weights, outer, KINDS, CLASS_RATE, np.zeros(len(own), np.int64))
        shares = np.flatnonzero(own >= OWN_CLASS)
        chance[shares] += _log_chances(shared.value.bias, weights, inner, 1, WORD_RATE, own[shares] - OWN_CLASS + 1)
        of = np.repeat(np.arange(told.num_rows), told.column("n_tokens").to_numpy())
        context = told.column("context").to_numpy() + np.bincount(of, chance, told.num_rows)
        return told.set_column(told.column_names.index("context"), "context", pa.array(context))

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "held_out", F.col("text").cast("string").alias("text"))
    slices, parts = min(max(model.tokens // SLICE_TOKENS, 1), MOST_SLICES), None
    for k in range(slices):
        part = _with_weights(_slice(texts, k, slices), model, shared, describe).groupBy("block").applyInArrow(
            score,
            f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent double, context double, rare array<long>",
        ).checkpoint()
        parts = part if parts is None else parts.union(part)
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(model.counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    )
    counted = F.col("frequent") + F.coalesce("rare_sum", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (counted + F.col("context")).alias("score"),
    )
