"""Document quality scores from text statistics, learned from labelled documents.

Random Fourier features turn a Gaussian kernel over a few statistics of the
text into a linear model.  Its ridge weights come from the normal equations,
which every task sums over its own labelled rows; isotonic regression then
turns the raw scores into probabilities.  Only sums of fixed size reach the
driver, however many labels there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.sums import sum_over_tasks
from pulsewatch.llm.words import hash_spans, text_chunks, word_spans
from pulsewatch.llm.workers import release_kept
from pulsewatch.session import checkpoint_root

FEATURES = 256
WIDTH = 2.5
RIDGE = 1e-3
ACCEPTED = 0.3
GRID = 1000

_CLASSES = ["other", "upper", "lower", "digit", "stop", "symbol", "wide", "line"]
_CLASS = np.zeros(256, np.int64)
for _name, _chars in {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~", "wide": range(128, 256), "line": b"\n",
}.items():
    _CLASS[list(_chars)] = _CLASSES.index(_name)
STATISTICS = 11


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a fifth of all doc_ids is held out from training.

    ``(doc_id, held_out, score, predicted)``; score is the probability that a
    reader marks the text as good, predicted is 1 from 0.3 on.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    score = fit_quality(docs, training_labels(spark.read.parquet(f"{base_dir}/labels.parquet"))).score
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )


def held_out(doc_id: str) -> Column:
    """Whether labels of this document are kept for evaluation; null ids never are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out("doc_id"))


def text_statistics(column: pa.Array) -> np.ndarray:
    """Shares of character classes, word lengths, line lengths and repetition; a row for each text."""
    parts = [np.zeros((0, STATISTICS))]
    for _, data, offsets in text_chunks(column):
        rows = len(offsets) - 1
        size = np.diff(offsets)
        row = np.repeat(np.arange(rows), size)
        counts = np.bincount(row * len(_CLASSES) + _CLASS[data], minlength=rows * len(_CLASSES)).reshape(rows, -1)
        starts, ends, first = word_spans(data, offsets)
        of = np.repeat(np.arange(rows), np.diff(first))
        length = (ends - starts).astype(float)
        words = np.bincount(of, minlength=rows)
        some = np.maximum(words, 1)
        mean = np.bincount(of, length, rows) / some
        spread = np.sqrt(np.maximum(np.bincount(of, length**2, rows) / some - mean**2, 0))
        hashes = hash_spans(data, starts, ends) >> np.uint64(24)
        distinct = np.unique(hashes | (of.astype(np.uint64) << np.uint64(40)))
        distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=rows)
        n = np.maximum(size, 1)
        letters = np.maximum(counts[:, 1] + counts[:, 2], 1)
        parts.append(
            np.column_stack(
                [
                    np.log1p(words), np.log1p(mean), np.log1p(spread), counts[:, 1] / letters, counts[:, 3] / n,
                    np.sqrt(counts[:, 4] / some), np.sqrt(counts[:, 5] / some), counts[:, 6] / n,
                    np.log1p(words / (counts[:, 7] + 1)), distinct / some, (size == 0),
                ]
            )
        )
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the calibration curve."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(STATISTICS))
    scale: np.ndarray = field(default_factory=lambda: np.ones(STATISTICS))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.5, 0.5]))

    def __post_init__(self) -> None:
        rng = np.random.default_rng(10)
        self.directions = rng.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        inner = np.clip((statistics - self.mean) / self.scale, -8, 8) @ self.directions
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(inner + self.phases), np.ones(len(inner))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, text: str) -> Column:
        """Probability of good quality of a text column; null counts as empty."""

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            release_kept()
            return pa.array(np.interp(self.raw(text_statistics(column)), self.levels, self.chances))

        return quality(F.col(text).cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs``; without any, every score is 0.5.

    Rows with a null label or id are ignored; repeated labels count as often as they come.
    """
    checkpoint_root(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def statistics(column: pa.Array) -> pa.Array:
        release_kept()
        values = text_statistics(column)
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, STATISTICS, dtype=np.int32), values.ravel())

    known = docs.select("doc_id", statistics(F.col("text").cast("string")).alias("statistics"))
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = known.join(labels, "doc_id").select("statistics", "quality").checkpoint()

    def total(length: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def fold(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros(length)
            for batch in batches:
                if batch.num_rows:
                    x = batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)
                    out += sums(x, batch.column("quality").to_numpy())
            return out

        return sum_over_tasks(rows, length, np.float64, fold)

    moments = total(1 + 2 * STATISTICS, lambda x, _: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
    n, sums, squares = moments[0], moments[1 : 1 + STATISTICS], moments[1 + STATISTICS :]
    if not n:
        return QualityModel()
    spread = np.sqrt(np.maximum(squares / n - (sums / n) ** 2, 0))
    model = QualityModel(mean=sums / n, scale=np.where(spread > 1e-9, spread, 1))

    size = FEATURES + 1
    sides = total(
        size * (size + 1), lambda x, y: ((z := model.features(x)).T @ np.column_stack([z, y])).ravel()
    ).reshape(size, size + 1)
    model.weights = np.linalg.solve(sides[:, :size] + RIDGE * n / size * np.eye(size), sides[:, size])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        cell = np.clip(np.rint((model.raw(x) + 1) * GRID / 3), 0, GRID).astype(np.int64)
        return np.concatenate([np.bincount(cell, minlength=GRID + 1), np.bincount(cell, y, GRID + 1)])

    counts, good = total(2 * (GRID + 1), histogram).reshape(2, -1)
    filled = np.flatnonzero(counts)
    model.levels = filled * 3 / GRID - 1
    model.chances = _isotonic(good[filled] / counts[filled], counts[filled])
    return model


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, k = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += k
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])
