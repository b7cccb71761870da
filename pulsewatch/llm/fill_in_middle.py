"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut into units (runs of Latin letters, or single other characters)
and at two pseudo-random units into prefix, middle and suffix.  These come out
in the order prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"),
each behind its marker; some texts stay plain.

Texts travel as pieces of at most 16384 units, keyed by document and place in
the output.  One shuffle sorts them, and every task then reads the pieces of
its documents in order and adds them to the hash one by one.  To restore a
text, its pieces are sorted again, by their places in the original, which
follow from the markers and the form alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Of a hundred texts, how many are rearranged, and of these how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = "1"
PIECE_UNITS = 16384
PIECES = (
    "document long, row long, place int, piece string, "
    "doc_id long, n long, form string, prefix_chars long, middle_chars long"
)
RESULT_ROWS = 256


class Cut(NamedTuple):
    """How one text is rearranged; lengths are in characters, and null for a plain text."""

    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form, lengths and hashes of every document rearranged, and of the text restored from it."""
    return middle_digests(spark.read.parquet(f"{base_dir}/documents.parquet"))


def middle_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``, one row for each row.

    A null text counts as an empty one, which stays plain with n = 0.  Rows
    that repeat, and rows without doc_id, each have their own result.  Other
    columns are ignored.
    """
    return _assembled(docs, _digests, "output_sha256 string, restored_sha256 string")


def middle_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, text)``: the rearranged texts themselves."""
    return _assembled(docs, lambda pieces, form: ("".join(pieces),), "text string")


def _assembled(docs: DataFrame, finish: Callable[[Iterator[str], str], tuple], columns: str) -> DataFrame:
    """Sort the pieces of all texts by document and place, and let ``finish`` turn those of each document into columns."""
    schema = f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {columns}"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        names = [part.split()[0] for part in schema.split(", ")]
        done = []
        for _, own in groupby(pieces, key=lambda piece: piece[:2]):
            # The first piece of a document carries its number and cut.
            *_, text, doc_id, n, form, prefix_chars, middle_chars = next(own)
            texts = chain([text], (piece[3] for piece in own))
            done.append((doc_id, n, form, prefix_chars, middle_chars, *finish(texts, form)))
            if len(done) == RESULT_ROWS:
                yield _batch(done, names)
                done = []
        if done:
            yield _batch(done, names)

    pieces = rows.mapInArrow(_emit, PIECES).repartition("document").sortWithinPartitions("document", "row", "place")
    return pieces.mapInArrow(assemble, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"form": pa.string(), "text": pa.string(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
    columns = zip(names, zip(*rows, strict=True), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds.get(name, pa.int64())) for name, column in columns], names=names)


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts; equal rows share their document, a hash, and are told apart by ``row``."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    names = [part.split()[0] for part in PIECES.split(", ")]
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        out = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cut, pieces = cut_text(text, doc_id)
            hashed = hashlib.blake2b(f"{doc_id}:{text}".encode(), digest_size=8).digest()
            document, row = int.from_bytes(hashed, "big", signed=True), row + 1
            out.append((document, row, 0, pieces[0], doc_id, *cut))
            out += ((document, row, place, piece, *[None] * 5) for place, piece in enumerate(pieces[1:], 1))
        if out:
            columns = zip(zip(*out, strict=True), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], names=names)


def restored_text(text: str, form: str) -> str:
    """The original of one rearranged text."""
    if form == "plain":
        return text
    return "".join(_restored(re.split("(" + "|".join(MARKERS) + ")", text), form))


def cut_text(text: str, doc_id: int | None) -> tuple[Cut, list[str]]:
    """The cut of a text and its output in pieces, markers included."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lower = points | 32
    letter = (lower >= 97) & (lower <= 122)
    starts = ~letter
    starts[:1] = True
    starts[1:] |= ~letter[:-1]
    bounds = np.append(np.flatnonzero(starts), len(points))
    n = len(bounds) - 1
    digest = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or h3 % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return Cut(n, "plain", None, None), _pieces(text, bounds, 0, n)
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = (_pieces(text, bounds, a, b) for a, b in ((0, first), (first, last), (last, n)))
    sizes = int(bounds[first]), int(bounds[last] - bounds[first])
    if h4 % 100 < SUFFIX_FIRST:
        return Cut(n, "spm", *sizes), [SUFFIX, *suffix, PREFIX, *prefix, MIDDLE, *middle]
    return Cut(n, "psm", *sizes), [PREFIX, *prefix, SUFFIX, *suffix, MIDDLE, *middle]


def _pieces(text: str, bounds: np.ndarray, first: int, last: int) -> list[str]:
    """The units from ``first`` up to ``last`` in pieces."""
    cuts = [*bounds[first : max(last, first + 1) : PIECE_UNITS].tolist(), int(bounds[last])]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _restored(pieces: Iterable[str], form: str) -> list[str]:
    """Output pieces sorted by their places in the original text, without the markers."""
    section, placed = 0, []
    for place, text in enumerate(pieces):
        if form != "plain" and text in MARKERS:
            section = (PREFIX, MIDDLE, SUFFIX).index(text)
        else:
            placed.append((section, place, text))
    return [text for _, _, text in sorted(placed)]


def _digests(pieces: Iterator[str], form: str) -> tuple[str, str]:
    output, restored, held = hashlib.sha256(), hashlib.sha256(), []
    for text in pieces:
        output.update(text.encode())
        held.append(text)
    for text in _restored(held, form):
        restored.update(text.encode())
    return output.hexdigest(), restored.hexdigest()
