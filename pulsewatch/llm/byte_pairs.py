"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text, the last token of its encoding is
unique.  Storing just that token for each byte makes the encoding a walk
backwards from the end, and it makes texts editable: text appended later, or
behind an edit, continues from the stored state, without encoding what stands
before it again.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.bpe_states import BpeAutomaton
from pulsewatch.llm.words import text_chunks
from pulsewatch.llm.workers import kept_by_worker

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def document_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = docs.select("doc_id", encoded("text", ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"),
    )


def encoded(text: str, rank_file: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none.

    ``rank_file`` lists tokens in base64 with their ranks, which are their
    ids; it must be readable on the driver.
    """
    content = _read(rank_file)

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        lengths, values = encode_texts(_automaton(content), column)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values, pa.int32()))

    return ids(F.col(text).cast("string"))


def decoded(ids: str, rank_file: str) -> Column:
    """The bytes (binary) that token ids stand for; null for null."""
    content = _read(rank_file)

    @F.arrow_udf("binary")
    def text(column: pa.Array) -> pa.Array:
        # Taking one token for each id puts their bytes in a row; each text is a run of them.
        taken = _tokens_by_id(content).take(column.flatten())
        ends = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        bounds = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1][ends]
        texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(bounds), taken.buffers()[2]])
        return pc.if_else(column.is_null(), pa.scalar(None, pa.large_binary()), texts).cast(pa.binary())

    return text(F.col(ids))


def _read(file: str) -> bytes:
    with open(file, "rb") as f:
        return f.read()


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@kept_by_worker
def _tokens_by_id(content: bytes) -> pa.Array:
    """The bytes of each token; none for ids that the vocabulary skips."""
    by_id = {rank: token for token, rank in _ranks(content).items()}
    return pa.array([by_id.get(k, b"") for k in range(max(by_id) + 1)], pa.large_binary())


class _Vocabulary(BpeAutomaton):
    def __init__(self, content: bytes):
        ranks = _ranks(content)
        super().__init__(ranks)
        self.ids = np.array(list(ranks.values()), np.int32)


@kept_by_worker
def _automaton(content: bytes) -> _Vocabulary:
    """The compiled vocabulary, kept by each Python worker."""
    return _Vocabulary(content)


_pieces = regex.compile(SPLIT)


def _piece_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of a UTF-8 text end."""
    text = data.tobytes().decode("utf-8", "surrogateescape")
    pieces = _pieces.findall(text)
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    if len(text) == len(data):
        return ends
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    if len(characters) != len(text) + 1:  # not valid UTF-8
        return np.cumsum([len(piece.encode("utf-8", "surrogateescape")) for piece in pieces])
    return characters[ends]


def encode_texts(vocabulary: _Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each text, and all their ids in order."""
    lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for _, data, offsets in text_chunks(column):
        ends = [
            a + _piece_ends(data[a:b])
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        ]
        ends = np.concatenate(ends).astype(np.int64)
        starts = np.append(0, ends)[: len(ends)]
        last, _ = vocabulary.run(data, starts, ends)
        places = _token_ends(vocabulary.lengths, last, starts, ends)
        ids.append(vocabulary.ids[last[places]])
        lengths.append(np.diff(np.searchsorted(places, offsets)))
    return np.concatenate(lengths), np.concatenate(ids)


def _token_ends(length: np.ndarray, last: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where tokens end (their last byte), found backwards from the end of all pieces at once."""
    is_end = np.zeros(len(last), bool)
    at, start = ends - 1, starts
    while len(at):
        is_end[at] = True
        at = at - length[last[at]]
        inside = at >= start
        at, start = at[inside], start[inside]
    return np.flatnonzero(is_end)


class EditableEncoding:
    """The encoding of one piece of text that can be appended to and edited."""

    def __init__(self, vocabulary: _Vocabulary, text: bytes = b""):
        self.vocabulary = vocabulary
        self.text = b""
        self.last = np.zeros(0, np.int64)
        self.replace(0, 0, text)

    def append(self, text: bytes) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: bytes) -> None:
        """Put ``text`` in place of the bytes from ``start`` to ``end``.

        Last tokens of prefixes before the edit stay as they are.  Behind it,
        they are computed again until they agree with the old ones for as
        long as two tokens can reach; from there on the old ones hold.
        """
        behind, old = self.text[end:], self.last[end:]
        self.text = self.text[:start] + text + behind
        reach = 2 * int(self.vocabulary.lengths.max())
        last, agreed = self.last[:start].tolist(), 0
        for at in range(start, len(self.text)):
            last.append(self._last_token(last, at + 1))
            place = at - start - len(text)
            agreed = agreed + 1 if place >= 0 and last[-1] == old[place] else 0
            if agreed >= reach:
                last.extend(old[place + 1 :].tolist())
                break
        self.last = np.array(last, np.int64)

    def _last_token(self, last: list[int], end: int) -> int:
        vocabulary = self.vocabulary
        for start in range(max(0, end - int(vocabulary.lengths.max())), end):
            token = vocabulary.number.get(self.text[start:end])
            if token is not None and (start == 0 or vocabulary.fits(last[start - 1], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def ids(self) -> list[int]:
        ends = _token_ends(self.vocabulary.lengths, self.last, np.zeros(1, np.int64), np.array([len(self.text)]))
        return self.vocabulary.ids[self.last[ends]].tolist() if self.text else []
