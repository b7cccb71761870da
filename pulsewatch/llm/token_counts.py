"""Exact token counts of a sentencepiece BPE model, from a compiled transducer.

The model's merges are compiled into a deterministic transducer over bytes
whose transitions carry the number of tokens they add.  No piece of such a
model goes from a word into the space after it, so every run of spaces with
the word behind it starts in the same state, and all of them run at once;
counts of chunks then simply add up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.bpe_states import BpeAutomaton
from pulsewatch.llm.words import text_chunks

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
_SPACE = "▁"


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > LIMIT)


def token_count(text: str, model_file: str) -> Column:
    """Tokens of a text column, as the model's own library counts them; 0 for null and empty texts.

    ``model_file`` must be readable on the driver; its bytes travel with the
    function.  The model must be of the BPE kind, leave texts as they are,
    put a space before them and spell unknown characters in bytes.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(count_tokens(_automaton(model), column))

    return count(F.col(text).cast("string"))


@lru_cache(maxsize=2)
def _automaton(model: bytes) -> BpeAutomaton:
    """The transducer of a model, kept by each Python worker."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    ranks = {
        pieces.id_to_piece(k).replace(_SPACE, " ").encode(): -pieces.get_score(k)
        for k in range(pieces.get_piece_size())
        if not (pieces.is_byte(k) or pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_unused(k))
    }
    if any(b" " in piece.lstrip(b" ") for piece in ranks):
        raise ValueError("the model has pieces that go on after a space")
    return BpeAutomaton(ranks, characters=True)


def count_tokens(automaton: BpeAutomaton, column: pa.Array) -> np.ndarray:
    column = column.fill_null("").cast(pa.large_string())
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(empty, pc.replace_substring(column, _SPACE, " "), space)
    column = pc.if_else(pc.equal(pc.binary_length(column), 0), empty, spaced)
    counts = [np.zeros(0, np.int64)]
    for _, data, offsets in text_chunks(column):
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        _, gain = automaton.run(data, starts, np.append(starts[1:], len(data)))
        total = np.concatenate([[0], np.cumsum(gain, dtype=np.int64)])
        counts.append(total[offsets[1:]] - total[offsets[:-1]])
    return np.concatenate(counts)
