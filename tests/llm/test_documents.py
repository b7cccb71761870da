"""Operators on document texts against plain re-computations, with odd rows.  All texts are made up."""

import os
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from pulsewatch.llm.byte_pairs import RANKS, SPLIT, EditableEncoding, _automaton, _ranks, encode_texts
from pulsewatch.llm.decontamination import find_leaks
from pulsewatch.llm.language_model import fit_language_model, score_documents
from pulsewatch.llm.near_duplicates import near_duplicate_groups
from pulsewatch.llm.quality import fit_quality
from pulsewatch.llm.sharding import shard_rows
from pulsewatch.llm.token_counts import MODEL, count_tokens
from pulsewatch.llm.token_counts import _automaton as transducer

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("aehinorst"), RNG.integers(2, 7))) for _ in range(300)]
ODD = ["", None, " ", "one", "One  two\n", "é ▁ x", "中文 字", "a" * 3000, " " * 500, "it's 12 <s>\x00", "ab" * 1500]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


def edited(text, edits):
    words = text.split()
    for at in RNG.choice(len(words), edits, replace=False):
        words[at] = "new" + words[at]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = [prose(60) for _ in range(12)]
    copies = [edited(text, k) for text in base[:6] for k in (1, 1, 2, 3)]
    return [*base, *copies, base[0], base[0].upper(), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], None)], "doc_id long, text string, shard string")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_the_components_of_all_links(docs, texts):
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    expected = [(k, len(sets[k]), group[k]) for k in range(len(texts))]
    assert Counter(got) == Counter([*expected, expected[3], (None, len(sets[0]), group[0])])


def test_near_duplicates_of_nothing(docs):
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [(k, prose(20)) for k in range(20)]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    leaking = [(k, f"{prose(30)} {edited(text, k % 3)} {prose(30)}") for k, text in items]
    clean = [(100 + k, prose(80)) for k in range(20)]
    rows = spark.createDataFrame([*leaking, *clean, (500, None), (501, "")], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(rows, benchmark).collect()}
    assert got == {(k, k, k % 3) for k in range(20)}
    assert find_leaks(rows, benchmark.limit(0)).count() == 0


def test_base_score_is_exact_and_the_model_is_better(spark, texts):
    rows = spark.createDataFrame([(k, t, k % 5 == 0) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = score_documents(rows, fit_language_model(rows.where("not held_out"))).collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k % 5 for w in words)
    size = sum(counts.values()) + len(counts) + 1
    for r in got:
        words = tokens[r["doc_id"]]
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / size) for w in words))
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
    assert sum(r["score"] for r in got if not r["held_out"]) > sum(r["base_score"] for r in got if not r["held_out"])


def test_word_pairs_stay_apart_however_many_there_are(spark):
    # Only both words together tell which of two words comes next.
    pairs = [(a, b, (a + b) % 2) for a in range(80) for b in range(80)]
    rows = [(k, f"left{a} right{b} {('yes', 'no')[way]}") for k, (a, b, way) in enumerate(pairs)]
    model = fit_language_model(spark.createDataFrame(rows * 4, "doc_id long, text string"))
    other = [(k, f"left{a} right{b} {('no', 'yes')[way]}") for k, (a, b, way) in enumerate(pairs)]
    docs = spark.createDataFrame([*((k, t, False) for k, t in rows), *((k, t, True) for k, t in other)], "doc_id long, text string, held_out boolean")
    seen, unseen = ({r["doc_id"]: r["score"] for r in score_documents(docs, model).collect() if r["held_out"] == h} for h in (False, True))
    assert np.mean([seen[k] > unseen[k] for k in seen]) > 0.8


def test_quality_scores_separate_held_out_documents(spark):
    rows = [(k, prose(40) if k % 2 else edited(prose(40).upper().replace(" ", "!! "), 3), k % 2) for k in range(120)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id < 80").select("doc_id", "quality"))
    got = docs.select("doc_id", "quality", model.score("text").alias("score")).collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in got if 80 <= r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in got)
    untrained = fit_quality(docs, docs.limit(0).select("doc_id", "quality"))
    assert docs.select(untrained.score("text").alias("s")).distinct().collect() == [(0.5,)]


@pytest.mark.parametrize("hot", [False, True])
def test_shards_are_even_and_slots_gapless(spark, hot):
    rows = spark.range(1003).selectExpr("id", f"{'if(id % 3 = 0, 7L, xxhash64(id))' if hot else 'xxhash64(id)'} as key")
    got = shard_rows(rows, "key", 16).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 1003 and sizes.max() - sizes.min() <= 1 and len(sizes) == 16
    assert all(sorted(part) == list(range(len(part))) for _, part in got.groupby("shard")["slot"])
    assert shard_rows(rows.limit(0), "key", 16).count() == 0


def test_another_shard_moves_few_rows_when_there_is_slack(spark):
    rows = spark.range(4000).selectExpr("id", "xxhash64(id) as key")
    before, after = (shard_rows(rows, "key", n, slack=0.3).toPandas().set_index("id")["shard"] for n in (16, 17))
    assert (before != after.loc[before.index]).mean() < 0.2


def test_tokens_match_the_libraries(texts):
    import sentencepiece
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{MODEL}", "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert count_tokens(transducer(model), pa.array(texts)).tolist() == [len(pieces.encode(t or "")) for t in texts]

    with open(f"{folder}/{RANKS}", "rb") as file:
        ranks = file.read()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=_ranks(ranks), special_tokens={})
    lengths, ids = encode_texts(_automaton(ranks), pa.array(texts))
    expected = [library.encode_ordinary(t or "") for t in texts]
    assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [k for e in expected for k in e]

    text = b"internationally"
    piece = EditableEncoding(_automaton(ranks), text)
    for start, end, new in [(0, 0, b"re"), (4, 7, b""), (9, 9, b"tion"), (2, 3, b"the")]:
        text = text[:start] + new + text[end:]
        piece.replace(start, end, new)
        assert piece.ids() == library._core_bpe.encode_single_piece(text)


def test_crc_rule_for_held_out_documents(spark):
    from pulsewatch.llm.quality import held_out

    got = {r["doc_id"]: r["h"] for r in spark.range(50).toDF("doc_id").select("doc_id", held_out("doc_id").alias("h")).collect()}
    assert got == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in range(50)}
