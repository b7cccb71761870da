"""The language model against a plain version that keeps every context apart."""

from collections import Counter
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pytest

from pulsewatch.llm import language_model as lm

SCHEMA = "doc_id long, text string, held_out boolean"


def ways(leaf: int):
    """Nodes and turns from the root of a tree of 256 leaves."""
    return [((1 << level) | (leaf >> (8 - level)), (leaf >> (7 - level)) & 1) for level in range(8)]


def plain_scores(texts: list[str], learned: int) -> list[float]:
    """Scores of ``texts`` after learning the first ``learned``, token by token."""
    (_, hashes, endings, first), = lm._tokens(pa.array(texts))
    docs = [[int(w) for w in hashes[a:b]] for a, b in zip(first[:-1], first[1:], strict=True)]
    ending = dict(zip(hashes.tolist(), endings.tolist(), strict=True))
    counts = Counter(w for doc in docs[:learned] for w in doc)
    order = sorted(counts, key=lambda w: (-counts[w], w - (1 << 64) if w >> 63 else w))
    own = {w: k for k, w in enumerate(order[: lm.OWN_CLASS])}

    def steps(doc):
        """Per token its decisions: (tree, leaf, contexts, rate)."""
        for k, word in enumerate(doc):
            back = [doc[k - j] if k >= j else None for j in (1, 2, 3)]
            group = own.get(word, ending[word])
            found = [(0, group, [("1", back[0]), ("12", *back[:2]), ("2", back[1]), ("3", back[2])], lm.CLASS_RATE)]
            if group >= lm.OWN_CLASS:
                found.append((group - lm.OWN_CLASS + 1, (word >> lm.CODE_BITS) & 255, [("1", back[0])], lm.WORD_RATE))
            yield word, found

    size = Counter()
    for word, n in counts.items():
        group = own.get(word, ending[word])
        size[0, group] += n + 1
        if group >= lm.OWN_CLASS:
            size[group - lm.OWN_CLASS + 1, (word >> lm.CODE_BITS) & 255] += n + 1
    # Every leaf has one place more; a shared class has those of all its leaves.
    leaf_size = np.ones((lm.TREES, 256))
    for place, n in size.items():
        leaf_size[place] += n
    leaf_size[0, lm.OWN_CLASS :] += 255
    bias = {}
    for tree in range(lm.TREES):
        mass = Counter()
        for leaf in range(256):
            for node, turn in ways(leaf):
                mass[node, turn] += leaf_size[tree, leaf]
        bias |= {(tree, node): log(mass[node, 1] / mass[node, 0]) for node in range(1, 256)}

    total, right = Counter(), Counter()
    for doc in docs[:learned]:
        for _, found in steps(doc):
            for tree, leaf, contexts, _ in found:
                for key in ((c, tree, node, turn) for c in contexts for node, turn in ways(leaf)):
                    total[key[:3]] += 1
                    right[key[:3]] += key[3]

    def weight(key):
        if key not in total:
            return 0.0
        n, seen = total[key], right[key]
        expected = n / (1 + exp(-bias[key[1:]]))
        return log((seen + 1) / (expected + 1) * (n - expected + 1) / (n - seen + 1))

    scores = []
    for doc in docs:
        score = 0.0
        for word, found in steps(doc):
            for tree, leaf, contexts, rate in found:
                for node, turn in ways(leaf):
                    odds = bias[tree, node] + rate * sum(weight((c, tree, node)) for c in contexts)
                    score -= log10(1 + exp(-odds if turn else odds))
            score += log10((counts[word] + 1) / leaf_size[tree, leaf])
        scores.append(score)
    return scores


def test_scores_equal_those_of_a_plain_model(spark, monkeypatch):
    # A table far larger than needed, so that hardly any contexts share weights.
    monkeypatch.setattr(lm, "CONTEXT_WEIGHTS", 1 << 14)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{min(int(k), 400)}" for k in rng.zipf(1.3, 30)) for _ in range(60)] + ["", "unseen words only"]
    rows = spark.createDataFrame([(k, t, k >= 50) for k, t in enumerate(texts)], SCHEMA)
    got = lm.score_documents(rows, lm.fit_language_model(rows.where("not held_out"))).collect()
    expected = plain_scores(texts, 50)
    assert len(got) == len(texts)
    for row in got:
        assert row["score"] == pytest.approx(expected[row["doc_id"]], rel=0.03, abs=0.1)


def test_nothing_to_learn_from_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b", True), (1, "a b", True), (2, None, True)], SCHEMA)
    model = lm.fit_language_model(rows.where("not held_out"))
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in lm.score_documents(rows, model).collect())
    assert got == [(1, 3, 0, 0.0), (1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert lm.score_documents(rows.limit(0), model).count() == 0


@pytest.mark.parametrize("parts", [1, 51, 1 << 14])
def test_distinct_questions_lead_back_to_all_that_were_asked(parts):
    rng = np.random.default_rng(parts)
    asked = (rng.integers(0, parts, 5000, np.uint64) << np.uint64(40)) | rng.integers(0, 1 << 40, 5000, np.uint64)
    asked = rng.choice(asked, 20_000)
    distinct, which = lm._distinct(asked)
    assert (distinct[which] == asked).all()
    assert len(distinct) == len(np.unique(asked))
    assert (np.diff((distinct >> np.uint64(40)).astype(np.int64)) >= 0).all()


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_words_are_found_among_sorted_hashes(size):
    rng = np.random.default_rng(size)
    hashes = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
    # Many that differ in their lowest bits only, and words below, between and above all.
    hashes = np.unique(np.concatenate([hashes, hashes[:1] + np.arange(20, dtype=np.uint64)]))
    words = np.concatenate([hashes, hashes + np.uint64(1), rng.integers(0, 1 << 64, 1000, np.uint64), np.array([0, 2**64 - 1], np.uint64)])
    expected = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    assert (lm._first_not_below(hashes, words) == expected).all()
