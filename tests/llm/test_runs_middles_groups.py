"""Run detection, fill-in-middle texts and vector groups against plain versions of the same definitions."""

import hashlib
import random
import re

import numpy as np
import pytest

from pulsewatch.llm import fill_in_middle, periodic_runs, vector_groups

DOCS = "doc_id long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words):
    """Every stretch with its smallest period, by trying all periods."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            if j > i and length >= max(24, 3 * q) and all(stretch[d:] != stretch[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = max(i + 1, j)
    return sorted(found)


def repeating_texts():
    """Invented texts with blocks of words that come up to six times in a row."""
    rng = random.Random(4)
    for _ in range(150):
        kinds, words = rng.choice([1, 2, 3, 6, 40]), []
        while len(words) < 120:
            block = [rng.choice("aAbé") + str(rng.randrange(kinds)) for _ in range(rng.randint(1, 20))]
            words += block * rng.choice([1, 1, 2, 3, 6]) + block[: rng.randint(0, len(block))]
        yield words


def test_runs_equal_a_search_over_all_periods(spark):
    texts = dict(enumerate(repeating_texts()))
    rows = [(i, ("\t " if i % 2 else " ").join(words) + " \n" * (i % 3)) for i, words in texts.items()]
    got = {r["doc_id"]: r for r in periodic_runs.run_digests(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(r["n_runs"] for r in got.values()) > 100
    for i, words in texts.items():
        runs = plain_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i]["n_runs"] == len(runs)
        assert got[i]["runs_sha256"] == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert got[i]["collapsed_sha256"] == sha(" ".join(w for k, w in enumerate(words) if k not in gone))
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (got[i]["start"], got[i]["length"], got[i]["period"]) == best
        assert got[i]["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)


def test_runs_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\x0b ", "x"), (4, "na " * 200_000, "x"), (4, "na " * 200_000, "x"),
            (None, "one two", "x"), (5, " ".join(map(str, range(300_000))), "x")]
    docs = spark.createDataFrame(rows, f"{DOCS}, runs string")
    got = [(r["doc_id"], r["n_runs"], r["length"], r["collapsed_sha256"]) for r in periodic_runs.run_digests(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 0, None, sha("")), (2, 0, None, sha("")), (3, 0, None, sha("")), (4, 1, 200_000, sha("na")),
        (4, 1, 200_000, sha("na")), (None, 0, None, sha("one two")), (5, 0, None, sha(" ".join(map(str, range(300_000))))),
    ], key=str)
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []


def plain_middle(doc_id, text):
    """Form and output by the definition, on a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_the_definition_and_restore(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(["word", "é", " ", "\n", "<", "S>", "漢", "😀", "x1"]) for _ in range(rng.randint(0, 60))))
            for i in range(300)]
    # Longer than one piece, and with a marker of its own.
    rows += [(1000 + i, "ab, " * 30_000 + str(i)) for i in range(4)] + [(2000, "a <M> b"), (2001, "")]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {r["doc_id"]: r for r in fill_in_middle.middle_texts(docs).collect()}
    digests = {r["doc_id"]: r for r in fill_in_middle.middle_digests(docs).collect()}
    assert len(texts) == len(digests) == len(rows)
    assert {r["form"] for r in texts.values()} == {"plain", "psm", "spm"}
    for doc_id, text in rows:
        n, form, output = plain_middle(doc_id, text)
        assert (texts[doc_id]["n"], texts[doc_id]["form"], texts[doc_id]["text"]) == (n, form, output)
        assert fill_in_middle.restored_text(output, form) == text
        assert (digests[doc_id]["output_sha256"], digests[doc_id]["restored_sha256"]) == (sha(output), sha(text))


def test_middles_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 5), (7, "a b", 5), (7, "a b", 5), (7, "c", 5)], f"{DOCS}, n int")
    got = [(r["doc_id"], r["n"], r["restored_sha256"]) for r in fill_in_middle.middle_digests(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 0, sha("")), (None, 3, sha("a b")), (7, 3, sha("a b")), (7, 3, sha("a b")), (7, 1, sha("c"))], key=str
    )
    assert fill_in_middle.middle_digests(docs.limit(0)).collect() == []


def plain_groups(rows):
    """Links and components from all pairs."""
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and label == other and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("cell_rows", [16, 2048])
def test_vector_groups_equal_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.normal(size=(60, 16)):
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), centre + rng.normal(size=16) * 0.13, int(rng.integers(2))))
    rows += [(len(rows) + k, rows[0][1] * 2.0**k, rows[0][2]) for k in range(3)] + [(900 + k, rows[5][1], 1) for k in range(40)]
    table = spark.createDataFrame([(i, v.tolist(), label) for i, v, label in rows], "vec_id long, embedding array<double>, label int")
    # In 16 dimensions differences often point towards a border, so vectors look over it as far as links can reach.
    got = vector_groups.group_vectors(table, reach=1.0, cell_rows=cell_rows).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == plain_groups(rows)


def test_usual_reach_finds_nearly_all_links(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 64))
    near = base + rng.normal(size=base.shape) * 0.15
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([base, near]))]
    both = np.einsum("ij,ij->i", base, near) / np.linalg.norm(base, axis=1) / np.linalg.norm(near, axis=1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_groups.group_vectors(table, cell_rows=32).selectExpr("sum(n_links)").first()[0]
    assert 0.995 * 2 * (both >= 0.98).sum() <= found <= 2 * (both >= 0.98).sum()


def test_vectors_that_cannot_be_compared(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1),
            (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0, 0.0], 1), (9, [1.0, 0.0], 2), (None, [1.0, 0.0], 1), (10, [], 1), (2, [2.0, 0.0], 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, label int, copies int")
    got = sorted((tuple(r) for r in vector_groups.group_vectors(table).collect()), key=str)
    linked = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 0, None, True)]
    assert got == sorted([*linked, *((k, 0, k, True) for k in range(3, 11))], key=str)
    assert vector_groups.group_vectors(table.limit(0)).collect() == []
