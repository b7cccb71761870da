"""Stretches of words that repeat over and over, and texts without the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is at least 24 words and three periods long, and that no
neighbouring word extends.

Runs are read off a suffix automaton.  Its link tree knows, for every ending of
the words so far, where that ending occurred last.  Each further word gives all
of its endings a new last occurrence, as the access operation of a link-cut
tree recolours a path to the root.  An ending of length m that was last seen p
words earlier shows a repeat with period p over m + p words.  While the
following words continue it, it grows into a run.

Most texts repeat little.  Every word of a run belongs to 16 words in a row
that come again within a third of the run's length, so only stretches of such
words go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.words import mix, text_chunks, word_spans

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words in a row that must come again.  A run of n words has n - n/3 >= 16 words that do.
GRAM = 16
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most, and hashes of all runs and of the collapsed text.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256)``, one row for each row.  The run with the greatest
    length / period comes first, then the smaller start and period; these
    columns are null without any run.  Null texts count as empty ones; other
    columns are ignored.
    """
    found = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    # The quotient of equal fractions is the same double, so ties are found exactly.
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r.length / r.period, -r.start, -r.period, r.length.alias("length")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    start, period, length = -best["col2"], -best["col3"], best["length"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(text: str) -> Column:
    """Struct of ``runs`` (by start, then period; words numbered from 0) and the ``collapsed`` text.

    The collapsed text keeps the first period of each run and joins its words
    by one space.  Null texts have no runs and collapse to an empty text.
    """

    @F.arrow_udf(FOUND)
    def find(column: pa.Array) -> pa.Array:
        runs, texts = [], []
        for own, words in texts_with_runs(column):
            runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
            texts.append(b" ".join(words))
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays(
            [pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], names=["runs", "collapsed"]
        )

    return find(F.col(text).cast("string"))


def texts_with_runs(column: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], list[bytes]]]:
    """The runs of each text as (start, length, period), and the words that are left when they collapse."""
    for _, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        ids = _word_numbers(data, starts, ends)
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in repeating_stretches(ids, first):
            row = int(np.searchsorted(first, a, "right")) - 1
            place = a - int(first[row])
            runs.setdefault(row, []).extend((place + s, n, q) for s, n, q in word_runs(ids[a:b].tolist()))
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = data[a:b].tobytes().split()
            own = sorted(runs.get(row, ()))
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(kept).tolist()]
            yield own, words


def _word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word; equal words have the same one."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy()


def repeating_stretches(ids: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words (from, up to) that together hold every run.

    ``first`` has each text's first word, and the number of words at its end.
    """
    if len(ids) < LEAST_WORDS:
        return []
    grams = mix(ids.astype(np.uint64) + _MULTIPLIER)
    reach = 1
    while reach < GRAM:
        grams = grams[:-reach] * _MULTIPLIER + mix(grams[reach:] + np.uint64(reach))
        reach *= 2
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places = np.flatnonzero(row[: len(grams)] == row[GRAM - 1 :])
    keys = grams[places] ^ mix(row[places].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    here, there = places[order[:-1][again]], places[order[1:][again]]
    while len(here):
        both = np.concatenate([here, there])
        change = np.bincount(both, minlength=len(ids) + 1) - np.bincount(both + GRAM, minlength=len(ids) + 1)
        covered = np.cumsum(change[:-1]) > 0
        begins = covered.copy()
        begins[1:] &= ~covered[:-1] | (row[1:] != row[:-1])
        number = np.cumsum(begins) - 1
        lengths = np.bincount(number[covered])
        useful = (number[here] == number[there]) & (LEAST_PERIODS * (there - here) <= lengths[number[here]])
        useful &= lengths[number[here]] >= LEAST_WORDS
        if useful.all():
            begin = np.flatnonzero(begins)
            return list(zip(begin.tolist(), (begin + lengths).tolist()))
        here, there = here[useful], there[useful]
    return []


def word_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of one sequence as (start, length, period), in no order."""
    lengths, links, ends = _suffix_automaton(words)
    heads = _heavy_paths(lengths, links)
    # Per heavy path, its coloured segments from deep to shallow: length of the longest ending, and where it ended last.
    segments: dict[int, list[tuple[int, int]]] = {}
    runs: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        latest = -1
        while state:
            head, longest = heads[state], lengths[state]
            path = segments.setdefault(head, [])
            met = latest
            while path:
                length, before = path[-1]
                if before > latest:
                    # Shorter endings that were last seen at the same place belong to the same repeat.
                    met = max(met, before)
                    length, period = min(length, longest), now - before
                    if length >= (LEAST_PERIODS - 1) * period and length + period >= LEAST_WORDS:
                        runs[now - period - length + 1, period] = now
                if path[-1][0] > longest:
                    break
                path.pop()
            path.append((longest, now))
            latest = met
            state = links[head]
    return [(start, end - start + 1, period) for (start, period), end in runs.items()]


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest ending and suffix link of every state, and the state of every prefix; state 0 is the root."""
    lengths, links, steps, ends = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(lengths)
        lengths.append(lengths[last] + 1)
        steps.append({})
        links.append(0)
        while last >= 0 and word not in steps[last]:
            steps[last][word] = state
            last = links[last]
        if last >= 0:
            target = steps[last][word]
            if lengths[last] + 1 < lengths[target]:
                # The shorter endings of the target part from its longer ones.
                split = len(lengths)
                lengths.append(lengths[last] + 1)
                steps.append(steps[target].copy())
                links.append(links[target])
                links[target] = split
                while last >= 0 and steps[last].get(word) == target:
                    steps[last][word] = split
                    last = links[last]
                target = split
            links[state] = target
        ends.append(state)
        last = state
    return lengths, links, ends


def _heavy_paths(lengths: list[int], links: list[int]) -> list[int]:
    """The topmost state of each state's heavy path in the link tree; the root is on none."""
    order = np.argsort(lengths, kind="stable")[1:].tolist()
    sizes, heavy = [1] * len(lengths), [0] * len(lengths)
    for state in reversed(order):
        above = links[state]
        sizes[above] += sizes[state]
        if not heavy[above] or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    heads = list(range(len(lengths)))
    for state in order:
        above = links[state]
        if above and heavy[above] == state:
            heads[state] = heads[above]
    return heads
