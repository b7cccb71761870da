"""Byte-pair encoding as a deterministic automaton over UTF-8 bytes.

The tokens of a text's prefix are the tokens of some shorter prefix plus one
last token, and that last token is unique.  To find it for the next prefix,
only those earlier places matter from which a longer token may still reach
over the present end, with the last token at each of them.  That is a finite
state.  States are compiled when a text first needs them, and kept in a dense
table, so a run is one table lookup per byte, for many pieces of text at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from struct import pack, unpack

import numpy as np

NOTHING = -1
START = 0
#: The table holds up to 1 KB a state; beyond this many it is emptied and compiled anew.
MAX_STATES = 240_000
BLOCK = 192


class BpeAutomaton:
    """Runs byte-pair encoding for a vocabulary.

    ``ranks`` maps token bytes to merge priority, lowest first.  With
    ``characters``, merging starts from characters instead of bytes, and
    characters outside the vocabulary count as one token for each byte.
    """

    def __init__(self, ranks: Mapping[bytes, float], characters: bool = False):
        self.characters = characters
        self.ranks = dict(ranks)
        self.tokens = list(ranks)
        self.number = {token: k for k, token in enumerate(self.tokens)}
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)
        beginnings = {token[:k] for token in self.tokens for k in range(1, len(token))}
        self.beginnings = [b"", *sorted(beginnings)]
        self.beginning = {text: k for k, text in enumerate(self.beginnings)}
        self._fits: dict[tuple[int, int], bool] = {}
        self._split: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._clear()

    def _clear(self) -> None:
        #: Next state and tokens gained, as state * 256 + gain + 128; -1: not compiled yet.
        self.table = np.full((1024, 64), -1, np.int32)
        #: Column of each byte that texts have had so far, and back.
        self.column = np.full(256, -1, np.int64)
        self.bytes: list[int] = []
        self.last = np.full(1024, NOTHING, np.int64)
        self.states: list[bytes] = []
        self._index: dict[bytes, int] = {}
        self._state([0, NOTHING, 0], b"")

    def _state(self, live: list[int], partial: bytes) -> int:
        """The number of a state.

        ``live`` has three numbers for each earlier place that matters, and
        for the present one at its end: the beginning of a token that follows
        the place, the last token there, and its token count less ours.
        They are packed, as there are many states.
        """
        key = pack(f"{len(live)}i", *live) + partial + bytes([len(partial)])
        state = self._index.setdefault(key, len(self.states))
        if state == len(self.states):
            if state == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.last = np.concatenate([self.last, np.full_like(self.last, NOTHING)])
            self.states.append(key)
            self.last[state] = live[-2]
        return state

    def _columns(self, data: np.ndarray) -> np.ndarray:
        """The table column of each byte."""
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0)).tolist():
            self.column[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, self.table.shape[1])), constant_values=-1)
            return self._columns(data)
        return self.column[data]

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that the last merge of ``token`` joined; none for a single byte or character."""
        if token not in self._split:
            parts = [c.encode() for c in token.decode()] if self.characters else [bytes([byte]) for byte in token]
            while len(parts) > 2:
                k = min(range(len(parts) - 1), key=lambda k: self.ranks.get(parts[k] + parts[k + 1], np.inf))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._split[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._split[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: encoding both together gives these two tokens.

        Merges run in the order of their ranks.  Undoing the latest one on
        either side shows the two tokens that met at the border before it; if
        those would have merged sooner, the border could not have lasted.
        """
        if left == NOTHING:
            return True
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > 2_000_000:
                self._fits.clear()
            known = self._fits[left, right] = self._border_lasts(self.tokens[left], self.tokens[right])
        return known

    def _border_lasts(self, a: bytes, b: bytes) -> bool:
        ranks = self.ranks
        if a + b in ranks:
            return False
        while True:
            halves_a, halves_b = self._halves(a), self._halves(b)
            if halves_a is None and halves_b is None:
                return True
            if halves_b is None or (halves_a is not None and ranks[a] > ranks[b]):
                until, a = ranks[a], halves_a[1]
                if ranks.get(a + b, np.inf) < until:
                    return False
            else:
                until, b = ranks[b], halves_b[0]
                # Of equal pairs the left one merges first, and this one lies left.
                if ranks.get(a + b, np.inf) <= until:
                    return False

    def _compile(self, state: int, column: int) -> None:
        key = self.states[state]
        size = len(key) - 1 - key[-1]
        live, atom = unpack(f"{size // 4}i", key[:size]), key[size:-1] + bytes([self.bytes[column]])
        if self.characters and len(atom) < _character_length(atom[0]):
            target = self._state(live, atom)
            self.table[state, column] = target * 256 + 128
            return
        gained = last = None
        longer: list[int] = []
        for k in range(0, len(live), 3):
            token = self.beginnings[live[k]] + atom
            if gained is None and (number := self.number.get(token)) is not None and self.fits(live[k + 1], number):
                gained, last = live[k + 2] + 1, number
            if (begun := self.beginning.get(token)) is not None:
                longer += (begun, live[k + 1], live[k + 2])
        if gained is None:  # a character outside the vocabulary
            gained, last, longer = len(atom), NOTHING, []
        for k in range(2, len(longer), 3):
            longer[k] -= gained
        target = self._state([*longer, 0, last, 0], b"")
        self.table[state, column] = target * 256 + gained + 128

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte the last token of the prefix ending there, and the tokens it adds.

        Each span from ``starts`` to ``ends`` is encoded by itself.  Long spans
        are cut into blocks that run side by side, at first as if each began a
        span; a block whose true entry state turns out to be another one runs
        again, until the exit of each block is the entry of the next.
        """
        if len(self.states) > MAX_STATES:
            self._clear()
        columns = self._columns(data)
        blocks = -(-(ends - starts) // BLOCK)
        of = np.repeat(np.arange(len(starts)), blocks)
        k = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = starts[of] + k * BLOCK
        length = np.minimum(ends[of] - begin, BLOCK)
        entry = np.full(len(begin), START)
        exits = np.zeros(len(begin), np.int64)
        state_at, gain = np.zeros(len(data), np.int64), np.zeros(len(data), np.int16)
        todo = np.argsort(-length, kind="stable")
        follow = np.flatnonzero(k > 0)
        while len(todo):
            state, at = entry[todo], begin[todo]
            sizes = -length[todo]
            for step in range(int(-sizes[0])):
                n = int(np.searchsorted(sizes, -step, "left"))
                place = at[:n] + step
                column = columns[place]
                moved = self.table[state[:n], column]
                if (missing := np.flatnonzero(moved < 0)).size:
                    for pair in np.unique(state[missing] * 256 + column[missing]).tolist():
                        self._compile(pair >> 8, pair & 255)
                    moved[missing] = self.table[state[missing], column[missing]]
                state[:n] = moved >> 8
                state_at[place] = state[:n]
                gain[place] = (moved & 255) - 128
            exits[todo] = state
            wrong = follow[entry[follow] != exits[follow - 1]]
            entry[wrong] = exits[wrong - 1]
            todo = wrong[np.argsort(-length[wrong], kind="stable")]
        return self.last[state_at], gain


def _character_length(first: int) -> int:
    """Bytes of a UTF-8 character by its first byte."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
