"""Byte-pair-encoding vocabularies compiled to a deterministic transducer.

The transducer reads the bytes of one pre-token and annotates every transition
with the change in the number of tokens: +1 when the byte opens a token, 0 when
it extends the last one, negative when it merges tokens that were apart. The
annotations of a run sum to the pre-token's token count.

It rests on a property of BPE: the encoding of a prefix ends in exactly one
vocabulary token whose left neighbour (the last token of the shorter prefix) it
can stand next to. What a state has to remember is therefore finite: for each
suffix of the input that can still grow into a token, where that suffix stands
in the vocabulary's trie, the last token before it, and how many tokens the
prefix before it holds relative to the whole. States are built when a text
first reaches them and shared by all later texts of the process.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

_OPEN = -1  # left neighbour of the first token of a pre-token

#: States kept between calls, about 1 KB each. Ordinary text of several languages needs fewer.
MAX_STATES = 160_000


def byte_symbols() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabulary files use, with their bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """The transducer of one vocabulary: ``merges`` in rank order, as pairs of byte strings."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = [None] * 256
        ids = {bytes([b]): b for b in range(256)}
        for left, right in merges:
            pair = ids[left], ids[right]
            made = ids.setdefault(left + right, len(self.parts))
            if made == len(self.parts):
                self.parts.append(pair)
            self.rank.setdefault(pair, made)
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [_OPEN]
        for token, i in ids.items():
            node = 0
            for b in token:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token_at.append(_OPEN)
                node = self.children[node][b]
            self.token_at[node] = i
        self._forget()

    def _forget(self) -> None:
        """Start over with no states; they are built again as texts need them."""
        self.fits: dict[tuple[int, int], bool] = {}
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        # 0 stands for a transition not built yet. Rows take memory once written.
        self.table = np.zeros((MAX_STATES + MAX_STATES // 2, 256), np.int32)
        self.start = self._state(((0, _OPEN, 0),))

    def _state(self, entries: tuple) -> int:
        known = self.number.get(entries)
        if known is None:
            known = self.number[entries] = len(self.states)
            self.states.append(entries)
            if known >= len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        return known

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side.

        It does not if some merge across their border comes before the merges
        that built the tokens up to there, so both are taken apart from the
        latest merge backwards and each pair at the border is tested.
        """
        if left == _OPEN:
            return True
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        before = len(self.parts)  # merges of this rank or later are already undone
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < before:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self.parts[left][1]
            else:  # equal ranks merge from the left: the right token is undone first
                before, right = right + 1, self.parts[right][0]

    def _extend(self, state: int, byte: int) -> int:
        """Build the transition of ``state`` on ``byte``; return its table cell."""
        grown, last, change = [], None, 0
        for node, before, relative in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token_at[child]
            if last is None and token != _OPEN and self._adjacent(before, token):
                last, change = token, relative + 1
            if self.children[child]:
                grown.append((child, before, relative))
        entries = (*((n, t, r - change) for n, t, r in grown), (0, last, 0))
        cell = self._state(entries) << 7 | change + 64
        self.table[state, byte] = cell
        return cell

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              opens: np.ndarray) -> np.ndarray:
        """Tokens in each stretch ``data[starts:ends]`` of whole pre-tokens.

        ``opens`` marks the bytes at which a pre-token begins. All stretches
        advance together, one byte at a time.
        """
        if len(self.states) > MAX_STATES:
            self._forget()
        order = np.argsort(starts - ends, kind="stable")
        at, length = starts[order], (ends - starts)[order]
        state = np.full(len(at), self.start, np.int64)
        total = np.zeros(len(at), np.int64)
        running = len(at) - np.searchsorted(length[::-1], np.arange(length[0] if len(at) else 0),
                                            side="right")
        for step, live in enumerate(running):
            here = at[:live] + step
            byte = data[here]
            now = np.where(opens[here], self.start, state[:live])
            cell = self.table[now, byte]
            missing = np.flatnonzero(cell == 0)
            if len(missing):
                for pair in np.unique(now[missing] << 8 | byte[missing]).tolist():
                    self._extend(pair >> 8, pair & 255)
                cell = self.table[now, byte]
            state[:live] = cell >> 7
            total[:live] += (cell & 127) - 64
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """Compile the byte-level BPE vocabulary file at ``path``, once per process."""
    with open(path, encoding="utf-8") as file:
        merges = json.load(file)["model"]["merges"]
    symbols = byte_symbols()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
    return TokenCounter([tuple(bytes(symbols[c] for c in part) for part in pair) for pair in pairs])
