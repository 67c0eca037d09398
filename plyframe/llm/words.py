"""Words of many texts at once, as arrays: where they stand and what they hash to.

Texts are handled as UTF-8 bytes, in frames of a few million bytes. A word is a
maximal run of word bytes, and a word's hash depends on its bytes alone, so equal
words have equal hashes in every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd multipliers of the polynomial hashes modulo 2^64.
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))

#: Bytes that belong to no word when words are runs of non-white-space.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that belong to no word when words are runs of ASCII letters, digits and non-ASCII.
SIGNS = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
#: ASCII letters in lower case, all other bytes as they are.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


@dataclass
class Words:
    """The words of a list of texts, in order."""

    raw: bytes          # all bytes
    data: np.ndarray    # the same as an array
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # index of each text's first word, and at the end the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        values = _BYTE_VALUE[self.data]
        values *= _powers(_BYTE_BASE, len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        del values  # these arrays hold eight times the text
        back = _powers(_inverse(_BYTE_BASE), len(self.data) + 1)
        return mixed((sums[self.end] - sums[self.start]) * back[self.start])


def split_words(texts: list[str | None], between: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts; ``between`` flags the bytes that separate them. Null has none."""
    parts = [t.encode() if isinstance(t, str) else b"" for t in texts]
    joined = b" ".join(parts) + b" "
    if lower:
        joined = joined.translate(LOWER)
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~between[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    return Words(joined, data, start, end, np.searchsorted(start, bounds))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes; run i starts at word i.

    Runs may cross from one text into the next; callers leave those out.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, len(words)), out=sums[1:])
    back = _powers(_inverse(_WORD_BASE), len(words) - length + 1)
    return mixed((sums[length:] - sums[:-length]) * back)


def batches(texts: list[str | None], limit: int = 2_000_000) -> list[tuple[int, int]]:
    """Ranges of texts of about ``limit`` characters together; a longer text stands alone."""
    out, start, size = [], 0, 0
    for i, text in enumerate(texts):
        length = len(text) if isinstance(text, str) else 0
        if size and size + length > limit:
            out.append((start, i))
            start, size = i, 0
        size += length
    return [*out, (start, len(texts))] if start < len(texts) else out
