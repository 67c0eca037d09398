"""Token counts of whole texts under a byte-level BPE vocabulary.

Both halves of the tokenizer run as deterministic finite-state transducers:

1. One over characters cuts the text into pre-tokens (contractions, words,
   numbers, other runs, white space). The stream is processed in chunks at
   once: every chunk yields a map from each possible start state to its end
   state, the maps compose through a parallel prefix scan, and so each chunk
   learns the state it really starts in, however long the text is.
2. One over bytes, compiled from the merges, counts the tokens of the
   pre-tokens (``bpe_transducer``).

No token ids are made. Null texts count as empty, and empty texts have no token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.bpe_transducer import load_counter
from plyframe.llm.tables import read_columns, tokenizer_file

_CHUNK = 64
_BATCH_CHARS = 1 << 20

# Character classes. _RESET separates texts.
_LETTER, _NUMBER, _OTHER, _SPACE, _WHITE, _APOSTROPHE, _S, _R, _V, _L, _E, _RESET = range(12)
# States: what the current pre-token is made of so far.
(_WORD, _DIGITS, _SIGNS, _ONE_SPACE, _ONE_WHITE, _SPACES, _WHITES,
 _QUOTE, _QUOTE_R, _QUOTE_V, _QUOTE_L, _DONE) = range(12)
_HERE, _BEFORE = 1, 2  # a pre-token starts at this character; at the one before it

#: Unicode's White_Space characters.
_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0          "
                "      　")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, _OTHER, np.uint8)
    kinds = {"L": _LETTER, "N": _NUMBER}
    for code in range(0x110000):
        kind = kinds.get(unicodedata.category(chr(code))[0])
        if kind is not None:
            table[code] = kind
    table[[ord(c) for c in _WHITE_SPACE]] = _WHITE
    for chars, kind in ((" ", _SPACE), ("'", _APOSTROPHE), ("stmd", _S), ("r", _R), ("v", _V),
                        ("l", _L), ("e", _E)):
        table[[ord(c) for c in chars]] = kind
    return table


def _opened(kind: int) -> int:
    """The state after a pre-token's first character."""
    return {_NUMBER: _DIGITS, _OTHER: _SIGNS, _SPACE: _ONE_SPACE, _WHITE: _ONE_WHITE,
            _APOSTROPHE: _QUOTE, _RESET: _DONE}.get(kind, _WORD)


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and the starts that the transition marks."""
    plain = {_NUMBER: _DIGITS, _OTHER: _SIGNS, _APOSTROPHE: _SIGNS}.get(kind, _WORD)
    white = kind in (_SPACE, _WHITE)
    if kind == _RESET:
        return _DONE, _HERE | (_BEFORE if state in (_QUOTE_R, _QUOTE_V, _QUOTE_L) else 0)
    if state in (_ONE_SPACE, _ONE_WHITE, _SPACES, _WHITES):
        if white:
            return (_SPACES if kind == _SPACE else _WHITES), 0
        split = _BEFORE if state in (_SPACES, _WHITES) else 0
        if state in (_ONE_SPACE, _SPACES):  # the last space belongs to what follows
            return plain, split
        return _opened(kind), split | _HERE
    if state == _QUOTE:
        if kind in (_S, _R, _V, _L):
            return {_S: _DONE, _R: _QUOTE_R, _V: _QUOTE_V, _L: _QUOTE_L}[kind], 0
        state = _SIGNS
    if state in (_QUOTE_R, _QUOTE_V, _QUOTE_L):
        if kind == (_L if state == _QUOTE_L else _E):
            return _DONE, 0
        after, marks = _step(_WORD, kind)  # no contraction: the letter opens a word
        return after, marks | _BEFORE
    if state != _DONE and not white and plain == state:
        return state, 0
    return _opened(kind), _HERE


@lru_cache(maxsize=1)
def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks, at index ``class * 16 + state``."""
    after, marks = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for kind in range(12):
        for state in range(12):
            after[kind * 16 + state], marks[kind * 16 + state] = _step(state, kind)
    return after, marks


def pretoken_starts(kinds: np.ndarray) -> np.ndarray:
    """Flag the characters at which pre-tokens start, from the characters' classes."""
    after, marks = _transitions()
    n = len(kinds)
    chunks = -(-n // _CHUNK)
    cells = np.full(chunks * _CHUNK, _RESET * 16, np.uint8)
    cells[:n] = kinds << 4
    cells = np.ascontiguousarray(cells.reshape(chunks, _CHUNK).T)
    maps = np.tile(np.arange(12, dtype=np.uint8), (chunks, 1))
    for column in cells:
        maps = after[column[:, None] + maps]
    reach = 1
    while reach < chunks:  # prefix scan: each map absorbs the maps of all chunks before it
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.concatenate([[np.uint8(_DONE)], maps[:-1, _DONE]])
    found = np.empty_like(cells)
    for column, out in zip(cells, found, strict=True):
        at = column + state
        out[:] = marks[at]
        state = after[at]
    found = found.T.reshape(-1)
    starts = found[:n] & _HERE != 0
    starts[:-1] |= found[1:n] & _BEFORE != 0
    return starts


@lru_cache(maxsize=2)
def _special_tokens(path: str) -> tuple[str, ...]:
    with open(path, encoding="utf-8") as file:
        return tuple(t["content"] for t in json.load(file).get("added_tokens", []))


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """Tokens of each text. A special token's string inside a text counts as one token."""
    if not texts:
        return np.zeros(0, np.int64)
    # Every text ends in a separator and every special token is replaced by one. A separator is
    # one pre-token of one token, which is right for the special token and taken off at the end.
    separator = "\0"
    parts, cuts, ends, size = [], [], [], 0
    for text in texts:
        pieces = [text]
        for token in _special_tokens(path):
            pieces = [x for piece in pieces for x in piece.split(token)]
        for piece in pieces:
            parts.append(piece)
            size += len(piece) + 1
            cuts.append(size - 1)
        ends.append(size)
    joined = separator.join(parts) + separator
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode("utf-8"), np.uint8)
    kinds = _classes()[codes]
    kinds[cuts] = _RESET
    starts = np.flatnonzero(pretoken_starts(kinds))
    if len(data) == len(codes):
        at, doc_ends = starts, np.array(ends)
    else:
        heads = np.flatnonzero((data & 0xC0) != 0x80)  # the byte at which each character begins
        at, doc_ends = heads[starts], np.append(heads, len(data))[ends]
    opens = np.zeros(len(data), bool)
    opens[at] = True
    # Stretches of about 256 bytes, each from a pre-token's start to another's, none across texts.
    fresh = np.ones(len(at), bool)
    fresh[1:] = at[1:] >> 8 != at[:-1] >> 8
    fresh[np.searchsorted(at, doc_ends[:-1])] = True
    begin = at[fresh]
    counts = load_counter(path).count(data, begin, np.append(begin[1:], len(data)), opens)
    first = np.searchsorted(begin, np.concatenate([[0], doc_ends[:-1]]))
    return np.add.reduceat(counts, first) - 1


def _batches(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a million characters together; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _BATCH_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def token_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can open.
    Repeated rows stay repeated; a null key stays null.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            counts = [count_tokens(texts[i:j], vocabulary) for i, j in _batches(texts)]
            yield pd.DataFrame({"key": frame["key"], "n_bytes": frame["n_bytes"],
                                "n_tokens": np.concatenate(counts) if counts else []})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Token counts of every document, with a flag for those above ``limit`` tokens."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    counts = token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
