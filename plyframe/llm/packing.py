"""Packing documents into training windows of a fixed number of tokens.

Windows are balanced by Karmarkar-Karp multiway differencing: the two partial
partitions with the largest imbalances are merged with their orders opposed, so
that the imbalances cancel, until one partition is left. Its windows hold nearly
equal numbers of tokens. If one exceeds the capacity all the same, the group is
partitioned again over one window more.

Documents are packed where they are read. Every task fills groups of windows
from its own rows, so no text or token crosses the network, and a task that is
run again after a loss packs the same rows the same way.
"""

from __future__ import annotations

import heapq
import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.bpe_transducer import byte_symbols
from plyframe.llm.tables import read_columns, tokenizer_file

#: Words whose ids a task remembers; beyond it, the memory starts afresh.
_REMEMBERED = 300_000


def balanced_windows(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item, by differencing; loads come out nearly equal."""
    loads: dict[int, np.ndarray] = {}
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for i, size in enumerate(sizes):
        loads[i] = np.zeros(windows, np.int64)
        loads[i][0] = size
    merges = []
    node = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = loads.pop(a) + loads.pop(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        joined = joined[order]
        loads[node] = joined - joined[-1]  # only the differences matter from here on
        merges.append((a, b, order, node))
        heapq.heappush(heap, (-int(loads[node][0]), node))
        node += 1
    places = {node - 1: np.arange(windows)}
    for a, b, order, node in reversed(merges):
        place = np.empty(windows, np.int64)
        place[order] = places.pop(node)
        places[a], places[b] = place, place[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def pack_items(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each item, none above ``capacity``. No item may exceed it."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = balanced_windows(sizes, windows)
        if not sizes or np.bincount(found, sizes).max() <= capacity:
            return found
        windows += 1


class _WordIds(dict):
    """Token ids of white-space-separated words, as little-endian unsigned 32-bit bytes.

    A word not met before is cut into its pre-tokens, which are remembered too: many words
    differ only in case or punctuation. Words beyond the Latin script go through the
    tokenizer's whole pipeline.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            stages = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(stages[0]["pattern"]["Regex"]).findall
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def piece(self, piece: str) -> bytes:
        shown = "".join([self.symbols[b] for b in piece.encode()])
        ids = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        self.known[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) > 40:
            return self.encode(word)
        if "<|" in word or max(word) >= "\u0250":
            ids = self.encode(word)
        else:
            ids = b"".join([self.known.get(p) or self.piece(p) for p in self.pieces(word.lower())])
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def encode_text(text: str, path: str) -> bytes:
    """Ids of a text under a vocabulary whose tokens never span or hold white space.

    Words are encoded apart and remembered, which gives the same ids as the whole text.
    """
    ids = _word_ids(path)
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
        return ids.encode(text)
    return b"".join(map(ids.__getitem__, text.split()))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1,
                   grain: int = 512, group_windows: int = 128, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces and pack them into windows.

    A document fills whole windows as long as it can. The rest is cut into pieces of at most
    ``grain`` ids, packed in groups of about ``group_windows`` windows.

    Returns one row per piece: the key, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (ids of
    the document with the closing one), ``sequence_id`` and ``offset`` in the window. A null
    text counts as empty and leaves the closing id alone; repeated rows are packed each.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        keys, waiting, held = [], [array("q") for _ in range(4)], 0

        def packed(keys: list, pieces: list[array], windows: np.ndarray) -> pd.DataFrame:
            start, length, crc, total = (np.array(x, np.int64) for x in pieces)
            order = np.argsort(windows, kind="stable")
            size, window = length[order], windows[order]
            before = np.cumsum(size) - size
            first = np.searchsorted(window, window)
            return pd.DataFrame({
                "key": pd.Series(keys, dtype=object).to_numpy()[order], "start": start[order],
                "length": size, "ids_crc32": crc[order], "doc_tokens": total[order],
                "sequence_id": sequence + window, "offset": before - before[first]})

        for frame in frames:
            whole_keys, whole = [], [array("q") for _ in range(4)]
            for doc, content in zip(frame["key"].tolist(), frame["text"], strict=True):
                ids = (encode_text(content, vocabulary) if isinstance(content, str) else b"") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    full = total - start >= capacity
                    length = capacity if full else min(grain, total - start)
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    (whole_keys if full else keys).append(doc)
                    for column, value in zip(whole if full else waiting,
                                             (start, length, crc, total), strict=True):
                        column.append(value)
                    start += length
                    held += 0 if full else length
                if held >= group_windows * capacity:
                    windows = pack_items(waiting[1].tolist(), capacity)
                    yield packed(keys, waiting, windows)
                    sequence += int(windows.max()) + 1
                    keys, waiting, held = [], [array("q") for _ in range(4)], 0
            if whole_keys:
                yield packed(whole_keys, whole, np.arange(len(whole_keys)))
                sequence += len(whole_keys)
        if keys:
            yield packed(keys, waiting, pack_items(waiting[1].tolist(), capacity))
        _word_ids.cache_clear()  # the process may serve other jobs next

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, start long, length long, ids_crc32 long, "
                                 "doc_tokens long, sequence_id long, offset long"
                            ).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into windows of 2048 tokens."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
