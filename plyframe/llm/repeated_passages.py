"""Removing passages that an earlier document already holds.

A window is ``min_words`` consecutive words of one document. A word is removed if
it is covered by a window that also starts in a document with a smaller key.

Looking every window of a corpus up would move many times the corpus. The search
therefore works level by level. Lengths double up to ``min_words`` (7 and 13 by
default), and at each level every window is represented by an anchor: the run of
that length inside it with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share one, so few anchors stand for all windows. Only
windows whose anchor is repeated in another document go on to the next level, at
which they are compared at twice the length, until the last level compares the
windows themselves.

Windows are compared by 64-bit hashes, without looking at their text again. Anchors
only exclude, so 48 bits do for them, and for telling apart one document's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyframe.llm.tables import read_columns, written
from plyframe.llm.words import WHITE, Words, batches, split_words, window_hashes

_SHORTEST = 7  # words of the first level's runs, at most
_SHARED = 16  # documents of a batch from which an anchor travels as one row
_NO_KEY = -1 << 63


def level_lengths(min_words: int) -> list[int]:
    """Run lengths from the first level to ``min_words``, each about twice the one before."""
    lengths = [min_words]
    while lengths[0] > _SHORTEST:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def window_anchors(words: np.ndarray, length: int, min_words: int) -> np.ndarray:
    """For each window of ``min_words`` word hashes, its smallest run hash of ``length`` words."""
    smallest = window_hashes(words, length)
    covered, span = 1, min_words - length + 1
    while covered < span:
        step = min(covered, span - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return smallest.view(np.int64) if length == min_words else _short(smallest)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(16)).view(np.int64)


def _window_ranges(words: Words, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Per text with a window: its index and the range of its windows' first words."""
    first = words.first
    for i in np.flatnonzero(words.counts >= min_words):
        yield int(i), int(first[i]), int(first[i + 1]) - min_words + 1


def _held(anchors: np.ndarray, repeated: np.ndarray | None) -> np.ndarray:
    return np.isin(anchors, repeated) if repeated is not None else np.zeros(len(anchors), bool)


def _anchors_at(docs: DataFrame, length: int, before: int | None, min_words: int) -> DataFrame:
    """Rows (key, hash, others) of the anchors at one level, of windows that passed the level before.

    Anchors that many documents of a batch share, such as those of a notice on every page, travel
    as one row, with the smallest key and the ``others``, so that no hash has many rows.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["key"] != _NO_KEY]
            if before is not None:
                frame = frame[frame["hashes"].notna()]
            texts, keys = frame["text"].tolist(), frame["key"].to_numpy()
            for start, end in batches(texts):
                words = split_words(texts[start:end], WHITE)
                hashes = words.hashes()
                if len(hashes) < min_words:
                    continue
                anchors = window_anchors(hashes, length, min_words)
                keep = np.zeros(len(anchors), bool)
                passed = window_anchors(hashes, before, min_words) if before else None
                for i, low, high in _window_ranges(words, min_words):
                    keep[low:high] = True if before is None else _held(
                        passed[low:high], frame["hashes"].iat[start + i])
                text_of = words.text_of()[:len(anchors)][keep]
                anchors = anchors[keep]
                if not len(anchors):
                    continue
                new = np.ones(len(anchors), bool)  # neighbours mostly share their anchor
                new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1])
                yield _gathered(keys[start:end][text_of[new]], anchors[new])

    keyed = docs.withColumn("key", F.coalesce("key", F.lit(_NO_KEY)))
    return keyed.mapInPandas(run, "key long, hash long, others array<long>")


def _gathered(keys: np.ndarray, hashes: np.ndarray) -> pd.DataFrame:
    """One row per key and hash, or per hash alone where it has ``_SHARED`` rows or more."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(first, len(ordered)))
    alone = order[np.repeat(size < _SHARED, size)]
    shared = [(at, np.unique(keys[order[at:at + n]])) for at, n in
              zip(first[size >= _SHARED].tolist(), size[size >= _SHARED].tolist(), strict=True)]
    others = np.empty(len(alone) + len(shared), object)
    for i, (_, group) in enumerate(shared, len(alone)):
        others[i] = group[1:]
    return pd.DataFrame({
        "key": np.concatenate([keys[alone], np.array([g[0] for _, g in shared], np.int64)]),
        "hash": np.concatenate([hashes[alone], ordered[[at for at, _ in shared]]]), "others": others})


def _each_key(rows: DataFrame, *more: str) -> DataFrame:
    """(key, hash) and the columns ``more`` for every key of gathered rows."""
    return rows.select(F.explode(F.when(F.col("others").isNull(), F.array("key"))
                                 .otherwise(F.concat(F.array("key"), "others"))).alias("key"), "hash", *more)


def removable_windows(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Per key with any: short hashes of its windows that also start under a smaller key.

    ``docs`` has the columns ``key`` (long) and ``text``. Each level is written, so that what was
    shuffled for it is not needed, and can be deleted, while the next one runs.
    """
    *levels, last = level_lengths(min_words)
    found, before, same = docs, None, Window.partitionBy("hash")
    for length in levels:
        documents = F.sum(F.coalesce(F.array_size("others"), F.lit(0)) + 1).over(same)
        repeated = _anchors_at(found, length, before, min_words).withColumn("n", documents).where("n > 1")
        passed = written(_each_key(repeated).groupBy("key").agg(F.collect_set("hash").alias("hashes")))
        found, before = docs.join(passed, "key", "left"), length
    windows = _anchors_at(found, last, before, min_words).withColumn("first", F.min("key").over(same))
    later = _each_key(windows.where("key > first or others is not null"), "first").where("key > first")
    return written(later.select("key", F.shiftrightunsigned("hash", 16).alias("hash"))
                   .groupBy("key").agg(F.collect_set("hash").alias("hashes")))


def without_repeats(docs: DataFrame, min_words: int = 13, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` with its words counted and the repeated ones taken out.

    Adds ``n_words``, ``n_removed`` and ``kept``: the remaining words joined by one space, or the
    text as it was if none was removed. Words are runs of anything but ASCII white space. A null
    text has no words and stays null. Rows with equal keys do not count as repeats of each other,
    and a row without a key keeps all its words.
    """
    def run(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text_column, hash_column in columns:
            texts, repeated = text_column.tolist(), hash_column.tolist()
            counts, removed, kept = [], [], list(texts)
            for start, end in batches(texts):
                words = split_words(texts[start:end], WHITE)
                counts.append(words.counts)
                taken = np.zeros(end - start, np.int64)
                hashed = [i for i in range(start, end) if repeated[i] is not None]
                hashes = _short(window_hashes(words.hashes(), min_words)) if hashed else None
                for i in hashed:
                    low, high = words.first[i - start], words.first[i - start + 1]
                    hit = np.flatnonzero(_held(hashes[low:max(low, high - min_words + 1)], repeated[i]))
                    edges = np.zeros(high - low + 1, np.int64)
                    np.add.at(edges, hit, 1)
                    np.add.at(edges, hit + min_words, -1)
                    free = np.cumsum(edges[:-1]) == 0
                    taken[i - start] = len(free) - free.sum()
                    if taken[i - start]:
                        kept[i] = b" ".join([words.raw[a:b] for a, b in zip(
                            words.start[low:high][free].tolist(), words.end[low:high][free].tolist(),
                            strict=True)]).decode()
                removed.append(taken)
            yield pd.DataFrame({"n_words": np.concatenate([*counts, np.zeros(0, np.int64)]),
                                "n_removed": np.concatenate([*removed, np.zeros(0, np.int64)]),
                                "kept": kept})

    others = [F.col(c).alias(f"_own_{c}") for c in docs.columns if c not in (key, text)]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *others)
    found = rows.join(removable_windows(rows.select("key", "text"), min_words), "key", "left")
    clean = F.pandas_udf(run, "n_words long, n_removed long, kept string")
    own = [F.col({key: "key", text: "text"}.get(c, f"_own_{c}")).alias(c) for c in docs.columns
           if c not in ("n_words", "n_removed", "kept")]
    return found.withColumn("_clean", clean("text", "hashes")).select(*own, "_clean.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of 13 words and more in every document, with a digest of what is left."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed",
                                        F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
