"""Finding licence notices: an exact set-similarity join of text blocks with templates.

A block is a run of consecutive words as long as the template. It matches if it
holds at least ``threshold`` of the template's distinct words. Comparing every block
with every template is avoided by three filters, none of which loses a match:

* prefix: the template's words are ordered by how often they occur in the whole
  corpus, rarest first. With ``k`` words of which ``need`` must be present, a matching
  block holds one of the first ``k - need + 1``.
* length: a text of fewer than ``need`` words cannot match.
* position: a block that is first met at its ``i``-th rarest word lacks the ``i`` rarer
  ones, which bounds what it can hold; and only blocks that reach that word are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.tables import read_columns
from plyframe.llm.words import SIGNS, batches, split_words


class Template(NamedTuple):
    """A notice to look for. A phrase is short and is also reported wherever it stands verbatim."""

    label: str
    text: str
    phrase: bool = False


#: Phrases that name a licence, and longer notices. Words are in lower case, without signs.
TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
                    "this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
                    "are permitted provided that the following conditions are met"),
    Template("gpl", "this work is licensed under the gnu general public license version 3"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

_MATCHES = "labels array<string>, starts array<long>, verbatim array<boolean>, shares array<double>"


def _hashes(words: list[str]) -> np.ndarray:
    return split_words([" ".join(words)], SIGNS).hashes()


def word_frequencies(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, int]:
    """How often each of the given words occurs in all texts."""
    known = _hashes(words)
    order = np.argsort(known)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(words), np.int64)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in batches(texts):
                found = split_words(texts[start:end], SIGNS, lower=True).hashes()
                at = np.searchsorted(known[order], found).clip(max=len(words) - 1)
                counts += np.bincount(order[at[known[order][at] == found]], minlength=len(words))
        yield pd.DataFrame({"word": range(len(words)), "n": counts})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(run, "word int, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {w: 0 for w in words} | {words[r["word"]]: r["n"] for r in rows}


class _Finder:
    """The templates with their words numbered from the rarest to the most frequent."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[str, int], threshold: float):
        words = sorted(frequency, key=lambda w: (frequency[w], w))
        rank = {w: i for i, w in enumerate(words)}
        hashes = _hashes(words)
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]
        self.templates = []
        for template in templates:
            sequence = [rank[w] for w in template.text.split()]
            distinct = sorted(set(sequence))
            need = math.ceil(threshold * len(distinct) - 1e-9)
            self.templates.append((template, sequence, distinct, need, distinct[:len(distinct) - need + 1]))
        self.prefixes = np.unique([r for t in self.templates for r in t[4]])

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words of no template."""
        at = np.searchsorted(self.known, hashes).clip(max=len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.order[at], -1)

    def matches(self, ranks: np.ndarray, hits: np.ndarray) -> list[tuple[str, int, bool, float]]:
        """(label, first word, verbatim, share) of the blocks of one text, by first word.

        ``hits`` are the positions of words in any template's prefix. For each of them the
        fullest block that holds it is reported, and every place of a phrase.
        """
        found = set()
        for template, sequence, distinct, need, prefix in self.templates:
            size, members = len(sequence), set(distinct)
            if len(ranks) < need:
                continue
            for at in hits[np.isin(ranks[hits], prefix)].tolist():
                if len(distinct) - prefix.index(ranks[at]) < need:
                    continue
                low = max(0, at - size + 1)
                near = ranks[low:at + size].tolist()
                starts = range(max(1, min(at - low + 1, len(near) - size + 1)))
                shares = [len(members.intersection(near[s:s + size])) for s in starts]
                best = max(shares)
                if best >= need:
                    exact = [s for s in starts if near[s:s + size] == sequence]
                    for s in exact if exact else [shares.index(best)]:
                        found.add((template.label, low + s, bool(exact) and template.phrase,
                                   best / len(distinct)))
        return sorted(found, key=lambda m: (m[1], m[0], not m[2], m[3]))


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = 0.9,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_words`` and all matching blocks of its whole text.

    The blocks come as arrays of equal length, ordered by first word: ``labels``, ``starts`` (first
    word, from 0), ``verbatim`` (a phrase word for word) and ``shares`` (of the template's words).
    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A null
    text has no words.
    """
    words = sorted({w for t in templates for w in t.text.split()})
    finder = _Finder(templates, word_frequencies(docs, words, text), threshold)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            counts, rows = [], [([], [], [], [])] * len(texts)
            for start, end in batches(texts):
                split = split_words(texts[start:end], SIGNS, lower=True)
                counts.append(split.counts)
                ranks = finder.ranks(split.hashes())
                hits = np.flatnonzero(np.isin(ranks, finder.prefixes))
                bounds = np.searchsorted(hits, split.first)
                for i in np.flatnonzero(np.diff(bounds)):
                    low = split.first[i]
                    found = finder.matches(ranks[low:split.first[i + 1]],
                                           hits[bounds[i]:bounds[i + 1]] - low)
                    if found:
                        rows[start + i] = tuple(map(list, zip(*found, strict=True)))
            if texts:
                out = pd.DataFrame(rows, columns=["labels", "starts", "verbatim", "shares"])
                out.insert(0, "key", frame["key"].to_numpy())
                out.insert(1, "n_words", np.concatenate(counts))
                yield out

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, n_words long, {_MATCHES}").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names, and where it names them word for word."""
    found = find_notices(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
    places = F.filter(F.arrays_zip("labels", "starts", "verbatim"), lambda m: m["verbatim"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("_places", places).select(
        "doc_id", "n_words", F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places.starts").alias("first_word"), F.array_max("_places.starts").alias("last_word"),
        joined(F.col("_places.labels")).alias("base_labels"), joined(F.col("labels")).alias("labels"),
        F.coalesce(F.array_max("shares"), F.lit(0.0)).alias("score"))
