"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur in a sample of a
language. The better a language fits, the longer its phrases and the fewer a text
needs per letter, which estimates the cross-entropy of the text under that sample.
The language with the fewest phrases wins.

Each sample is indexed by a suffix automaton, in which a phrase ends where no
transition leads on. The automata are small, built once in every task and freed at its end.
All segments of a batch of texts are parsed side by side, one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.learning import held_out, sampled_keys
from plyframe.llm.tables import read_columns
from plyframe.llm.words import batches

UNDETERMINED = "und"
_SEGMENT = 512
_GAP, _UNKNOWN = 1, 2  # symbols: between words; a letter that no sample holds


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; 0 is the root."""
    after: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        state = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = after[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(after)
                after.append(dict(after[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and after[at].get(symbol) == target:
                    after[at][symbol] = copy
                    at = link[at]
        last = state
    return after


class CrossParser:
    """Counts the phrases of texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})[:200]
        code = {c: i + 3 for i, c in enumerate(letters)}
        self.symbol = np.full(0x110000, _GAP, np.uint8)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                self.symbol[point] = code.get(char.lower(), _UNKNOWN)
        self.tables = [self._table(samples[name], len(letters) + 3) for name in self.languages]

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols, with one gap wherever anything else stands between them."""
        found = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = found != _GAP
        keep[1:] |= found[:-1] != _GAP
        return found[keep]

    def _table(self, sample: str, width: int) -> np.ndarray:
        """Cells ``next state * 2 + 1 if a new phrase begins``."""
        automaton = suffix_automaton(self.symbols(sample).tolist())
        restart = np.ones(width, np.int32)
        for symbol, state in automaton[0].items():
            restart[symbol] = state * 2 + 1
        table = np.tile(restart, (len(automaton), 1))
        for state, after in enumerate(automaton):
            if state:
                for symbol, target in after.items():
                    table[state, symbol] = target * 2
        return table

    def phrases_per_letter(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per symbol, by text and language; and the number of letters in each text."""
        parts = [self.symbols(t) for t in texts]
        sizes = np.array([len(p) for p in parts], np.int64)
        letters = np.array([np.count_nonzero(p != _GAP) for p in parts], np.int64)
        data = np.concatenate([*parts, np.zeros(0, np.uint8)])
        segments = -(-sizes // _SEGMENT)
        text_of = np.repeat(np.arange(len(texts)), segments)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(segments) - segments, segments)
        start = np.repeat(np.cumsum(sizes) - sizes, segments) + nth * _SEGMENT
        length = np.minimum(sizes[text_of] - nth * _SEGMENT, _SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, text_of = start[order], text_of[order]
        live = np.searchsorted(-length[order], -np.arange(_SEGMENT))  # segments longer than a step
        rates = np.empty((len(texts), len(self.languages)))
        for column, table in enumerate(self.tables):
            state = np.zeros(len(start), np.int32)
            phrases = np.zeros(len(start), np.int64)
            for step, n in enumerate(live):
                if not n:
                    break
                cell = table[state[:n], data[start[:n] + step]]
                state[:n] = cell >> 1
                phrases[:n] += cell & 1
            rates[:, column] = np.bincount(text_of, phrases, len(texts)) / np.maximum(sizes, 1)
        return rates, letters


def language_samples(docs: DataFrame, texts_per_language: int = 30, longest: int = 3_000,
                     key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Text to learn each language from: a bounded sample of whole labelled texts.

    Only texts of at most ``longest`` characters are drawn, so a sample never exceeds
    ``texts_per_language * longest`` characters. Held-out documents are never drawn.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = rows.where(~held_out("key") & F.col("lang").isNotNull()
                        & F.length("text").between(1, longest))
    keys = [k for k, _ in sampled_keys(usable, "lang", texts_per_language, "key")]
    samples: dict[str, list[str]] = {}
    for row in usable.where(F.col("key").isin(keys)).orderBy("key", "text").collect() if keys else []:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(texts) for name, texts in samples.items()}


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``phrase_rate`` for each whole text.

    ``phrase_rate`` is the winner's number of phrases per letter; ``score`` is how far it stays
    below the runner-up's, from 0 (a tie, which goes to the first name) to 1. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there is no sample.
    """
    def run(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = CrossParser(samples) if samples else None  # freed with the task: the process serves other stages next
        for column in frames:
            texts = column.fillna("").tolist()
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "phrase_rate": 1.0},
                               index=range(len(texts)))
            for start, end in batches(texts) if parser else []:
                rates, letters = parser.phrases_per_letter(texts[start:end])
                ranked = np.sort(rates, axis=1)
                best = ranked[:, 0]
                second = ranked[:, 1] if ranked.shape[1] > 1 else np.ones(len(best))
                names = np.array(parser.languages, object)[np.argmin(rates, axis=1)]
                out.iloc[start:end] = pd.DataFrame({
                    "lang_pred": np.where(letters > 0, names, UNDETERMINED),
                    "score": np.where(letters > 0, 1 - best / np.maximum(second, 1e-9), 0.0).clip(0, 1),
                    "phrase_rate": np.where(letters > 0, best, 1.0)})
            yield out

    guess = F.pandas_udf(run, "lang_pred string, score double, phrase_rate double")
    names = ("lang_pred", "score", "phrase_rate")
    found = docs.withColumn("_language", guess(F.col(text)))
    return found.withColumns({n: F.col("_language")[n] for n in names}).drop("_language")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from labelled documents that are not held out."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), language_samples(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "phrase_rate")
