"""Document quality by Bradley-Terry ranking.

Every pair of a good and a bad document states a preference. The model gives a
document the strength ``w . x`` of its features ``x``, and the chance that one
document is preferred over another is the logistic of the difference of their
strengths. ``w`` is fitted by logistic loss on feature differences of a bounded sample.
The threshold is a quantile of the strengths of all labelled documents that are not held
out: the share of bad ones among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.learning import held_out, sampled_keys
from plyframe.llm.tables import read_columns, written

#: Score at which a document counts as good.
THRESHOLD = 0.3

_KINDS = 9
_KIND = np.full(256, 7, np.uint8)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b" ", b"\t\n\r", b".,;:?'\"()-", b"|<>{}[]=/\\_")):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 8


def text_features(text: str) -> list[float]:
    """What a text looks like: its mix of characters, its words and how much it repeats."""
    data = text.encode("utf-8", "replace")
    size = max(len(data), 1)
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=_KINDS) / size
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    distinct = len(set(words))
    ends = sum(map(str.isalnum, [w[-1] for w in words])) / n
    short = sum([len(w) <= 3 for w in words]) / n
    return [*np.sqrt(kinds).tolist(), distinct / n, distinct / n ** 0.8, len(text) / n / 10, ends,
            short, len(set(lines)) / len(lines), len(lines) / n, math.log1p(n) / 10,
            kinds[1] / (kinds[0] + kinds[1] + 1e-3), float(not words)]


@dataclass(frozen=True)
class BradleyTerry:
    """Fitted strengths: ``(x - centre) / spread . weights``; ``cut`` is the threshold's strength."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.spread).clip(-8, 8) @ self.weights

    def score(self, strength: Column) -> Column:
        """A strength on a scale from 0 to 1 that puts the threshold at ``THRESHOLD``."""
        shift = math.log(THRESHOLD / (1 - THRESHOLD)) - self.cut
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), strength + shift))))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = 60_000, decay: float = 1e-4,
                    steps: int = 30) -> BradleyTerry:
    """Fit on ``pairs`` random pairs of a good and a bad document, by Newton steps."""
    seen = features if len(features) else np.zeros((1, features.shape[1]))
    centre, spread = seen.mean(axis=0), seen.std(axis=0) + 1e-6
    x = ((features - centre) / spread).clip(-8, 8)
    rng = np.random.default_rng(7)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(x.shape[1])
    if len(better) and len(worse):
        differences = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
        for _ in range(steps):
            lost = 1 / (1 + np.exp((differences @ weights).clip(-500, 500)))
            slope = differences.T @ lost / pairs - decay * weights
            curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / pairs
            weights = weights + np.linalg.solve(curve + decay * np.eye(len(weights)), slope)
    return BradleyTerry(centre, spread, weights, 0.0)


def text_strength(model: BradleyTerry, text: str = "text") -> Column:
    """The strength of each whole text; a null text has that of an empty one."""
    def run(texts: pd.Series) -> pd.Series:
        features = [text_features(t) for t in texts.fillna("")]
        return pd.Series(model.strength(np.array(features, float)) if features else [], dtype=float)

    return F.pandas_udf(run, "double")(F.col(text))


def threshold_strength(strengths: DataFrame, labels: DataFrame) -> float:
    """The strength below which as many labelled documents lie as are bad.

    ``strengths`` has ``key, strength`` of every document, ``labels`` has ``key, good``.
    """
    known = written(labels.join(strengths, "key").select("good", "strength"))
    n, bad = known.agg(F.count("*"), F.count_if(~F.col("good"))).first()
    if not n:
        return 0.0
    # Halfway between the last strength at the bad documents' share and the next one.
    around = [min(max(rank, 0.5), n - 0.5) / n for rank in (bad - 0.5, bad + 0.5)]
    edges = known.agg(F.percentile_approx("strength", around, 100_000)).first()[0]
    return sum(edges) / 2


def learn_preferences(docs: DataFrame, labels: DataFrame, per_label: int = 4_000, key: str = "doc_id",
                      text: str = "text", label: str = "quality") -> BradleyTerry:
    """Fit on up to ``per_label`` labelled documents of each label. Without both labels all strengths are equal."""
    sample = sampled_keys(labels, label, per_label, key)
    wanted = docs.sparkSession.createDataFrame(sample, "_key long, _label int")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["_label"],
                                "features": [text_features(t) for t in frame["text"].fillna("")]})

    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(F.broadcast(wanted), "_key").select("_label", "text")
            .mapInPandas(run, "label int, features array<double>").collect())
    width = len(text_features(""))
    features = np.array([r["features"] for r in rows], float).reshape(-1, width)
    return fit_preferences(features, np.array([r["label"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 4_000, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """``key`` and ``score`` of every document, learnt from ``labels``.

    A sample of ``per_label`` documents of each label sets the weights, all labelled documents set
    the threshold. Held-out documents and rows with a null label are never used. Every text is
    read once for its strength; after that only strengths move.
    """
    known = labels.where(~held_out(key) & F.col(label).isNotNull())
    model = learn_preferences(docs, known, per_label, key, text, label)
    strengths = written(docs.select(F.col(key).alias("key"), text_strength(model, text).alias("strength")))
    cut = threshold_strength(strengths, known.select(F.col(key).alias("key"), (F.col(label) == 1).alias("good")))
    return strengths.select(F.col("key").alias(key), replace(model, cut=cut).score(F.col("strength")).alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled documents that are not held out."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    scored = score_quality(docs, read_columns(spark, sf_dir, "labels", "doc_id", "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
