"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

Two documents are linked if the sets of their runs of ``size`` words have a Jaccard
similarity of at least ``threshold``.

1. Documents with equal sets are copies; one of them stands for all from here on.
2. Documents that agree in a band of MinHash values share a bucket. Inside a bucket,
   MinHash values are compared a few at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below ``TOLERANCE``.
   What remains connects documents to clusters.
3. Inside a cluster all pairs are verified exactly, by intersecting their sets.

Buckets and clusters of any size are dealt out in blocks: every two parts of a large
group meet in one task. Tasks return one row per document, with its number of links
and a document it hangs together with, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.components import connected_components
from plyframe.llm.tables import read_columns, written
from plyframe.llm.words import SIGNS, batches, mixed, split_words, window_hashes

#: Bands and MinHash values in each. At similarity 0.8, 3 pairs in a million share no band.
BANDS, ROWS = 24, 4
#: Posterior probability below which a pair is dropped.
TOLERANCE = 1e-6
_STEPS = (16, 32, 64, BANDS * ROWS)
#: Documents of a part of a bucket, and of a cluster.
_BUCKET_PART, _CLUSTER_PART = 4000, 500
#: Characters whose words are hashed at once; the arrays hold some forty bytes for each.
_AT_ONCE = 500_000

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_SCALE = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair, under a uniform prior.

    The posterior of the similarity is a beta distribution. Its upper tail is the chance of at
    most that many successes in ``compared + 1`` trials at the threshold.
    """
    tail = 0.0
    for matches in range(compared + 1):
        tail += (math.comb(compared + 1, matches) * threshold ** matches
                 * (1 - threshold) ** (compared + 1 - matches))
        if tail >= tolerance:
            return matches
    return compared


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; of all its words if fewer."""
    words = split_words(texts, SIGNS, lower=True)
    hashes, first = words.hashes(), words.first
    runs = window_hashes(hashes, size)
    return [np.unique(runs[a:b - size + 1]) if b - a >= size
            else window_hashes(hashes[a:b], b - a) if b > a else runs[:0]
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(key, f1, f2, sketch): a fingerprint of each document's set, and its MinHash values."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, keys = frame["text"].tolist(), frame["key"].to_numpy()
            for start, end in batches(texts, _AT_ONCE):
                sets = shingle_sets(texts[start:end], size)
                filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                if not len(filled):
                    continue
                joined = np.concatenate(sets)
                sizes = np.array([len(sets[i]) for i in filled])
                at = np.cumsum(sizes) - sizes
                short = (joined >> np.uint64(32)).astype(np.uint32)
                sketch = np.empty((len(filled), BANDS * ROWS), np.uint32)
                for i in range(BANDS * ROWS):
                    sketch[:, i] = np.minimum.reduceat((short ^ _FLIP[i]) * _SCALE[i], at)
                yield pd.DataFrame({
                    "key": keys[start:end][filled],
                    "f1": np.add.reduceat(mixed(joined), at).view(np.int64),
                    "f2": np.add.reduceat(mixed(~joined), at).view(np.int64),
                    "sketch": [row.tobytes() for row in sketch]})

    return docs.where("key is not null").mapInPandas(run, "key long, f1 long, f2 long, sketch binary")


def _unpacked(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint32).reshape(-1, BANDS * ROWS)


def _bands(sketches: DataFrame) -> DataFrame:
    """(bucket, key) of each document's bands."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = _unpacked(frame["sketch"]).astype(np.uint64).reshape(-1, ROWS)
            bucket = np.tile(np.arange(BANDS, dtype=np.uint64), len(frame))
            for i in range(ROWS):
                bucket = mixed(bucket ^ values[:, i]) + np.uint64(i)
            yield pd.DataFrame({"bucket": bucket.view(np.int64), "key": np.repeat(frame["key"], BANDS)})

    return sketches.select("key", "sketch").mapInPandas(run, "bucket long, key long")


def _in_blocks(rows: DataFrame, sizes: DataFrame, group: str, part: int) -> DataFrame:
    """``rows`` dealt out so that any two rows of a group meet in a block (group, low, high).

    ``sizes`` has each group's number of rows ``n``. A group of up to ``part`` rows is one block.
    """
    parts = F.ceil(F.col("n") / part).cast("int")
    return (rows.join(sizes, group)
            .withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("n", "other").repartition(group, "low", "high")
            .sortWithinPartitions(group, "low", "high", "key"))


def _by_block(group: str, work: Callable[[pd.DataFrame], tuple | None]) -> Callable:
    """Run ``work`` on each block of sorted rows; it returns columns (u, v, links) or nothing."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in _with_end(frames):
            if frame is not None:
                held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            if held is None:
                continue
            ids = held[[group, "low", "high"]].to_numpy()
            edges = np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1
            bounds = [0, *edges.tolist(), *([len(held)] if frame is None else [])]
            found = [x for a, b in zip(bounds[:-1], bounds[1:], strict=True) if (x := work(held[a:b]))]
            if found:
                yield pd.DataFrame({name: np.concatenate(column) for name, column in
                                    zip(("u", "v", "links"), zip(*found, strict=True), strict=True)})
            held = held[bounds[-1]:]
    return run


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def hung_together(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest member that each of ``n`` members hangs together with.

    ``near(one, rest)`` returns those of ``rest`` that are linked to ``one``. Only members that
    hang on nothing yet are asked for, so a group of near copies takes few comparisons.
    """
    labels, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            found = near(waiting.pop(), rest)
            if len(found):
                labels[found] = first
                waiting.extend(found.tolist())
                rest = np.setdiff1d(rest, found, assume_unique=True)
    return labels


def _clusters(sketches: DataFrame, threshold: float) -> DataFrame:
    """Edges (u, v) that hold together all documents whose pairs survive the pruning."""
    needed = [least_matches(n, threshold) for n in _STEPS]

    def work(block: pd.DataFrame) -> tuple | None:
        if len(block) < 2:
            return None
        keys, values = block["key"].to_numpy(), _unpacked(block["sketch"])
        steps = [np.ascontiguousarray(part) for part in np.split(values, _STEPS[:-1], axis=1)]

        def survivors(one: int, rest: np.ndarray) -> np.ndarray:
            matches = np.zeros(len(rest), np.int64)
            for part, least in zip(steps, needed, strict=True):
                matches = matches + (part[rest] == part[one]).sum(axis=1)
                keep = matches >= least
                rest, matches = rest[keep], matches[keep]
            return rest

        labels = hung_together(len(keys), survivors)
        hangs = labels != np.arange(len(keys))
        return (keys[hangs], keys[labels[hangs]], np.zeros(hangs.sum(), np.int64)) if hangs.any() else None

    bands = written(_bands(sketches))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "bucket").join(sketches.select("key", "sketch"), "key").drop("n")
    blocks = _in_blocks(members, shared, "bucket", _BUCKET_PART)
    return blocks.mapInPandas(_by_block("bucket", work), "u long, v long, links long").select("u", "v")


def _shingled(texts: DataFrame, size: int) -> DataFrame:
    """(key, cluster, shingles): each text's set as bytes, so that no block has to split it again."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame["text"].tolist()
            for start, end in batches(rows, _AT_ONCE):
                yield pd.DataFrame({
                    "key": frame["key"].iloc[start:end], "cluster": frame["cluster"].iloc[start:end],
                    "shingles": [s.tobytes() for s in shingle_sets(rows[start:end], size)]})

    return texts.select("key", "cluster", "text").mapInPandas(run, "key long, cluster long, shingles binary")


def _verified(texts: DataFrame, sizes: DataFrame, size: int, threshold: float) -> DataFrame:
    """(u, v, links): each document's exact links inside a block, and the least one it hangs with."""
    def work(block: pd.DataFrame) -> tuple:
        keys, part = block["key"].to_numpy(), block["part"].to_numpy()
        sizes = block["shingles"].str.len().to_numpy() // 8
        owner = np.repeat(np.arange(len(keys)), sizes)
        _, column, count = np.unique(np.frombuffer(b"".join(block["shingles"]), np.uint64),
                                     return_inverse=True, return_counts=True)
        useful = count[column] > 1  # what one document alone holds is in no intersection
        owner, column = owner[useful], (np.cumsum(count > 1) - 1)[column[useful]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        # Pairs inside a part meet in its own block, so here each row of one part meets the other's.
        one, other = (np.flatnonzero(part == block[side].iat[0]) for side in ("low", "high"))
        common = np.zeros((len(one), len(other)), np.float32)
        n_columns = int(column[-1]) + 1 if len(column) else 0
        for low in range(0, n_columns, 2048):
            high = min(low + 2048, n_columns)
            a, b = np.searchsorted(column, [low, high])
            holds = np.zeros((len(keys), high - low), np.float32)
            holds[owner[a:b], column[a:b] - low] = 1
            common += holds[one] @ holds[other].T
        reached = common >= threshold * (sizes[one][:, None] + sizes[other] - common) - 1e-3
        linked = np.zeros((len(keys), len(keys)), bool)
        linked[np.ix_(one, other)] = reached
        linked[np.ix_(other, one)] = reached.T
        np.fill_diagonal(linked, False)
        labels = hung_together(len(keys), lambda i, rest: rest[linked[i, rest]])
        return keys, keys[labels], linked.sum(axis=1)

    blocks = _in_blocks(_shingled(texts, size), sizes, "cluster", _CLUSTER_PART)
    return blocks.mapInPandas(_by_block("cluster", work), "u long, v long, links long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest key among the documents it is linked to, directly or through
    others; ``n_links`` counts the different sets it is linked to, so copies count once and not
    for each other. Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A document without words is linked to none; a null key has a null class.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = written(_sketches(rows, size))
    copies = written(sketches.groupBy("f1", "f2").agg(F.min("key").alias("key")))
    stand_ins = sketches.join(copies, ["f1", "f2", "key"], "left_semi").dropDuplicates(["key"])
    clusters = written(connected_components(_clusters(written(stand_ins), threshold))
                       .select(F.col("node").alias("key"), F.col("component").alias("cluster")))
    texts = rows.join(clusters, "key").dropDuplicates(["key"])
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    verified = written(_verified(texts, sizes, size, threshold))
    links = verified.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("n_links"))
    classes = connected_components(verified.select("u", "v")).join(links, "node")
    member = (sketches.select(F.col("key").alias("own"), "f1", "f2").join(copies, ["f1", "f2"])
              .join(classes, F.col("key") == F.col("node"), "left")
              .groupBy(F.col("own").alias("key"))
              .agg(F.min(F.coalesce("component", "key")).alias("class_id"), F.max("n_links").alias("n_links")))
    return (rows.select("key").join(member, "key", "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
