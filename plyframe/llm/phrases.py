"""Collocations: phrases whose words stand together more often than apart.

Texts are read once, into blocks of a million words or more, each a sequence of numbers with
the list of words that they stand for. What follows repeats for phrases of two, three and
more words. The counts of all blocks are summed, and every block learns which of its phrases
are frequent in the whole corpus. It ranks them by that frequency and counts neighbouring
pairs of ranks. The square of all pairs is split into tiles: where a block has many pairs,
among frequent ranks, a tile is an array that is addressed directly; the rest are sorted
coordinates. The pairs that are frequent become the phrases of the next step, to be ranked
again: two phrases of k words that overlap in all but one make one of k + 1 words.

Most pairs of a block are rare everywhere. To find that out without exchanging them, pairs are
first counted by a short hash: where all pairs of one hash together are too few, each of them
is. Only the others are exchanged and counted by themselves, which settles what is frequent.

A phrase can only be frequent if its parts are, so nothing that counts is left out. No step
needs all words or phrases in one place: blocks are of bounded size, and learn only about
what they hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyframe.llm.tables import read_columns, written
from plyframe.llm.words import batches, mixed

#: A byte that UTF-8 never uses stands for the end of a piece.
_END = b"\xff"
_BYTES = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

#: Bits of an entry's number that say where it stands in its block; those above name the block.
_PLACE = 31

#: Pairs are first counted in 2^30 buckets, by slices of 2^22 that are each added up in one array.
_SLICES, _SLICE_BITS = 256, 22

#: Side of a tile, how many tiles along each axis may be dense, and the share of its cells from which one is.
SIDE, DENSE_TILES, DENSE_SHARE = 1024, 16, 1 / 8


def packed(numbers: np.ndarray) -> bytes:
    """Integers from -1 to 2^31 - 2 in few bytes: all lowest bytes first, then the next ones, compressed."""
    return compress((numbers + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The integers that were ``packed``."""
    return np.frombuffer(np.frombuffer(decompress(data), np.uint8).reshape(4, -1).T.tobytes(), "<i4") - 1


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks: left and right ranks, their counts, and the pair at each place."""
    tile = np.where(np.maximum(left, right) < SIDE * DENSE_TILES, left // SIDE * DENSE_TILES + right // SIDE, -1)
    sizes = np.bincount(tile[tile >= 0], minlength=DENSE_TILES ** 2)
    places = np.empty(len(left), np.int64)
    found, counts, base = [], [], 0
    sparse = np.ones(len(left), bool)
    for dense in np.flatnonzero(sizes >= SIDE * SIDE * DENSE_SHARE).tolist():
        here = np.flatnonzero(tile == dense)
        sparse[here] = False
        cells = left[here] % SIDE * SIDE + right[here] % SIDE
        cell_counts = np.bincount(cells, minlength=SIDE * SIDE)
        held = np.flatnonzero(cell_counts)
        number = np.zeros(SIDE * SIDE, np.int64)
        number[held] = np.arange(base, base + len(held))
        places[here] = number[cells]
        first = np.array([dense // DENSE_TILES, dense % DENSE_TILES]) * SIDE
        found.append((held // SIDE + first[0]) << 32 | (held % SIDE + first[1]))
        counts.append(cell_counts[held])
        base += len(held)
    codes, where, code_counts = np.unique(left[sparse] << 32 | right[sparse], return_inverse=True, return_counts=True)
    places[sparse] = where + base
    codes, totals = np.concatenate([*found, codes]), np.concatenate([*counts, code_counts])
    return codes >> 32, codes & 0xFFFFFFFF, totals, places


def word_blocks(docs: DataFrame, size: int = 1_500_000) -> DataFrame:
    """The texts of ``docs`` (``lang, text``) as blocks of about ``size`` words of one language.

    Columns: ``block, lang, words`` (the distinct ones), ``counts`` and ``sequence``: the number of the
    word at each place, -1 between pieces, ``packed``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count(TaskContext.get().partitionId() << 12)
        words: dict = {}
        parts: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def flush() -> Iterator[pd.DataFrame]:
            for lang, known in words.items():
                sequence = np.concatenate(parts.pop(lang))
                del known[_END]
                yield pd.DataFrame({
                    "block": [next(number)], "lang": [lang], "words": [[w.decode() for w in known]],
                    "counts": [np.bincount(sequence[sequence >= 0], minlength=len(known))],
                    "sequence": [packed(sequence)]})
            words.clear()

        for frame in frames:
            for lang, rows in frame.groupby("lang", sort=False)["text"]:
                texts = rows.tolist()
                for start, stop in batches(texts):
                    joined = _END.join([*[t.encode() for t in texts[start:stop]], b""]).translate(_BYTES)
                    if lang not in words:
                        words[lang] = defaultdict(count().__next__, {_END: -1})
                    spelt = joined.replace(b"\t", b" ").replace(_END, b" \xff ").split(b" ")
                    ids = np.array([*map(words[lang].__getitem__, filter(None, spelt))], np.int32)
                    parts[lang].append(ids)
                    held += len(ids)
                    if held >= size:
                        yield from flush()
                        held = 0
        yield from flush()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "block long, lang string, words array<string>, counts array<long>, sequence binary")


def _block_pairs(sequence: bytes, places: np.ndarray, ids: np.ndarray,
                 f: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs of frequent neighbours: left and right ids, counts, and the pair at each place or -1."""
    held = unpacked(sequence)
    order = np.lexsort((ids, -f))
    ranked = ids[order]
    near = np.full(max(held.max(initial=0), places.max()) + 2, -1, np.int64)  # the last place is for -1
    near[places[order]] = np.arange(len(order))
    near = near[held]
    both = np.flatnonzero((near[:-1] >= 0) & (near[1:] >= 0))
    left, right, counts, pairs = count_pairs(near[both], near[both + 1])
    following = np.full(len(near), -1, np.int32)
    following[both] = pairs
    return ranked[left], ranked[right], counts, following


def _buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket in which a pair of ids is first counted, the same in every block."""
    hashes = mixed(mixed(left.view(np.uint64)) + right.view(np.uint64))
    return (hashes % np.uint64(_SLICES << _SLICE_BITS)).view(np.int64)


def full_buckets(rows: DataFrame, least: int) -> DataFrame:
    """Per block and slice, the buckets of its pairs that hold ``least`` or more in all blocks together.

    ``rows`` are blocks with their frequent phrases. Buckets are ``packed`` as steps from one to the next.
    """
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, *held in frame.itertuples(index=False):
                left, right, counts, _ = _block_pairs(*held)
                buckets, where = np.unique(_buckets(left, right), return_inverse=True)
                counts = np.minimum(np.bincount(where, counts, len(buckets)), least).astype(np.int64)
                edges = np.searchsorted(buckets, np.arange(_SLICES + 1) << _SLICE_BITS)
                filled = np.flatnonzero(np.diff(edges))
                buckets %= 1 << _SLICE_BITS
                yield pd.DataFrame({"slice": filled, "block": block, "tally": [
                    packed(np.concatenate([np.diff(buckets[a:b], prepend=0), counts[a:b]]))
                    for a, b in zip(edges[filled].tolist(), edges[filled + 1].tolist(), strict=True)]})

    def agree(frame: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros(1 << _SLICE_BITS, np.int64)
        for tallied in frame["tally"]:
            steps, counts = np.split(unpacked(tallied), 2)
            totals[np.cumsum(steps)] += counts
        full = []
        for tallied in frame["tally"]:
            buckets = np.cumsum(np.split(unpacked(tallied), 2)[0])
            buckets = buckets[totals[buckets] >= least]
            full.append(packed(np.diff(buckets, prepend=0)) if len(buckets) else None)
        return frame[["slice", "block"]].assign(buckets=full).dropna()

    return (rows.mapInPandas(tally, "slice long, block long, tally binary")
            .groupBy("slice").applyInPandas(agree, "slice long, block long, buckets binary"))


def pair_blocks(blocks: DataFrame, frequent: DataFrame, least: int) -> DataFrame:
    """Neighbouring pairs of the phrases in ``frequent``, for every block.

    Pairs are left out if their bucket shows that they stand less than ``least`` times in all blocks.
    Columns: ``block, left, right`` (ids of the distinct pairs), ``counts``, and ``sequence``: the
    number of the pair at each place, -1 where there is none.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, *held, slices, steps in frame.itertuples(index=False):
                left, right, counts, following = _block_pairs(*held)
                full = [(part << _SLICE_BITS) + np.cumsum(unpacked(s)) for part, s in zip(slices, steps, strict=True)]
                kept = np.isin(_buckets(left, right), np.concatenate(full))
                number = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1).astype(np.int32)  # the last one is for -1
                following = number[following]
                used = following >= 0
                used[1:] |= used[:-1]  # of a run of gaps, one is enough
                yield pd.DataFrame({"block": [block], "left": [left[kept]], "right": [right[kept]],
                                    "counts": [counts[kept]], "sequence": [packed(following[used])]})

    place = F.col("entry").bitwiseAND((1 << _PLACE) - 1)
    known = (frequent.groupBy(F.shiftright("entry", _PLACE).alias("block"))
             .agg(F.collect_list(F.struct(place.alias("place"), "id", "f")).alias("held")))
    rows = blocks.select("block", "sequence").join(known, "block").select(
        "block", "sequence", F.col("held.place").alias("places"), F.col("held.id").alias("ids"), F.col("held.f").alias("f"))
    # not written by itself: within one query, what was exchanged for the buckets serves the pairs too
    full = full_buckets(rows, least).groupBy("block").agg(F.collect_list(F.struct("slice", "buckets")).alias("full"))
    return (rows.join(full, "block").select(*rows.columns, "full.slice", "full.buckets")
            .mapInPandas(run, "block long, left array<long>, right array<long>, counts array<long>, sequence binary"))


def frequent_phrases(blocks: DataFrame, columns: dict[str, str], least: int) -> DataFrame:
    """Every block's entries for phrases that stand ``least`` times or more in all blocks together.

    ``columns`` names what identifies a phrase, and the block's column that holds it: an array
    with one item for each phrase, or one value for all. The result has these names, ``entry``
    (the block and the phrase's place in it), ``f`` (how often the phrase stands in the corpus)
    and ``id``, its first entry.
    """
    arrays = [c for c in columns.values() if blocks.schema[c].dataType.typeName() == "array"]
    listed = blocks.select("block", *(set(columns.values()) - set(arrays)), F.posexplode(F.arrays_zip(*arrays, "counts")))
    entries = listed.select((F.shiftleft("block", _PLACE) + F.col("pos")).alias("entry"), F.col("col.counts").alias("n"),
                            *[F.col(f"col.{c}" if c in arrays else c).alias(name) for name, c in columns.items()])
    same = Window.partitionBy(*columns)
    return written(entries.select(*columns, "entry", F.sum("n").over(same).alias("f"), F.min("entry").over(same).alias("id"))
                   .where(F.col("f") >= least))


def _scored(phrases: DataFrame, words: int) -> DataFrame:
    """Phrases with the cut that binds them least: ``l`` and ``r`` are the counts of its two sides."""
    def cut(k: Column) -> Column:
        sides = F.struct(F.element_at("heads", k).alias("l"), F.element_at("tails", F.lit(words) - k).alias("r"))
        return F.struct(k.alias("k"), sides.alias("sides"))

    cuts = phrases.select("*", F.inline(F.transform(F.sequence(F.lit(1), F.lit(words - 1)), cut)))
    both = "cast(sides.l as decimal(20,0)) + cast(sides.r as decimal(20,0))"
    score = F.expr(f"(cast(f as decimal(20,0)) * 2000000) div ({both})")
    return (cuts.withColumn("score", score).groupBy("id", "lang", "phrase", "f")
            .agg(F.min(F.struct("score", "k", "sides")).alias("cut"))
            .select("id", "lang", "phrase", F.col("f").alias("a"), "cut.sides.l", "cut.sides.r", "cut.score"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``. ASCII letters count in lower case, words end at spaces and
    tabs, and phrases don't reach across punctuation or lines. ``a`` is how often a phrase
    stands in the texts, ``least`` times or more; ``l`` and ``r`` are the counts of its two parts at the
    cut where ``score``, 2,000,000 * a / (l + r) rounded down, is lowest; ``n`` counts all words of the language.
    A phrase is left out if a longer one holds at least four fifths of its occurrences. Ties go to
    the more frequent, then the smaller phrase. A null text has no words, a null language is
    ``und``, and repeated rows count each.
    """
    blocks = written(word_blocks(docs))
    sizes = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    frequent = frequent_phrases(blocks, {"lang": "lang", "phrase": "words"}, least)
    once = F.array("f")
    known = frequent.where("entry = id").select(
        "id", "lang", "phrase", F.col("phrase").alias("last"), once.alias("heads"), once.alias("tails"))
    found = []
    for words in range(2, longest + 1):
        blocks = written(pair_blocks(blocks, frequent, least))
        frequent = frequent_phrases(blocks, {"left": "left", "right": "right"}, least)
        pairs = frequent.where("entry = id").drop("entry")
        inside = pairs.select(F.explode(F.array("left", "right")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer"))
        if found:
            held = F.col("longer").cast("decimal(20,0)") * 5 >= F.col("a").cast("decimal(20,0)") * 4
            found[-1] = found[-1].join(inside, "id", "left").where(~F.coalesce(held, F.lit(False))).drop("longer")
        first = known.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
        second = known.select(F.col("id").alias("right"), "last", "tails")
        known = written(pairs.join(first, "left").join(second, "right").select(
            "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "f", "last",
            F.concat("heads", once).alias("heads"), F.concat("tails", once).alias("tails")))
        found.append(_scored(known, words))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (every.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_columns(spark, sf_dir, "documents", "lang", "text"))
