"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from plyframe.llm import phrases
from plyframe.llm.phrases import collocations, count_pairs, word_blocks


def counted(rows, longest, least, top):
    """The same report in plain Python."""
    count, sizes = Counter(), Counter()
    for lang, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    dropped = set()
    for (lang, *words), f in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = (lang, *words[i:i + k])
                if 100 * f >= 80 * count[inner]:
                    dropped.add(inner)
    found = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in dropped:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["New", "YORK", "é", "É", "\U0001f600", "\x1c", "\0", "\x85"]
    rows = []
    for _ in range(700):
        parts = rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 30))
        parts += rng.choice([[], ["New", "York", "City", "Hall"], ["in", "the", "old"], ["old", "old", "old"]])
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for p in parts)))
    return [*rows, ("en", None), ("fr", None), ("en", ""), ("en", " ..,"), (None, "the oxen " * 5000)]


def test_report_equals_plain_counting(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for longest, least, top in [(4, 5, 50), (3, 30, 10_000)]:
        got = sorted(map(tuple, collocations(docs, longest, least, top).collect()))
        assert got == sorted(counted(rows, longest, least, top))
    more = docs.selectExpr("*", "1 as block", "'x' as words", "2 as f", "3 as id")
    assert sorted(map(tuple, collocations(more, 3, 30).collect())) == got
    assert collocations(docs.limit(0)).count() == 0


def test_small_blocks_hold_all_words(spark):
    docs = spark.createDataFrame(texts(), "lang string, text string").repartition(2)
    total = sum(r[6] for r in {r[0]: r for r in counted(texts(), 2, 1, 1)}.values())
    small = word_blocks(docs, size=100).selectExpr("aggregate(counts, 0L, (a, x) -> a + x) as n").collect()
    assert sum(r["n"] for r in small) == total


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = (rng.geometric(0.002, 50_000) for _ in range(2))
    monkeypatch.setattr(phrases, "SIDE", 64)
    x, y, counts, places = count_pairs(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(x.tolist(), y.tolist()), counts.tolist()))
    assert (x[places] == left).all() and (y[places] == right).all()


def test_rare_pairs_are_not_exchanged(spark, monkeypatch):
    rng = random.Random(3)
    rows = [("en", " ".join(["new", "york", *rng.choices([f"w{i}" for i in range(100)], k=40)])) for _ in range(200)]
    listed, exchanged = [], phrases.frequent_phrases

    def watched(blocks, columns, least):
        if "left" in columns:
            listed.append(blocks.select(F.sum(F.size("left"))).first()[0])
        return exchanged(blocks, columns, least)

    monkeypatch.setattr(phrases, "frequent_phrases", watched)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = collocations(docs, longest=2, least=100).collect()  # in no block of 50 texts alone
    assert [(r["phrase"], r["a"]) for r in found] == [("new york", 200)]
    assert listed == [4]  # one pair in each of four blocks, of thousands


def test_blocks_are_exchanged_once_a_step(spark):
    docs = spark.createDataFrame(texts(), "lang string, text string").repartition(3)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)  # as with blocks too large to broadcast
    try:
        blocks = phrases.written(word_blocks(docs))
        frequent = phrases.frequent_phrases(blocks, {"lang": "lang", "phrase": "words"}, 5)
        pairs = phrases.pair_blocks(blocks, frequent, 5)
        assert pairs.collect()
    finally:
        spark.conf.unset(threshold)
    ran = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("ReusedExchange") == 2  # the sequences, and what is frequent in each
