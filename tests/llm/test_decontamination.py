"""Benchmark passages against a plain search of every window."""

import random
import re

from pyspark.sql import functions as F

from plyframe.llm.decontamination import (benchmark_windows, contaminated_words, positional_index,
                                          proximity_matches, rarest_terms, words_of)


def words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_matches_a_plain_search(spark):
    rng = random.Random(2)
    pool = "the of a Ñu ñu was x1 rare odd it on foo".split()
    items = [(i, " ".join(rng.choices(pool, k=n))) for i, n in enumerate([3, 9, 10, 11, 25, 25, 1])]
    items += [(7, None), (8, " .,"), (9, "the of the of the of the of the of"), (9, items[4][1])]
    texts = [" ".join(rng.choices(pool, k=30)) + rng.choice([" ", ". ", "\n"])
             + rng.choice(items)[1 % 2].__str__().upper() + " tail" for _ in range(80)]
    texts += [None, "", "the", "the of " * 2000]
    rows = [(i, t, "w", "k") for i, t in enumerate(texts)] + [(3, texts[3], "w", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, candidates string, key string").drop("candidates")
    got = {r["doc_id"]: (r["words"], sorted(r["hits"]), sorted(r["items"])) for r in contaminated_words(
        docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, t, *_ in rows:
        w, hits, found = words(t), set(), set()
        for item, text in items:
            q = words(text)
            for run in {tuple(q[j:j + 10]) for j in range(max(1, len(q) - 9))} if q else ():
                for s in range(len(w) - len(run) + 1):
                    if tuple(w[s:s + len(run)]) == run:
                        hits.update(range(s, s + len(run)))
                        found.add(str(item))
        assert got[i] == (w, sorted(hits), sorted(found))


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [item, item.replace("delta", "delta new"), "alpha beta " + "x " * 50 + "theta iota kappa gamma"]
    docs = (spark.createDataFrame(list(enumerate(texts)), "key long, text string")
            .select("key", words_of("text").alias("words")))
    windows = benchmark_windows(spark.createDataFrame([(1, item)], "item_id int, text string"))
    terms = rarest_terms(docs, windows)
    found = proximity_matches(positional_index(docs, terms), terms, slack=2)
    assert {r["key"] for r in found.select(F.col("key")).collect()} == {0, 1}


def test_passages_with_a_word_changed_added_or_left_out_are_near(spark):
    item = [f"w{i}" for i in range(30)]
    changed = [w if i % 10 != 4 else f"new{i}" for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "new"] if i % 9 == 4 else [w])]
    left_out = [w for i, w in enumerate(item) if i % 10 != 4]
    texts = [item, changed, added, left_out, left_out[4:13], item[:5] + ["x"] * 9 + item[5:9], item[::-1]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    for rows in (docs, docs.where("doc_id > 0"), docs.where("doc_id = 1")):
        got = {r["doc_id"]: (r["items"], r["near_items"]) for r in contaminated_words(
            rows, spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")).collect()}
        expected = {0: (["7"], []), 1: ([], ["7"]), 2: ([], ["7"]), 3: ([], ["7"]), 4: ([], ["7"]), 5: ([], []),
                    6: ([], [])}
        assert got == {i: expected[i] for i in got}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert contaminated_words(docs, none).collect()[0]["hits"] == []
    assert contaminated_words(docs.limit(0), none).count() == 0
