"""Licence notices against a plain search of every block."""

import random
import re

from plyframe.llm.license_scan import TEMPLATES, Template, find_notices


def words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_every_verbatim_place_is_found(spark):
    rng = random.Random(3)
    pool = "under the mit license apache version 2 cc by nc Ñ foo".split()
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "Released under the MIT\n License.", "cc-by-nc", "CC BY NC cc by nc by nc",
              "x " * 30_000 + "Apache License, Version 2.0", "under the mit license " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = [(t.label, t.text.split()) for t in TEMPLATES if t.phrase]
    for row in find_notices(docs).collect():
        w = words(texts[row["doc_id"]])
        want = sorted((i, label) for label, p in phrases for i in range(len(w)) if w[i:i + len(p)] == p)
        got = sorted((s, label) for s, label, v in zip(row["starts"], row["labels"], row["verbatim"],
                                                       strict=True) if v)
        assert (row["n_words"], got) == (len(w), want)


def test_no_block_above_the_threshold_is_missed(spark):
    rng = random.Random(4)
    template = Template("t", "a b c d e f g h i j")
    texts = [" ".join(rng.choices("abcdefghijxyz", k=40)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_notices(docs, (template,), 0.7).collect():
        w = texts[row["doc_id"]].split()
        shares = [len(set(w[i:i + 10]) & set("abcdefghij")) / 10 for i in range(31)]
        assert max(row["shares"], default=0) == (max(shares) if max(shares) >= 0.7 else 0)
        assert all(shares[s] == share for s, share in zip(row["starts"], row["shares"], strict=True))


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
