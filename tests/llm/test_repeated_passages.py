"""Repeated passages against a plain loop over all windows."""

import random
import re
import tempfile
import time
from pathlib import Path

from plyframe.llm.repeated_passages import level_lengths, removable_windows, without_repeats


def expected(rows, n):
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in rows]
    first = {}
    for k, w in words:
        if k is not None:
            for i in range(len(w) - n + 1):
                run = tuple(w[i:i + n])
                first[run] = min(first.get(run, k), k)
    out = []
    for (k, w), (_, t) in zip(words, rows, strict=True):
        gone = {j for i in range(len(w) - n + 1) if k is not None and first[tuple(w[i:i + n])] < k
                for j in range(i, i + n)}
        out.append((k, len(w), len(gone),
                    " ".join(x for j, x in enumerate(w) if j not in gone) if gone else t))
    return out


def order(rows):
    return sorted(rows, key=repr)


def test_lengths_double():
    assert level_lengths(13) == [6, 13]
    assert level_lengths(50) == [6, 12, 25, 50]
    assert level_lengths(5) == [5]


def test_matches_a_plain_loop(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefghij", k=n)) for n in (13, 14, 20, 40, 60)]
    rows = []
    for k in range(120):
        parts = [" ".join(rng.choices("ab cd é ñu x y z".split(), k=rng.randint(0, 15)))
                 for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((k * 3, rng.choice([" ", "\n", "\t \r"]).join(parts)))
    rows += [(7, None), (8, ""), (9, " \n"), (10, "one"), (None, passages[3]), (11, passages[3]),
             (11, passages[3]), (400, "same " * 3000), (401, "same " * 13), (402, " ".join("abc"))]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, hashes string")
    for n in (5, 13, 26):
        got = [tuple(r) for r in without_repeats(docs.repartition(5), n).drop("text", "hashes").collect()]
        assert order(got) == order(expected(rows, n))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_leaves_no_shuffle_files(spark):
    def shuffled():
        return {f for folder in Path(tempfile.gettempdir()).glob("blockmgr-*") for f in folder.rglob("shuffle_*.data")}

    docs = spark.createDataFrame([(k, f"{k} " + "a b c d e f g " * 3) for k in range(40)], "key long, text string")
    before = shuffled()
    assert len(removable_windows(docs.repartition(3)).collect()) == 39
    until = time.time() + 2
    while shuffled() - before and time.time() < until:  # deleted in the background, long before a collection of garbage would
        time.sleep(0.2)
    assert shuffled() <= before
