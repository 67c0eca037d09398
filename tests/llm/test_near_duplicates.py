"""Near-duplicates against Jaccard similarities of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from plyframe.llm import near_duplicates as nd
from plyframe.llm.components import connected_components
from plyframe.llm.words import SIGNS, split_words


def shingles(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def expected(rows):
    sets = {k: shingles(t) for k, t in rows}
    links = {k: {s for s in sets.values() if s != own and own and len(s & own) >= 0.8 * len(s | own)}
             for k, own in sets.items()}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and (sets[a] == sets[b] or sets[b] in links[a]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {(k, label[k], len(links[k])) for k in sets}


@pytest.mark.parametrize("part", [1000, 7])
def test_matches_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(nd, "_BUCKET_PART", part)
    monkeypatch.setattr(nd, "_CLUSTER_PART", part)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 60, 200]))
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 2, rng.choice([" ", ", "]).join(copy)))
    rows += [(901, None), (903, ""), (905, "."), (907, "one"), (909, "One!"), (911, "one two")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n int")
    assert {tuple(r) for r in nd.near_duplicates(docs.repartition(3)).collect()} == expected(rows)


def test_near_copies_are_not_all_compared_with_each_other():
    compared = []

    def near(one, rest):
        compared.append(len(rest))
        return rest[(rest % 2 == one % 2) & ((one < 2) | (rest > 990))]

    assert nd.hung_together(1000, near).tolist() == [i % 2 for i in range(1000)]
    assert sum(compared) < 1000 * 1000 / 3
    chain = nd.hung_together(50, lambda one, rest: rest[np.abs(rest - one) == 1])
    assert not chain.any()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).distinct().collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 2 + [(None, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str) == [(1, 1, 0)] * 2 + [(None, None, 0)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_hashing_words_holds_few_numbers_for_each_byte():
    words = split_words([("w" * 49 + " ") * 20_000], SIGNS)
    tracemalloc.start()
    words.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(words.data)
