"""Nearest codes against distances to all rows."""

import random

from pyspark.sql import functions as F

from plyframe.llm import binary_search


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(binary_search, "_CODES", 150)
    monkeypatch.setattr(binary_search, "_QUERIES", 4)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(20)] + [(700, None), (710, []), (None, rows[1][1])]
    got = binary_search.hamming_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 7)
    code = {i: [x > 0 for x in v] + [False] * (40 - len(v)) for i, v in rows if i is not None and v is not None}
    want = set()
    for q in code:
        if q % 50 == 0:
            near = sorted((sum(a != b for a, b in zip(code[q], c, strict=True)), i) for i, c in code.items())
            want |= {(q, i, d, rank) for rank, (d, i) in enumerate(near[:7], 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert binary_search.hamming_neighbours(none, F.lit(True)).count() == 0
