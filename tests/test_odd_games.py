"""Games with clocks and movetext that no player would write (made up for the test)."""

from pyspark.sql import functions as F

from plyframe.functions.classes import time_control_class
from plyframe.operators.explorer import top_moves
from plyframe.operators.parse import plies


def test_clocks_too_large_for_any_class_are_other(spark):
    clocks = ["0+999999999999999999", "60+99999999999999999999", "9" * 400, "60+1", "300+3", "600"]
    df = spark.createDataFrame([(c,) for c in clocks], "clock string").coalesce(1)
    got = [r[0] for r in df.select(time_control_class(F.col("clock"))).collect()]
    assert got == ["OTHER", "OTHER", "OTHER", "BULLET", "BLITZ", "RAPID"]


def test_a_hundred_thousand_glyphs_after_a_move(spark):
    text = "1. e4 " + "$1 " * 100_000 + "{ [%eval 0.5] } e5 1-0"
    df = spark.createDataFrame([(text,)], "t string").select(plies(F.col("t")).alias("p"))
    assert [tuple(p) for p in df.first().p] == [("e4", 0.5), ("e5", None)]


def test_private_use_characters_stay_in_moves(spark):
    text = "e4\ue000x {a\nb\t[%eval 1.5]} \ue003 \ue001 Nf3"
    df = spark.createDataFrame([(text,)], "t string").select(plies(F.col("t")).alias("p"))
    assert [tuple(p) for p in df.first().p] == [("e4\ue000x", 1.5), ("\ue003", None),
                                               ("\ue001", None), ("Nf3", None)]


def test_a_wider_tree_keeps_more_than_ten_moves(spark):
    rows = [("blitz", "2000+", [f"m{i}"], 0, f"m{i}", 100 - i) for i in range(15)]
    nodes = spark.createDataFrame(rows, "time_control string, rating_bracket string, "
                                        "path array<string>, depth int, move string, count long")
    assert top_moves(nodes).count() == 10
    assert top_moves(nodes, wide=12).count() == 12
