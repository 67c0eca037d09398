"""Conversion to and from the legacy layout, where plies and series are JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.functions.accuracy import finite
from plyframe.operators.games import score
from plyframe.schema import MOVES


def moves_to_json(moves: Column) -> Column:
    """Plies as a JSON array; ``move`` and ``eval`` always, ``tag``/``label`` when set."""
    # fields that are null are left out, so a missing evaluation is written as NaN first
    plies = F.transform(moves, lambda m: F.struct(
        m["move"].alias("move"), F.coalesce(finite(m["eval"]), F.lit(float("nan"))).alias("eval"),
        m["tag"].alias("tag"), m["label"].alias("label")))
    # quotes inside a value are escaped, so these texts can only be fields
    text = F.replace(F.to_json(plies), F.lit('"eval":"NaN"'), F.lit('"eval":null'))
    return F.replace(text, F.lit('{"eval":'), F.lit('{"move":null,"eval":'))


def games_encode(games: DataFrame) -> DataFrame:
    """Stored games with plies and running-accuracy series as JSON text columns."""
    g = score(games.select("game_id", "source", "site", "moves"))
    return g.select(
        "game_id", "source", "site",
        F.coalesce(moves_to_json(F.col("moves")), F.lit("[]")).alias("moves_json"),
        F.to_json("series_all").alias("average_accuracy_per_move_json"),
        F.to_json("series_white").alias("avg_accuracy_per_move_white_json"),
        F.to_json("series_black").alias("avg_accuracy_per_move_black_json"))


def moves_from_json(text: Column) -> Column:
    """Native plies from JSON text; null, empty or unreadable text gives []."""
    parsed = F.from_json(text, MOVES)
    return F.coalesce(parsed, F.array().cast(MOVES))


def games_decode(encoded: DataFrame) -> DataFrame:
    return encoded.select("game_id", moves_from_json(F.col("moves_json")).alias("moves"))
