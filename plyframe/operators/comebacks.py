"""How games go on after the opening, by how the player stood at its end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.functions.accuracy import finite
from plyframe.functions.classes import PLAYED_CLASSES, rating_bracket, win_score
from plyframe.operators.games import classify, score


def opening_comebacks(games: DataFrame, opening_moves: int = 12) -> DataFrame:
    """Results per time control, own-rating bracket and standing at the opening's end.

    A side's opening ends with its ``opening_moves``-th scored move; sides with no later scored
    move don't count. ``band`` is the evaluation there in whole pawns as the side sees it, from -5
    to 4. ``levelled`` counts samples in which a later evaluation is 0 or better for the side.
    """
    g = games.select("time_control_raw", "white_elo", "black_elo", "result_raw", "moves")
    g = score(g.withColumn("evals", F.col("moves.eval")), keep_losses=True).drop("moves")
    g = classify(g).where(F.col("time_control").isin(*PLAYED_CLASSES))

    def sample(side: str, sign: float) -> Column:
        return F.struct(F.lit(side).alias("side"), F.col(f"{side}_elo").alias("elo"),
                        F.lit(sign).alias("sign"), F.col(f"lost_{side}").alias("own"))

    sides = F.array(sample("white", 1.0), sample("black", -1.0))
    end = F.col("own")[opening_moves - 1]
    samples = (g.select("time_control", "result_raw", "evals", F.inline(sides))
               .where(F.col("elo").isNotNull() & (F.size("own") > opening_moves))
               .withColumn("standing", end["eval"] * F.col("sign"))
               .withColumn("later", F.slice("evals", end["ply"] + 2, F.size("evals"))))
    level = F.exists("later", lambda e: F.coalesce(finite(e) * F.col("sign") >= 0, F.lit(False)))
    scored = samples.select(
        F.lower("time_control").alias("time_control"), rating_bracket(F.col("elo")).alias("rating_bracket"),
        F.greatest(F.lit(-5), F.least(F.lit(4), F.floor("standing"))).cast("int").alias("band"),
        win_score(F.col("result_raw"), F.col("side")).alias("score"), level.alias("level"))
    return scored.groupBy("time_control", "rating_bracket", "band").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("score") == 1).alias("wins"),
        F.count_if(F.col("score") == 0.5).alias("draws"), F.count_if(F.col("score") == 0).alias("losses"),
        F.count_if("level").alias("levelled"), F.avg("score").alias("score"))
