"""Popularity report: how often each opening family is played per bucket and how it scores.

A bucket is (time control in lower case, rating bracket of the average
rating); only bullet, blitz and rapid games count. One aggregation over the
games gives outcome counts per (bucket, family, colour); bucket totals,
shares, ranks and every slice are computed on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.classes import PLAYED_CLASSES
from plyframe.functions.rounding import ratio_half_up
from plyframe.operators.dims import listed_families
from plyframe.operators.games import classify, label_openings

BUCKET = ["time_control", "rating_bracket"]
MIN_GAMES_SHOWN = 15


def month_played() -> Column:
    """``YYYY-MM`` of the date as written."""
    return F.regexp_replace(F.substring("utc_date", 1, 7), r"\.", "-")


def popularity_games(games: DataFrame) -> DataFrame:
    """Played-class games with bucket, family, colour, result, month played and both ratings."""
    g = label_openings(classify(games.select("time_control_raw", "white_elo", "black_elo",
                                             "result_raw", "opening", "utc_date")))
    return (g.where(F.col("time_control").isin(*PLAYED_CLASSES))
             .select(F.lower("time_control").alias("time_control"),
                     F.col("bracket").alias("rating_bracket"),
                     F.col("family_popularity").alias("family"), "color", "result_value",
                     month_played().alias("month"), "white_elo", "black_elo"))


def opening_outcomes(games: DataFrame, bucket: Sequence[str] = BUCKET) -> DataFrame:
    """Games and outcomes per bucket, family and colour, listed or not."""
    return popularity_games(games).groupBy(*bucket, "family", "color").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result_value") == 1).cast("long").alias("white_wins"),
        F.count_if(F.col("result_value") == -1).cast("long").alias("black_wins"),
        F.count_if(F.col("result_value") == 0).cast("long").alias("draws"))


def _report(counts: DataFrame, bucket: Sequence[str] = BUCKET) -> DataFrame:
    """Shares and rates from (bucket, name, color, count, wins, total)."""
    rank = Window.partitionBy(*bucket).orderBy(F.col("popularity").desc(), "name", "color")
    return (counts
            .withColumn("popularity", ratio_half_up(F.col("count"), F.col("total"), 4))
            .withColumn("white_rate", ratio_half_up(F.col("white_wins"), F.col("count"), 4))
            .withColumn("draw_rate", ratio_half_up(F.col("draws"), F.col("count"), 4))
            .withColumn("black_rate", ratio_half_up(F.col("black_wins"), F.col("count"), 4))
            .withColumn("rank", F.row_number().over(rank))
            .select(*bucket, "name", "color", "count", "popularity", "white_rate",
                    "draw_rate", "black_rate", "rank"))


def opening_popularity(games: DataFrame, families: DataFrame,
                       group_unlisted: bool = False, other_label: str = "Other",
                       bucket: Sequence[str] = BUCKET) -> DataFrame:
    """Share of games and White, draw and Black rates of each listed family per bucket.

    The bucket total counts every game, listed or not, so shares need not sum
    to one. With ``group_unlisted`` unlisted and unknown families are counted
    under ``other_label`` instead of dropped; the colour is taken before the
    relabelling, so a bucket can hold two ``Other`` rows.
    """
    outcomes = opening_outcomes(games, bucket).withColumn(
        "total", F.sum("games").over(Window.partitionBy(*bucket)))
    listed = listed_families(families, "popularity").withColumn("_listed", F.lit(True))
    marked = outcomes.join(listed, "family", "left")
    if group_unlisted:
        named = marked.select(
            *bucket, F.when(F.col("_listed"), F.col("family")).otherwise(other_label).alias("name"),
            F.coalesce("color", F.lit("white")).alias("color"),
            "games", "white_wins", "black_wins", "draws", "total")
        counts = named.groupBy(*bucket, "name", "color").agg(
            F.sum("games").alias("count"), F.sum("white_wins").alias("white_wins"),
            F.sum("black_wins").alias("black_wins"), F.sum("draws").alias("draws"),
            F.first("total").alias("total"))
    else:
        counts = marked.where(F.col("_listed")).select(
            *bucket, F.col("family").alias("name"), "color", F.col("games").alias("count"),
            "white_wins", "black_wins", "draws", "total")
    return _report(counts, bucket)


def popularity_by_month(games: DataFrame, families: DataFrame) -> DataFrame:
    """The popularity report of every played month by itself."""
    return opening_popularity(games, families, bucket=["month", *BUCKET])


def opening_impact(games: DataFrame, families: DataFrame) -> DataFrame:
    """White's score in each listed opening beyond what the players' ratings predict.

    The prediction is the Elo formula. Games with an unknown rating don't count.
    ``impact_error`` is the standard error of ``impact``, null for a single game.
    """
    gap = F.col("black_elo").cast("double") - F.col("white_elo")
    g = (popularity_games(games).where("white_elo is not null and black_elo is not null")
         .join(listed_families(families, "popularity"), "family", "left_semi")
         .select(*BUCKET, F.col("family").alias("name"), ((F.col("result_value") + 1) / 2).alias("score"),
                 (1 / (1 + F.pow(F.lit(10.0), gap / 400))).alias("expected")))
    beyond = F.col("score") - F.col("expected")
    return g.groupBy(*BUCKET, "name").agg(
        F.count(F.lit(1)).alias("games"), F.avg("score").alias("white_score"),
        F.avg("expected").alias("expected_score"), F.avg(beyond).alias("impact"),
        (F.stddev_samp(beyond) / F.sqrt(F.count(F.lit(1)))).alias("impact_error"))


def top_openings(popularity: DataFrame, limit: int = 10,
                 min_games: int = MIN_GAMES_SHOWN) -> DataFrame:
    """The ``limit`` most popular rows per bucket among those with ``min_games`` or more."""
    rank = Window.partitionBy(*BUCKET).orderBy(F.col("popularity").desc(), "name", "color")
    return (popularity.where(F.col("count") >= min_games)
            .withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= limit))


def popularity_extents(popularity: DataFrame, min_games: int = MIN_GAMES_SHOWN) -> DataFrame:
    """Chart scales per bucket: top popularity and the range of win rates."""
    shown = F.col("count") >= min_games
    agg = popularity.groupBy(*BUCKET).agg(
        F.max(F.when(shown, F.col("popularity"))).alias("top"),
        F.min(F.when(shown, F.least("white_rate", "black_rate"))).alias("lo"),
        F.max(F.when(shown, F.greatest("white_rate", "black_rate"))).alias("hi"))
    no_range = F.col("lo").isNull() | F.col("hi").isNull() | (F.col("lo") == F.col("hi"))
    return agg.select(
        *BUCKET,
        F.when(F.col("top").isNull() | (F.col("top") <= 0), 1.0)
         .otherwise(F.col("top")).alias("max_popularity"),
        F.when(no_range, 0.0).otherwise(F.col("lo")).alias("min_rate"),
        F.when(no_range, 1.0).otherwise(F.col("hi")).alias("max_rate"))


def opening_trends(games: DataFrame, families: DataFrame) -> DataFrame:
    """Monthly games and share of each listed family, by the month played."""
    g = label_openings(games.select("utc_date", "opening")).select(
        month_played().alias("month"),
        F.col("family_popularity").alias("family"))
    per = g.groupBy("month", "family").agg(F.count(F.lit(1)).alias("games"))
    per = per.withColumn("month_games", F.sum("games").over(Window.partitionBy("month")))
    listed = listed_families(families, "popularity")
    return (per.join(listed, "family", "left_semi")
               .select("month", "family", "games", "month_games",
                       (F.col("games") / F.col("month_games")).alias("share")))
