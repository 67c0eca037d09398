"""Accuracy heatmap: a player's score by accuracy in the opening and after it.

Each bullet, blitz or rapid game gives up to two player samples (one per side
with a known rating). A sample's running accuracy series is split at move
``opening_moves`` into opening and after-opening accuracy, both binned 0..9.
Samples are counted per (time control, own-rating bracket, opening, cell),
in ``All`` and in their family's heatmap, with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.accuracy import accuracy_bin
from plyframe.functions.classes import PLAYED_CLASSES, rating_bracket, win_score
from plyframe.functions.rounding import ratio_half_up_or_zero
from plyframe.operators.dims import listed_families
from plyframe.operators.games import classify, label_openings, score

HEAT = ["time_control", "rating_bracket", "opening"]
ALL = "All"


def player_samples(games: DataFrame) -> DataFrame:
    """One row per played-class game and side whose own rating is known."""
    g = label_openings(classify(score(games.select(
        "game_id", "time_control_raw", "white_elo", "black_elo", "result_raw", "opening",
        "moves"))))
    g = g.where(F.col("time_control").isin(*PLAYED_CLASSES))
    sides = F.array(
        F.struct(F.lit("white").alias("side"), F.col("white_elo").alias("elo"),
                 F.col("series_white").alias("series")),
        F.struct(F.lit("black").alias("side"), F.col("black_elo").alias("elo"),
                 F.col("series_black").alias("series")))
    s = g.select("game_id", "time_control", "result_raw",
                 F.col("family_heatmap").alias("family"), F.inline(sides))
    return (s.where(F.col("elo").isNotNull())
             .select("game_id", "side", "time_control", "elo",
                     rating_bracket(F.col("elo")).alias("bracket"), "family", "series",
                     win_score(F.col("result_raw"), F.col("side")).alias("score")))


def with_phases(samples: DataFrame, opening_moves: int = 12) -> DataFrame:
    """Samples whose series is longer than ``opening_moves``, with both phases binned."""
    k = opening_moves
    n = F.size("series")
    a_k = F.element_at("series", k)
    a_n = F.element_at("series", -1)
    return (samples.where(n > k)
            .withColumn("opening_acc", a_k)
            .withColumn("after_acc", (a_n * n - a_k * F.lit(k)) / (n - F.lit(k)))
            .withColumn("x", accuracy_bin(F.col("opening_acc")))
            .withColumn("y", accuracy_bin(F.col("after_acc"))))


def phase_accuracy(games: DataFrame, opening_moves: int = 12) -> DataFrame:
    return with_phases(player_samples(games), opening_moves).select(
        "game_id", "side", "opening_acc", "after_acc", "x", "y")


def heatmap_cells(games: DataFrame, families: DataFrame, opening_moves: int = 12,
                  group_unlisted: bool = True, include_unknown: bool = False,
                  other_label: str = "Other", unknown_label: str = "Unknown") -> DataFrame:
    """Sparse cells: counts and points per cell and side, per opening and for ``All``.

    By default an unlisted family counts under ``other_label``; without
    ``group_unlisted`` it keeps its own name. With ``include_unknown`` a
    sample without a family also counts under ``unknown_label``.
    """
    s = with_phases(player_samples(games), opening_moves)
    listed = listed_families(families, "heatmap").withColumn("_listed", F.lit(True))
    s = s.join(listed, "family", "left")
    if group_unlisted:
        own = F.when(F.col("_listed"), F.col("family")).when(F.col("family").isNotNull(), other_label)
    else:
        own = F.col("family")
    if include_unknown:
        own = F.when(F.col("family").isNull(), unknown_label).otherwise(own)
    labels = F.filter(F.array(F.lit(ALL), own), lambda o: o.isNotNull())
    white = F.col("side") == "white"
    black = F.col("side") == "black"
    exploded = s.select(F.lower("time_control").alias("time_control"),
                        F.col("bracket").alias("rating_bracket"),
                        F.explode(labels).alias("opening"), "x", "y", "side", "score")
    return exploded.groupBy(*HEAT, "x", "y").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(white).cast("long").alias("n_white"),
        F.count_if(black).cast("long").alias("n_black"),
        F.sum("score").alias("points"),
        F.sum(F.when(white, F.col("score")).otherwise(0.0)).alias("points_white"),
        F.sum(F.when(black, F.col("score")).otherwise(0.0)).alias("points_black"))


def heatmap_grid(cells: DataFrame) -> DataFrame:
    """Dense 10 x 10 grids with sample totals and rates to 6 decimals (0.0 when empty).

    Each heatmap's cells (at most 100) are gathered into one map, and the grid
    is expanded from it, so the cells are computed once and never joined back.
    Rates are computed on half-points so the integer rounding rule applies.
    """
    measures = ["n", "n_white", "n_black", "points", "points_white", "points_black"]
    per_map = cells.groupBy(*HEAT).agg(
        F.sum("n").alias("samples"),
        F.map_from_entries(F.collect_list(F.struct(
            (F.col("y") * 10 + F.col("x")).alias("k"), F.struct(*measures).alias("v"))))
        .alias("cells"))
    grid = per_map.select(*HEAT, "samples", "cells",
                          F.explode(F.sequence(F.lit(0), F.lit(99))).alias("c"))
    cell = F.try_element_at(F.col("cells"), F.col("c"))
    full = grid.select(*HEAT, (F.col("c") % 10).cast("int").alias("x"),
                       (F.col("c") / 10).cast("int").alias("y"), "samples",
                       *[F.coalesce(cell[m], F.lit(0)).cast("long").alias(m) for m in measures[:3]],
                       *[F.coalesce(cell[m], F.lit(0.0)).alias(m) for m in measures[3:]])

    def rate(points: str, n: str):
        half = F.round(F.col(points) * 2).cast("long")
        return ratio_half_up_or_zero(half, F.col(n) * 2, 6)

    return full.select(*HEAT, "x", "y", "samples", "n", "n_white", "n_black",
                       rate("points", "n").alias("rate"),
                       rate("points_white", "n_white").alias("rate_white"),
                       rate("points_black", "n_black").alias("rate_black"))


def accuracy_heatmap(games: DataFrame, families: DataFrame, **options) -> DataFrame:
    """The heatmap report as a flat table of 100 cells per heatmap."""
    return heatmap_grid(heatmap_cells(games, families, **options))


def top_heatmaps(cells: DataFrame, limit: int = 5, min_samples: int = 1) -> DataFrame:
    """Per bucket: ``All`` (rank 0) and the ``limit`` openings with most samples.

    One window ranks ``All`` apart from the other openings, so the cells are
    read once.
    """
    totals = cells.groupBy(*HEAT).agg(F.sum("n").alias("samples"))
    bucket = ["time_control", "rating_bracket"]
    is_all = F.col("opening") == ALL
    rank = Window.partitionBy(*bucket, is_all).orderBy(F.col("samples").desc(), "opening")
    ranked = (totals.where(is_all | (F.col("samples") >= min_samples))
              .withColumn("rank", F.when(is_all, 0).otherwise(F.row_number().over(rank))))
    return ranked.where(F.col("rank") <= limit).select(*HEAT, "samples", "rank")


def accuracy_by_phase_family(games: DataFrame, families: DataFrame,
                             opening_moves: int = 12) -> DataFrame:
    """Per listed heatmap family, time control and own-rating bracket: samples, mean
    opening and after-opening accuracy, and the mean score of those samples.

    Uses the same samples as the heatmap (players whose running series is
    longer than ``opening_moves``); unrounded means of the unclamped phases.
    """
    s = with_phases(player_samples(games), opening_moves)
    listed = listed_families(families, "heatmap")
    s = s.join(listed, "family", "left_semi")
    return s.groupBy("family", F.lower("time_control").alias("time_control"),
                     F.col("bracket").alias("rating_bracket")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("opening_acc").alias("mean_opening"),
        F.avg("after_acc").alias("mean_after"),
        F.avg("score").alias("mean_score"))
