"""Per-game derived columns on the games table: classes, opening labels, accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.functions import accuracy as acc
from plyframe.functions import classes as C
from plyframe.functions import openings as O


def classify(games: DataFrame) -> DataFrame:
    """Add ``time_control, result_value, average_elo, bracket, explorer_bracket``."""
    avg = C.average_elo(F.col("white_elo"), F.col("black_elo"))
    return (games
            .withColumn("time_control", C.time_control_class(F.col("time_control_raw")))
            .withColumn("result_value", C.result_value(F.col("result_raw")))
            .withColumn("average_elo", avg)
            .withColumn("bracket", C.rating_bracket(F.col("average_elo")))
            .withColumn("explorer_bracket", C.explorer_bracket(F.col("average_elo"))))


def game_classes(games: DataFrame) -> DataFrame:
    return classify(games).select("game_id", "time_control", "result_value", "average_elo",
                                  "bracket", "explorer_bracket")


def label_openings(games: DataFrame) -> DataFrame:
    """Add each report's family, the variant and the colour of the opening name."""
    op = F.col("opening")
    return (games
            .withColumn("family_popularity", O.family_popularity(op))
            .withColumn("family_heatmap", O.family_heatmap(op))
            .withColumn("family_explorer", O.family_explorer(op))
            .withColumn("variant", O.opening_variant(op))
            .withColumn("color", O.opening_color(F.col("family_popularity"))))


def opening_labels(games: DataFrame) -> DataFrame:
    return label_openings(games).select("game_id", "family_popularity", "family_heatmap",
                                        "family_explorer", "variant", "color")


def with_losses(games: DataFrame) -> DataFrame:
    """Add ``known`` (the evaluated plies) and the losses ``lost_white``, ``lost_black`` and ``lost`` of both.

    Each step is a projection of its own and used more than once by the next, so the optimiser
    keeps it apart and computes it once.
    """
    out = games.withColumn("known", acc.known_evals(F.col("moves.eval")))
    for side in ("white", "black"):
        out = out.withColumn(f"lost_{side}", acc.of_side(F.col("known"), side))
    for side in ("white", "black"):
        out = out.withColumn(f"lost_{side}", acc.losses(F.col(f"lost_{side}")))
    return out.withColumn("lost", F.sort_array(F.concat("lost_white", "lost_black")))


def score(games: DataFrame, keep_losses: bool = False) -> DataFrame:
    """Add ``has_eval``, the three accuracies and the three running series.

    Of ``moves``, only the evaluations are read. With ``keep_losses`` the columns of
    :func:`with_losses` stay.
    """
    out = with_losses(games).withColumn("has_eval", F.size("known") > 0)
    for name, lost in (("all", "lost"), ("white", "lost_white"), ("black", "lost_black")):
        out = out.withColumn(f"series_{name}", acc.running_series(F.col(lost)))
    out = (out.withColumn("average_accuracy", F.try_element_at("series_all", F.lit(-1)))
              .withColumn("avg_accuracy_white", F.try_element_at("series_white", F.lit(-1)))
              .withColumn("avg_accuracy_black", F.try_element_at("series_black", F.lit(-1))))
    return out if keep_losses else out.drop("known", "lost", "lost_white", "lost_black")


def game_accuracy(games: DataFrame) -> DataFrame:
    return score(games.select("game_id", "moves")).select(
        "game_id", "has_eval", "average_accuracy", "avg_accuracy_white", "avg_accuracy_black",
        "series_all", "series_white", "series_black")


def _side() -> Column:
    return F.when(F.col("ply") % 2 == 0, "white").otherwise("black").alias("side")


def eval_swings(games: DataFrame) -> DataFrame:
    """One row per evaluated ply that has an earlier evaluated ply of the same side."""
    lost = with_losses(games.select("game_id", "moves"))
    return lost.select("game_id", F.inline("lost")).select(
        "game_id", "ply", _side(), "eval", "prev_eval", "loss")


def running_accuracy(games: DataFrame) -> DataFrame:
    """Running accuracy after each loss, over the game and over the moving side."""
    scored = score(games.select("game_id", "moves"), keep_losses=True)

    def with_series(side: str) -> Column:
        return F.zip_with(f"lost_{side}", f"series_{side}",
                          lambda x, a: F.struct(x["ply"].alias("ply"), a.alias("acc_side")))

    both = F.sort_array(F.concat(with_series("white"), with_series("black")))
    rows = F.zip_with(both, "series_all", lambda x, a: F.struct(x["ply"].alias("ply"), a.alias("acc_all"),
                                                                x["acc_side"].alias("acc_side")))
    return scored.select("game_id", F.inline(rows)).select("game_id", "ply", _side(), "acc_all", "acc_side")
