"""Corpus statistics and quality reports over the games table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.functions.accuracy import finite
from plyframe.functions.classes import archive_name, year_of
from plyframe.operators.dims import listed_families
from plyframe.operators.games import classify, label_openings, score

def _white_score() -> Column:
    """White's score: 1 for a win, 0.5 for a draw, 0 for a loss."""
    return (F.when(F.col("result_value") == 1, 1.0)
             .when(F.col("result_value") == 0, 0.5).otherwise(0.0))


def corpus_stats(games: DataFrame) -> DataFrame:
    """Games overall, per time-control class and per year, in one grouping-sets pass."""
    g = classify(games.select("time_control_raw", "white_elo", "black_elo", "result_raw",
                              "utc_date")).select("time_control", year_of(F.col("utc_date")).alias("year"))
    sets = g.groupingSets([[], ["time_control"], ["year"]], "time_control", "year").agg(
        F.count(F.lit(1)).alias("games"), F.grouping_id().alias("gid"))
    # grouping_id bits: time_control is the high bit, year the low bit
    level = (F.when(F.col("gid") == 3, "total").when(F.col("gid") == 1, "time_control")
              .otherwise("year"))
    value = (F.when(F.col("gid") == 1, F.col("time_control"))
              .when(F.col("gid") == 2, F.col("year").cast("string")))
    out = sets.select(level.alias("level"), value.alias("value"), "games")
    return out.where((F.col("level") != "year") | F.col("value").isNotNull())


def source_label(games: DataFrame) -> DataFrame:
    """The only archive of the table, or 'all' when it spans several (or none)."""
    files = games.where(F.col("source_file").isNotNull() & (F.col("source_file") != ""))
    agg = files.agg(F.count_distinct("source_file").alias("n"), F.min("source_file").alias("f"))
    return agg.select(F.when(F.col("n") == 1, archive_name(F.col("f"))).otherwise("all")
                      .alias("label"))


def accuracy_by_rating(games: DataFrame) -> DataFrame:
    g = classify(score(games.select("time_control_raw", "white_elo", "black_elo",
                                    "result_raw", "moves")))
    return (g.groupBy("time_control", "bracket")
             .agg(F.count("average_accuracy").alias("games"),
                  F.avg("average_accuracy").alias("mean_accuracy"),
                  F.avg("avg_accuracy_white").alias("mean_white"),
                  F.avg("avg_accuracy_black").alias("mean_black"))
             .where(F.col("games") > 0))


def blunder_rates(games: DataFrame) -> DataFrame:
    """Share of plies labelled blunder, and counts of mistakes and inaccuracies."""
    g = classify(games.select("time_control_raw", "white_elo", "black_elo", "result_raw",
                              "moves"))

    def labelled(name: str):
        return F.size(F.filter("moves", lambda m: m["label"] == name))

    per_game = g.select("time_control", "bracket", F.size("moves").alias("p"),
                        labelled("blunder").alias("bl"), labelled("mistake").alias("mi"),
                        labelled("inaccuracy").alias("ina"))
    agg = per_game.groupBy("time_control", "bracket").agg(
        F.sum("p").cast("long").alias("plies"), F.sum("bl").cast("long").alias("blunders"),
        F.sum("mi").cast("long").alias("mistakes"), F.sum("ina").cast("long").alias("inaccuracies"))
    return (agg.where(F.col("plies") > 0)
               .withColumn("blunder_rate", F.col("blunders") / F.col("plies")))


def accuracy_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of game accuracy per class.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot class
    costs no more memory than a small one; rank error is about 1/accuracy.
    """
    g = classify(score(games.select("time_control_raw", "white_elo", "black_elo",
                                    "result_raw", "moves")))
    q = F.percentile_approx("average_accuracy", [0.1, 0.5, 0.9], accuracy)
    agg = (g.groupBy("time_control").agg(F.count("average_accuracy").alias("games"), q.alias("q"))
            .where(F.col("games") > 0))
    return agg.select("time_control", "games", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def distinct_sites_approx(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per archive: exact game count and a HyperLogLog estimate of distinct sites."""
    return games.groupBy("source").agg(
        F.count(F.lit(1)).alias("games"),
        F.approx_count_distinct("site", rsd).alias("sites_approx"))


def eval_coverage(games: DataFrame) -> DataFrame:
    g = score(games.select("source", "moves"))
    agg = g.groupBy("source").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("has_eval")).cast("long").alias("evaluated"),
        F.count_if(F.col("average_accuracy").isNotNull()).cast("long").alias("scored"))
    return agg.withColumn("share", F.col("evaluated") / F.col("games"))


def family_accuracy(games: DataFrame, families: DataFrame) -> DataFrame:
    """Per listed family and class: games, White's score and each side's mean accuracy."""
    g = label_openings(classify(score(games.select(
        "time_control_raw", "white_elo", "black_elo", "result_raw", "opening", "moves"))))
    listed = listed_families(families, "popularity")
    g = g.withColumnRenamed("family_popularity", "family").join(listed, "family", "left_semi")
    return g.groupBy("family", "time_control").agg(
        F.count(F.lit(1)).alias("games"), F.avg(_white_score()).alias("white_score"),
        F.avg("avg_accuracy_white").alias("mean_white"),
        F.avg("avg_accuracy_black").alias("mean_black"))


def rating_gap_outcomes(games: DataFrame, band_width: int = 100, max_band: int = 400) -> DataFrame:
    """White's score by rating-difference band per class; both ratings must be known."""
    g = classify(games.select("time_control_raw", "white_elo", "black_elo", "result_raw"))
    g = g.where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
    band = F.floor((F.col("white_elo") - F.col("black_elo")) / band_width) * band_width
    band = F.greatest(F.lit(-max_band), F.least(F.lit(max_band), band)).cast("int")
    return g.groupBy("time_control", band.alias("band")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(_white_score()).alias("white_score"))


def repeated_games(games: DataFrame) -> DataFrame:
    """Sites stored more than once, with copies, first id, sources and first ingest."""
    return (games.where(F.col("site").isNotNull()).groupBy("site").agg(
        F.count(F.lit(1)).alias("copies"), F.min("game_id").alias("first_game_id"),
        F.count_distinct("source").alias("sources"),
        F.min("ingested_at").alias("first_ingested"))
        .where(F.col("copies") >= 2))


def late_games(games: DataFrame) -> DataFrame:
    """Games whose played month differs from their archive's month."""
    played = F.regexp_replace(F.substring("utc_date", 1, 7), r"\.", "-")
    archive = F.substring("source", -7, 7)
    return (games.select("game_id", "source", played.alias("played_month"),
                         archive.alias("source_month"))
                 .where(~F.col("played_month").eqNullSafe(F.col("source_month"))))


def first_games(games: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` games by archive file and id (a top-n, not a full sort)."""
    return (games.select("game_id", "source_file", "site", "utc_date", "opening")
                 .orderBy("source_file", "game_id").limit(n))


def games_for_source(games: DataFrame, name: str) -> DataFrame:
    """Games of one archive; fails when the archive has no games.

    The filter is on the partition column of a written games table, so only
    that archive's files are read.
    """
    picked = games.where(F.col("source") == name)
    if picked.isEmpty():
        raise KeyError(f"unknown archive: {name}")
    return picked


def eval_depth_profile(games: DataFrame) -> DataFrame:
    """Per time-control class and ply number: games reaching the ply, how many of them
    carry a finite evaluation there, and that share.

    Shows where engine analysis stops in the archives. The plies are exploded
    and combined on the map side per (class, ply), a small, bounded key set.
    """
    g = classify(games.select("time_control_raw", "white_elo", "black_elo", "result_raw",
                              "moves"))
    plies = g.select("time_control", F.posexplode("moves").alias("ply", "m"))
    agg = plies.groupBy("time_control", "ply").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(finite(F.col("m.eval")).isNotNull()).cast("long").alias("evaluated"))
    return agg.withColumn("share", F.col("evaluated") / F.col("games"))


def unique_games(games: DataFrame) -> DataFrame:
    """Every game once: of the rows with one ``site``, the one ingested last (ties: smallest id).

    Rows without a site can't be told apart and all stay. Which row stays is settled on the three
    columns that decide it. Whole rows, with all their plies, then only pass by the chosen ones and
    are not sorted. They are dealt out by id too, so a game stored very often is no burden to one task.
    """
    known = games.where(F.col("site").isNotNull())
    latest = (known.groupBy("site", "ingested_at", "game_id").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy(F.col("site").alias("of_site"))
              .agg(F.max(F.struct("ingested_at", -F.col("game_id"), "game_id", "copies")).alias("latest")))

    def stored(chosen: DataFrame) -> DataFrame:
        same = ((F.col("site") == F.col("of_site")) & F.col("ingested_at").eqNullSafe(F.col("latest.ingested_at"))
                & F.col("game_id").eqNullSafe(F.col("latest.game_id")))
        return known.join(chosen.hint("shuffle_hash"), same, "left_semi")

    single = stored(latest.where("latest.copies = 1"))
    # rows that share even their id: any one of them
    alike = stored(latest.where("latest.copies > 1")).groupBy("site").agg(F.first(F.struct(*games.columns)).alias("_game"))
    return single.unionByName(alike.select("_game.*")).unionByName(games.where(F.col("site").isNull()))
