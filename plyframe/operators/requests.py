"""Answering users' report requests, and naming games by the opening catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.functions.movetext import clean_movetext, movetext_sans, numbered_movetext
from plyframe.functions.openings import strip_ws

RATE_OF_SIDE = {"white": "white_rate", "black": "black_rate", "draw": "draw_rate",
                "both": "draw_rate"}


def normalised_requests(queries: DataFrame, report: str) -> DataFrame:
    """Requests of one report with bucket and side normalised."""
    return queries.where(F.col("report") == report).select(
        "query_id",
        F.lower(strip_ws(F.col("time_control"))).alias("time_control"),
        F.regexp_replace("rating_bracket", r"\s", "").alias("rating_bracket"),
        F.lower(strip_ws(F.col("side"))).alias("side"),
        F.col("opening"), F.col("pgn_text"))


def popularity_slices(queries: DataFrame, popularity: DataFrame,
                      min_games: int = 15) -> DataFrame:
    """For each popularity request, the shown openings of its bucket and the side's rate."""
    req = normalised_requests(queries, "popularity").where(
        F.col("side").isin(*RATE_OF_SIDE))
    shown = popularity.where(F.col("count") >= min_games)
    joined = req.join(shown, ["time_control", "rating_bracket"])
    rate = None
    for side, col in RATE_OF_SIDE.items():
        rate = (F.when(F.col("side") == side, F.col(col)) if rate is None
                else rate.when(F.col("side") == side, F.col(col)))
    return joined.select("query_id", "name", "color", "count", "popularity",
                         rate.alias("win_rate"))


def heatmap_slices(queries: DataFrame, grid: DataFrame, sparse_below: int = 10) -> DataFrame:
    """For each heatmap request, its heatmap's 100 cells with the side's rate and games."""
    req = normalised_requests(queries, "heatmap").where(
        F.col("side").isin("white", "black", "both"))
    req = req.withColumn("opening", F.coalesce(strip_ws(F.col("opening")), F.lit("All")))
    joined = req.join(grid, ["time_control", "rating_bracket", "opening"])
    side = F.col("side")
    value = (F.when(side == "white", F.col("rate_white"))
              .when(side == "black", F.col("rate_black")).otherwise(F.col("rate")))
    games = (F.when(side == "white", F.col("n_white"))
              .when(side == "black", F.col("n_black")).otherwise(F.col("n")))
    return joined.select("query_id", "x", "y", (F.col("x") * 10).alias("x0"),
                         (F.col("y") * 10).alias("y0"), value.alias("value"),
                         games.alias("games"), (games < sparse_below).alias("sparse"))


def line_lookup(queries: DataFrame, tree: DataFrame) -> DataFrame:
    """Find each explorer request's node by its exact move path, with fallbacks."""
    req = normalised_requests(queries, "explorer").withColumn(
        "path", movetext_sans(F.col("pgn_text")))
    nodes = tree.select("time_control", "rating_bracket", "path", "name", "variant",
                        "count", F.lit(True).alias("_hit"))
    joined = req.join(nodes, ["time_control", "rating_bracket", "path"], "left")
    found = F.coalesce(F.col("_hit"), F.lit(False)) & (F.size("path") > 0)
    asked = strip_ws(F.col("opening"))
    fallback = F.when(asked.isNull() | (asked == ""), "All Openings").otherwise(asked)
    return joined.select(
        "query_id", found.alias("found"),
        F.when(found, F.col("name")).otherwise(fallback).alias("title"),
        F.when(found, F.col("variant")).otherwise(F.lit("")).alias("variant"),
        F.when(found, F.col("count")).alias("count"))


def numbered_moves(games: DataFrame) -> DataFrame:
    """Each game's moves as numbered movetext."""
    return games.select("game_id", numbered_movetext(
        F.transform("moves", lambda m: m["move"])).alias("movetext"))


def with_detected_name(rows: DataFrame, text: str, catalog: DataFrame) -> DataFrame:
    """Add ``detected``: the name of the longest catalog line that column ``text`` starts with.

    Lines are compared in numbered form. Ties on length go to the smallest catalog position;
    no match gives null. Each text's beginnings, of the lengths that catalog lines have, are
    looked up in the catalog by an equi-join, and are folded back into one row before any
    shuffle if Spark can broadcast the catalog.
    """
    line = numbered_movetext(F.split(strip_ws(F.col("line")), " "))
    lines = (catalog.select(line.alias("_line"), "name", "position").where("_line is not null")
             .groupBy("_line").agg(F.min_by("name", "position").alias("_name")))
    lengths = lines.agg(F.collect_set(F.length("_line"))).scalar()
    asked = rows.withColumns({"_row": F.monotonically_increasing_id(), "_lengths": lengths})
    starts = F.transform(F.filter("_lengths", lambda n: n <= F.length(text)),
                         lambda n: F.substring(F.col(text), F.lit(1), n))
    return (asked.select("_row", *rows.columns, F.explode_outer(starts).alias("_line"))
            .join(lines, "_line", "left")
            .groupBy("_row", *rows.columns)
            .agg(F.max_by("_name", F.when(F.col("_name").isNotNull(), F.length("_line"))).alias("detected"))
            .drop("_row"))


def detect_opening(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name each game by the longest catalog line its numbered movetext starts with."""
    text = numbered_movetext(F.transform("moves", lambda m: m["move"]))
    longest = catalog.agg(F.max(F.length(numbered_movetext(F.split(strip_ws(F.col("line")), " "))))).scalar()
    numbered = games.select("game_id", F.substring(text, F.lit(1), longest).alias("_t"))
    return with_detected_name(numbered, "_t", catalog).select("game_id", "detected")


def explorer_name_coverage(tree: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per bucket: how often an explorer node's most frequent family agrees with the
    catalog opening its own move path starts with.

    ``nodes`` counts kept nodes, ``detected`` those whose path matches a catalog
    line, ``agree`` those whose name equals the family (text before ':',
    trimmed) of the detected opening; ``share = agree / detected``, null when
    nothing is detected. Audits the opening names written in the archives.
    """
    nodes = tree.select("time_control", "rating_bracket", "name",
                        numbered_movetext(F.col("path")).alias("_t"))
    named = with_detected_name(nodes, "_t", catalog).withColumnRenamed("detected", "_d")
    family = strip_ws(F.substring_index(F.col("_d"), ":", 1))
    agg = named.groupBy("time_control", "rating_bracket").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count("_d").alias("detected"),
        F.count_if(F.col("_d").isNotNull() & (F.col("name") == family)).cast("long")
        .alias("agree"))
    return agg.withColumn("share", F.when(F.col("detected") > 0,
                                          F.col("agree") / F.col("detected")))


def clean_requests(queries: DataFrame) -> DataFrame:
    return queries.select("query_id", clean_movetext(F.col("pgn_text")).alias("movetext"))


def request_sans(queries: DataFrame) -> DataFrame:
    return queries.select("query_id", movetext_sans(F.col("pgn_text")).alias("sans"))
