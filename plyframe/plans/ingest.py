"""Ingest: PGN lines to the games table.

Split games, validate them, type their headers, parse and annotate plies,
score accuracy, keep the selected games and write them by archive. After the
split everything is per-game column work, with one shuffle that deals the games
out by archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.functions.classes import PLAYED_CLASSES, archive_name, time_control_class
from plyframe.functions.rounding import ratio_half_up_or_zero
from plyframe.operators import parse as P
from plyframe.operators.games import classify, score
from plyframe.operators.scan import game_lines, gathered_games, pgn_scan
from plyframe.schema import INGESTED_GAMES
from plyframe.sources.games_table import next_game_id, read_games, write_games


def with_reasons(games: DataFrame) -> DataFrame:
    """Scanned games with their tag list, tag map, start time and rejection reason."""
    return (P.with_tags(games).withColumn("played_at", P.played_at())
             .withColumn("reason", P.invalid_reason()))


def tagged_games(lines: DataFrame) -> DataFrame:
    """All games of a line table, numbered within their file, with tags and rejection reason."""
    return with_reasons(pgn_scan(lines))


def parsed(tagged: DataFrame, *keys: str) -> DataFrame:
    """Every valid game with typed headers, annotated plies, accuracy and PGN text."""
    typed = tagged.where(F.col("reason").isNull()).select(
        "source_file", *keys, *P.header_columns(),
        P.annotated_moves(P.plies(F.col("movetext"))).alias("moves"),
        P.pgn_text(F.col("tag_list"), F.col("movetext_raw")).alias("pgn_source"))
    return (score(classify(typed)).withColumn("source", source_name(F.col("source_file")))
            .withColumnsRenamed({"series_all": "average_accuracy_per_move",
                                 "series_white": "avg_accuracy_per_move_white",
                                 "series_black": "avg_accuracy_per_move_black"}))


def source_name(file: Column) -> Column:
    """Archive name of a file given by name or path."""
    return archive_name(F.regexp_extract(file, r"([^/]*)$", 1))


def selected(games: DataFrame, eval_only: bool = True, tc_only: bool = True) -> DataFrame:
    """The ingest's optional selection: evaluated games only, played classes only."""
    out = games
    if eval_only:
        out = out.where(F.col("has_eval"))
    if tc_only:
        out = out.where(F.col("time_control").isin(*PLAYED_CLASSES))
    return out


def with_game_ids(games: DataFrame, id_base: int = 0) -> DataFrame:
    """Unique 64-bit ids at or above ``id_base``, assigned without a shuffle.

    ``monotonically_increasing_id`` puts the partition number in the upper
    bits, so ids from one run never collide; ``id_base`` keeps them above the
    ids already stored.
    """
    return games.withColumn("game_id", F.lit(id_base) + F.monotonically_increasing_id())


def ingest_games(games: DataFrame, id_base: int = 0, eval_only: bool = True,
                 tc_only: bool = True) -> DataFrame:
    """Kept games, of those the splitter gathered, in the games-table layout.

    Games whose text holds no evaluation are dropped before anything is parsed. What is left
    is dealt out by archive, large archives to several tasks, so that each archive is written
    as few files. Ids come after that last shuffle, so a repeated task gives the same ids.
    """
    if eval_only:
        games = games.where(F.col("movetext").contains("[%eval"))
    dealt = games.hint("rebalance", "source_file")
    numbered = with_game_ids(parsed(with_reasons(dealt)), id_base)
    kept = selected(numbered, eval_only, tc_only)
    return kept.withColumn("ingested_at", F.current_timestamp()).select(
        *[f.name for f in INGESTED_GAMES.fields])


def ingest_funnel(lines: DataFrame) -> DataFrame:
    """Per archive file: games parsed (valid), kept by the default selection, share kept."""
    games = tagged_games(lines).select(
        "source_file", F.col("reason").isNull().alias("valid"),
        P.annotated_moves(P.plies(F.col("movetext"))).alias("moves"),
        time_control_class(F.coalesce(P.tag("TimeControl"), F.lit(""))).alias("time_control"))
    scored = score(games)
    kept = (F.col("valid") & F.col("has_eval") & F.col("time_control").isin(*PLAYED_CLASSES))
    out = scored.groupBy("source_file").agg(
        F.count_if(F.col("valid")).cast("long").alias("parsed"),
        F.count_if(kept).cast("long").alias("kept"))
    return out.withColumn("kept_pct", ratio_half_up_or_zero(F.col("kept") * 100, F.col("parsed"), 2))


def select_games(lines: DataFrame) -> DataFrame:
    """Each valid game under all four settings of the two selection switches."""
    settings = F.array(*[F.struct(F.lit(e).alias("eval_only"), F.lit(t).alias("tc_only"))
                         for e in (True, False) for t in (True, False)])
    played = F.col("time_control").isin(*PLAYED_CLASSES)
    return (parsed(tagged_games(lines), "game_no")
            .select("source_file", "game_no", "has_eval", "time_control", F.inline(settings))
            .withColumn("kept", (~F.col("eval_only") | F.col("has_eval"))
                        & (~F.col("tc_only") | played))
            .select("source_file", "game_no", "eval_only", "tc_only", "has_eval",
                    "time_control", "kept"))


def invalid_games(lines: DataFrame) -> DataFrame:
    """Games rejected by validation, with the first failed check."""
    return (tagged_games(lines).where(F.col("reason").isNotNull())
            .select("source_file", "game_no", P.tag("Site").alias("site"), "reason"))


def covered_sources(lines: DataFrame) -> DataFrame:
    """The names of the archives in ``lines``, whether or not any of their games is kept."""
    return lines.select(source_name(F.col("source_file")).alias("source")).distinct()


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, id_base: int = 0) -> None:
    """Ingest a line table into the games table at ``table``.

    Each archive in ``lines`` replaces its earlier games, also when none of the new ones is
    kept; other archives stay. New ids are above those in the table and at least ``id_base``.
    A stopped run is simply started again.
    """
    first = max(id_base, next_game_id(read_games(spark, table)))
    write_games(ingest_games(gathered_games(game_lines(lines)), first), table, covered_sources(lines))


def refresh_games(spark: SparkSession, stored: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """``stored`` with the archives in ``lines`` ingested anew.

    Only the new games are written, to ``table``. Stored games of other archives are read
    where they are.
    """
    ingest_lines(spark, lines, table, next_game_id(stored))
    kept = stored.join(covered_sources(lines), "source", "left_anti")
    return kept.unionByName(read_games(spark, table), allowMissingColumns=True)
