"""Split archive lines into games.

Rules (per archive file, lines in order, each line trimmed first): before the
movetext, lines starting with ``[`` are header lines and blank lines are
skipped; the first other line starts the movetext; a blank line or the end of
the file ends the game. A game whose header has no valid tag line is dropped.

A file is cut into chunks of lines, and each chunk is read in order by itself.
What a chunk needs to know of the lines before it (whether it begins inside
movetext, and which game is open) comes from a small table with one row per
chunk. So no step puts a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.openings import strip_ws

# A header line: [Key "Value"], matched after trimming.
TAG_LINE = r'^\[(\w+)\s+"(.*)"\]$'

_FILE = "source_file"
_CHUNK_BITS = 16
_BEFORE = (Window.unboundedPreceding, -1)


def _first_game() -> Column:
    """The game that a file begins with: no earlier line has ended one."""
    return F.struct(F.lit(-1 << 62).alias("part"), F.lit(0).cast("long").alias("nth"))


def _ends(inside: Column) -> Column:
    """Whether a line ends a game: a blank line inside movetext."""
    return F.col("blank") & inside


def _chunked(lines: DataFrame) -> DataFrame:
    """Trimmed lines with their chunk and ``inside``: whether the lines before, in the same
    chunk, leave this one inside movetext; null where they don't tell."""
    trimmed = lines.where(F.col("text").isNotNull()).select(
        _FILE, "line_no", "line_id", strip_ws(F.col("text")).alias("t"),
        F.shiftright("line_no", _CHUNK_BITS).alias("chunk"))
    marked = trimmed.withColumn("blank", F.col("t") == "").withColumn(
        "mark", F.when(F.col("blank"), False).when(~F.col("t").startswith("["), True))
    return marked.withColumn("inside", F.last("mark", ignorenulls=True).over(_in_chunk()))


def _in_chunk():
    return Window.partitionBy(_FILE, "chunk").orderBy("line_no", "line_id", "t").rowsBetween(*_BEFORE)


def _chunk_starts(chunked: DataFrame) -> DataFrame:
    """Per chunk: ``entering`` (it begins inside movetext), ``open_game`` (the game open at its
    start) and ``last_end`` (the game that begins after the last one ended in the file)."""
    chunks = chunked.groupBy(_FILE, "chunk").agg(
        F.max_by("mark", F.when(F.col("mark").isNotNull(), F.struct("line_no", "line_id", "t"))).alias("leaving"),
        F.count_if(_ends(F.col("inside"))).alias("sure"),
        F.count_if(F.col("blank") & F.col("inside").isNull()).alias("maybe"))
    earlier = Window.partitionBy(_FILE).orderBy("chunk").rowsBetween(*_BEFORE)
    ended = F.when(F.col("ends") > 0, F.struct(F.col("chunk").alias("part"), F.col("ends").alias("nth")))
    return (chunks
            .withColumn("entering", F.coalesce(F.last("leaving", ignorenulls=True).over(earlier), F.lit(False)))
            .withColumn("ends", F.col("sure") + F.when(F.col("entering"), F.col("maybe")).otherwise(0))
            .withColumn("open_game", F.coalesce(F.last(ended, ignorenulls=True).over(earlier), _first_game()))
            .withColumn("last_end", F.coalesce(F.max(ended).over(Window.partitionBy(_FILE)), _first_game()))
            .select(_FILE, "chunk", "entering", "open_game", "last_end"))


def game_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its game.

    Input: ``source_file, line_no, line_id, text`` (``line_id`` breaks ties of ``line_no``;
    null texts are skipped). Output: ``source_file, line_no, line_id, t`` (trimmed),
    ``part, nth`` (which order the games of a file), ``is_header`` and ``closed`` (a blank
    line has ended the game).
    """
    chunked = _chunked(lines)
    placed = (chunked.join(_chunk_starts(chunked), [_FILE, "chunk"])
              .withColumn("inside", F.coalesce("inside", "entering"))
              .withColumn("ended", F.count_if(_ends(F.col("inside"))).over(_in_chunk())))
    game = F.when(F.col("ended") > 0, F.struct(F.col("chunk").alias("part"), F.col("ended").alias("nth"))
                  ).otherwise(F.col("open_game"))
    return (placed.where(~F.col("blank")).withColumn("game", game)
            .select(_FILE, "line_no", "line_id", "t", "game.part", "game.nth",
                    (~F.col("inside") & F.col("t").startswith("[")).alias("is_header"),
                    (F.col("game") < F.col("last_end")).alias("closed")))


def gathered_games(assigned: DataFrame) -> DataFrame:
    """One row per kept game of :func:`game_lines`: its texts, ``part`` and ``nth``."""
    gathered = assigned.repartition(_FILE, "part").groupBy(_FILE, "part", "nth").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line_id", "is_header", "t"))).alias("ls"))
    head = F.filter("ls", lambda x: x["is_header"])
    body = F.transform(F.filter("ls", lambda x: ~x["is_header"]), lambda x: x["t"])
    return (gathered.where(F.exists("ls", lambda x: x["is_header"] & x["t"].rlike(TAG_LINE)))
            .select(_FILE, "part", "nth",
                    F.array_join(F.transform(head, lambda x: x["t"]), "\n").alias("header"),
                    F.array_join(body, " ").alias("movetext"),
                    F.array_join(body, "\n").alias("movetext_raw")))


def pgn_scan(lines: DataFrame) -> DataFrame:
    """One row per kept game: ``source_file, game_no, header, movetext, movetext_raw``.

    ``game_no`` counts kept games from 1 within the file. ``header`` is the trimmed tag lines
    joined by LF, ``movetext`` the trimmed movetext lines joined by one space, ``movetext_raw``
    the same joined by LF.
    """
    assigned = game_lines(lines)
    kept = (assigned.where(F.col("is_header") & F.col("t").rlike(TAG_LINE))
            .groupBy(_FILE, "part").agg(F.count_distinct("nth").alias("n")))
    earlier = Window.partitionBy(_FILE).orderBy("part").rowsBetween(*_BEFORE)
    offsets = kept.select(_FILE, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    in_part = F.row_number().over(Window.partitionBy(_FILE, "part").orderBy("nth"))
    return (gathered_games(assigned).withColumn("in_part", in_part).join(offsets, [_FILE, "part"])
            .select(_FILE, (F.col("offset") + F.col("in_part")).alias("game_no"),
                    "header", "movetext", "movetext_raw"))
