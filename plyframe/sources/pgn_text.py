"""PGN text as a line table ``source_file, line_no, line_id, text``.

Line order within a file is what the game splitter needs; positions may have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def lines_from_table(df: DataFrame) -> DataFrame:
    """A stored line table (``line_id, source_file, line_no, text``)."""
    return df.select("source_file", "line_no", "line_id", "text")


def read_pgn_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read PGN files, plain or compressed (``.zst``, ``.gz``, ...), as lines; ``source_file`` is the path.

    Plain files split across tasks; a compressed file is read by one task and the splitter then
    spreads its lines. A line's number is that of its split's first byte plus its place among the
    task's lines. These are fewer than the bytes of a split that another one follows, so
    numbers rise through a file. LF or CRLF ends a line, invalid UTF-8 becomes U+FFFD, and a
    leading byte-order mark goes.
    """
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return (raw.select(F.col("_metadata.file_path").alias("source_file"),
                       (F.col("_metadata.file_block_start") + place).alias("line_no"),
                       F.regexp_replace(F.make_valid_utf8("value"), "\r$", "").alias("text"))
               .withColumn("line_id", F.col("line_no")))


def decode_bytes(content: Column) -> Column:
    """Bytes to text: invalid UTF-8 becomes U+FFFD and a leading byte-order mark goes."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def lines_from_bytes(files: DataFrame, name_col: str = "name",
                     content_col: str = "content") -> DataFrame:
    """Split whole-file byte contents into lines; LF or CRLF ends a line."""
    text = decode_bytes(F.col(content_col))
    exploded = files.select(F.col(name_col).alias("source_file"),
                            F.posexplode(F.split(text, "\n")).alias("pos", "text"))
    return exploded.select(
        "source_file", (F.col("pos") + 1).cast("long").alias("line_no"),
        (F.col("pos") + 1).cast("long").alias("line_id"),
        F.regexp_replace("text", "\r$", "").alias("text"))
