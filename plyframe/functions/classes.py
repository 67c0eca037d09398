"""Game classification: time-control class, result value, ratings and brackets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock written as "base" or "base+increment" (seconds), spaces allowed.
CLOCK_PATTERN = r"^\s*(\d+)\s*(?:\+\s*(\d+)\s*)?$"

# Estimated game length (base + 40 * increment) upper bounds of each class.
TIME_CONTROL_LIMITS = [("BULLET", 180), ("BLITZ", 480), ("RAPID", 1500)]
PLAYED_CLASSES = ["BULLET", "BLITZ", "RAPID"]

# Rating brackets shared by the popularity and heatmap reports (lower edge included).
BRACKETS = [("0-500", 500), ("500-1000", 1000), ("1000-1500", 1500), ("1500-2000", 2000)]
TOP_BRACKET = "2000+"


def time_control_class(raw: Column) -> Column:
    """BULLET, BLITZ, RAPID or OTHER from a clock such as ``300+3``."""
    # doubles hold any number of digits, so that an absurd clock is OTHER and not an overflow
    base = F.regexp_extract(raw, CLOCK_PATTERN, 1).try_cast("double")
    inc = F.coalesce(F.regexp_extract(raw, CLOCK_PATTERN, 2).try_cast("double"), F.lit(0.0))
    est = base + F.lit(40) * inc
    out = None
    for name, limit in TIME_CONTROL_LIMITS:
        cond = est < limit
        out = F.when(cond, name) if out is None else out.when(cond, name)
    matched = F.coalesce(raw.rlike(CLOCK_PATTERN), F.lit(False))
    return F.when(matched & base.isNotNull(), out.otherwise("OTHER")).otherwise("OTHER")


def result_value(raw: Column) -> Column:
    """1 for a White win, -1 for a Black win, 0 for anything else."""
    return (F.when(raw == "1-0", 1).when(raw == "0-1", -1).otherwise(0)).cast("tinyint")


def average_elo(white: Column, black: Column) -> Column:
    """Mean of the two ratings, the known one when one is missing."""
    w = white.cast("double")
    b = black.cast("double")
    return F.coalesce((w + b) / F.lit(2.0), w, b)


def rating_bracket(elo: Column) -> Column:
    """Bracket of the popularity and heatmap reports; a null rating is ``2000+``."""
    out = None
    for name, upper in BRACKETS:
        out = F.when(elo < upper, name) if out is None else out.when(elo < upper, name)
    return out.otherwise(TOP_BRACKET)


def explorer_bracket(elo: Column) -> Column:
    """Bracket of the explorer report: everything under 1000 is ``500-1000``."""
    out = F.when(elo < 1000, "500-1000")
    for name, upper in BRACKETS[2:]:
        out = out.when(elo < upper, name)
    return out.otherwise(TOP_BRACKET)


def year_of(utc_date: Column) -> Column:
    """Integer before the first dot of a ``YYYY.MM.DD`` date, or null."""
    head = F.substring_index(utc_date, ".", 1)
    return F.when(head.rlike(r"^[+-]?\d+$"), head.try_cast("int"))


def elo_value(text: Column) -> Column:
    """A rating tag as an integer when it is an optional sign and digits only."""
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def win_score(result_raw: Column, side: Column) -> Column:
    """1 for a win of ``side`` ('white'/'black'), 0 for a loss, 0.5 otherwise."""
    won = F.when(side == "white", result_raw == "1-0").otherwise(result_raw == "0-1")
    lost = F.when(side == "white", result_raw == "0-1").otherwise(result_raw == "1-0")
    return (F.when(F.coalesce(won, F.lit(False)), 1.0)
            .when(F.coalesce(lost, F.lit(False)), 0.0).otherwise(0.5))


def archive_name(file_name: Column) -> Column:
    """Archive base name: the file name less ``.pgn.zst``, ``.zst`` or ``.pgn``."""
    return F.regexp_replace(file_name, r"(\.pgn\.zst|\.zst|\.pgn)$", "")
