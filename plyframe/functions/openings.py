"""Opening names: the family each report uses, the variant and the side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Family keywords that mark an opening as chosen by Black in the popularity report.
BLACK_KEYWORDS = ("Defense|Indian|Scandinavian|Pirc|Caro-Kann|Benoni|Czech|Owen|"
                  "Philidor|Petrov|Alekhine|Modern|Dutch|Slav")


def strip_ws(c: Column) -> Column:
    """Trim white space of every kind (tabs and CR included) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _base(opening: Column) -> Column:
    return F.substring_index(opening, ":", 1)


def _drop_first_number(c: Column) -> Column:
    # removes only the first " #n" (Spark's regexp_replace replaces every match)
    return F.regexp_replace(c, r"(?s)^(.*?)\s#\d+", "$1")


def family_explorer(opening: Column) -> Column:
    """Text before the first colon, first ``#n`` suffix removed, trimmed."""
    return strip_ws(_drop_first_number(_base(opening)))


def family_popularity(opening: Column) -> Column:
    """The explorer family with every ``Queen's Gambit...`` folded and ``Queen's Pawn`` renamed."""
    fam = _drop_first_number(_base(opening))
    fam = F.regexp_replace(fam, r"^(.*?)Queen's Gambit.*", "$1Queen's Gambit")
    fam = F.regexp_replace(fam, r"(?s)^(.*?)Queen's Pawn", "$1Queen's Pawn Game")
    return strip_ws(fam)


def family_heatmap(opening: Column) -> Column:
    """Text before the first colon, trimmed; null when empty. ``#n`` is kept."""
    fam = strip_ws(_base(opening))
    return F.when(fam != "", fam)


def opening_variant(opening: Column) -> Column:
    """Trimmed text after the first colon, or the empty string."""
    after = F.regexp_extract(opening, r"(?s)^[^:]*:(.*)$", 1)
    return F.when(F.coalesce(F.instr(opening, ":"), F.lit(0)) > 0, strip_ws(after)).otherwise("")


def opening_color(family: Column) -> Column:
    """'black' when the family names a defence-type opening, else 'white'."""
    return F.when(family.isNull(), None).when(
        family.rlike("(?i)" + BLACK_KEYWORDS), "black").otherwise("white")
