"""User movetext: cleaning, splitting into moves, and numbered formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers' regular expressions see it (Unicode spaces, tabs, BOM).
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
_WORD = "[A-Za-z0-9_]"


def _strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def _without_tags_and_comments(text: Column) -> Column:
    s = F.coalesce(text, F.lit(""))
    lines = F.split(s, "\n")
    kept = F.filter(lines, lambda line: ~_strip_unicode(line).startswith("["))
    s = F.array_join(kept, " ")
    s = F.regexp_replace(s, r"\{[^}]*\}", " ")
    s = F.regexp_replace(s, r"\([^)]*\)", " ")
    return F.regexp_replace(s, r"\$[0-9]+", " ")


def _collapse(s: Column) -> Column:
    return _strip_unicode(F.regexp_replace(s, rf"{_WS}+", " "))


def clean_movetext(text: Column) -> Column:
    """Drop tags, comments, variations, glyphs, attached move numbers and results."""
    s = _without_tags_and_comments(text)
    # a move number goes only when a word character follows it: "1.e4" loses "1."
    s = F.regexp_replace(s, rf"(?<!{_WORD})[0-9]+\.(\.\.)?(?={_WORD})", " ")
    s = F.regexp_replace(s, rf"(?<!{_WORD})[0-9]+\.\.\.(?={_WORD})", " ")
    # results bounded by word characters; a free-standing "*" has no boundary and stays
    s = F.regexp_replace(
        s, rf"(?<!{_WORD})(1-0|0-1|1/2-1/2)(?!{_WORD})|(?<={_WORD})\*(?={_WORD})", " ")
    return _collapse(s)


def movetext_sans(text: Column) -> Column:
    """The moves of user movetext, without move numbers or results; [] when none."""
    s = _collapse(_without_tags_and_comments(text))
    tokens = F.split(s, " ")
    return F.filter(tokens, lambda t: (t != "")
                    & ~t.rlike(r"^[0-9]+\.{1,3}$")
                    & ~t.isin("1-0", "0-1", "1/2-1/2", "*"))


def numbered_movetext(moves: Column) -> Column:
    """Format an array of SAN moves as ``1. e4 e5 2. Nf3``; '' for no moves."""
    parts = F.transform(moves, lambda m, i: F.when(
        i % 2 == 0, F.concat((F.floor(i / 2) + 1).cast("string"), F.lit(". "), m)).otherwise(m))
    return F.coalesce(F.array_join(parts, " "), F.lit(""))
