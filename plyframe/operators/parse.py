"""Parse scanned games: tags, start time, validity, typed headers, plies, PGN text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.functions.classes import elo_value, year_of
from plyframe.functions.openings import strip_ws
from plyframe.operators.scan import TAG_LINE

FINISHED = ["1-0", "0-1", "1/2-1/2"]

# Tokens of movetext: a comment (an unclosed one runs to the end) or a run of
# characters up to white space or "{".
TOKEN = r"\{[^}]*\}?|[^\s{]+"
EVAL_IN_COMMENT = r"\[%eval\s+([^\]]+)\]"

# Characters that mark token kinds when pairing moves with the comments that
# follow them: white space, which no move holds and comments have replaced.
_SEP, _COMMENT, _SKIP, _MOVE = "\n", "\r", "\f", "\t"

# Move suffixes, tried in this order at the end of the move, and their labels.
SUFFIX = r"(\?\?|\?!|\?|!!|!)$"
SUFFIX_LABELS = {"??": "blunder", "?!": "inaccuracy", "?": "mistake",
                 "!!": "brilliant", "!": "excellent"}

_TAG_ENTRY = "struct<tag:string,value:string,first_pos:int>"


def tag_entries(header: Column) -> Column:
    """Distinct tags of a header block in order of first appearance, last value winning.

    ``first_pos`` is the 1-based position of the key's first line among the
    lines matching the tag pattern.
    """
    matching = F.filter(F.split(header, "\n"), lambda line: line.rlike(TAG_LINE))
    entries = F.transform(matching, lambda line, i: F.struct(
        F.regexp_extract(line, TAG_LINE, 1).alias("tag"),
        F.regexp_extract(line, TAG_LINE, 2).alias("value"),
        (i + 1).alias("first_pos")))

    def keep_last(acc: Column, e: Column) -> Column:
        seen = F.exists(acc, lambda a: a["tag"] == e["tag"])
        replaced = F.transform(acc, lambda a: F.when(
            a["tag"] == e["tag"],
            F.struct(a["tag"].alias("tag"), e["value"].alias("value"),
                     a["first_pos"].alias("first_pos"))).otherwise(a))
        return F.when(seen, replaced).otherwise(F.concat(acc, F.array(e)))

    return F.aggregate(entries, F.array().cast(f"array<{_TAG_ENTRY}>"), keep_last)


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a row generator's only row.

    Filters on a generated column are not pushed below it. Below an ordinary column they
    would be, with a copy of ``value`` for every use.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_tags(scanned: DataFrame) -> DataFrame:
    """Add ``tag_list`` (ordered entries) and ``tags`` (a map) to scanned games."""
    listed = _computed_once(scanned, "tag_list", tag_entries(F.col("header")))
    return _computed_once(listed, "tags", F.map_from_entries(F.transform(
        "tag_list", lambda e: F.struct(e["tag"], e["value"]))))


def tag(name: str) -> Column:
    return F.col("tags").getItem(name)


def date_text() -> Column:
    """``UTCDate``, or ``Date`` when that is missing or empty."""
    utc = tag("UTCDate")
    return F.when(utc.isNotNull() & (utc != ""), utc).otherwise(tag("Date"))


def played_at() -> Column:
    """UTC start time; a missing or impossible time of day means midnight."""
    d = date_text()
    t = tag("UTCTime")
    date_ok = d.rlike(r"^\d{4}\.\d{1,2}\.\d{1,2}$")
    time_ok = F.coalesce(t.rlike(r"^\d{1,2}:\d{1,2}:\d{1,2}$"), F.lit(False))
    with_time = F.when(time_ok, F.try_to_timestamp(F.concat(d, F.lit(" "), t),
                                                   F.lit("yyyy.M.d H:m:s")))
    midnight = F.try_to_timestamp(d, F.lit("yyyy.M.d"))
    return F.when(F.coalesce(date_ok, F.lit(False)), F.coalesce(with_time, midnight))


def result_tag() -> Column:
    return F.coalesce(tag("Result"), F.lit("*"))


def variant_ok() -> Column:
    v = tag("Variant")
    return v.isNull() | (F.lower(v) == "standard")


def invalid_reason() -> Column:
    """First failed check: 'bad_date', 'unfinished' or 'variant'; null for a valid game."""
    return (F.when(played_at().isNull(), "bad_date")
             .when(~result_tag().isin(*FINISHED), "unfinished")
             .when(~variant_ok(), "variant"))


def header_columns() -> list[Column]:
    """Typed header columns of a valid game."""
    return [
        tag("Event").alias("event"),
        tag("Site").alias("site"),
        date_text().alias("utc_date"),
        year_of(date_text()).alias("year"),
        F.coalesce(tag("TimeControl"), F.lit("")).alias("time_control_raw"),
        elo_value(tag("WhiteElo")).alias("white_elo"),
        elo_value(tag("BlackElo")).alias("black_elo"),
        result_tag().alias("result_raw"),
        tag("ECO").alias("eco"),
        tag("Opening").alias("opening"),
    ]


def _eval_value(run: Column) -> Column:
    # the last comment of the run that holds an eval decides; its first eval is read
    raw = F.regexp_extract(
        run, rf"(?s)^.*{_COMMENT}[^{_SEP}]*?\[%eval\s+([^\]{_SEP}]+)\]", 1)
    s = strip_ws(raw)
    number = F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))
    return F.when((raw != "") & ~s.startswith("#"),
                  F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number))


def plies(movetext: Column) -> Column:
    """Ordered plies ``array<struct<move, eval>>`` of flat movetext.

    Results, ``$n`` glyphs and move numbers are skipped; every other token,
    variation text included, is a ply. A comment belongs to the latest ply
    before it and its ``[%eval X]`` sets that ply's eval, later ones winning.
    """
    tokens = F.regexp_extract_all(movetext, F.lit(TOKEN), 0)
    kinds = F.transform(tokens, lambda t: (
        F.when(t.startswith("{"), F.concat(F.lit(_COMMENT), F.translate(t, "\n\r\f\t", "    ")))
         .when(t.isin(*FINISHED, "*") | t.startswith("$")
               | (t.rlike(r"^[0-9.]+$") & t.contains(".") & t.rlike("[0-9]")), F.lit(_SKIP))
         .otherwise(F.concat(F.lit(_MOVE), t))))
    encoded = F.concat(F.lit(_SEP), F.array_join(kinds, _SEP))
    # the possessive "*+" repeats in a loop; a plain "*" would recurse once per comment or glyph
    pattern = F.lit(rf"{_MOVE}([^{_SEP}]*)((?:{_SEP}(?:{_COMMENT}[^{_SEP}]*|{_SKIP}))*+)")
    moves = F.regexp_extract_all(encoded, pattern, 1)
    runs = F.regexp_extract_all(encoded, pattern, 2)
    return F.transform(F.arrays_zip(moves.alias("m"), runs.alias("r")), lambda z: F.struct(
        z["m"].alias("move"), _eval_value(z["r"]).alias("eval")))


def annotated_moves(raw_plies: Column) -> Column:
    """Plies with suffixes split off: ``array<struct<move, eval, tag, label>>``."""
    def one(p: Column) -> Column:
        suffix = F.regexp_extract(p["move"], SUFFIX, 1)
        has = suffix != ""
        label = None
        for k, v in SUFFIX_LABELS.items():
            label = F.when(suffix == k, v) if label is None else label.when(suffix == k, v)
        bare = F.when(has, F.regexp_replace(p["move"], SUFFIX, "")).otherwise(p["move"])
        return F.struct(bare.alias("move"), p["eval"].alias("eval"),
                        F.when(has, suffix).alias("tag"), label.alias("label"))
    return F.transform(raw_plies, one)


def pgn_text(tag_list: Column, movetext_raw: Column) -> Column:
    """Tag lines in first-appearance order, a blank line, the trimmed movetext, LF."""
    lines = F.transform(tag_list, lambda e: F.concat(
        F.lit("["), e["tag"], F.lit(' "'), e["value"], F.lit('"]\n')))
    return F.concat(F.array_join(lines, ""), F.lit("\n"), strip_ws(movetext_raw), F.lit("\n"))
