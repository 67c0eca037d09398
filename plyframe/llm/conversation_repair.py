"""Repairing the structure of chat conversations.

A well-formed conversation is empty, or an optional system message followed by one or more
pairs of a user's and an assistant's message. Damaged ones are parsed by a weighted repair
grammar in Chomsky normal form. Its phrases are the stretches of a well-formed conversation,
told apart by what came before a stretch and what it ends with; two neighbouring phrases
form a phrase. Rows may be kept, given another role or deleted, and messages may be
inserted. A cell holds, for one span of rows and each phrase, the cheapest edits that turn
the rows into it. Cells are filled bottom-up by span length. As every stretch is a phrase of
its own, one split of a span finds its minimum, so spans of doubled length do, and a
conversation takes time in proportion to its rows.

Rows are parsed where a range partitioning puts them, without their texts. A conversation
that spans several tasks gives one cell for each, which are then combined like other cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyframe.llm.tables import written

#: Cost of each edit, by its initial: keep, give another role, delete, insert.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Further cost of a row that stays although its text breaks off.
TRUNCATED = 5

# What a conversation so far ends with: nothing yet, a system, a user's or an assistant's message.
_ENDS = range(4)
_USER = {0: 2, 1: 2, 3: 2}
_ASSISTANT = {2: 3}
_SYSTEM = {0: 1}
_PLAYED = {"u": _USER, "a": _ASSISTANT, "s": _SYSTEM}

# The cheapest (cost, edits) for each phrase, at 4 * before + after; None where there is none.
Cell = tuple[tuple[int, str] | None, ...]


def _cell(edits: list[tuple[int, str, dict[int, int]]]) -> Cell:
    best: dict[int, tuple[int, str]] = {}
    for cost, edit, moves in edits:
        for before, after in moves.items():
            at = 4 * before + after
            best[at] = min(best.get(at, (cost, edit)), (cost, edit))
    return tuple(best.get(i) for i in range(16))


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together.

    Among equally cheap edits the smallest string counts. None of these is the beginning of
    another, since more edits of the same rows cost more, so the smallest parts give the smallest whole.
    """
    out: list[tuple[int, str] | None] = []
    for before in _ENDS:
        for after in _ENDS:
            found = [(a[0] + b[0], a[1] + b[1]) for middle in _ENDS
                     if (a := left[4 * before + middle]) and (b := right[4 * middle + after])]
            out.append(min(found, default=None))
    return tuple(out)


_STAY = {end: end for end in _ENDS}
_ONE_INSERTED = _cell([(0, "", _STAY), (COSTS["I"], "I", _USER), (COSTS["I"], "I", _ASSISTANT)])
#: The span without rows. More than two insertions in a row only come back to where they began.
INSERTIONS = join_cells(_ONE_INSERTED, _ONE_INSERTED)


@lru_cache(maxsize=None)
def row_cell(kind: str) -> Cell:
    """The cell of one row, with messages inserted before it.

    ``kind`` is the role's initial (``o`` for other roles), in upper case if the text breaks
    off, or ``x`` for a row that has to go.
    """
    edits = [(COSTS["D"], "D", _STAY)]
    if kind != "x":
        more = TRUNCATED if kind.isupper() else 0
        edits += [(COSTS["R"] + more, "R", _USER), (COSTS["R"] + more, "R", _ASSISTANT),
                  (COSTS["K"] + more, "K", _PLAYED.get(kind.lower(), {}))]
    return join_cells(INSERTIONS, _cell(edits))


def combined(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, in order, by doubling span lengths."""
    while len(cells) > 1:
        cells = [join_cells(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


@lru_cache(maxsize=50_000)
def _short_span(kinds: str) -> Cell:
    return combined([row_cell(k) for k in kinds])


def span_cell(kinds: str, length: int = 8) -> Cell:
    """The cell of consecutive rows, given by their kinds. Cells of short spans are remembered."""
    return combined([_short_span(kinds[i:i + length]) for i in range(0, len(kinds), length)])


def cheapest_edits(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of the rows that ``cell`` covers."""
    whole = join_cells(cell, INSERTIONS)
    return min(whole[0], whole[3])  # nothing, or an assistant's message at the end


def _order() -> list[str]:
    """The order of a conversation's rows: by turn, nulls first; rows of one turn by role and checksum."""
    return ["conv", "turn", "role", "checksum"]


def _read(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text.cast("binary")).alias("checksum"),
                       text.alias("text"))


def marked_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows of every conversation, without their texts, with their number and first fault.

    Columns: ``conv, turn, role, checksum, copies``, ``fault`` of the first copy (``blank``: only
    white space; ``duplicate``: role and text seen earlier; ``truncated``: the last character
    doesn't end a sentence; else null) and ``repeats``, the fault of the other copies.
    """
    seen = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    state = F.when(seen == "", "blank").when(~seen.isin(".", "!", "?"), "truncated")
    distinct = written(_read(rows).withColumn("state", state).groupBy(*_order()).agg(
        F.count(F.lit(1)).alias("copies"), F.first("state").alias("state")))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    said = ["conv", "role", "checksum"]
    again = distinct.groupBy(*said).agg(F.min(turn).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select(*[F.col(c).alias(f"_{c}") for c in said], "first")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in said])
    repeats = F.when(F.col("state") == "blank", "blank").otherwise("duplicate")
    later = F.coalesce(turn > F.col("first"), F.lit(False))
    return distinct.join(again, same, "left").select(
        *_order(), "copies", F.when(later, repeats).otherwise(F.col("state")).alias("fault"), repeats.alias("repeats"))


_PART = ("conv {}, part long, first string, last string, illegal long, costs array<long>, edits array<string>")
_LEGAL = {"su", "ua", "au"}


def _part(conv, number: int, first: str, last: str, illegal: int, cell: Cell) -> tuple:
    return conv, number, first, last, illegal, [c and c[0] for c in cell], [c and c[1] for c in cell]


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows of one conversation, also across frames. The first column is its id."""
    rows = (row for frame in frames for row in zip(*[frame[c].tolist() for c in frame.columns], strict=True))
    return groupby(rows, key=lambda row: None if pd.isna(row[0]) else row[0])


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 5_000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held = []
    yield pd.DataFrame(held, columns=columns, dtype=object)


def cheapest_repairs(marked: DataFrame) -> DataFrame:
    """``conv``, ``illegal`` (neighbouring rows whose roles may not follow each other), ``cost`` and ``audit``."""
    kind_of = marked.schema["conv"].dataType.simpleString()
    schema = _PART.format(kind_of)
    columns = [c.split()[0] for c in schema.split(", ")]
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*_PLAYED), initial).otherwise("o")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    kinds = F.concat(kind, F.repeat(F.lit("x"), (F.col("copies") - 1).cast("int")))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 32

        def parts():
            for number, (conv, rows) in enumerate(_runs(frames)):
                initials, copies, held = zip(*[row[1:] for row in rows], strict=True)
                illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
                yield _part(conv, task + number, initials[0], initials[-1], illegal + sum(copies) - len(copies),
                            span_cell("".join(held)))
        return _frames(parts(), columns)

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def repairs():
            for conv, rows in _runs(frames):
                _, firsts, lasts, illegal, costs, edits = zip(*[row[1:] for row in rows], strict=True)
                between = sum(a + b not in _LEGAL for a, b in zip(lasts, firsts[1:]))
                cells = [tuple(None if e is None else (int(c), e) for c, e in zip(*cell, strict=True))
                         for cell in zip(costs, edits, strict=True)]
                yield conv, sum(illegal) + between, *cheapest_edits(combined(cells))
        return _frames(repairs(), ["conv", "illegal", "cost", "audit"])

    parts = (marked.repartitionByRange(*_order()).sortWithinPartitions(*_order())
             .select("conv", initial.alias("initial"), "copies", kinds.alias("kinds")).mapInPandas(parse, schema))
    return (parts.repartition("conv").sortWithinPartitions("conv", "part")
            .mapInPandas(combine, f"conv {kind_of}, illegal long, cost long, audit string"))


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits of ``repairs``: ``conv_id, position, role, text``.

    Rows of one conversation follow each other in order. They pass through one task as a
    stream; only its edits are held.
    """
    texts = _read(rows).withColumn("is_row", F.lit(True))
    plans = repairs.select("conv", F.col("audit").alias("text"), F.lit(False).alias("is_row"))
    both = (texts.unionByName(plans, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", "is_row", *_order()[1:]).select("conv", "is_row", "role", "text"))

    def replay(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def turns():
            for conv, found in _runs(frames):
                position, last = 0, ""
                for edit in next(found)[3]:
                    role, text = next(found)[2:] if edit != "I" else ("", "")
                    if edit == "D":
                        continue
                    if edit != "K":
                        role = "assistant" if last == "u" else "user"
                    yield conv, position, role, text
                    position, last = position + 1, role[0]
        return _frames(turns(), ["conv_id", "position", "role", "text"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return both.mapInPandas(replay, f"conv_id {kind}, position long, role string, text string")


def turn_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, as ``role:text`` lines."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def sums():
            for conv, rows in _runs(frames):
                total = hashlib.sha256()
                for _, position, role, text in rows:
                    total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv, total.hexdigest()
        return _frames(sums(), ["_conv", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInPandas(run, f"_conv {kind}, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``): its faults and cheapest repair.

    ``gaps`` counts missing turns between the first and the last. ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault, ``illegal`` neighbours whose roles may not
    follow each other. ``audit`` holds the initials of the edits in order (Keep, Rerole, Delete,
    Insert), the smallest string among equally cheap ones; ``repaired_sha256`` is the checksum of
    the repaired conversation. A null role or text counts as one space, null turns come first,
    a null ``conv_id`` is a conversation too, and repeated rows are duplicates.
    """
    marked = written(marked_rows(rows))
    repairs = written(cheapest_repairs(marked))

    def rows_with(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, 1).otherwise(0)
                     + F.when(F.col("repeats") == fault, F.col("copies") - 1).otherwise(0)).alias(fault)

    wide = F.col("turn").cast("decimal(20,0)")
    gaps = F.coalesce((F.max(wide) - F.min(wide) + 1 - F.count_distinct("turn")).try_cast("long"), F.lit(0))
    faults = marked.groupBy("conv").agg(gaps.alias("gaps"), *map(rows_with, ("blank", "duplicate", "truncated")))
    sums = turn_checksums(repaired_turns(rows, repairs))
    return (faults.join(repairs.withColumnRenamed("conv", "_repaired"), F.col("conv").eqNullSafe(F.col("_repaired")))
            .join(sums, F.col("conv").eqNullSafe(F.col("_conv")), "left")
            .select(F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
