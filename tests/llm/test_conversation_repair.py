"""Conversation repair against all possible edits of short conversations, and a plain search of long ones."""

import hashlib
import itertools
import random
import re

import pytest

from plyframe.llm.conversation_repair import cheapest_edits, repair_conversations, span_cell

WELL_FORMED = re.compile(r"(s?(ua)+)?")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_repairs(kinds):
    """Cost and edits of every way to repair up to three rows, with at most two insertions in a row."""
    inserted = [("I" * len(s), "".join(s)) for n in range(3) for s in itertools.product("ua", repeat=n)]
    rows = []
    for kind in kinds:
        own = kind.lower()
        rows.append([("D", "")] + ([] if kind == "x" else [("K", own), ("R", "u"), ("R", "a")]))
    for edits in itertools.product(*[c for row in rows for c in (inserted, row)], inserted):
        if WELL_FORMED.fullmatch("".join(roles for _, roles in edits)):
            audit = "".join(letters for letters, _ in edits)
            kept = [e[0] != "D" for e in edits[1::2]]
            yield sum(map(COSTS.get, audit)) + 5 * sum(k and t.isupper() for k, t in zip(kept, kinds)), audit


@pytest.mark.parametrize("n", [0, 1, 2])
def test_cheapest_edits_equal_a_search_of_all_edits(n):
    for kinds in itertools.product("suaoxSUA", repeat=n):
        assert cheapest_edits(span_cell("".join(kinds))) == min(all_repairs(kinds)), kinds


def test_three_rows():
    for kinds in random.Random(4).sample(list(itertools.product("suaoxUA", repeat=3)), 12):
        assert cheapest_edits(span_cell("".join(kinds))) == min(all_repairs(kinds)), kinds


def row_by_row(kinds):
    """The cheapest repair, by extending the cheapest ways to reach each last role row by row."""
    after = {"": "us", "s": "u", "u": "a", "a": "u"}

    def insert(ways):
        for _ in range(3):
            for last, (cost, audit) in list(ways.items()):
                for role in set(after[last]) - {"s"}:
                    ways[role] = min(ways.get(role, (cost + 5, audit + "I")), (cost + 5, audit + "I"))
        return ways

    ways = insert({"": (0, "")})
    for kind in kinds:
        new = {}
        for last, (cost, audit) in ways.items():
            options = [(last, cost + 2, audit + "D")]
            if kind != "x":
                more = 5 * kind.isupper()
                options += [(r, cost + more + (r != kind.lower()), audit + ("K" if r == kind.lower() else "R"))
                            for r in after[last] if r != "s" or kind.lower() == "s"]
            for role, *way in options:
                new[role] = min(new.get(role, tuple(way)), tuple(way))
        ways = insert(new)
    return min(ways[""], ways.get("a", ways[""]))


def test_long_spans():
    rng = random.Random(5)
    for n in [5, 9, 30, 200]:
        for _ in range(40):
            kinds = "".join(rng.choices("suaoxUA", weights=[1, 9, 9, 1, 1, 1, 1], k=n))
            assert cheapest_edits(span_cell(kinds)) == row_by_row(kinds)


def expected(rows):
    """A conversation's repair in plain Python, from its rows in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, kinds, faults = set(), "", dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        kind = role[:1] if role[:1] in ("s", "u", "a") else "o"
        kinds += "x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = row_by_row(kinds)
    left, out = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit in "RI":
            role = "assistant" if out and out[-1][0] == "u" else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_tables_of_made_up_chats(spark):
    """The chats are made up, with repeated, empty and broken-off messages and unknown roles."""
    rng, rows = random.Random(6), []
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", None, "Ok.\n", "Fine.  "]
    for conv in [*range(60), None]:
        turn = 0
        for _ in range(rng.choice([1, 3, 8, 40])):
            turn += rng.choice([1, 1, 1, 2])
            row = (conv, turn, rng.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
                   rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    rows += [(100, None, "user", "Hi."), (100, None, "user", "Hi."), (101, 1 << 62, "user", "Hi."),
             (101, 3, "user", "Ho.")]
    want = {}
    for conv in {r[0] for r in rows}:
        want[conv] = expected(sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    df = df.selectExpr("*", "1 as conv", "'x' as fault", "2 as copies", "null as checksum")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(df).collect()}
    assert got == want
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_conversation_that_spans_tasks(spark):
    rows = [(1, t, ("user", "assistant", "assistant")[t % 3], f"Text {t}.") for t in range(3000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        row, = repair_conversations(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(row)[1:] == expected([r[1:] for r in rows])
