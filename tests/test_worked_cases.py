"""Hand-built inputs for the rules that SQL does not state well.

The PGN text, manifests and games below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from plyframe.functions.movetext import clean_movetext, movetext_sans
from plyframe.functions.rounding import ratio_half_up
from plyframe.operators import explorer as X
from plyframe.operators import games as G
from plyframe.operators import parse as P
from plyframe.operators import stats as S
from plyframe.operators.scan import  pgn_scan
from plyframe.plans import ingest as I
from plyframe.plans import reports as R
from plyframe.schema import PGN_LINES, STORED_GAMES

MOVES_TYPE = "array<struct<move:string,eval:double,tag:string,label:string>>"

# Made-up archive text: a normal game, a header block continued after a blank
# line with an impossible date, bare movetext, and a Chess960 game whose
# comment is never closed and whose file lacks the final blank line.
ARCHIVE = [
    '[Event "x"]', '[Site "s1"]', '  [UTCDate "2024.02.03"]  ', '[Result "1-0"]',
    '[Site "s1b"]', "",
    "1. e4 {[%eval 0.3]} e5?! 2.Nf3 $1 { [%eval #-3] } 1-0", "", "",
    '[Event "y"]', "   ", '[Site "s2"]', '[Result "0-1"]', '[UTCDate "2024.2.30"]',
    "1. d4 d5", "",
    "1. c4 c5", "",
    '[Site "s3"]', '[Result "1/2-1/2"]', '[UTCDate "2024.01.01"]', '[Variant "Chess960"]',
    "1. e4 { unclosed [%eval 0.5]",
]


def _lines(spark, rows_by_file):
    rows = []
    line_id = 0
    for name, lines in rows_by_file.items():
        for i, text in enumerate(lines):
            line_id += 1
            rows.append((line_id, name, i * 10, text))
    return spark.createDataFrame(rows, PGN_LINES).select("source_file", "line_no", "line_id", "text")


def test_split_games(spark):
    scanned = pgn_scan(_lines(spark, {"games_2024-02.pgn.zst": ARCHIVE})).orderBy("game_no").collect()
    assert [r.game_no for r in scanned] == [1, 2, 3]
    first, second, third = scanned
    assert first.header.split("\n")[2] == '[UTCDate "2024.02.03"]'
    assert first.movetext == "1. e4 {[%eval 0.3]} e5?! 2.Nf3 $1 { [%eval #-3] } 1-0"
    assert second.header == '[Event "y"]\n[Site "s2"]\n[Result "0-1"]\n[UTCDate "2024.2.30"]'
    assert second.movetext_raw == "1. d4 d5"
    assert third.movetext == "1. e4 { unclosed [%eval 0.5]"


def test_tags_validation_and_plies(spark):
    tagged = I.tagged_games(_lines(spark, {"games_2024-02.pgn.zst": ARCHIVE}))
    rows = {r.game_no: r for r in tagged.select(
        "game_no", "reason", P.tag("Site").alias("site"),
        P.plies(F.col("movetext")).alias("plies")).collect()}
    assert rows[1].site == "s1b"
    assert [rows[g].reason for g in (1, 2, 3)] == [None, "bad_date", "variant"]
    assert [(p.move, p.eval) for p in rows[1].plies] == [("e4", 0.3), ("e5?!", None),
                                                          ("2.Nf3", None)]
    assert [(p.move, p.eval) for p in rows[3].plies] == [("e4", 0.5)]
    annotated = tagged.where("game_no = 1").select(
        P.annotated_moves(P.plies(F.col("movetext"))).alias("m")).first().m
    assert [(p.move, p.tag, p.label) for p in annotated] == [
        ("e4", None, None), ("e5", "?!", "inaccuracy"), ("2.Nf3", None, None)]


def test_suffix_rules(spark):
    df = spark.createDataFrame([("e4!?",), ("e4???",), ("Nf3!!",), ("d4",)], "move string")
    got = df.select(P.annotated_moves(F.array(F.struct("move", F.lit(None).cast("double")
                                                        .alias("eval"))))[0].alias("p")).collect()
    assert [(r.p.move, r.p.label) for r in got] == [
        ("e4!", "mistake"), ("e4?", "blunder"), ("Nf3", "brilliant"), ("d4", None)]


def _accuracy(mean):
    return math.floor(100 * math.exp(-mean / 100) * 100 + 0.5) / 100


def _brute_accuracy(evals):
    last = {0: None, 1: None}
    losses = []
    for i, e in enumerate(evals):
        if e is None or not math.isfinite(e):
            continue
        side = i % 2
        if last[side] is not None:
            losses.append((side, abs(e - last[side]) * 100))
        last[side] = e
    series_all, series = [], {0: [], 1: []}
    total, n, side_total, side_n = 0.0, 0, {0: 0.0, 1: 0.0}, {0: 0, 1: 0}
    for side, loss in losses:
        total += loss
        n += 1
        side_total[side] += loss
        side_n[side] += 1
        series_all.append(_accuracy(total / n))
        series[side].append(_accuracy(side_total[side] / side_n[side]))
    mean = (lambda t, k: _accuracy(t / k) if k else None)
    return (any(e is not None and math.isfinite(e) for e in evals), mean(total, n),
            mean(side_total[0], side_n[0]), mean(side_total[1], side_n[1]),
            series_all, series[0], series[1])


def test_accuracy_matches_a_plain_loop(spark):
    rng = random.Random(7)
    rows = []
    for gid in range(300):
        n = rng.randint(0, 40)
        evals = [rng.choice([None, float("nan"), round(rng.uniform(-3, 3), 2)])
                 if rng.random() < 0.3 else round(rng.uniform(-3, 3), 2) for _ in range(n)]
        rows.append((gid, [(f"m{i}", e, None, None) for i, e in enumerate(evals)]))
    df = spark.createDataFrame(rows, f"game_id long, moves {MOVES_TYPE}")
    got = {r.game_id: r for r in G.game_accuracy(df).collect()}
    for gid, moves in rows:
        want = _brute_accuracy([m[1] for m in moves])
        r = got[gid]
        assert (r.has_eval, r.average_accuracy, r.avg_accuracy_white, r.avg_accuracy_black,
                r.series_all, r.series_white, r.series_black) == want


def _brute_tree(games, max_depth=8):
    """The explorer recursion: rank siblings among the games under the parent."""
    out = {}

    def walk(subset, depth, prefix):
        if depth >= max_depth:
            return
        counts = {}
        for seq, res in subset:
            if len(seq) > depth:
                counts.setdefault(seq[depth], []).append(res)
        ranked = sorted(counts.items(), key=lambda kv: (-len(kv[1]), kv[0]))
        limit = 10 if depth < 2 else 3
        for rank, (move, results) in enumerate(ranked[:limit], start=1):
            path = (*prefix, move)
            out[path] = (len(results), rank)
            walk([(s, r) for s, r in subset if len(s) > depth and s[depth] == move],
                 depth + 1, path)
    walk(games, 0, ())
    return out


def test_explorer_prunes_like_the_recursion(spark):
    rng = random.Random(3)
    alphabet = ["e4", "d4", "c4", "Nf3", "g3", "b3", "f4", "e5", "c5", "e6", "d5", "Nf6"]
    games = []
    for _ in range(400):
        seq = tuple(rng.choice(alphabet[: rng.randint(2, 12)]) for _ in range(rng.randint(0, 10)))
        games.append((seq, rng.choice([1, 0, -1])))
    results = {1: "1-0", 0: "1/2-1/2", -1: "0-1"}
    rows = [(i, "300+0", 1200, 1200, results[res], None,
             [(m, None, None, None) for m in seq]) for i, (seq, res) in enumerate(games)]
    df = spark.createDataFrame(rows, "game_id long, time_control_raw string, white_elo int, "
                               f"black_elo int, result_raw string, opening string, moves {MOVES_TYPE}")
    got = {tuple(r.path): (r["count"], r["rank"]) for r in X.opening_explorer(df).collect()}
    assert got == _brute_tree(games)


def test_tree_weights_sum_leaves(spark):
    rows = [(i, "60+0", 1600, 1600, "1-0", None, [(m, None, None, None) for m in seq])
            for i, seq in enumerate([["e4", "e5"], ["e4", "e5"], ["e4", "c5"], ["e4"], ["d4"]])]
    df = spark.createDataFrame(rows, "game_id long, time_control_raw string, white_elo int, "
                               f"black_elo int, result_raw string, opening string, moves {MOVES_TYPE}")
    w = {tuple(r.path): (r.weight, r.share) for r in X.tree_weights(X.opening_explorer(df)).collect()}
    assert w[("e4",)] == (3, 0.75)
    assert w[("d4",)] == (1, 0.25)
    assert w[("e4", "e5")] == (2, 0.5)


def test_movetext_cleaning(spark):
    texts = ['[Event "x"]\n1.e4 {note} (1... c5 2. Nf3) e5 $2 2. Nf3 1-0',
             "1... c5 \t e4 *", None, "1.e4 e5 2.Nf3 1/2-1/2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(clean_movetext(F.col("t")).alias("c"), movetext_sans(F.col("t")).alias("s")).collect()
    assert [r.c for r in got] == ["e4 e5 2. Nf3", "1... c5 e4 *", "", "e4 e5 Nf3"]
    assert [r.s for r in got] == [["1.e4", "e5", "Nf3"], ["c5", "e4"], [], ["1.e4", "e5", "2.Nf3"]]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (1, 8), (0, 5), (3, 0)], "n long, m long")
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("m"), 4).alias("r")).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.125, 0.0, None]


def _game(site):
    return [f'[Site "{site}"]', '[UTCDate "2024.03.01"]', '[Result "1-0"]', '[TimeControl "60+0"]', "",
            "1. e4 { [%eval 0.1] } e5 { [%eval 0.2] } 1-0", ""]


def test_unknown_names_fail(spark, tmp_path):
    games = spark.createDataFrame([], STORED_GAMES)
    with pytest.raises(KeyError):
        R.run_reports(spark, games, spark.createDataFrame([], "family string, popularity_list "
                                                              "boolean, heatmap_list boolean"),
                      ["popularity", "no_such_report"], str(tmp_path))
    with pytest.raises(KeyError):
        S.games_for_source(games, "games_1999-01")


def test_explorer_document_nests_the_tree(spark, sf001):
    from plyframe.plans import jobs
    tree = jobs.opening_explorer(spark, sf001)
    docs = R.explorer_documents(tree).collect()
    flat = {(r.time_control, r.rating_bracket, tuple(r.path)): r["count"] for r in tree.collect()}
    seen = {}

    def walk(bucket, nodes, prefix):
        for node in nodes:
            path = (*prefix, node["move"])
            seen[(*bucket, path)] = node["count"]
            assert "children" not in node or node["children"]
            walk(bucket, node.get("children", []), path)

    for d in docs:
        walk((d.time_control, d.rating_bracket), json.loads(d.payload), ())
    assert seen == flat


def test_approximate_answers_are_close(spark, sf001):
    from plyframe.plans import jobs
    games = spark.read.parquet(f"{sf001}/stored_games.parquet")
    exact = {r.source: r.n for r in games.where("site is not null").groupBy("source")
             .agg(F.count_distinct("site").alias("n")).collect()}
    for r in jobs.distinct_sites_approx(spark, sf001).collect():
        assert abs(r.sites_approx - exact.get(r.source, 0)) <= 0.05 * exact.get(r.source, 0)
    acc = G.score(G.classify(games)).where("average_accuracy is not null")
    for r in jobs.accuracy_quantiles(spark, sf001).collect():
        values = sorted(x.average_accuracy for x in acc.where(
            F.col("time_control") == r.time_control).collect())
        n = len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_refresh_replaces_only_reingested_archives(spark, sf001):
    from plyframe.functions.classes import archive_name
    from plyframe.plans import jobs
    stored = spark.read.parquet(f"{sf001}/stored_games.parquet")
    lines = spark.read.parquet(f"{sf001}/pgn_lines.parquet")
    refreshed = jobs.games_refresh(spark, sf001)
    reingested = {r.s for r in lines.select(archive_name(F.col("source_file")).alias("s"))
                  .distinct().collect()}
    new_rows = jobs.ingest_games(spark, sf001)
    kept = stored.where(~F.col("source").isin(*reingested))
    assert refreshed.count() == kept.count() + new_rows.count()
    cols = ["game_id", "source", "site", "utc_date", "opening"]
    assert kept.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0
    stale = refreshed.where(F.col("source").isin(*reingested)).select("source", "site", "utc_date")
    assert stale.exceptAll(new_rows.select("source", "site", "utc_date")).count() == 0
    kept_ids = {r.game_id for r in kept.select("game_id").collect()}
    new_ids = [r.game_id for r in refreshed.where(F.col("source").isin(*reingested))
               .select("game_id").collect()]
    assert len(set(new_ids)) == len(new_ids) and not kept_ids & set(new_ids)


def test_heatmap_and_popularity_documents_match_the_flat_tables(spark, sf001):
    from plyframe.plans import jobs
    grid = jobs.accuracy_heatmap(spark, sf001)
    flat = {(r.time_control, r.rating_bracket, r.opening, r.y, r.x):
            (r.rate, r.rate_white, r.rate_black, r.n, r.n_white, r.n_black) for r in grid.collect()}
    docs = R.heatmap_documents(grid).collect()
    per_tc = {}
    seen = 0
    for d in docs:
        per_tc[d.time_control] = per_tc.get(d.time_control, 0) + 1
        for opening, m in json.loads(d.payload).items():
            for y in range(10):
                for x in range(10):
                    key = (d.time_control, d.rating_bracket, opening, y, x)
                    assert tuple(m["heatmap"][y][x]) + tuple(m["cell_samples"][y][x]) == flat[key]
                    seen += 1
    assert seen == len(flat) and set(per_tc.values()) == {5}
    pop = jobs.opening_popularity(spark, sf001)
    ranked = {(r.time_control, r.rating_bracket): [] for r in pop.collect()}
    for r in pop.orderBy("rank").collect():
        ranked[(r.time_control, r.rating_bracket)].append(
            {"name": r.name, "popularity": r.popularity, "color": r.color, "count": r["count"],
             "win_rate": [r.draw_rate, r.white_rate, r.black_rate]})
    for d in R.popularity_documents(pop).collect():
        assert json.loads(d.payload) == ranked[(d.time_control, d.rating_bracket)]


def test_legacy_layout_round_trip(spark):
    from plyframe.operators import legacy as L
    # made-up games: a quote and a backslash in a move, NaN and missing evals, no plies
    rows = [(1, "s", "u1", [('e4"', 0.25, None, None), ("e5\\", float("nan"), "?", "mistake"),
                            ("Nf3", None, "!!", "brilliant")]),
            (2, "s", None, []), (3, "s", "u3", None)]
    games = spark.createDataFrame(rows, f"game_id long, source string, site string, moves {MOVES_TYPE}")
    encoded = L.games_encode(games)
    first = json.loads(encoded.where("game_id = 1").first().moves_json)
    assert first == [{"move": 'e4"', "eval": 0.25}, {"move": "e5\\", "eval": None, "tag": "?",
                                                      "label": "mistake"},
                     {"move": "Nf3", "eval": None, "tag": "!!", "label": "brilliant"}]
    back = {r.game_id: [tuple(m) for m in r.moves] for r in L.games_decode(encoded).collect()}
    assert back == {1: [('e4"', 0.25, None, None), ("e5\\", None, "?", "mistake"),
                        ("Nf3", None, "!!", "brilliant")], 2: [], 3: []}


def test_legacy_layout_of_odd_plies(spark):
    from plyframe.operators import legacy as L
    # made-up plies: nulls, and values that look like fields of the layout
    plies = [None, (None, None, None, "good"), ('{"eval":', -0.0, '"eval":"NaN"', None), ("a,", float("inf"), "", "NaN"),
             ("NaN", 1e300, '\\"eval":"NaN"', '\\{"eval":')]
    games = spark.createDataFrame([(1, "s", "u", plies)], f"game_id long, source string, site string, moves {MOVES_TYPE}")
    assert L.games_encode(games).first().moves_json == (
        r'[{"move":null,"eval":null},{"move":null,"eval":null,"label":"good"},'
        r'{"move":"{\"eval\":","eval":-0.0,"tag":"\"eval\":\"NaN\""},{"move":"a,","eval":null,"tag":"","label":"NaN"},'
        r'{"move":"NaN","eval":1.0E300,"tag":"\\\"eval\":\"NaN\"","label":"\\{\"eval\":"}]')
