"""Published report documents against the flat report tables."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from plyframe.plans import jobs
from plyframe.plans import reports as R
from plyframe.sources.tables import read_table


@pytest.fixture(scope="module")
def entries(spark, sf001):
    found = defaultdict(dict)
    for r in jobs.publish_reports(spark, sf001).collect():
        key = (r["time_control"], r["rating_bracket"], tuple(r["entry"]), r["color"])
        assert key not in found[r["report"]] and r["document"] == f"all_{r['report']}"
        found[r["report"]][key] = (r["position"], r["count"], r["rates"])
    return found


def test_popularity_entries(spark, sf001, entries):
    want, buckets = {}, defaultdict(list)
    for r in jobs.opening_popularity_other(spark, sf001).where("count >= 15").collect():
        buckets[r["time_control"], r["rating_bracket"]].append(r)
    for bucket, rows in buckets.items():
        rows.sort(key=lambda r: (-r["popularity"], r["name"], r["color"]))
        want |= {(*bucket, (r["name"],), r["color"]): (i, r["count"], [r["draw_rate"], r["white_rate"], r["black_rate"]])
                 for i, r in enumerate(rows[:10], 1)}
    assert want and entries["opening_popularity"] == want


def test_heatmap_entries(spark, sf001, entries):
    maps = defaultdict(dict)
    for r in jobs.accuracy_heatmap_unlisted(spark, sf001).orderBy("y", "x").collect():
        held = maps[r["time_control"], r["rating_bracket"]].setdefault(r["opening"], (r["samples"], []))
        held[1].append(r["rate"])
    want = {}
    for bucket, openings in maps.items():
        order = sorted((o for o, (n, _) in openings.items() if n >= 10 and o != "All"), key=lambda o: (-openings[o][0], o))
        want |= {(*bucket, (o,), ""): (i, *openings[o]) for i, o in enumerate(["All", *order[:5]])}
    assert want and entries["opening_accuracy_heatmap"] == want


def test_explorer_entries(spark, sf001, entries):
    want = {(r["time_control"], r["rating_bracket"], tuple(r["path"]), ""):
            (r["rank"], r["count"], [r["white_rate"], r["draw_rate"], r["black_rate"]])
            for r in jobs.opening_tree(spark, sf001).where("size(path) <= 4").collect()}
    assert want and entries["opening_explorer"] == want


def test_document_is_one_json_text(spark, sf001, tmp_path):
    games, families = (read_table(spark, sf001, name) for name in ("stored_games", "opening_families"))
    one = games.where("source = 'games_2020-12'")
    for rows, label in ((one, "games_2020-12"), (one.limit(0), "all")):
        path, = R.publish_reports(rows, families, {"popularity": {}}, str(tmp_path / label)).values()
        assert Path(path).name.startswith(f"{label}_opening_popularity_")
        parts = sorted(Path(path).glob("part-*"))
        document = json.loads("".join(p.read_text() for p in parts))
        assert document["builder"] == "opening_popularity" and document["created_at_unix"] > 0
        want = defaultdict(dict)
        for r in R.popularity_report(rows, families).collect():
            want[r["time_control"]][r["rating_bracket"]] = json.loads(r["payload"])
        assert document["payload"] == want


def test_unknown_report_fails_before_any_work(tmp_path):
    with pytest.raises(KeyError, match="no_such_report"):
        R.publish_reports(None, None, {"popularity": {}, "no_such_report": {}}, str(tmp_path))
