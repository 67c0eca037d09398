"""Uploaded files followed from their checksum to the games kept."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from plyframe.operators import stats
from plyframe.plans import jobs
from plyframe.sources.tables import read_table


def test_funnel_agrees_with_the_audit_and_the_ingest(spark, sf001):
    found = {r["path"]: r for r in jobs.upload_funnel(spark, sf001).collect()}
    status = {r["path"]: r["status"] for r in jobs.archive_checksums(spark, sf001).collect()}
    assert {path: r["status"] for path, r in found.items()} == status
    kept = {r["path"]: r["count"] for r in jobs.ingest_archive_files(spark, sf001).groupBy("path").count().collect()}
    assert {path: r["kept"] for path, r in found.items() if r["kept"]} == kept
    for r in found.values():
        assert r["kept"] <= r["parsed"] and (r["status"] != "mismatch" or r["parsed"] == 0)
        assert r["kept_pct"] == (int(20000 * r["kept"] / r["parsed"] + 1) // 2 / 100 if r["parsed"] else 0)


def test_unique_games_stay_as_they_are(spark, sf001, tmp_path):
    once = jobs.unique_games(spark, sf001)
    once.write.parquet(f"{tmp_path}/stored_games.parquet")
    twice = jobs.unique_games(spark, str(tmp_path))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_unique_games_of_odd_rows(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [(1, "a", early), (2, "a", late), (3, "a", late),  # the last ingest, then the smallest id
            (4, "b", late), (4, "b", late), (4, "b", early),  # an id that comes again
            (5, "c", None), (6, "c", None), (7, "d", None), (8, "d", early), (None, "e", late),
            (9, None, early), (9, None, early)]  # without a site all stay
    games = spark.createDataFrame(rows, "game_id long, site string, ingested_at timestamp").withColumn("moves", F.array("site"))
    kept = Counter((r["game_id"], r["site"], r["ingested_at"]) for r in stats.unique_games(games).collect())
    assert kept == Counter([rows[1], rows[3], rows[6], rows[9], rows[10], rows[11], rows[12]])


def test_unique_games_hold_no_plies_while_copies_are_told_apart(spark, sf001):
    unique = stats.unique_games(read_table(spark, sf001, "stored_games"))
    unique.collect()
    ran = unique._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in ran
    assert not [step for step in ran.splitlines() if "Aggregate" in step and "moves" in step]
