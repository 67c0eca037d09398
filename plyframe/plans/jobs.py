"""Named jobs over a folder of tables: each takes ``(spark, base_dir)``.

``base_dir`` holds the project tables as ``<name>.parquet``. Jobs that write
(the ingests, the refresh, report exports) write under a fresh folder inside
the session's shared checkpoint folder and read their result back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.operators import comebacks
from plyframe.operators import explorer as X
from plyframe.operators import games as G
from plyframe.operators import heatmap as H
from plyframe.operators import legacy as L
from plyframe.operators import parse as P
from plyframe.operators import popularity as POP
from plyframe.operators import requests as Q
from plyframe.operators import stats as S
from plyframe.operators.scan import pgn_scan as scan_lines
from plyframe.plans import ingest as I
from plyframe.plans.archives import ingest_archive_files as ingest_uploads
from plyframe.plans.archives import upload_funnel as count_uploads
from plyframe.plans import reports as R
from plyframe.sources.archives import audit_archives
from plyframe.session import checkpoint_dir
from plyframe.sources.games_table import read_games
from plyframe.sources.pgn_text import lines_from_table
from plyframe.sources.tables import read_table

HOT_ARCHIVE = "games_2020-12"


def _games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_games")


def _families(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "opening_families")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return lines_from_table(read_table(spark, base, "pgn_lines"))


def _queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "position_queries")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/plyframe-{purpose}-{uuid.uuid4().hex}"


# --- games table: per-game columns -------------------------------------------------

def game_classes(spark, base):
    return G.game_classes(_games(spark, base))


def opening_labels(spark, base):
    return G.opening_labels(_games(spark, base))


def eval_swings(spark, base):
    return G.eval_swings(_games(spark, base))


def running_accuracy(spark, base):
    return G.running_accuracy(_games(spark, base))


def game_accuracy(spark, base):
    return G.game_accuracy(_games(spark, base))


def numbered_movetext(spark, base):
    return Q.numbered_moves(_games(spark, base))


def detect_opening(spark, base):
    return Q.detect_opening(_games(spark, base), read_table(spark, base, "opening_catalog"))


def games_encode(spark, base):
    return L.games_encode(_games(spark, base))


def late_games(spark, base):
    return S.late_games(_games(spark, base))


def first_games(spark, base):
    return S.first_games(_games(spark, base))


def games_for_source(spark, base):
    g = _games(spark, base).select("game_id", "source", "site", "utc_date", "opening", "moves")
    return S.games_for_source(g, HOT_ARCHIVE)


# --- statistics ----------------------------------------------------------------------

def corpus_stats(spark, base):
    return S.corpus_stats(_games(spark, base))


def source_label(spark, base):
    return S.source_label(_games(spark, base))


def accuracy_by_rating(spark, base):
    return S.accuracy_by_rating(_games(spark, base))


def blunder_rates(spark, base):
    return S.blunder_rates(_games(spark, base))


def accuracy_quantiles(spark, base):
    return S.accuracy_quantiles(_games(spark, base))


def distinct_sites_approx(spark, base):
    return S.distinct_sites_approx(_games(spark, base))


def eval_coverage(spark, base):
    return S.eval_coverage(_games(spark, base))


def family_accuracy(spark, base):
    return S.family_accuracy(_games(spark, base), _families(spark, base))


def eval_depth_profile(spark, base):
    return S.eval_depth_profile(_games(spark, base))


def rating_gap_outcomes(spark, base):
    return S.rating_gap_outcomes(_games(spark, base))


def repeated_games(spark, base):
    return S.repeated_games(_games(spark, base))


# --- popularity ----------------------------------------------------------------------

def opening_outcomes(spark, base):
    return POP.opening_outcomes(_games(spark, base)).select(
        "time_control", "rating_bracket", "family", "color", "games", "white_wins",
        "black_wins", "draws")


def opening_popularity(spark, base):
    return POP.opening_popularity(_games(spark, base), _families(spark, base))


def opening_popularity_other(spark, base):
    return POP.opening_popularity(_games(spark, base), _families(spark, base),
                                  group_unlisted=True)


def top_openings(spark, base):
    return POP.top_openings(opening_popularity(spark, base))


def popularity_extents(spark, base):
    return POP.popularity_extents(opening_popularity(spark, base))


def popularity_slices(spark, base):
    return Q.popularity_slices(_queries(spark, base), opening_popularity(spark, base))


def opening_trends(spark, base):
    return POP.opening_trends(_games(spark, base), _families(spark, base))


def popularity_by_month(spark, base):
    return POP.popularity_by_month(_games(spark, base), _families(spark, base))


def opening_impact(spark, base):
    return POP.opening_impact(_games(spark, base), _families(spark, base))


# --- heatmap -------------------------------------------------------------------------

def player_samples(spark, base):
    return H.player_samples(_games(spark, base))


def phase_accuracy(spark, base):
    return H.phase_accuracy(_games(spark, base))


def accuracy_by_phase_family(spark, base):
    return H.accuracy_by_phase_family(_games(spark, base), _families(spark, base))


def heatmap_cells(spark, base):
    return H.heatmap_cells(_games(spark, base), _families(spark, base))


def accuracy_heatmap(spark, base):
    return H.accuracy_heatmap(_games(spark, base), _families(spark, base))


def accuracy_heatmap_unlisted(spark, base):
    return H.accuracy_heatmap(_games(spark, base), _families(spark, base),
                              group_unlisted=False, include_unknown=True)


def top_heatmaps(spark, base):
    return H.top_heatmaps(heatmap_cells(spark, base))


def heatmap_slices(spark, base):
    return Q.heatmap_slices(_queries(spark, base), accuracy_heatmap(spark, base))


def opening_comebacks(spark, base):
    return comebacks.opening_comebacks(_games(spark, base))


# --- explorer ------------------------------------------------------------------------

def next_move_stats(spark, base):
    return X.line_stats(_games(spark, base)).select(
        "time_control", "rating_bracket", "path", "depth", "move", "count", "white_rate",
        "draw_rate", "black_rate")


def top_moves(spark, base):
    return X.top_moves(X.line_stats(_games(spark, base))).select(
        "time_control", "rating_bracket", "path", "depth", "count", "rank")


def opening_explorer(spark, base):
    return X.opening_explorer(_games(spark, base))


def opening_tree(spark, base):
    return X.opening_tree(_games(spark, base))


def tree_weights(spark, base):
    return X.tree_weights(opening_explorer(spark, base))


def outcome_shares(spark, base):
    return X.outcome_shares(opening_explorer(spark, base))


def opening_subtree(spark, base):
    return X.opening_subtree(opening_explorer(spark, base),
                             read_table(spark, base, "opening_catalog"))


def explorer_name_coverage(spark, base):
    return Q.explorer_name_coverage(opening_explorer(spark, base),
                                    read_table(spark, base, "opening_catalog"))


def line_lookup(spark, base):
    return Q.line_lookup(_queries(spark, base), opening_explorer(spark, base))


def opening_repertoire(spark, base):
    return X.opening_repertoire(_games(spark, base))


# --- user movetext -------------------------------------------------------------------

def clean_movetext(spark, base):
    return Q.clean_requests(_queries(spark, base))


def movetext_sans(spark, base):
    return Q.request_sans(_queries(spark, base))


# --- parsing archive text ------------------------------------------------------------

def pgn_scan(spark, base):
    return scan_lines(_lines(spark, base))


def pgn_tags(spark, base):
    t = I.tagged_games(_lines(spark, base))
    return t.select("source_file", "game_no", F.inline("tag_list"))


def game_timestamp(spark, base):
    return I.tagged_games(_lines(spark, base)).select("source_file", "game_no", "played_at")


def valid_games(spark, base):
    t = I.tagged_games(_lines(spark, base)).where(F.col("reason").isNull())
    return t.select("source_file", "game_no", P.tag("Site").alias("site"),
                    P.result_tag().alias("result_raw"))


def invalid_games(spark, base):
    return I.invalid_games(_lines(spark, base))


def game_headers(spark, base):
    t = I.tagged_games(_lines(spark, base)).where(F.col("reason").isNull())
    return t.select("source_file", "game_no", *P.header_columns())


def _valid_plies(spark, base, annotated: bool) -> DataFrame:
    t = I.tagged_games(_lines(spark, base)).where(F.col("reason").isNull())
    plies = P.plies(F.col("movetext"))
    if annotated:
        plies = P.annotated_moves(plies)
    return t.select("source_file", "game_no", F.posexplode(plies).alias("ply", "p")).select(
        "source_file", "game_no", "ply", "p.*")


def game_plies(spark, base):
    return _valid_plies(spark, base, False)


def move_annotations(spark, base):
    return _valid_plies(spark, base, True)


def pgn_rebuild(spark, base):
    t = I.tagged_games(_lines(spark, base)).where(F.col("reason").isNull())
    return t.select("source_file", "game_no",
                    P.pgn_text(F.col("tag_list"), F.col("movetext_raw")).alias("pgn_source"))


def select_games(spark, base):
    return I.select_games(_lines(spark, base))


def ingest_funnel(spark, base):
    return I.ingest_funnel(_lines(spark, base))


INGEST_COLUMNS = ["game_id", "source", "site", "utc_date", "year", "time_control_raw",
                  "time_control", "white_elo", "black_elo", "average_elo", "result_raw",
                  "result_value", "eco", "opening", "has_eval", "average_accuracy",
                  "avg_accuracy_white", "avg_accuracy_black", "moves", "pgn_source"]


def ingest_games(spark, base):
    """Ingest the archive lines into a new games table and read it back."""
    table = scratch_folder(spark, "games")
    I.ingest_lines(spark, _lines(spark, base), table)
    return read_games(spark, table).select(*INGEST_COLUMNS)


REFRESH_COLUMNS = ["game_id", "source", "site", "utc_date", "time_control_raw", "white_elo",
                   "black_elo", "result_raw", "eco", "opening", "moves"]


def games_refresh(spark, base):
    """The stored games, with the archives of the line table ingested anew."""
    refreshed = I.refresh_games(spark, _games(spark, base), _lines(spark, base), scratch_folder(spark, "refresh"))
    return refreshed.select(*REFRESH_COLUMNS)


def unique_games(spark, base):
    """Write the stored games, each held once, partitioned by archive, and read them back."""
    table = scratch_folder(spark, "unique")
    stored = _games(spark, base)
    S.unique_games(stored).write.partitionBy("source").parquet(table)
    return spark.read.schema(stored.schema).parquet(table).select(*stored.columns)


# --- uploaded archive files ----------------------------------------------------------

def archive_checksums(spark, base):
    return audit_archives(read_table(spark, base, "archive_files"),
                          read_table(spark, base, "checksum_lines"))


ARCHIVE_COLUMNS = ["path", "source", "site", "utc_date", "time_control", "white_elo",
                   "black_elo", "result_value", "opening", "has_eval", "average_accuracy", "moves"]


def ingest_archive_files(spark, base):
    """Audit the uploaded files, ingest the accepted ones into a new table, read it back."""
    table = scratch_folder(spark, "uploads")
    ingest_uploads(spark, read_table(spark, base, "archive_files"),
                   read_table(spark, base, "checksum_lines"), table)
    return read_games(spark, table).withColumnRenamed("source_file", "path").select(*ARCHIVE_COLUMNS)


def upload_funnel(spark, base):
    return count_uploads(read_table(spark, base, "archive_files"), read_table(spark, base, "checksum_lines"))


# --- report documents ----------------------------------------------------------------

def report_documents(spark, base):
    """Nested per-bucket payloads of the popularity, heatmap and explorer reports."""
    return R.report_documents(_games(spark, base), _families(spark, base))


PUBLISHED = {
    "popularity": {"group_unlisted": True, "min_games": 15, "top": 10},
    "heatmap": {"group_unlisted": False, "include_unknown": True, "min_samples": 10, "top": 5},
    "explorer": {"max_depth": 4, "min_games": 20},
}


def publish_reports(spark, base):
    """Publish the three reports with chosen limits, and list every entry of the written documents."""
    games = _games(spark, base)
    folders = R.publish_reports(games, _families(spark, base), PUBLISHED, scratch_folder(spark, "published"))
    entries = {"popularity": R.popularity_entries, "heatmap": R.heatmap_entries,
               "explorer": lambda buckets: R.explorer_entries(buckets, PUBLISHED["explorer"]["max_depth"])}
    listed = [entries[name](R.read_document(spark, path)).select(
        F.lit(R.TITLES[name]).alias("report"), F.lit(path.split("/")[-1].rpartition("_")[0]).alias("document"),
        "time_control", "rating_bracket", "entry", "color", "position", "count", "rates")
        for name, path in folders.items()]
    return listed[0].unionByName(listed[1]).unionByName(listed[2])


def run_reports(spark, base):
    """Run the three reports by name, export them, and read the exported records back."""
    folders = R.run_reports(spark, _games(spark, base), _families(spark, base),
                            ["popularity", "heatmap", "explorer"],
                            scratch_folder(spark, "reports"))
    return R.read_reports(spark, folders)
