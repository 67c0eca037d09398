"""DuckDB SQL stating the results of the corpus statistics and quality reports."""

from plyframe.operators.games_sql import CLASSED, LABELLED, SWINGS

ACCURACY_BY_RATING = f"""
WITH {CLASSED}, {SWINGS}
SELECT b.time_control, b.bracket, count(*) AS games,
  avg(s.average_accuracy) AS mean_accuracy, avg(s.avg_accuracy_white) AS mean_white,
  avg(s.avg_accuracy_black) AS mean_black
FROM bracketed b JOIN scored s USING (game_id)
WHERE s.average_accuracy IS NOT NULL
GROUP BY ALL"""

BLUNDER_RATES = f"""
WITH {CLASSED},
ply_labels AS (
  SELECT b.time_control, b.bracket, unnest(b.moves).label AS label
  FROM bracketed b
)
SELECT time_control, bracket, count(*) AS plies,
  count(*) FILTER (WHERE label = 'blunder') AS blunders,
  count(*) FILTER (WHERE label = 'mistake') AS mistakes,
  count(*) FILTER (WHERE label = 'inaccuracy') AS inaccuracies,
  count(*) FILTER (WHERE label = 'blunder') / count(*) AS blunder_rate
FROM ply_labels GROUP BY ALL"""

CORPUS_STATS = f"""
WITH {CLASSED},
years AS (
  SELECT TRY_CAST(regexp_extract(split_part(utc_date, '.', 1), '^([+-]?\\d+)$', 1) AS INTEGER)
         AS year
  FROM stored_games
)
SELECT 'total' AS level, NULL::VARCHAR AS value, count(*) AS games FROM stored_games
UNION ALL
SELECT 'time_control', time_control, count(*) FROM bracketed GROUP BY ALL
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(*) FROM years WHERE year IS NOT NULL GROUP BY ALL"""

SOURCE_LABEL = r"""
WITH files AS (
  SELECT DISTINCT source_file FROM stored_games
  WHERE source_file IS NOT NULL AND source_file <> ''
)
SELECT CASE WHEN (SELECT count(*) FROM files) = 1
  THEN regexp_replace((SELECT min(source_file) FROM files), '(\.pgn\.zst|\.zst|\.pgn)$', '')
  ELSE 'all' END AS label"""

EVAL_COVERAGE = f"""
WITH {SWINGS}
SELECT g.source, count(*) AS games, count(*) FILTER (WHERE s.has_eval) AS evaluated,
  count(s.average_accuracy) AS scored,
  count(*) FILTER (WHERE s.has_eval) / count(*) AS share
FROM stored_games g JOIN scored s USING (game_id)
GROUP BY ALL"""

FAMILY_ACCURACY = f"""
WITH {CLASSED}, {LABELLED}, {SWINGS}
SELECT l.family_popularity AS family, b.time_control, count(*) AS games,
  avg(CASE b.result_value WHEN 1 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END) AS white_score,
  avg(s.avg_accuracy_white) AS mean_white, avg(s.avg_accuracy_black) AS mean_black
FROM bracketed b JOIN labels l USING (game_id) JOIN scored s USING (game_id)
WHERE l.family_popularity IN (SELECT family FROM opening_families WHERE popularity_list)
GROUP BY ALL"""

RATING_GAP_OUTCOMES = f"""
WITH {CLASSED}
SELECT time_control,
  CAST(greatest(-400, least(400, floor((white_elo - black_elo) / 100) * 100)) AS INTEGER) AS band,
  count(*) AS games,
  avg(CASE result_value WHEN 1 THEN 1.0 WHEN 0 THEN 0.5 ELSE 0.0 END) AS white_score
FROM bracketed
WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL
GROUP BY ALL"""

REPEATED_GAMES = """
SELECT site, count(*) AS copies, min(game_id) AS first_game_id,
  count(DISTINCT source) AS sources, min(ingested_at) AS first_ingested
FROM stored_games WHERE site IS NOT NULL
GROUP BY site HAVING count(*) >= 2"""

LATE_GAMES = """
SELECT game_id, source, replace(substr(utc_date, 1, 7), '.', '-') AS played_month,
  right(source, 7) AS source_month
FROM stored_games
WHERE replace(substr(utc_date, 1, 7), '.', '-') IS DISTINCT FROM right(source, 7)"""

FIRST_GAMES = """
SELECT game_id, source_file, site, utc_date, opening
FROM stored_games ORDER BY source_file, game_id LIMIT 3"""

GAMES_FOR_SOURCE = """
SELECT game_id, source, site, utc_date, opening, moves
FROM stored_games WHERE source = 'games_2020-12'"""

EVAL_DEPTH_PROFILE = f"""
WITH {CLASSED},
plies AS (
  SELECT time_control, unnest(moves).eval AS ev, generate_subscripts(moves, 1) - 1 AS ply
  FROM bracketed
)
SELECT time_control, CAST(ply AS INTEGER) AS ply, count(*) AS games,
  count(*) FILTER (WHERE isfinite(ev)) AS evaluated,
  count(*) FILTER (WHERE isfinite(ev)) / count(*) AS share
FROM plies GROUP BY ALL"""

UNIQUE_GAMES = """
SELECT * FROM stored_games WHERE site IS NULL
UNION ALL
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY ingested_at DESC NULLS LAST, game_id) AS n
  FROM stored_games WHERE site IS NOT NULL) WHERE n = 1"""
