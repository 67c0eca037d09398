"""DuckDB SQL stating the results of the per-game columns, used to test the Spark jobs.

Each constant reads the project tables as views named after them and states
what the matching job returns, computed independently of the Spark code. The
fragments are common table expressions shared by the other SQL
modules.
"""

# Time-control class, result value, average rating and both bracket schemes.
CLASSED = r"""
classed AS (
  SELECT g.*,
    CASE
      WHEN NOT coalesce(regexp_matches(time_control_raw, '^\s*(\d+)\s*(?:\+\s*(\d+)\s*)?$'), false)
        THEN 'OTHER'
      WHEN TRY_CAST(regexp_extract(time_control_raw, '^\s*(\d+)', 1) AS DOUBLE)
           + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(time_control_raw,
               '^\s*\d+\s*\+\s*(\d+)\s*$', 1), '') AS DOUBLE), 0) < 180 THEN 'BULLET'
      WHEN TRY_CAST(regexp_extract(time_control_raw, '^\s*(\d+)', 1) AS DOUBLE)
           + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(time_control_raw,
               '^\s*\d+\s*\+\s*(\d+)\s*$', 1), '') AS DOUBLE), 0) < 480 THEN 'BLITZ'
      WHEN TRY_CAST(regexp_extract(time_control_raw, '^\s*(\d+)', 1) AS DOUBLE)
           + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(time_control_raw,
               '^\s*\d+\s*\+\s*(\d+)\s*$', 1), '') AS DOUBLE), 0) < 1500 THEN 'RAPID'
      ELSE 'OTHER' END AS time_control,
    CAST(CASE WHEN result_raw = '1-0' THEN 1 WHEN result_raw = '0-1' THEN -1 ELSE 0 END
         AS TINYINT) AS result_value,
    CASE WHEN white_elo IS NOT NULL AND black_elo IS NOT NULL
           THEN (white_elo::DOUBLE + black_elo::DOUBLE) / 2
         ELSE coalesce(white_elo::DOUBLE, black_elo::DOUBLE) END AS average_elo
  FROM stored_games g
),
bracketed AS (
  SELECT c.*,
    CASE WHEN average_elo < 500 THEN '0-500' WHEN average_elo < 1000 THEN '500-1000'
         WHEN average_elo < 1500 THEN '1000-1500' WHEN average_elo < 2000 THEN '1500-2000'
         ELSE '2000+' END AS bracket,
    CASE WHEN average_elo < 1000 THEN '500-1000'
         WHEN average_elo < 1500 THEN '1000-1500' WHEN average_elo < 2000 THEN '1500-2000'
         ELSE '2000+' END AS explorer_bracket
  FROM classed c
)"""

# Opening families of the three reports, the variant and the colour.
LABELLED = r"""
based AS (
  SELECT game_id, opening, split_part(opening, ':', 1) AS base FROM stored_games
),
labelled AS (
  SELECT game_id, opening,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      base, '\s#\d+', ''), 'Queen''s Gambit.*', 'Queen''s Gambit'),
      'Queen''s Pawn', 'Queen''s Pawn Game'), '^\s+|\s+$', '', 'g') AS family_popularity,
    NULLIF(regexp_replace(base, '^\s+|\s+$', '', 'g'), '') AS family_heatmap,
    regexp_replace(regexp_replace(base, '\s#\d+', ''), '^\s+|\s+$', '', 'g') AS family_explorer,
    CASE WHEN strpos(opening, ':') > 0
      THEN regexp_replace(substr(opening, strpos(opening, ':') + 1), '^\s+|\s+$', '', 'g')
      ELSE '' END AS variant
  FROM based
),
labels AS (
  SELECT l.*,
    CASE WHEN family_popularity IS NULL THEN NULL
         WHEN regexp_matches(family_popularity, '(?i)Defense|Indian|Scandinavian|Pirc|Caro-Kann|Benoni|Czech|Owen|Philidor|Petrov|Alekhine|Modern|Dutch|Slav')
         THEN 'black' ELSE 'white' END AS color
  FROM labelled l
)"""

# Losses of every evaluated ply against the same side's previous evaluation,
# with both running accuracies.
SWINGS = r"""
plies AS (
  SELECT game_id, i - 1 AS ply, CASE WHEN isfinite(m.eval) THEN m.eval END AS ev
  FROM (SELECT game_id, unnest(moves) AS m, generate_subscripts(moves, 1) AS i
        FROM stored_games)
),
evaluated AS (
  SELECT game_id, ply, CASE WHEN ply % 2 = 0 THEN 'white' ELSE 'black' END AS side, ev,
    lag(ev) OVER (PARTITION BY game_id, ply % 2 ORDER BY ply) AS prev_eval
  FROM plies WHERE ev IS NOT NULL
),
swings AS (
  SELECT game_id, ply, side, ev AS eval, prev_eval, abs(ev - prev_eval) * 100 AS loss
  FROM evaluated WHERE prev_eval IS NOT NULL
),
running AS (
  SELECT game_id, ply, side,
    floor(100 * exp(-avg(loss) OVER (PARTITION BY game_id ORDER BY ply
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100) * 100 + 0.5) / 100 AS acc_all,
    floor(100 * exp(-avg(loss) OVER (PARTITION BY game_id, side ORDER BY ply
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100) * 100 + 0.5) / 100 AS acc_side
  FROM swings
),
scored AS (
  SELECT g.game_id,
    EXISTS (SELECT 1 FROM plies p WHERE p.game_id = g.game_id AND p.ev IS NOT NULL) AS has_eval,
    (SELECT floor(100 * exp(-avg(loss) / 100) * 100 + 0.5) / 100
       FROM swings s WHERE s.game_id = g.game_id) AS average_accuracy,
    (SELECT floor(100 * exp(-avg(loss) / 100) * 100 + 0.5) / 100
       FROM swings s WHERE s.game_id = g.game_id AND s.side = 'white') AS avg_accuracy_white,
    (SELECT floor(100 * exp(-avg(loss) / 100) * 100 + 0.5) / 100
       FROM swings s WHERE s.game_id = g.game_id AND s.side = 'black') AS avg_accuracy_black,
    coalesce((SELECT list(acc_all ORDER BY ply) FROM running r
              WHERE r.game_id = g.game_id), []) AS series_all,
    coalesce((SELECT list(acc_side ORDER BY ply) FROM running r
              WHERE r.game_id = g.game_id AND r.side = 'white'), []) AS series_white,
    coalesce((SELECT list(acc_side ORDER BY ply) FROM running r
              WHERE r.game_id = g.game_id AND r.side = 'black'), []) AS series_black
  FROM stored_games g
)"""

GAME_CLASSES = f"""
WITH {CLASSED}
SELECT game_id, time_control, result_value, average_elo, bracket, explorer_bracket
FROM bracketed"""

OPENING_LABELS = f"""
WITH {LABELLED}
SELECT game_id, family_popularity, family_heatmap, family_explorer, variant, color
FROM labels"""

EVAL_SWINGS = f"""
WITH {SWINGS}
SELECT game_id, CAST(ply AS INTEGER) AS ply, side, eval, prev_eval, loss FROM swings"""

RUNNING_ACCURACY = f"""
WITH {SWINGS}
SELECT game_id, CAST(ply AS INTEGER) AS ply, side, acc_all, acc_side FROM running"""

GAME_ACCURACY = f"""
WITH {SWINGS}
SELECT game_id, has_eval, average_accuracy, avg_accuracy_white, avg_accuracy_black,
  series_all, series_white, series_black
FROM scored"""
