"""DuckDB SQL stating the results of the opening explorer and the queries built on it.

The tree is pruned level by level with a recursive query, independently of
the Spark job, which ranks every prefix once and semi-joins each level to
the kept level above.
"""

from plyframe.operators.games_sql import CLASSED, LABELLED

# Reusable white-space class of user movetext (ASCII and Unicode spaces).
_WS = r"[\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"


def _nodes(max_depth: int) -> str:
    """Every path of 1 to ``max_depth`` moves per bucket, with counts, rates and ranks."""
    return f"""
{CLASSED}, {LABELLED},
xgames AS (
  SELECT b.game_id, lower(b.time_control) AS time_control,
    b.explorer_bracket AS rating_bracket, b.result_value, l.family_explorer, b.opening,
    list_transform(b.moves, lambda m: m.move) AS seq
  FROM bracketed b JOIN labels l USING (game_id)
),
prefixes AS (
  SELECT time_control, rating_bracket, result_value, family_explorer, opening,
    seq[1:k] AS path
  FROM (SELECT *, unnest(generate_series(1, least(len(seq), {max_depth}))) AS k
        FROM xgames WHERE len(seq) > 0)
),
nodes AS (
  SELECT time_control, rating_bracket, path, CAST(len(path) - 1 AS INTEGER) AS depth,
    path[len(path)] AS move, count(*) AS count,
    ((2 * count(*) FILTER (WHERE result_value = 1) * 1000 + count(*)) // (2 * count(*)))
      / 1000 AS white_rate,
    ((2 * count(*) FILTER (WHERE result_value = 0) * 1000 + count(*)) // (2 * count(*)))
      / 1000 AS draw_rate,
    ((2 * count(*) FILTER (WHERE result_value = -1) * 1000 + count(*)) // (2 * count(*)))
      / 1000 AS black_rate
  FROM prefixes GROUP BY time_control, rating_bracket, path
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_control, rating_bracket, path[1:depth]
    ORDER BY count DESC, move) AS INTEGER) AS rank
  FROM nodes
)"""


def _kept(min_games: int) -> str:
    return f"""
passing AS (
  SELECT * FROM ranked
  WHERE rank <= CASE WHEN depth < 2 THEN 10 ELSE 3 END AND count >= {min_games}
),
kept AS (
  WITH RECURSIVE walk AS (
    SELECT * FROM passing WHERE depth = 0
    UNION ALL
    SELECT p.* FROM passing p JOIN walk w
      ON p.time_control = w.time_control AND p.rating_bracket = w.rating_bracket
     AND p.depth = w.depth + 1 AND p.path[1:w.depth + 1] = w.path
  )
  SELECT * FROM walk
)"""


# Most frequent family and full opening name per node, ties to the smallest.
_NAMES = """
family_counts AS (
  SELECT time_control, rating_bracket, path, family_explorer AS v, count(*) AS c
  FROM prefixes WHERE family_explorer IS NOT NULL GROUP BY ALL
),
opening_counts AS (
  SELECT time_control, rating_bracket, path, opening AS v, count(*) AS c
  FROM prefixes WHERE opening IS NOT NULL GROUP BY ALL
),
top_family AS (
  SELECT time_control, rating_bracket, path, arg_min(v, (-c, v)) AS name
  FROM family_counts GROUP BY ALL
),
top_opening AS (
  SELECT time_control, rating_bracket, path, arg_min(v, (-c, v)) AS full_name
  FROM opening_counts GROUP BY ALL
),
explorer AS (
  SELECT k.time_control, k.rating_bracket, k.path, k.depth, k.move, k.count, k.white_rate,
    k.draw_rate, k.black_rate, k.rank, f.name,
    CASE WHEN strpos(o.full_name, ':') > 0
      THEN regexp_replace(substr(o.full_name, strpos(o.full_name, ':') + 1),
                          '^\\s+|\\s+$', '', 'g')
      ELSE '' END AS variant
  FROM kept k
  LEFT JOIN top_family f USING (time_control, rating_bracket, path)
  LEFT JOIN top_opening o USING (time_control, rating_bracket, path)
)"""

_EXPLORER = f"WITH {_nodes(8)}, {_kept(0)}, {_NAMES}"

NEXT_MOVE_STATS = f"""
WITH {_nodes(8)}
SELECT time_control, rating_bracket, path, depth, move, count, white_rate, draw_rate,
  black_rate
FROM nodes"""

TOP_MOVES = f"""
WITH {_nodes(8)}
SELECT time_control, rating_bracket, path, depth, count, rank
FROM ranked WHERE rank <= CASE WHEN depth < 2 THEN 10 ELSE 3 END"""

OPENING_EXPLORER = f"""
{_EXPLORER}
SELECT * FROM explorer"""

OPENING_TREE = f"""
WITH {_nodes(12)}, {_kept(20)}
SELECT time_control, rating_bracket, path, depth, move, count, white_rate, draw_rate,
  black_rate, rank
FROM kept"""

TREE_WEIGHTS = f"""
{_EXPLORER},
leaves AS (
  SELECT e.* FROM explorer e
  WHERE NOT EXISTS (SELECT 1 FROM explorer c
    WHERE c.time_control = e.time_control AND c.rating_bracket = e.rating_bracket
      AND c.depth = e.depth + 1 AND c.path[1:e.depth + 1] = e.path)
),
weights AS (
  SELECT n.time_control, n.rating_bracket, n.path, n.depth, sum(l.count) AS weight
  FROM explorer n JOIN leaves l
    ON l.time_control = n.time_control AND l.rating_bracket = n.rating_bracket
   AND l.depth >= n.depth AND l.path[1:n.depth + 1] = n.path
  GROUP BY ALL
)
SELECT time_control, rating_bracket, path, CAST(weight AS BIGINT) AS weight,
  weight / sum(weight) FILTER (WHERE depth = 0)
    OVER (PARTITION BY time_control, rating_bracket) AS share,
  weight / sum(weight) FILTER (WHERE depth = 0)
    OVER (PARTITION BY time_control, rating_bracket) > 0.001 AS visible
FROM weights"""

OUTCOME_SHARES = f"""
{_EXPLORER}
SELECT time_control, rating_bracket, path,
  CASE WHEN white_rate + draw_rate + black_rate <> 0
    THEN white_rate / (white_rate + draw_rate + black_rate) END AS white_share,
  CASE WHEN white_rate + draw_rate + black_rate <> 0
    THEN draw_rate / (white_rate + draw_rate + black_rate) END AS draw_share,
  CASE WHEN white_rate + draw_rate + black_rate <> 0
    THEN black_rate / (white_rate + draw_rate + black_rate) END AS black_share
FROM explorer"""

OPENING_SUBTREE = f"""
{_EXPLORER},
lines AS (
  SELECT name AS opening_name, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ' ')
    AS tokens
  FROM opening_catalog
),
on_line AS (
  SELECT l.opening_name, l.tokens, e.time_control, e.rating_bracket, e.path, e.depth
  FROM lines l JOIN explorer e ON len(e.path) <= len(l.tokens)
   AND l.tokens[1:len(e.path)] = e.path
),
focus AS (
  SELECT opening_name, time_control, rating_bracket, arg_max(path, depth) AS focus_path,
    max(depth) AS focus_depth, any_value(tokens) AS tokens
  FROM on_line GROUP BY ALL
),
firsts AS (
  SELECT time_control, rating_bracket, path[1] AS first, count(*) AS subtree_nodes
  FROM explorer GROUP BY ALL
)
SELECT f.opening_name AS name, f.time_control, f.rating_bracket, f.focus_path,
  CAST(f.focus_depth AS INTEGER) AS focus_depth, s.subtree_nodes,
  f.focus_path = f.tokens AS matched_all
FROM focus f JOIN firsts s
  ON s.time_control = f.time_control AND s.rating_bracket = f.rating_bracket
 AND s.first = f.tokens[1]"""

# User movetext: tag lines dropped, comments, variations and glyphs blanked.
_DEGLOSSED = f"""
joined AS (
  SELECT query_id, time_control, rating_bracket, opening, report,
    array_to_string(list_filter(string_split(coalesce(pgn_text, ''), chr(10)),
      lambda l: NOT starts_with(regexp_replace(l, '^{_WS}+|{_WS}+$', '', 'g'), '[')), ' ')
      AS s
  FROM position_queries
),
deglossed AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(regexp_replace(s,
    '\\{{[^}}]*\\}}', ' ', 'g'), '\\([^)]*\\)', ' ', 'g'), '\\$[0-9]+', ' ', 'g') AS s)
  FROM joined
)"""

CLEAN_MOVETEXT = f"""
WITH {_DEGLOSSED},
numbered AS (
  SELECT query_id, regexp_replace(regexp_replace(regexp_replace(s,
    '\\b[0-9]+\\.(\\.\\.)?\\b', ' ', 'g'), '\\b[0-9]+\\.\\.\\.\\b', ' ', 'g'),
    '\\b(1-0|0-1|1/2-1/2|\\*)\\b', ' ', 'g') AS s
  FROM deglossed
)
SELECT query_id,
  regexp_replace(regexp_replace(s, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS movetext
FROM numbered"""

_SANS = f"""
sans AS (
  SELECT query_id, time_control, rating_bracket, opening, report,
    list_filter(string_split(
      regexp_replace(regexp_replace(s, '{_WS}+', ' ', 'g'), '^ | $', '', 'g'), ' '),
      lambda t: t <> '' AND NOT regexp_matches(t, '^[0-9]+\\.{{1,3}}$')
        AND t NOT IN ('1-0', '0-1', '1/2-1/2', '*')) AS sans
  FROM deglossed
)"""

MOVETEXT_SANS = f"""
WITH {_DEGLOSSED}, {_SANS}
SELECT query_id, sans FROM sans"""

LINE_LOOKUP = f"""
{_EXPLORER}, {_DEGLOSSED}, {_SANS},
requests AS (
  SELECT query_id, sans,
    lower(regexp_replace(time_control, '^\\s+|\\s+$', '', 'g')) AS time_control,
    regexp_replace(rating_bracket, '\\s', '', 'g') AS rating_bracket,
    regexp_replace(opening, '^\\s+|\\s+$', '', 'g') AS asked
  FROM sans WHERE report = 'explorer'
)
SELECT q.query_id, e.path IS NOT NULL AND len(q.sans) > 0 AS found,
  CASE WHEN e.path IS NOT NULL AND len(q.sans) > 0 THEN e.name
       WHEN q.asked IS NULL OR q.asked = '' THEN 'All Openings' ELSE q.asked END AS title,
  CASE WHEN e.path IS NOT NULL AND len(q.sans) > 0 THEN e.variant ELSE '' END AS variant,
  CASE WHEN e.path IS NOT NULL AND len(q.sans) > 0 THEN e.count END AS count
FROM requests q LEFT JOIN explorer e
  ON e.time_control = q.time_control AND e.rating_bracket = q.rating_bracket
 AND e.path = q.sans"""

NUMBERED_MOVETEXT = """
SELECT game_id, coalesce(array_to_string(list_transform(moves, lambda m, i:
  CASE WHEN i % 2 = 1 THEN ((i - 1) // 2 + 1)::VARCHAR || '. ' || m.move ELSE m.move END),
  ' '), '') AS movetext
FROM stored_games"""

DETECT_OPENING = """
WITH texts AS (
  SELECT game_id, coalesce(array_to_string(list_transform(moves, lambda m, i:
    CASE WHEN i % 2 = 1 THEN ((i - 1) // 2 + 1)::VARCHAR || '. ' || m.move ELSE m.move END),
    ' '), '') AS text
  FROM stored_games
),
catalog AS (
  SELECT name, position, array_to_string(list_transform(
    string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ' '), lambda m, i:
    CASE WHEN i % 2 = 1 THEN ((i - 1) // 2 + 1)::VARCHAR || '. ' || m ELSE m END), ' ')
    AS cat_text
  FROM opening_catalog
),
matches AS (
  SELECT t.game_id, c.name, c.position, len(c.cat_text) AS l
  FROM texts t JOIN catalog c ON starts_with(t.text, c.cat_text)
)
SELECT t.game_id, (SELECT arg_min(name, (-l, position)) FROM matches m
                   WHERE m.game_id = t.game_id) AS detected
FROM texts t"""

EXPLORER_NAME_COVERAGE = f"""
{_EXPLORER},
catalog AS (
  SELECT name AS cat_name, position, array_to_string(list_transform(
    string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ' '), lambda m, i:
    CASE WHEN i % 2 = 1 THEN ((i - 1) // 2 + 1)::VARCHAR || '. ' || m ELSE m END), ' ')
    AS cat_text
  FROM opening_catalog
),
texts AS (
  SELECT time_control, rating_bracket, path, name, array_to_string(list_transform(path,
    lambda m, i: CASE WHEN i % 2 = 1 THEN ((i - 1) // 2 + 1)::VARCHAR || '. ' || m ELSE m END),
    ' ') AS text
  FROM explorer
),
detected AS (
  SELECT t.time_control, t.rating_bracket, t.path, any_value(t.name) AS name,
    arg_min(c.cat_name, (-len(c.cat_text), c.position)) AS d
  FROM texts t LEFT JOIN catalog c ON starts_with(t.text, c.cat_text)
  GROUP BY t.time_control, t.rating_bracket, t.path
)
SELECT time_control, rating_bracket, count(*) AS nodes, count(d) AS detected,
  count(*) FILTER (WHERE d IS NOT NULL
    AND name = regexp_replace(split_part(d, ':', 1), '^\\s+|\\s+$', '', 'g')) AS agree,
  CASE WHEN count(d) > 0 THEN count(*) FILTER (WHERE d IS NOT NULL
    AND name = regexp_replace(split_part(d, ':', 1), '^\\s+|\\s+$', '', 'g')) / count(d)
  END AS share
FROM detected GROUP BY ALL"""

OPENING_REPERTOIRE = f"""
WITH RECURSIVE {_nodes(8)},
totals AS (SELECT time_control, rating_bracket, count(*) AS games FROM xgames GROUP BY ALL),
lines AS (
  SELECT time_control, rating_bracket, path, count(*) AS count, avg((result_value + 1) / 2) AS white_score
  FROM prefixes GROUP BY ALL HAVING count(*) >= 15
),
sided AS (
  SELECT l.*, side, (len(path) % 2 = 1) = (side = 'white') AS own, path[1:len(path) - 1] AS parent,
    CASE side WHEN 'white' THEN white_score ELSE 1 - white_score END AS score
  FROM lines l, (VALUES ('white'), ('black')) s(side)
),
offered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY time_control, rating_bracket, side, parent
      ORDER BY round(score, 12) DESC, count DESC, path[len(path)]) AS n FROM sided)
  WHERE n = 1 OR NOT own
),
walk AS (
  SELECT o.*, o.count / t.games AS share FROM offered o JOIN totals t USING (time_control, rating_bracket)
  WHERE len(path) = 1
  UNION ALL
  SELECT o.*, o.count / w.count FROM offered o JOIN walk w ON o.time_control = w.time_control
    AND o.rating_bracket = w.rating_bracket AND o.side = w.side AND o.parent = w.path
)
SELECT time_control, rating_bracket, side, path, own, count, share, score FROM walk"""
