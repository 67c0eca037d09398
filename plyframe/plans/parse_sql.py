"""DuckDB SQL stating the results of splitting and parsing archive text, used to test the jobs.

The SQL reads each archive's lines in one ordered window, which is the plain
statement of the rules; the Spark jobs reach the same games without putting
a whole archive in one task.
"""

# Java's ASCII white space, which the Spark patterns use.
_WS = r"[\t\n\x0B\f\r ]"
_TAG = r'^\[(\w+)\s+"(.*)"\]$'

# Games of pgn_scan, one row per line of a kept game.
_SCAN = rf"""
lines AS (
  SELECT source_file, line_no, line_id,
    regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS t,
    row_number() OVER (PARTITION BY source_file ORDER BY line_no, line_id) AS pos
  FROM pgn_lines
),
flagged AS (
  SELECT *, t = '' AS blank, t <> '' AND NOT starts_with(t, '[') AS mv,
    regexp_matches(t, '{_TAG}') AS tag_ok,
    sum(CASE WHEN t = '' THEN 1 ELSE 0 END) OVER (PARTITION BY source_file ORDER BY pos
      ROWS UNBOUNDED PRECEDING) AS par
  FROM lines
),
paragraphs AS (
  SELECT source_file, par, min(pos) FILTER (WHERE mv) AS first_mv
  FROM flagged WHERE NOT blank GROUP BY ALL
),
sequenced AS (
  SELECT *, coalesce(sum(CASE WHEN first_mv IS NOT NULL THEN 1 ELSE 0 END) OVER (
    PARTITION BY source_file ORDER BY par ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    0) AS game_seq
  FROM paragraphs
),
game_lines AS (
  SELECT f.source_file, f.pos, f.t, f.tag_ok, s.game_seq,
    s.first_mv IS NULL OR f.pos < s.first_mv AS is_header
  FROM flagged f JOIN sequenced s USING (source_file, par)
  WHERE NOT f.blank
),
kept AS (
  SELECT source_file, game_seq,
    row_number() OVER (PARTITION BY source_file ORDER BY game_seq) AS game_no
  FROM game_lines GROUP BY source_file, game_seq
  HAVING bool_or(is_header AND tag_ok)
),
kept_lines AS (
  SELECT k.game_no, g.* FROM game_lines g JOIN kept k USING (source_file, game_seq)
),
scan AS (
  SELECT source_file, game_no,
    string_agg(t, chr(10) ORDER BY pos) FILTER (WHERE is_header) AS header,
    coalesce(string_agg(t, ' ' ORDER BY pos) FILTER (WHERE NOT is_header), '') AS movetext,
    coalesce(string_agg(t, chr(10) ORDER BY pos) FILTER (WHERE NOT is_header), '')
      AS movetext_raw
  FROM kept_lines GROUP BY ALL
),
tag_lines AS (
  SELECT source_file, game_no, regexp_extract(t, '{_TAG}', 1) AS tag,
    regexp_extract(t, '{_TAG}', 2) AS value,
    row_number() OVER (PARTITION BY source_file, game_no ORDER BY pos) AS k
  FROM kept_lines WHERE is_header AND tag_ok
),
tags AS (
  SELECT source_file, game_no, tag, min(k) AS first_pos,
    max_by(value, k) AS value
  FROM tag_lines GROUP BY ALL
),
tag_map AS (
  SELECT source_file, game_no, map_from_entries(list((tag, value))) AS m
  FROM tags GROUP BY ALL
),
dated AS (
  SELECT s.*, t.m,
    CASE WHEN t.m['UTCDate'] IS NOT NULL AND t.m['UTCDate'] <> '' THEN t.m['UTCDate']
      ELSE t.m['Date'] END AS d,
    coalesce(t.m['Result'], '*') AS result_raw, t.m['Variant'] AS variant
  FROM scan s JOIN tag_map t USING (source_file, game_no)
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(d, '^[0-9]{{4}}\.[0-9]{{1,2}}\.[0-9]{{1,2}}$')
      THEN coalesce(
        CASE WHEN regexp_matches(m['UTCTime'], '^[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
          THEN try_strptime(d || ' ' || m['UTCTime'], '%Y.%m.%d %H:%M:%S') END,
        try_strptime(d, '%Y.%m.%d')) END AS played_at
  FROM dated
),
judged AS (
  SELECT *,
    CASE WHEN played_at IS NULL THEN 'bad_date'
      WHEN result_raw NOT IN ('1-0', '0-1', '1/2-1/2') THEN 'unfinished'
      WHEN variant IS NOT NULL AND lower(variant) <> 'standard' THEN 'variant' END AS reason
  FROM timed
)"""

# Plies of valid games: tokens classified, moves numbered, comments' evals attached.
_PLIES = rf"""
tokens AS (
  SELECT source_file, game_no, unnest(toks) AS tok, generate_subscripts(toks, 1) AS k
  FROM (SELECT source_file, game_no,
          regexp_extract_all(movetext, '\{{[^}}]*\}}?|[^\t\n\x0B\f\r {{]+') AS toks
        FROM judged WHERE reason IS NULL)
),
classed_tokens AS (
  SELECT *, CASE WHEN starts_with(tok, '{{') THEN 'c'
      WHEN tok IN ('1-0', '0-1', '1/2-1/2', '*') OR starts_with(tok, '$')
        OR (regexp_matches(tok, '^[0-9.]+$') AND contains(tok, '.')
            AND regexp_matches(tok, '[0-9]')) THEN 's'
      ELSE 'm' END AS kind
  FROM tokens
),
numbered AS (
  SELECT *, sum(CASE WHEN kind = 'm' THEN 1 ELSE 0 END) OVER (
    PARTITION BY source_file, game_no ORDER BY k ROWS UNBOUNDED PRECEDING) - 1 AS ply
  FROM classed_tokens
),
eval_comments AS (
  SELECT source_file, game_no, ply, k,
    regexp_replace(regexp_extract(tok, '\[%eval{_WS}+([^\]]+)\]', 1), '^{_WS}+|{_WS}+$',
                   '', 'g') AS x
  FROM numbered
  WHERE kind = 'c' AND ply >= 0 AND regexp_matches(tok, '\[%eval{_WS}+[^\]]+\]')
),
last_evals AS (
  SELECT source_file, game_no, ply,
    CASE WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END AS eval
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, game_no, ply ORDER BY k DESC)
          AS r FROM eval_comments)
  WHERE r = 1
),
plies AS (
  SELECT n.source_file, n.game_no, CAST(n.ply AS INTEGER) AS ply, n.tok AS move, e.eval
  FROM numbered n LEFT JOIN last_evals e USING (source_file, game_no, ply)
  WHERE n.kind = 'm'
),
annotated AS (
  SELECT source_file, game_no, ply, eval,
    NULLIF(regexp_extract(move, '(\?\?|\?!|\?|!!|!)$', 1), '') AS tag,
    CASE WHEN regexp_extract(move, '(\?\?|\?!|\?|!!|!)$', 1) <> ''
      THEN left(move, length(move) - length(regexp_extract(move, '(\?\?|\?!|\?|!!|!)$', 1)))
      ELSE move END AS move
  FROM plies
),
labelled_plies AS (
  SELECT *, CASE tag WHEN '??' THEN 'blunder' WHEN '?!' THEN 'inaccuracy'
    WHEN '?' THEN 'mistake' WHEN '!!' THEN 'brilliant' WHEN '!' THEN 'excellent' END AS label
  FROM annotated
)"""

# has_eval and time-control class of every valid game.
_SELECTION = r"""
valid_evals AS (
  SELECT j.source_file, j.game_no,
    EXISTS (SELECT 1 FROM plies p WHERE p.source_file = j.source_file
            AND p.game_no = j.game_no AND p.eval IS NOT NULL) AS has_eval,
    coalesce(j.m['TimeControl'], '') AS tc_raw
  FROM judged j WHERE j.reason IS NULL
),
valid_classes AS (
  SELECT source_file, game_no, has_eval,
    CASE
      WHEN NOT regexp_matches(tc_raw, '^\s*(\d+)\s*(?:\+\s*(\d+)\s*)?$') THEN 'OTHER'
      WHEN TRY_CAST(regexp_extract(tc_raw, '^\s*(\d+)', 1) AS DOUBLE)
        + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(tc_raw, '^\s*\d+\s*\+\s*(\d+)\s*$', 1),
          '') AS DOUBLE), 0) < 180 THEN 'BULLET'
      WHEN TRY_CAST(regexp_extract(tc_raw, '^\s*(\d+)', 1) AS DOUBLE)
        + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(tc_raw, '^\s*\d+\s*\+\s*(\d+)\s*$', 1),
          '') AS DOUBLE), 0) < 480 THEN 'BLITZ'
      WHEN TRY_CAST(regexp_extract(tc_raw, '^\s*(\d+)', 1) AS DOUBLE)
        + 40 * coalesce(TRY_CAST(NULLIF(regexp_extract(tc_raw, '^\s*\d+\s*\+\s*(\d+)\s*$', 1),
          '') AS DOUBLE), 0) < 1500 THEN 'RAPID'
      ELSE 'OTHER' END AS time_control
  FROM valid_evals
)"""

PGN_SCAN = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, header, movetext, movetext_raw
FROM scan"""

PGN_TAGS = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, tag, value,
  CAST(first_pos AS INTEGER) AS first_pos
FROM tags"""

GAME_TIMESTAMP = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, played_at FROM timed"""

VALID_GAMES = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, m['Site'] AS site, result_raw
FROM judged WHERE reason IS NULL"""

INVALID_GAMES = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, m['Site'] AS site, reason
FROM judged WHERE reason IS NOT NULL"""

GAME_HEADERS = f"""
WITH {_SCAN}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, m['Event'] AS event, m['Site'] AS site,
  d AS utc_date,
  TRY_CAST(regexp_extract(split_part(d, '.', 1), '^([+-]?[0-9]+)$', 1) AS INTEGER) AS year,
  coalesce(m['TimeControl'], '') AS time_control_raw,
  TRY_CAST(regexp_extract(m['WhiteElo'], '^([+-]?[0-9]+)$', 1) AS INTEGER) AS white_elo,
  TRY_CAST(regexp_extract(m['BlackElo'], '^([+-]?[0-9]+)$', 1) AS INTEGER) AS black_elo,
  result_raw, m['ECO'] AS eco, m['Opening'] AS opening
FROM judged WHERE reason IS NULL"""

GAME_PLIES = f"""
WITH {_SCAN}, {_PLIES}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, ply, move, eval FROM plies"""

MOVE_ANNOTATIONS = f"""
WITH {_SCAN}, {_PLIES}
SELECT source_file, CAST(game_no AS BIGINT) AS game_no, ply, move, eval, tag, label
FROM labelled_plies"""

PGN_REBUILD = f"""
WITH {_SCAN},
tag_text AS (
  SELECT source_file, game_no,
    string_agg('[' || tag || ' "' || value || '"]' || chr(10), '' ORDER BY first_pos) AS tl
  FROM tags GROUP BY ALL
)
SELECT j.source_file, CAST(j.game_no AS BIGINT) AS game_no,
  t.tl || chr(10) || regexp_replace(j.movetext_raw, '^{_WS}+|{_WS}+$', '', 'g') || chr(10)
    AS pgn_source
FROM judged j JOIN tag_text t USING (source_file, game_no)
WHERE j.reason IS NULL"""

SELECT_GAMES = f"""
WITH {_SCAN}, {_PLIES}, {_SELECTION},
settings AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false))
             s(eval_only, tc_only))
SELECT v.source_file, CAST(v.game_no AS BIGINT) AS game_no, s.eval_only, s.tc_only,
  v.has_eval, v.time_control,
  (NOT s.eval_only OR v.has_eval)
    AND (NOT s.tc_only OR v.time_control IN ('BULLET', 'BLITZ', 'RAPID')) AS kept
FROM valid_classes v, settings s"""

INGEST_FUNNEL = f"""
WITH {_SCAN}, {_PLIES}, {_SELECTION},
per_file AS (
  SELECT s.source_file, count(v.game_no) AS parsed,
    count(v.game_no) FILTER (WHERE v.has_eval
      AND v.time_control IN ('BULLET', 'BLITZ', 'RAPID')) AS kept
  FROM (SELECT DISTINCT source_file FROM scan) s
  LEFT JOIN valid_classes v USING (source_file)
  GROUP BY ALL
)
SELECT source_file, parsed, kept,
  CASE WHEN parsed = 0 THEN 0.0
    ELSE ((2 * kept * 100 * 100 + parsed) // (2 * parsed)) / 100 END AS kept_pct
FROM per_file"""

ARCHIVE_CHECKSUMS = r"""
WITH fields AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM checksum_lines
),
entries AS (
  SELECT regexp_replace(f[len(f)], '^\./', '') AS name, f[1] AS expected, line_no
  FROM fields WHERE len(f) >= 2
),
winning AS (
  SELECT name, arg_max(expected, line_no) AS expected FROM entries GROUP BY name
),
files AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, lower(sha256(content)) AS actual
  FROM archive_files
)
SELECT f.path, f.name, w.expected, f.actual,
  CASE WHEN w.expected IS NULL THEN 'unlisted'
    WHEN lower(w.expected) = f.actual THEN 'ok' ELSE 'mismatch' END AS status
FROM files f LEFT JOIN winning w USING (name)"""
