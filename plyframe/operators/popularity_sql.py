"""DuckDB SQL stating the results of the popularity report and the queries built on it.

Ratios of counts are rounded half up on integers:
``((2 * n * 10^d + m) div (2 * m)) / 10^d``.
"""

from plyframe.operators.games_sql import CLASSED, LABELLED

# Played-class games with bucket, family and colour, and the bucket totals.
_POPULARITY_GAMES = f"""
{CLASSED}, {LABELLED},
pop_games AS (
  SELECT lower(b.time_control) AS time_control, b.bracket AS rating_bracket,
    l.family_popularity AS family, l.color, b.result_value
  FROM bracketed b JOIN labels l USING (game_id)
  WHERE b.time_control IN ('BULLET', 'BLITZ', 'RAPID')
),
totals AS (
  SELECT time_control, rating_bracket, count(*) AS total FROM pop_games GROUP BY ALL
)"""


def _report(counts: str) -> str:
    """Shares, rates and ranks from a relation ``counts`` of
    (time_control, rating_bracket, name, color, count, w, d, b) joined to totals."""
    return f"""
shaped AS (
  SELECT c.time_control, c.rating_bracket, name, color, cnt AS count,
    ((2 * cnt * 10000 + t.total) // (2 * t.total)) / 10000 AS popularity,
    ((2 * w * 10000 + cnt) // (2 * cnt)) / 10000 AS white_rate,
    ((2 * d * 10000 + cnt) // (2 * cnt)) / 10000 AS draw_rate,
    ((2 * bl * 10000 + cnt) // (2 * cnt)) / 10000 AS black_rate
  FROM {counts} c JOIN totals t USING (time_control, rating_bracket)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_control, rating_bracket
    ORDER BY popularity DESC, name, color) AS INTEGER) AS rank
  FROM shaped
)"""


_LISTED_COUNTS = f"""
WITH {_POPULARITY_GAMES},
listed_counts AS (
  SELECT time_control, rating_bracket, family AS name, color, count(*) AS cnt,
    count(*) FILTER (WHERE result_value = 1) AS w,
    count(*) FILTER (WHERE result_value = 0) AS d,
    count(*) FILTER (WHERE result_value = -1) AS bl
  FROM pop_games
  WHERE family IN (SELECT family FROM opening_families WHERE popularity_list)
  GROUP BY ALL
),
{_report("listed_counts")}"""

OPENING_POPULARITY = f"""
{_LISTED_COUNTS}
SELECT time_control, rating_bracket, name, color, count, popularity, white_rate, draw_rate,
  black_rate, rank
FROM ranked"""

OPENING_POPULARITY_OTHER = f"""
WITH {_POPULARITY_GAMES},
other_counts AS (
  SELECT time_control, rating_bracket,
    CASE WHEN family IN (SELECT family FROM opening_families WHERE popularity_list)
      THEN family ELSE 'Other' END AS name,
    coalesce(color, 'white') AS color, count(*) AS cnt,
    count(*) FILTER (WHERE result_value = 1) AS w,
    count(*) FILTER (WHERE result_value = 0) AS d,
    count(*) FILTER (WHERE result_value = -1) AS bl
  FROM pop_games GROUP BY ALL
),
{_report("other_counts")}
SELECT time_control, rating_bracket, name, color, count, popularity, white_rate, draw_rate,
  black_rate, rank
FROM ranked"""

TOP_OPENINGS = f"""
{_LISTED_COUNTS},
reranked AS (
  SELECT * EXCLUDE (rank), CAST(row_number() OVER (PARTITION BY time_control, rating_bracket
    ORDER BY popularity DESC, name, color) AS INTEGER) AS rank
  FROM ranked WHERE count >= 15
)
SELECT time_control, rating_bracket, name, color, count, popularity, white_rate, draw_rate,
  black_rate, rank
FROM reranked WHERE rank <= 10"""

OPENING_OUTCOMES = f"""
WITH {_POPULARITY_GAMES}
SELECT time_control, rating_bracket, family, color, count(*) AS games,
  count(*) FILTER (WHERE result_value = 1) AS white_wins,
  count(*) FILTER (WHERE result_value = -1) AS black_wins,
  count(*) FILTER (WHERE result_value = 0) AS draws
FROM pop_games GROUP BY ALL"""

POPULARITY_EXTENTS = f"""
{_LISTED_COUNTS},
agg AS (
  SELECT time_control, rating_bracket,
    max(popularity) FILTER (WHERE count >= 15) AS top,
    min(least(white_rate, black_rate)) FILTER (WHERE count >= 15) AS lo,
    max(greatest(white_rate, black_rate)) FILTER (WHERE count >= 15) AS hi
  FROM ranked GROUP BY ALL
)
SELECT time_control, rating_bracket,
  CASE WHEN top IS NULL OR top <= 0 THEN 1.0 ELSE top END AS max_popularity,
  CASE WHEN lo IS NULL OR hi IS NULL OR lo = hi THEN 0.0 ELSE lo END AS min_rate,
  CASE WHEN lo IS NULL OR hi IS NULL OR lo = hi THEN 1.0 ELSE hi END AS max_rate
FROM agg"""

POPULARITY_SLICES = f"""
{_LISTED_COUNTS},
requests AS (
  SELECT query_id,
    lower(regexp_replace(time_control, '^\\s+|\\s+$', '', 'g')) AS time_control,
    regexp_replace(rating_bracket, '\\s', '', 'g') AS rating_bracket,
    lower(regexp_replace(side, '^\\s+|\\s+$', '', 'g')) AS side
  FROM position_queries WHERE report = 'popularity'
)
SELECT q.query_id, r.name, r.color, r.count, r.popularity,
  CASE q.side WHEN 'white' THEN r.white_rate WHEN 'black' THEN r.black_rate
    ELSE r.draw_rate END AS win_rate
FROM requests q JOIN ranked r USING (time_control, rating_bracket)
WHERE r.count >= 15 AND q.side IN ('white', 'black', 'draw', 'both')"""

OPENING_TRENDS = f"""
WITH {LABELLED},
monthly AS (
  SELECT replace(substr(g.utc_date, 1, 7), '.', '-') AS month, l.family_popularity AS family
  FROM stored_games g JOIN labels l USING (game_id)
),
per AS (
  SELECT month, family, games, sum(games) OVER (PARTITION BY month) AS month_games
  FROM (SELECT month, family, count(*) AS games FROM monthly GROUP BY month, family)
)
SELECT month, family, games, CAST(month_games AS BIGINT) AS month_games,
  games / month_games AS share
FROM per WHERE family IN (SELECT family FROM opening_families WHERE popularity_list)"""

POPULARITY_BY_MONTH = f"""
WITH {CLASSED}, {LABELLED},
games AS (
  SELECT replace(substr(b.utc_date, 1, 7), '.', '-') AS month, lower(b.time_control) AS time_control,
    b.bracket AS rating_bracket, l.family_popularity AS name, l.color, b.result_value
  FROM bracketed b JOIN labels l USING (game_id)
  WHERE b.time_control IN ('BULLET', 'BLITZ', 'RAPID')
),
totals AS (SELECT month, time_control, rating_bracket, count(*) AS total FROM games GROUP BY ALL),
counts AS (
  SELECT month, time_control, rating_bracket, name, color, count(*) AS n,
    count(*) FILTER (WHERE result_value = 1) AS w, count(*) FILTER (WHERE result_value = 0) AS d,
    count(*) FILTER (WHERE result_value = -1) AS b
  FROM games WHERE name IN (SELECT family FROM opening_families WHERE popularity_list) GROUP BY ALL
),
shaped AS (
  SELECT c.month, c.time_control, c.rating_bracket, name, color, n AS count,
    ((2 * n * 10000 + total) // (2 * total)) / 10000 AS popularity,
    ((2 * w * 10000 + n) // (2 * n)) / 10000 AS white_rate,
    ((2 * d * 10000 + n) // (2 * n)) / 10000 AS draw_rate,
    ((2 * b * 10000 + n) // (2 * n)) / 10000 AS black_rate
  FROM counts c JOIN totals t ON c.month IS NOT DISTINCT FROM t.month
    AND c.time_control = t.time_control AND c.rating_bracket = t.rating_bracket
)
SELECT *, CAST(row_number() OVER (PARTITION BY month, time_control, rating_bracket
  ORDER BY popularity DESC, name, color) AS INTEGER) AS rank
FROM shaped"""

OPENING_IMPACT = f"""
WITH {CLASSED}, {LABELLED},
games AS (
  SELECT lower(b.time_control) AS time_control, b.bracket AS rating_bracket, l.family_popularity AS name,
    (b.result_value + 1) / 2 AS score, 1 / (1 + pow(10, (b.black_elo - b.white_elo) / 400)) AS expected
  FROM bracketed b JOIN labels l USING (game_id)
  WHERE b.time_control IN ('BULLET', 'BLITZ', 'RAPID') AND b.white_elo IS NOT NULL AND b.black_elo IS NOT NULL
    AND l.family_popularity IN (SELECT family FROM opening_families WHERE popularity_list)
)
SELECT time_control, rating_bracket, name, count(*) AS games, avg(score) AS white_score,
  avg(expected) AS expected_score, avg(score - expected) AS impact,
  stddev_samp(score - expected) / sqrt(count(*)) AS impact_error
FROM games GROUP BY ALL"""
