"""DuckDB SQL stating the results of the accuracy heatmap and the queries built on it."""

from plyframe.operators.games_sql import CLASSED, LABELLED, SWINGS

# One row per played-class game and side with a known rating, then the two
# phases of its running accuracy, binned.
_SAMPLES = f"""
{CLASSED}, {LABELLED}, {SWINGS},
sides AS (
  SELECT b.game_id, 'white' AS side, b.time_control, b.white_elo AS elo,
    l.family_heatmap AS family, s.series_white AS series,
    CASE b.result_raw WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END AS score
  FROM bracketed b JOIN labels l USING (game_id) JOIN scored s USING (game_id)
  UNION ALL
  SELECT b.game_id, 'black', b.time_control, b.black_elo, l.family_heatmap, s.series_black,
    CASE b.result_raw WHEN '0-1' THEN 1.0 WHEN '1-0' THEN 0.0 ELSE 0.5 END
  FROM bracketed b JOIN labels l USING (game_id) JOIN scored s USING (game_id)
),
samples AS (
  SELECT game_id, side, time_control, elo,
    CASE WHEN elo < 500 THEN '0-500' WHEN elo < 1000 THEN '500-1000'
         WHEN elo < 1500 THEN '1000-1500' WHEN elo < 2000 THEN '1500-2000'
         ELSE '2000+' END AS bracket,
    family, series, score
  FROM sides
  WHERE time_control IN ('BULLET', 'BLITZ', 'RAPID') AND elo IS NOT NULL
),
phased AS (
  SELECT *, series[12] AS opening_acc,
    (series[len(series)] * len(series) - series[12] * 12) / (len(series) - 12) AS after_acc
  FROM samples WHERE len(series) > 12
),
binned AS (
  SELECT *,
    CAST(least(9, floor(greatest(0, least(100, opening_acc)) / 10)) AS INTEGER) AS x,
    CAST(least(9, floor(greatest(0, least(100, after_acc)) / 10)) AS INTEGER) AS y
  FROM phased
)"""


def _cells(own_label: str) -> str:
    """Cells per heatmap; ``own_label`` names the heatmap a sample counts in besides All."""
    return f"""
labelled_samples AS (
  SELECT lower(time_control) AS time_control, bracket AS rating_bracket, 'All' AS opening,
    x, y, side, score
  FROM binned
  UNION ALL
  SELECT lower(time_control), bracket, {own_label}, x, y, side, score
  FROM binned WHERE {own_label} IS NOT NULL
),
cells AS (
  SELECT time_control, rating_bracket, opening, x, y, count(*) AS n,
    count(*) FILTER (WHERE side = 'white') AS n_white,
    count(*) FILTER (WHERE side = 'black') AS n_black,
    sum(score) AS points,
    coalesce(sum(score) FILTER (WHERE side = 'white'), 0) AS points_white,
    coalesce(sum(score) FILTER (WHERE side = 'black'), 0) AS points_black
  FROM labelled_samples GROUP BY ALL
)"""


_LISTED_OR_OTHER = ("CASE WHEN family IN (SELECT family FROM opening_families WHERE heatmap_list) "
                    "THEN family WHEN family IS NOT NULL THEN 'Other' END")
_OWN_OR_UNKNOWN = "coalesce(family, 'Unknown')"

_GRID_CTES = """
heatmaps AS (
  SELECT time_control, rating_bracket, opening, sum(n) AS samples FROM cells GROUP BY ALL
),
grid AS (
  SELECT h.*, CAST(c % 10 AS INTEGER) AS x, CAST(c // 10 AS INTEGER) AS y
  FROM heatmaps h, range(100) t(c)
)"""

_GRID_SELECT = """
SELECT g.time_control, g.rating_bracket, g.opening, g.x, g.y,
  CAST(g.samples AS BIGINT) AS samples,
  coalesce(c.n, 0) AS n, coalesce(c.n_white, 0) AS n_white, coalesce(c.n_black, 0) AS n_black,
  coalesce(((2 * CAST(round(c.points * 2) AS BIGINT) * 1000000 + 2 * c.n)
            // (4 * c.n)) / 1000000, 0.0) AS rate,
  coalesce(((2 * CAST(round(c.points_white * 2) AS BIGINT) * 1000000 + 2 * c.n_white)
            // (4 * NULLIF(c.n_white, 0))) / 1000000, 0.0) AS rate_white,
  coalesce(((2 * CAST(round(c.points_black * 2) AS BIGINT) * 1000000 + 2 * c.n_black)
            // (4 * NULLIF(c.n_black, 0))) / 1000000, 0.0) AS rate_black
FROM grid g LEFT JOIN cells c USING (time_control, rating_bracket, opening, x, y)"""

PLAYER_SAMPLES = f"""
WITH {_SAMPLES}
SELECT game_id, side, time_control, CAST(elo AS INTEGER) AS elo, bracket, family, series, score
FROM samples"""

PHASE_ACCURACY = f"""
WITH {_SAMPLES}
SELECT game_id, side, opening_acc, after_acc, x, y FROM binned"""

HEATMAP_CELLS = f"""
WITH {_SAMPLES}, {_cells(_LISTED_OR_OTHER)}
SELECT time_control, rating_bracket, opening, x, y, n, n_white, n_black,
  points, points_white, points_black
FROM cells"""

ACCURACY_HEATMAP = f"""
WITH {_SAMPLES}, {_cells(_LISTED_OR_OTHER)}, {_GRID_CTES} {_GRID_SELECT}"""

ACCURACY_HEATMAP_UNLISTED = f"""
WITH {_SAMPLES}, {_cells(_OWN_OR_UNKNOWN)}, {_GRID_CTES} {_GRID_SELECT}"""

TOP_HEATMAPS = f"""
WITH {_SAMPLES}, {_cells(_LISTED_OR_OTHER)},
heatmaps AS (
  SELECT time_control, rating_bracket, opening, CAST(sum(n) AS BIGINT) AS samples
  FROM cells GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_control, rating_bracket
    ORDER BY samples DESC, opening) AS INTEGER) AS rank
  FROM heatmaps WHERE opening <> 'All'
)
SELECT time_control, rating_bracket, opening, samples, 0 AS rank
FROM heatmaps WHERE opening = 'All'
UNION ALL
SELECT time_control, rating_bracket, opening, samples, rank FROM ranked WHERE rank <= 5"""

HEATMAP_SLICES = f"""
WITH {_SAMPLES}, {_cells(_LISTED_OR_OTHER)},
{_GRID_CTES},
report AS ({_GRID_SELECT}),
requests AS (
  SELECT query_id,
    lower(regexp_replace(time_control, '^\\s+|\\s+$', '', 'g')) AS time_control,
    regexp_replace(rating_bracket, '\\s', '', 'g') AS rating_bracket,
    lower(regexp_replace(side, '^\\s+|\\s+$', '', 'g')) AS side,
    coalesce(regexp_replace(opening, '^\\s+|\\s+$', '', 'g'), 'All') AS opening
  FROM position_queries WHERE report = 'heatmap'
),
answered AS (
  SELECT q.query_id, r.x, r.y, r.x * 10 AS x0, r.y * 10 AS y0,
    CASE q.side WHEN 'white' THEN r.rate_white WHEN 'black' THEN r.rate_black
      ELSE r.rate END AS value,
    CASE q.side WHEN 'white' THEN r.n_white WHEN 'black' THEN r.n_black ELSE r.n END AS games
  FROM requests q JOIN report r USING (time_control, rating_bracket, opening)
  WHERE q.side IN ('white', 'black', 'both')
)
SELECT query_id, x, y, x0, y0, value, games, games < 10 AS sparse FROM answered"""

ACCURACY_BY_PHASE_FAMILY = f"""
WITH {_SAMPLES}
SELECT family, lower(time_control) AS time_control, bracket AS rating_bracket,
  count(*) AS samples, avg(opening_acc) AS mean_opening, avg(after_acc) AS mean_after,
  avg(score) AS mean_score
FROM binned
WHERE family IN (SELECT family FROM opening_families WHERE heatmap_list)
GROUP BY ALL"""

OPENING_COMEBACKS = f"""
WITH {_SAMPLES},
ends AS (
  SELECT game_id, side, ply, eval * CASE side WHEN 'white' THEN 1 ELSE -1 END AS standing
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, side ORDER BY ply) AS n FROM swings) WHERE n = 12
),
followed AS (
  SELECT lower(p.time_control) AS time_control, p.bracket AS rating_bracket, p.score,
    CAST(greatest(-5, least(4, floor(e.standing))) AS INTEGER) AS band,
    EXISTS (SELECT 1 FROM plies l WHERE l.game_id = p.game_id AND l.ply > e.ply
            AND l.ev * CASE p.side WHEN 'white' THEN 1 ELSE -1 END >= 0) AS level
  FROM phased p JOIN ends e ON e.game_id = p.game_id AND e.side = p.side
)
SELECT time_control, rating_bracket, band, count(*) AS samples, count(*) FILTER (WHERE score = 1) AS wins,
  count(*) FILTER (WHERE score = 0.5) AS draws, count(*) FILTER (WHERE score = 0) AS losses,
  count(*) FILTER (WHERE level) AS levelled, avg(score) AS score
FROM followed GROUP BY ALL"""
