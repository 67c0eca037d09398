"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ["stored_games", "pgn_lines", "archive_files", "checksum_lines", "opening_catalog",
          "opening_families", "position_queries"]


def data_dir(scale: str) -> str:
    """``$TEST_DATA_DIR/<scale>``; the variable is required."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, sql: str, base: str, keys: list[str] | None = None,
            tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = duck(base).sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"SQL result lacks columns {missing}"]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    kpos = [cols.index(k) for k in keys or []]

    def kf(r):
        return tuple(r[i] for i in kpos)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g = sorted(got, key=lambda r: _sort_key(kf(r) if keys else r))
    w = sorted(want, key=lambda r: _sort_key(kf(r) if keys else r))
    if keys:
        gd = {kf(r): r for r in got}
        wd = {kf(r): r for r in want}
        for k in sorted(set(gd) | set(wd), key=_sort_key):
            a, b = gd.get(k), wd.get(k)
            if a is None or b is None or not _close(a, b, tol):
                problems.append(f"key {k}: spark={a} ref={b}")
                if len(problems) > limit:
                    break
    else:
        for a, b in zip(g, w):
            if not _close(a, b, tol):
                problems.append(f"spark={a} ref={b}")
                if len(problems) > limit:
                    break
    return problems
