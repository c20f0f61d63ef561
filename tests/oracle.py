"""Compare a job's DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

import matchframe.plans as plans

TABLES = ("match_docs", "match_timelines", "summoner_profiles", "match_lists", "ingest_requests")
SQL_DIR = Path(plans.__file__).parent


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def rows_of_sql(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = set(cols) - set(names)
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets of rows; else a short description of the difference."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    lacking = list((want - got).elements())[:3]
    return (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {extra}; missing {lacking}; columns {cols}"
    )
