"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb

from martcube.schema import RAW, STORE_LISTING

SQL_DIR = Path(__file__).resolve().parent.parent / "martcube" / "plans" / "sql"
VIEWS_MARKER = "-- uses warehouse views"
QUARANTINE_MARKER = "-- uses quarantine views"


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if QUARANTINE_MARKER in body:
        body = body.replace(QUARANTINE_MARKER, (SQL_DIR / "quarantine_views.sql").read_text(), 1)
    if VIEWS_MARKER in body:
        views = (SQL_DIR / "warehouse_views.sql").read_text()
        body = body.replace(VIEWS_MARKER, "WITH " + views, 1)
    return body


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.endswith("_views"))


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*RAW, STORE_LISTING.name):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def duck_frames(frames: dict[str, list[tuple]], schemas: dict[str, list[str]], sql: str) -> list[tuple]:
    """Run ``sql`` over small in-memory tables (lists of tuples)."""
    import pandas as pd

    con = duckdb.connect()
    for name, rows in frames.items():
        con.register(name, pd.DataFrame(rows, columns=schemas[name]))
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
