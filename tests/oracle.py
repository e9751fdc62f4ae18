"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "watch_events", "watch_csv", "report_records", "audit_lines", "asset_register", "asset_register_staging",
    "upload_records", "vault_tokens", "job_registry",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    sb, db = bag(s_rows), bag(d_rows)
    if sb == db:
        return True, f"{len(s_rows)} rows match"
    only_s = list((sb - db).elements())[:5]
    only_d = list((db - sb).elements())[:5]
    return False, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
        f"spark only {only_s}; reference only {only_d}"
    )
