"""Compare a Spark query result with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("patients", "encounters", "conditions", "medications", "observations", "clinical_notes",
          "model_replies", "audit_lines", "measure_specs")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return str(v)


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between the Spark rows and the reference rows, as readable messages (empty = equal)."""
    cols, ref = duckdb_rows(sql, folder)
    scols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        problems.append(f"columns differ: spark {scols} vs reference {cols}")
        return problems
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=key)
    want = sorted((tuple(norm(x) for x in r) for r in ref), key=key)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(f"{len(got)} rows vs {len(want)} reference rows")
        for r in list(gs - ws)[:3]:
            problems.append(f"only in spark: {r}")
        for r in list(ws - gs)[:3]:
            problems.append(f"only in reference: {r}")
    return problems
