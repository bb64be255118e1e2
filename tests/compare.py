"""Run an analysis on Spark and its DuckDB SQL over the same
tables, and compare the results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerlens.sources.tables import TABLES, table_path


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", int(v)) if v == v.to_integral_value() else ("d", str(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("d", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_rows: list, spark_cols: list[str], duck_cols: list[str], duck_rows: list[tuple],
            ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a = [tuple(norm(x) for x in r) for r in spark_rows]
    b = [tuple(norm(x) for x in r) for r in duck_rows]
    if ordered:
        if a != b:
            return f"ordered rows differ: first spark {a[:3]} duck {b[:3]}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        return (f"rows differ ({len(a)} vs {len(b)}): spark-only {only_a} duck-only {only_b}")
    return None
