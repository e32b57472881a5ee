"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("rawmessages", "call_events", "legacy_messages", "chw_roster", "end_dates", "number_changes",
          "survey_pages", "call_queues", "queue_snapshots")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalized(rows, cols) -> list[tuple]:
    out = [tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=repr)


def mismatch(df: DataFrame, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the DuckDB rows as multisets."""
    cols, ref = duckdb_rows(folder, sql)
    mine = df.select(*cols).collect()
    a = normalized(mine, cols)
    b = normalized(ref, cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_ref = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows\nonly spark: {only_spark}\nonly reference: {only_ref}"
