"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ["tasks", "outbox", "result_messages", "input_objects", "archives", "training_jobs",
               "job_updates", "face_detections", "architectures"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def compare(df, con, sql: str, places: int = 6, columns=None) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats rounded)."""
    cols = columns or df.columns
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    missing = [c for c in cols if c not in dcols]
    if missing:
        return False, f"oracle lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    left = sorted((tuple(_norm(v, places) for v in r) for r in rows_of_spark(df, cols)), key=_key)
    right = sorted((tuple(_norm(r[i], places) for i in idx) for r in drows), key=_key)
    if left == right:
        return True, f"{len(left)} rows equal"
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:5]
    only_r = [r for r in right if r not in ls][:5]
    return False, f"spark {len(left)} rows, oracle {len(right)} rows\nonly spark: {only_l}\nonly oracle: {only_r}"
