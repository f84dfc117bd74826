"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

from chatlytics.tables import TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, ensure_ascii=False)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], ensure_ascii=False)
    return v


def duck_rows(base: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, base: str, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(base, sql)
    assert scols == dcols, (scols, dcols)
    sc = Counter(tuple(_norm(v) for v in r) for r in srows)
    dc = Counter(tuple(_norm(v) for v in r) for r in drows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} duck {len(drows)}; "
            f"only spark {only_s}; only duck {only_d}")
