"""Comparing a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test suite: both sides are brought to sorted lists of rows with
floats rounded, so engines that differ in summation order still agree.
"""

from __future__ import annotations

import datetime as _dt
import math
import os

TABLES = (
    "incidents", "incident_updates", "requests", "label_aliases",
    "corridor_points", "diversions", "override_rules",
)


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (bool, int)):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
