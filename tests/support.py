"""Helpers for comparing a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb



def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4) if abs(v) < 1e12 else float(f"{v:.10g}")))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            return False, f"first difference at sorted row {i}:\n spark {x}\n ref   {y}"
    return True, ""


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """Run ``sql`` in DuckDB and check the Spark DataFrame has the same columns and rows."""
    cols, ref = duck(folder, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} vs reference {cols}"
    return same_rows(df.collect(), ref)
