"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["category", "film", "film_category", "actor", "film_actor", "inventory", "patron", "rental", "payment",
          "product", "shop_order", "client", "aisle", "department", "stock_feed"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(sdf):
    cols = sdf.columns
    return cols, [tuple(_norm(v) for v in r) for r in (tuple(x) for x in sdf.collect())]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(sdf, con, sql: str, ordered: bool = False, float_tol: float = 1e-6):
    scols, srows = spark_rows(sdf)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    assert len(srows) == len(drows), (len(srows), len(drows), srows[:5], drows[:5])
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
