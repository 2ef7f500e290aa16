"""Run reference SQL in DuckDB and compare its rows with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("account_history", "panel_delivery", "score_requests", "prediction_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (1, 0, 0.0, "")
        if isinstance(v, bool | int | float):
            return (0, 0, float(v), "")
        if isinstance(v, dt.date):
            return (0, 1, 0.0, str(v))
        return (0, 2, 0.0, str(v))

    return tuple(one(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return fa == fb or abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def diff(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the reference SQL (empty when equal)."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    problems = []
    if list(want.columns) != columns:
        problems.append(f"columns differ: {list(want.columns)} vs {columns}")
        return problems
    g, w = _rows(got, columns), _rows(want, columns)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs reference {len(w)}")
    if key:
        idx = [columns.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        for r in w:
            k = tuple(r[i] for i in idx)
            other = gk.get(k)
            if other is None:
                problems.append(f"missing key {k}")
            elif not all(_close(a, b, rel) for a, b in zip(other, r)):
                problems.append(f"key {k}: spark {other} vs reference {r}")
            if len(problems) >= limit:
                break
        return problems
    g.sort(key=_key)
    w.sort(key=_key)
    for a, b in zip(g, w):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} vs reference {b}")
            if len(problems) >= limit:
                break
    return problems
