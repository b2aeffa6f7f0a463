"""Helpers that compare a Spark result with the same query written in DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "order_items", "products", "revenue_plan", "query_log", "load_log", "error_events",
    "health_ticks", "api_responses", "monitor_saves", "catalog_snapshot", "table_stats",
    "user_logins",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    import datetime as dt
    import decimal

    import numpy as np

    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ").removesuffix(" 00:00:00")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def normalise(pdf: pd.DataFrame, columns=None) -> list:
    columns = columns or list(pdf.columns)
    rows = []
    for rec in pdf[columns].itertuples(index=False):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(df, sql: str, root: str, rel: float = 1e-6):
    left = spark_pdf(df)
    right = duck(sql, root)
    assert list(right.columns) == list(left.columns), (list(left.columns), list(right.columns))
    a, b = normalise(left), normalise(right)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
