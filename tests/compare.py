"""Comparison of a Spark result with the rows of a DuckDB SQL statement."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["review_log", "product_catalogue", "raw_feed_lines", "rec_requests", "profile_writes",
          "embedding_snapshot"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v, places):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    return v


def rows(pdf: pd.DataFrame, columns: list[str], places: int) -> list[tuple]:
    out = [tuple(_norm(x, places) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6) -> None:
    expected = duckdb_frame(sql, data_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = rows(got, cols, places), rows(expected, cols, places)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
