"""Run a SQL statement in DuckDB over Parquet tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ride_messages", "ride_file_lines", "ride_landing", "expectation_suites")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def _epoch_micros(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = [None if pd.isna(v) else int(v.value // 1000) for v in col]
    return out


def spark_rows(spark_df) -> pd.DataFrame:
    """Rows of a Spark DataFrame, timestamps as epoch microseconds (zone-free)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in spark_df.schema.fields
    ]
    return spark_df.select(*cols).toPandas()


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    cols = spark_df.columns
    got = rows_of(spark_rows(spark_df), cols)
    want = rows_of(_epoch_micros(expected), cols)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
