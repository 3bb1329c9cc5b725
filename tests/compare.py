"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampNTZType, TimestampType

TABLES = ["field_tickets", "journal_intervals", "ledger_lines", "cell_capacity"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(frame: pd.DataFrame, schema) -> pd.DataFrame:
    out = frame.copy()
    for field in schema.fields:
        if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            out[field.name] = pd.to_datetime(out[field.name])
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    """Order-insensitive comparison; doubles compare with a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    schema = spark_df.schema
    got = _normalise(got, schema)
    expected = _normalise(expected, schema)
    floats = [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    keys = [c for c in got.columns if c not in floats]
    if keys:
        got = got.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for col in got.columns:
        a, b = got[col].tolist(), expected[col].tolist()
        for i, (x, y) in enumerate(zip(a, b)):
            if col in floats:
                xn = x is None or (isinstance(x, float) and math.isnan(x))
                yn = y is None or (isinstance(y, float) and math.isnan(y))
                assert xn == yn, (col, i, x, y)
                if not xn:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, i, x, y)
            else:
                xn = x is None or (not isinstance(x, str) and pd.isna(x))
                yn = y is None or (not isinstance(y, str) and pd.isna(y))
                assert xn == yn, (col, i, x, y)
                if not xn:
                    assert x == y, (col, i, x, y)
