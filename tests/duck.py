"""Run reference SQL in DuckDB over a source folder and compare row multisets."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["avg_temperature", "max_temperature", "min_temperature", "precipitation",
          "county_hazards", "home_values", "hazard_info", "data_dictionary"]


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def sorted_rows(df: pd.DataFrame, cols) -> list:
    out = [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql_df: pd.DataFrame, rel: float = 0.0):
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(sql_df.columns)
    a, b = sorted_rows(got, got.columns), sorted_rows(sql_df, got.columns)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and rel:
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
