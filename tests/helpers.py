"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("app_reviews", "review_rows", "review_scores", "stored_reviews", "bank_apps", "stop_words",
          "lemmas", "theme_rules")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(norm(r[c]) for c in columns) for r in pdf.to_dict("records")]
    return sorted(out, key=repr)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(norm(x.asDict(recursive=True)[c] if False else x[c]) for c in cols) for x in df.collect()]
    return cols, sorted(data, key=repr)


def compare(df, sql: str, base: str) -> tuple[list, list]:
    cols, got = spark_rows(df)
    want_pdf = duck(base).execute(sql).df()
    assert list(want_pdf.columns) == cols, f"columns differ: {cols} vs {list(want_pdf.columns)}"
    want = rows_of(want_pdf, cols)
    return got, want


def stored_bytes(spark):
    """Bytes that tasks of this session keep on disk for each other."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(os.path.join(d, f)) for root in folders for d, _, files in os.walk(root.getPath()) for f in files if f.endswith(".data"))
