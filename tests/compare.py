"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["practice_traces", "recall_predictions", "lexicon"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if type(v) is dt.date:  # DuckDB hands dates to pandas as midnights
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert sorted(got.columns) == sorted(want.columns)
    cols = list(want.columns)
    assert len(got) == len(want)
    g, w = _rows(got, cols), _rows(want, cols)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, bad[:3]


def curated_pandas(spark, tables_dir: str) -> pd.DataFrame:
    """The curated traces as pandas rows."""
    from retention_analytics.plans import context

    return context.curated_traces(spark, tables_dir).toPandas()
