"""Compare a Spark DataFrame with a SQL query run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6))
                 if not isinstance(x, tuple) else (False, "", str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, rel=1e-9, abs_tol=1e-9, max_show=5):
    """Assert the two results hold the same multiset of rows (columns matched by name)."""
    cols, expected = rows_of_sql(con, sql)
    got_df = spark_df.select(*cols)
    got = rows_of_spark(got_df)
    assert len(got) == len(expected), f"row count {len(got)} != expected {len(expected)}"
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got_s, exp_s)
           if not all(same_value(x, y, rel, abs_tol) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g.\n" + "\n".join(f"got {g}\nexp {e}" for g, e in bad[:max_show])
