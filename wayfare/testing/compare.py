"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import glob
import math
import os

import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows as tuples of normalised values (floats rounded, NaN as None), sorted."""
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, digits: int = 6) -> list[str]:
    """Differences between two results (columns, row count, rows); empty when equal."""
    problems = []
    if list(spark_pdf.columns) != list(sql_pdf.columns):
        problems.append(f"columns {list(spark_pdf.columns)} != {list(sql_pdf.columns)}")
        return problems
    a, b = rows_of(spark_pdf, digits), rows_of(sql_pdf, digits)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb], [r for r in b if r not in sa]
    if only_a or only_b:
        problems.append(f"{len(only_a)} rows only in query, {len(only_b)} only in SQL; "
                        f"e.g. {only_a[:2]} vs {only_b[:2]}")
    return problems
