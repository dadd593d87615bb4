"""Compare a query's DataFrame with a reference SQL result from DuckDB.

Used by the test suite; kept in the package so that anyone extending the
reports can check a new query the same way.
"""

from __future__ import annotations

import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each Parquet table of ``data_dir`` as a view."""
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        if tables is None or name in tables:
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    return v


def compare(df: DataFrame, sql: str, data_dir: str, ordered: bool = False,
            places: int = 6) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when they agree).

    Columns must match by name and order; rows are compared as multisets (or
    in order when ``ordered``), with floats rounded to ``places``.
    """
    expected_cols, expected = duckdb_rows(sql, data_dir)
    actual_rows = df.collect()
    problems = []
    if list(df.columns) != expected_cols:
        problems.append(f"columns differ: {df.columns} vs {expected_cols}")
        return problems
    got = [tuple(_norm(v, places) for v in r) for r in actual_rows]
    want = [tuple(_norm(v, places) for v in r) for r in expected]
    if ordered:
        if got != want:
            for i, (a, b) in enumerate(zip(got, want)):
                if a != b:
                    problems.append(f"row {i}: {a} != {b}")
                    break
            if len(got) != len(want):
                problems.append(f"row count {len(got)} != {len(want)}")
    else:
        cg, cw = Counter(got), Counter(want)
        if cg != cw:
            extra = list((cg - cw).elements())[:5]
            missing = list((cw - cg).elements())[:5]
            problems.append(f"{len(got)} vs {len(want)} rows; unexpected {extra}; missing {missing}")
    return problems
