"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

TABLES = (
    "enrolment_raw", "filings_raw", "filings_yearly_raw", "indicator_raw", "year_dim", "excluded_names",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (5, str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, sql: str, base: str, check_names: bool = True) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, base)
    if check_names:
        assert s_names == d_names, (s_names, d_names)
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} != {len(d_rows)}"
    a = sorted(tuple(_norm(v) for v in r) for r in s_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in d_rows)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: spark {x} != sql {y}"
    return len(s_rows)
