"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables.

The reference SQL of a job lives beside the job's code as a top-level constant; it states
what the job returns in plain SQL over the landed tables, registered as views under their
names.  ``compare`` normalizes both results (instants to UTC, decimals and doubles to
rounded floats, arrays to tuples) and reports the rows found on one side only.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame

LANDED_TABLES = (
    "shipment_feed",
    "pickup_feed",
    "manifest_feed",
    "tracking_feed",
    "quote_feed",
    "invoice_feed",
    "payable_feed",
    "scan_feed",
    "claim_feed",
    "trip_payloads",
    "source_snapshots",
    "run_log",
    "audit_records",
)


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    """Run ``sql`` in a private in-memory DuckDB with the landed tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, pd.Timestamp)) and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> Counter:
    frame = frame[columns]
    return Counter(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Collect a result as pandas with instants as UTC datetimes."""
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def compare(df: DataFrame, sql: str, base_dir: str, limit: int = 5) -> list[str]:
    """Differences between the job's rows and the reference SQL's rows (empty when equal)."""
    got = spark_rows(df)
    want = duckdb_result(sql, base_dir)
    problems: list[str] = []
    if list(want.columns) != list(got.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    g, w = _rows(got, list(got.columns)), _rows(want, list(want.columns))
    extra, missing = g - w, w - g
    if extra or missing:
        problems.append(f"{sum(extra.values())} rows only in the job, {sum(missing.values())} only in the SQL")
        problems.extend(f"job only: {r}" for r in _take(extra, limit))
        problems.extend(f"sql only: {r}" for r in _take(missing, limit))
    return problems


def _take(c: Counter, n: int) -> Iterable:
    return sorted(c.elements(), key=repr)[:n]
