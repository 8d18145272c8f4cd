"""Test support: DuckDB reference runs and order-insensitive result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "offer_snapshot", "web_pages", "warc_files", "capture_index", "news_events", "feed_manifests",
    "processing_ledger", "merchant_directory", "product_catalog", "fx_rates", "org_aliases",
    "domain_blocklist",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def normalize(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_columns, expected_rows) -> None:
    assert spark_df.columns == list(expected_columns)
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected_rows)
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert got == want, f"only in Spark: {only_got}\nonly expected: {only_want}"
