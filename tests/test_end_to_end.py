"""Page and archive jobs over the real tables against the brute-force versions in brute.py."""

import datetime as dt
import json
import os
import re

import duckdb
import pyarrow as pa
import pytest

from offerlens.plans import archives
from tests import brute
from tests.support import as_multiset, tables_dir

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(tables_dir(s))]


def _pages(folder):
    return duckdb.sql(
        f"SELECT source_url, crawl_id, observed_at, html FROM read_parquet('{folder}/web_pages.parquet')"
    ).fetchall()


def _candidates(folder):
    return [r for p in _pages(folder) for r in brute.offers_of(*p)]


def _captures(folder):
    out = []
    for collection, line in duckdb.sql(f"SELECT collection, line FROM read_parquet('{folder}/capture_index.parquet')").fetchall():
        if re.fullmatch(r"\s*", line):
            continue
        try:
            d = json.loads(line)
        except ValueError:
            continue
        keys = ["url", "timestamp", "filename", "offset", "length", "digest", "status"]
        if not isinstance(d, dict) or any(k not in d for k in keys):
            continue
        if not all(re.fullmatch(r"[+-]?[0-9]+", str(d[k])) for k in ("offset", "length")):
            continue
        out.append((collection, d))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_archive_offers_and_audit(spark, scale):
    folder = tables_dir(scale)
    files = dict(duckdb.sql(f"SELECT filename, content FROM read_parquet('{folder}/warc_files.parquet')").fetchall())
    offers, audit = [], []
    for collection, d in _captures(folder):
        off, n = int(d["offset"]), int(d["length"])
        content = files.get(d["filename"])
        record = None
        if content is not None and off >= 0 and n >= 0 and off + n <= len(content):
            record = brute.gunzip_member(content[off:off + n])
        body = brute.body_of(record) if record is not None else None
        html = body.decode("utf-8", errors="replace") if body is not None else None
        audit.append((d["url"], d["digest"], n, len(record) if record is not None else None,
                      len(body) if body is not None else None,
                      len(brute.product_nodes(html)) if html is not None else None, d["status"]))
        if record is not None and d["status"] == "200":
            ts = dt.datetime.strptime(d["timestamp"], "%Y%m%d%H%M%S").replace(tzinfo=dt.timezone.utc)
            offers.extend(brute.offers_of(d["url"], collection, ts, html))
    assert as_multiset(archives.archive_product_offers_job(spark, folder).collect()) == as_multiset(offers)
    assert as_multiset(archives.live_capture_audit_job(spark, folder).collect()) == as_multiset(audit)
