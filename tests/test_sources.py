"""Source jobs over the real tables against brute-force Python versions."""

import base64
import hashlib
import json
import os
import re

import duckdb
import pytest

from offerlens.plans import archives, operations
from tests.support import as_multiset, tables_dir

SCALES = [s for s in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables_dir(s))]


def _rows(folder, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def _export_of(body):
    for line in re.split(r"\r\n|\r|\n", body):
        tokens = line.split()
        if tokens and tokens[-1].endswith(".export.CSV.zip"):
            return tokens[-1].rsplit("/", 1)[-1], (tokens[1] if len(tokens) > 1 else None)
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_pending_sources(spark, scale):
    folder = tables_dir(scale)
    announced = {("warc", name, base64.b32encode(hashlib.sha1(content).digest()).decode())
                 for name, content in _rows(folder, "warc_files", "filename, content")}
    for (body,) in _rows(folder, "feed_manifests", "body"):
        found = _export_of(body)
        if found:
            announced.add(("events", found[0], found[1]))
    ledger = _rows(folder, "processing_ledger", "file_name, checksum, status")
    want = []
    for kind, name, checksum in announced:
        if any(f == name and c == checksum and s == "succeeded" for f, c, s in ledger):
            continue
        mine = [r for r in ledger if r[0] == name]
        reason = ("never_processed" if not mine else
                  "checksum_mismatch" if any(s == "succeeded" for _, _, s in mine) else "not_succeeded")
        want.append((kind, name, checksum, reason))
    assert as_multiset(operations.pending_sources_job(spark, folder).collect()) == as_multiset(want)


def _key(url):
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://", "", url)
    host, rest = re.match(r"^([^/?#]*)(.*)$", bare, re.S).groups()
    host = re.sub(r"^www\.", "", host.lower())
    return host, rest


@pytest.mark.parametrize("scale", SCALES)
def test_select_captures_matching_pattern(spark, scale):
    folder = tables_dir(scale)
    rows = []
    for collection, line in _rows(folder, "capture_index", "collection, line"):
        try:
            d = json.loads(line)
        except ValueError:
            continue
        keys = ["url", "timestamp", "filename", "offset", "length", "digest", "status"]
        if not isinstance(d, dict) or any(k not in d for k in keys):
            continue
        if not all(re.fullmatch(r"[+-]?[0-9]+", str(d[k])) for k in ("offset", "length")):
            continue
        host, rest = _key(d["url"])
        if collection == "CRAWL-2026-06" and d["status"] == "200" and (host == "example" or host.endswith(".example")) \
                and rest.startswith("/p/"):
            rows.append((host + rest, d["timestamp"], int(d["offset"]),
                         (d["url"], d["timestamp"], d["filename"], int(d["offset"]), int(d["length"]), d["digest"], d["status"])))
    want = [r[3] for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]))[:10]]
    got = [tuple(r) for r in archives.select_captures_job(spark, folder, url_pattern="*.example/p/*",
                                                         collection="CRAWL-2026-06", limit=10).collect()]
    assert got == want
