"""Crawl index and web-archive round trips: known pages are wrapped as WARC records, gzipped
one member each and concatenated; the operators must give the pages back. All records,
index lines and archives here are made up for the tests."""

import gzip
import io
import json
import zipfile

import pytest
from offerlens.sources import archives, events, folders

CRLF2 = b"\r\n\r\n"


def record(body: bytes, status: int = 200) -> bytes:
    warc = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http"
    http = f"HTTP/1.1 {status} OK\r\nContent-Type: text/html".encode()
    return warc + CRLF2 + http + CRLF2 + body


def product_page(name: str, price: str) -> bytes:
    node = {"@type": "Product", "name": name, "offers": {"price": price, "priceCurrency": "EUR"}}
    return f'<html><script type="application/ld+json">{json.dumps(node)}</script></html>'.encode()


@pytest.fixture(scope="module")
def archive(spark):
    bodies = [
        ("https://www.shop.example/p/1", "20260203101500", record(product_page("One", "1.50")), "200"),
        ("https://shop.example/p/2", "20260203101600", record(product_page("Two", "2.00") + CRLF2 + b"tail\xff"), "200"),
        ("https://shop.example/p/3", "20260203101700", record(b"", 301), "301"),
        ("https://shop.example/p/4", "20260203101800", b"WARC/1.0\r\n\r\nno second separator", "200"),
    ]
    content = b""
    lines = []
    for url, ts, rec, status in bodies:
        member = gzip.compress(rec)
        lines.append({"url": url, "timestamp": ts, "filename": "a.warc.gz", "offset": str(len(content)),
                      "length": str(len(member)), "digest": "X", "status": status})
        content += member
    truncated = gzip.compress(record(b"<html>cut</html>"))[:-12]
    lines.append({"url": "https://shop.example/p/5", "timestamp": "20260203101900", "filename": "a.warc.gz",
                  "offset": str(len(content)), "length": str(len(truncated)), "digest": "X", "status": "200"})
    content += truncated
    lines.append({**lines[0], "url": "https://shop.example/p/6", "offset": str(len(content)), "length": "99"})
    lines.append({**lines[0], "url": "https://shop.example/p/7", "filename": "missing.warc.gz"})
    index_rows = [("CRAWL-1", json.dumps(l)) for l in lines]
    index_rows += [("CRAWL-1", ""), ("CRAWL-1", "   "), ("CRAWL-1", '{"url": "x", "offset": "1.0"'),
                   ("CRAWL-1", json.dumps({**lines[0], "offset": "1234.0"})), ("CRAWL-1", "[1, 2]")]
    index = spark.createDataFrame(index_rows, "collection string, line string")
    files = spark.createDataFrame([("a.warc.gz", bytearray(content))], "filename string, content binary")
    captures = archives.parse_capture_index(index)
    records = archives.fetch_archive_records(captures, files).cache()
    return captures, records


def test_index_parsing(archive):
    captures, _ = archive
    rows = captures.collect()
    assert len(rows) == 10
    errors = sorted((r.error or "") for r in rows)
    assert errors == [""] * 7 + ["malformed_line", "malformed_line", "missing_or_invalid_field"]
    first = [r for r in rows if r.url == "https://www.shop.example/p/1"][0]
    assert (first.offset, first.timestamp) == (0, "20260203101500")


def test_record_errors(archive):
    _, records = archive
    by_url = {r.url: r.error for r in records.collect()}
    assert by_url["https://shop.example/p/5"] == "bad_gzip"
    assert by_url["https://shop.example/p/6"] == "range_out_of_bounds"
    assert by_url["https://shop.example/p/7"] == "missing_file"
    assert by_url["https://shop.example/p/2"] is None


def test_index_lines_are_strict_json(spark):
    rest = '"url":"u","timestamp":"1","filename":"f","length":"2","digest":"d","status":"200"}'
    lines = ['{"offset":"5",' + rest, '{"offset":"5",' + rest + " more", '{"offset":"5",' + rest + "{}", '{"offset":"5",' + rest + "] x",
             '{"offset":1234.0,' + rest, '{"offset":"1","offset":"7",' + rest, '[1]', '7', 'null', "{'a':1}", '{"offset":"5"', '{"offset":"5",' + rest + ",{}"]
    table = spark.createDataFrame([("C", line) for line in lines], "collection string, line string").coalesce(1)
    got = [(r.offset, r.error) for r in archives.parse_capture_index(table).collect()]
    bad = (None, "malformed_line")
    assert got == [(5, None), bad, bad, bad, (None, "missing_or_invalid_field"), (7, None), bad, bad, bad, bad, bad, bad]


def test_select_captures(spark):
    rows = [("C", "https://www.Shop.example/p/b", "2", "200"), ("C", "http://shop.example/p/a?x=1", "1", "200"),
            ("C", "https://shop.example/q/a", "1", "200"), ("C", "https://sub.shop.example/p/c", "1", "200"),
            ("C", "https://shop.example/p/d", "1", "404"), ("D", "https://shop.example/p/e", "1", "200")]
    lines = [(c, json.dumps({"url": u, "timestamp": t, "filename": "f", "offset": "0", "length": "1",
                             "digest": "d", "status": s})) for c, u, t, s in rows]
    captures = archives.parse_capture_index(spark.createDataFrame(lines, "collection string, line string"))
    picked = archives.select_captures(captures, "shop.example/p/*", "C", 10).collect()
    assert [r.url for r in picked] == ["http://shop.example/p/a?x=1", "https://www.Shop.example/p/b"]
    sub = archives.select_captures(captures, "*.shop.example/p/*", "C", 2).collect()
    assert [r.url for r in sub] == ["http://shop.example/p/a?x=1", "https://www.Shop.example/p/b"]
    assert archives.select_captures(captures, "*.shop.example/p/*", "C", 10).count() == 3


def test_event_exports_and_archives(spark, tmp_path):
    manifests = spark.createDataFrame(
        [(1, None, "1 aa http://f.example/x/1.export.CSV.zip\r\n2 bb http://f.example/x/1.mentions.CSV.zip"),
         (2, None, "3\tcc  http://f.example/x/1.gkg.csv.zip\n4 dd http://f.example/x/2.export.CSV.zip\n"),
         (3, None, "5 ee http://f.example/x/3.mentions.CSV.zip")],
        "fetch_id long, fetched_at timestamp, body string")
    got = {r.fetch_id: (r.export_file, r.md5, r.error) for r in events.select_event_exports(manifests).collect()}
    assert got == {1: ("1.export.CSV.zip", "aa", None), 2: ("2.export.CSV.zip", "dd", None),
                   3: (None, None, "no_event_export")}

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("first.CSV", '1\t"a\tb"\t\n2\t"quote ""q"""\tz\n')
        z.writestr("second.CSV", "9\t9\n")
    (tmp_path / "1.export.CSV.zip").write_bytes(buf.getvalue())
    (tmp_path / "broken.zip").write_bytes(b"not a zip")
    rows = folders.read_event_archives(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.file, r.row_no, r.fields) for r in rows] == [
        ("1.export.CSV.zip", 0, ["1", "a\tb", ""]), ("1.export.CSV.zip", 1, ["2", 'quote "q"', "z"])]
    assert folders.read_event_archives(spark, str(tmp_path), limit=1).count() == 1


def test_html_folder(spark, tmp_path):
    (tmp_path / "store_a.html").write_bytes(product_page("A", "1") + b"\xff")
    (tmp_path / "notes.txt").write_bytes(b"skip")
    [row] = folders.read_html_pages(spark, str(tmp_path), "https://files.example/", "LOCAL", "2026-01-01 00:00:00").collect()
    assert row.source_url == "https://files.example/store_a.html"
    assert row.byte_size == len(product_page("A", "1")) + 1 and row.html.endswith("�")


def test_offer_export_round_trip(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from offerlens import sinks

    rows = [("https://a.example/p", "C", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 'Quote "q", comma',
             "B", "S", "0000000000001", Decimal("1.5000"), "USD", "InStock", "Line\nbreak")]
    df = spark.createDataFrame(rows, folders.OFFER_EXPORT_SCHEMA)
    sinks.write_csv(df, str(tmp_path / "csv"))
    [back] = folders.read_offer_export(spark, str(tmp_path / "csv")).collect()
    assert tuple(back)[3:] == rows[0][3:]
