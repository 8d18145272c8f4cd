"""Incremental archive loads: reruns, failed files and changed files. All archives are made up."""

import gzip
import json

from offerlens.sources import loads
from tests.support import as_multiset
from tests.test_archives import product_page, record

INDEX = "collection string, line string"
FILES = "filename string, content binary"


def packed(name, products, broken=False):
    """An archive with one product page per (name, price), and its index lines."""
    content, lines = b"", []
    for number, (product, price) in enumerate(products):
        # Uncompressed members, so that other names of equal length keep the index right.
        member = gzip.compress(record(product_page(product, price)), 0)
        lines.append({"url": f"https://a.example/{name}/{number}", "timestamp": "20260203101500", "filename": name, "offset": str(len(content)), "length": str(len(member)), "digest": "X", "status": "200"})
        content += member[:-9] + bytes(9) if broken else member
    return (name, bytearray(content)), [("CRAWL-1", json.dumps(line)) for line in lines]


def test_reruns_add_nothing_and_failed_files_replay_alone(spark, tmp_path):
    good, good_lines = packed("good", [("Lamp", "5"), ("Desk", "-1")])
    bad, bad_lines = packed("bad", [("Pan", "7")], broken=True)
    mended, _ = packed("bad", [("Pan", "7")])
    empty = ("empty", bytearray())
    target = str(tmp_path)
    index = spark.createDataFrame(good_lines + good_lines + bad_lines, INDEX)

    def load(*files):
        rows = loads.load_archives(spark.createDataFrame(files, FILES), index, target).collect()
        return {r.file_name: (r.captures, r.failed_captures, r.offers, r.valid_offers, r.rejected_offers, r.status) for r in rows}

    def names(table):
        return sorted(r.name for r in loads.loaded(spark, target, table).collect())

    first = load(good, bad, empty)
    assert first == {"good": (2, 0, 2, 1, 1, "succeeded"), "bad": (1, 1, 0, 0, 0, "failed"), "empty": (0, 0, 0, 0, 0, "succeeded")}
    assert names("offers") == ["Lamp"] and names("rejected_offers") == ["Desk"]
    assert loads.loaded(spark, target, "rejected_offers").first().reject_reasons == "negative_price"
    assert [r.error for r in loads.loaded(spark, target, "failed_captures").collect()] == ["bad_gzip"]

    assert load(good, bad, empty) == first
    assert as_multiset(spark.read.parquet(f"{target}/ledger").groupBy("file_name").count().collect()) == as_multiset([("good", 1), ("bad", 2), ("empty", 1)])
    assert names("offers") == ["Lamp"]

    assert load(good, mended, empty)["bad"] == (1, 0, 1, 1, 0, "succeeded")
    assert names("offers") == ["Lamp", "Pan"]
    assert loads.loaded(spark, target, "failed_captures").count() == 0

    # The same name with other content is loaded again, and replaces what was there.
    changed, _ = packed("good", [("Lamq", "5"), ("Desk", "-1")])
    assert load(changed, mended, empty)["good"][2] >= 1
    assert names("offers") == ["Lamq", "Pan"]
