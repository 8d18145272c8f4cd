"""Pages that are hard to read must cost neither the job nor the good blocks beside them."""

import datetime as dt
import json

import pytest

from offerlens.operators import quality

GOOD = '<script type="application/ld+json">{"@type":"Product","name":"Kettle","offers":{"price":"5"}}</script>'


def test_url_with_line_break_breaks_the_contract(spark):
    row = ("https://a.example/x\n", "c", dt.datetime(2026, 2, 2), "n", None, None, None, 1.0, "EUR", None, None)
    columns = "source_url string, crawl_id string, observed_at timestamp, name string, brand string, sku string, gtin string, price double, currency string, availability string, seller string"
    found = quality.contract_violations(spark.createDataFrame([row], columns)).collect()
    assert [(r.field, r.rule) for r in found] == [("source_url", "format")]
