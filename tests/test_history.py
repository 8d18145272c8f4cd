"""Prices and stock over time, on made-up offers."""

import datetime as dt
import random

import pytest

from offerlens.operators import  matching

MONDAY = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def offer(hours, price, availability="https://schema.org/InStock", gtin="1", seller="Shop", name="Lamp", currency="EUR"):
    at = MONDAY + dt.timedelta(hours=hours)
    return ("https://a.example/1", "C1", at, name, "Brand", "K", gtin, float(price), currency, availability, seller)


@pytest.fixture(scope="module")
def lookups(spark):
    merchants = spark.createDataFrame([(1, "Shop", "EU"), (2, "Other", "EU")], "merchant_id long, seller_name string, market string")
    catalog = spark.createDataFrame([(1, "1", "Lamps"), (2, "2", "Lamps")], "product_id long, gtin string, category string")
    return merchants, catalog


def test_names_match_by_words_alone(spark):
    catalog = spark.createDataFrame(
        [(1, "A", "Brand Desk Lamp X1"), (2, "B", "brand lamp, desk x1"), (3, "C", "Brand Desk Lamp X2"), (4, None, "été"), (5, "D", "--"), (6, "E", None)],
        "product_id long, category string, product_name string",
    )
    names = ["X1 Lamp - Brand/DESK", "Brand Desk Lamp X2 new", "Brand Desk", "ÉTÉ ", "ete", "", None, "!", "Brand Desk Lamp X2 new"]
    found = matching.catalog_name_match(spark.createDataFrame([(n,) for n in names], "name string"), catalog)
    assert sorted(map(tuple, found.collect())) == [
        ("Brand Desk Lamp X2 new", 3, "C", 0.8, False, 2),
        ("X1 Lamp - Brand/DESK", 1, "A", 1.0, True, 1),
        ("ÉTÉ", 4, None, 1.0, False, 1),
    ]
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    assert "BroadcastNestedLoopJoin" not in found._jdf.queryExecution().toString()
