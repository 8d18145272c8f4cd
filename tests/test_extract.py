"""Extraction and normalization: single cases, two invented shops end to end, and edge cases."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from offerlens.operators import curate, kpis, marts, quality

OBSERVED = dt.datetime(2026, 2, 11, 9, 30, tzinfo=dt.timezone.utc)
PAGE_SCHEMA = "source_url string, crawl_id string, observed_at timestamp, html string, source_digest string"


def pages(spark, *htmls):
    rows = [(f"https://shop.example/{i}", "TEST-CRAWL", OBSERVED, h, f"D{i}") for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def script(body, type_attr='type="application/ld+json"', tag="script"):
    return f"<{tag} {type_attr}>{body}</{tag}>"


def page(*parts):
    return "<html><head>" + "".join(parts) + "</head><body><p>x</p></body></html>"


# ---------------------------------------------------------------- unit cases


def test_split_quality_and_reason_counts(spark):
    fine = ("https://a.example/mug", "C7", OBSERVED, "Mug", "Kilnworks", "KW-3", "5", 14.0, "NOK", "InStock", "Fjord")
    faulty = fine[:7] + (-3.5, "kr") + fine[9:]
    offers = spark.createDataFrame([fine, fine, faulty], curate_schema())
    valid, rejected = quality.split_quality(offers)
    assert valid.count() == 2
    assert [r.reject_reasons for r in rejected.collect()] == ["negative_price,invalid_currency"]
    counts = quality.reject_reason_counts(quality.validate_offers(offers)).collect()
    assert {r.reason: r.reason_count for r in counts} == {"invalid_currency": 1, "negative_price": 1}


def curate_schema():
    return ("source_url string, crawl_id string, observed_at timestamp, name string, brand string, "
            "sku string, gtin string, price double, currency string, availability string, seller string")


# ---------------------------------------------------------------- two shops, end to end

# Invented shops: one lists a watering can twice, the other sells it too, beside a clay pot.
CAN = {"@type": "Product", "name": "Copper Watering Can", "brand": "Fernhill", "sku": "FH-3L", "gtin13": "2990000000417"}
POT = {"@type": "Product", "name": "Clay Pot", "brand": {"name": "Terrano"}, "sku": "TR-12"}


def offer(price, status, seller):
    return {"price": price, "priceCurrency": "EUR", "availability": f"https://schema.org/{status}", "seller": seller}


GARDEN_SHOP = page(script(json.dumps(
    CAN | {"offers": [offer(42, "InStock", "Linde"), offer("38.50", "OutOfStock", {"name": "Linde Outlet"})]}
)))
FARM_SHOP = page(
    script(json.dumps([CAN | {"offers": offer("45.25", "InStock", "Hof und Hain")}])),
    script(json.dumps(POT | {"offers": offer(6.8, "InStock", "Hof und Hain")})),
)


# ---------------------------------------------------------------- edge cases

PRODUCT = {"@type": "Product", "name": "P", "offers": {"price": "1.00", "priceCurrency": "EUR"}}


def test_median_index_null_when_median_zero(spark):
    rows = [("https://a.example/p", "C", OBSERVED, "P", "B", "S", "G", 0.0, "USD", None, "x"),
            ("https://a.example/q", "C", OBSERVED, "P", "B", "S", "G", 0.0, "USD", None, "y")]
    staged = curate.stage_offers(spark.createDataFrame(rows, curate_schema()))
    [r] = marts.price_position(staged).collect()
    assert r.median_price == 0 and r.average_price_index is None


def test_unknown_availability_rules(spark):
    rows = [("https://a.example/p", "C", OBSERVED, "P", "B", "S", "G", 1.0, "USD", "https://schema.org/InStock", "x"),
            ("https://a.example/q", "C", OBSERVED, "P", "B", "S", "G", 1.0, "USD", None, "y")]
    df = spark.createDataFrame(rows, curate_schema())
    [gold] = marts.market_daily(quality.standardize_offers(df)).collect()
    [risk] = marts.availability_risk(curate.stage_offers(df)).collect()
    assert (gold.availability_rate, risk.availability_rate) == (0.5, 1.0)


def test_offer_facts_keep_row_count(spark):
    rows = [("https://a.example/p", "C", OBSERVED, "P", "B", "S", "G", 1.0, "USD", None, "Shop")] * 3
    offers = spark.createDataFrame(rows, curate_schema())
    merchants = spark.createDataFrame([(1, "shop ", "shop.example", "EU", "DE", dt.date(2020, 1, 1)),
                                       (2, "SHOP", "shop.example", "US", "US", dt.date(2020, 1, 1))],
                                      "merchant_id long, seller_name string, domain string, market string, "
                                      "country_code string, listed_since date")
    catalog = spark.createDataFrame([], "product_id long, gtin string, sku string, brand string, product_name string, "
                                        "category string, list_price_usd double, is_benchmark boolean")
    facts = kpis.offer_facts(offers, merchants, catalog).collect()
    assert len(facts) == 3 and {(r.merchant_id, r.market) for r in facts} == {(1, "EU")}
