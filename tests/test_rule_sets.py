"""The four validity rule sets disagree on purpose; each keeps its own definition.
Rows here are made up for the tests."""

import datetime as dt

import pytest

from offerlens import sinks
from offerlens.operators import curate, quality

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
OFFER = ("source_url string, crawl_id string, observed_at timestamp, name string, brand string, "
         "sku string, gtin string, price double, currency string, availability string, seller string")
BASE = {"source_url": "https://a.example/p", "crawl_id": "C", "name": "P", "price": 1.0, "currency": "USD"}


def offer(**changes):
    v = {**BASE, **changes}
    return (v["source_url"], v["crawl_id"], T0, v["name"], "B", "S", "G", v["price"], v["currency"], None, "x")


# input -> (local reasons, Silver errors, kept by staging, contract rules broken)
CASES = {
    "null price": (offer(price=None), "missing_price", "invalid_price", False, set()),
    "negative price": (offer(price=-1.0), "negative_price", "invalid_price", False, {("price", "minimum")}),
    "null currency": (offer(currency=None), "invalid_currency", "", True, {("currency", "required")}),
    "lower-case currency": (offer(currency="usd"), "invalid_currency", "", True, {("currency", "pattern")}),
    "digit in currency": (offer(currency="US1"), "", "invalid_currency", True, {("currency", "pattern")}),
    "trailing line break": (offer(currency="USD\n"), "invalid_currency", "", True, {("currency", "pattern")}),
    "empty name": (offer(name=""), "missing_name", "", True, {("name", "min_length")}),
    "empty url": (offer(source_url=""), "missing_source_url", "", True, {("source_url", "format")}),
    "null crawl": (offer(crawl_id=None), "missing_crawl_id", "", True, {("crawl_id", "required")}),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_rule_sets_disagree_as_designed(spark, case):
    row, local, silver, staged, contract = CASES[case]
    df = spark.createDataFrame([row], OFFER)
    assert quality.validate_offers(df).first().reject_reasons == local
    assert quality.standardize_offers(df).first().quality_errors == silver
    assert (curate.stage_offers(df).count() == 1) == staged
    assert {(r.field, r.rule) for r in quality.contract_violations(df).collect()} == contract


def test_silver_standardizes_currency_and_price(spark):
    df = spark.createDataFrame([offer(currency=" usd ", price=1.23456)], OFFER)
    r = quality.standardize_offers(df).first()
    assert (r.currency, str(r.price), r.is_clean) == ("USD", "1.2346", True)


def test_append_refuses_schema_drift(spark, tmp_path):
    path = str(tmp_path / "silver")
    df = spark.createDataFrame([offer()], OFFER)
    sinks.append_table(df, path)
    sinks.append_table(df, path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(ValueError):
        sinks.append_table(df.withColumn("extra", df.price), path)


def test_publish_replaces_data_and_schema(spark, tmp_path):
    path = str(tmp_path / "gold")
    df = spark.createDataFrame([offer()], OFFER)
    sinks.publish_table(df, path)
    out = sinks.publish_table(df.select("name"), path)
    assert out.columns == ["name"] and out.count() == 1
