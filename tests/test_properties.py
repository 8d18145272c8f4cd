"""Properties over generated offer rows (made up by hypothesis), and plan-shape checks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.operators import curate, kpis, marts, quality
from offerlens.sources.tables import Tables
from tests.support import as_multiset, tables_dir

OFFER = ("source_url string, crawl_id string, observed_at timestamp, name string, brand string, "
         "sku string, gtin string, price double, currency string, availability string, seller string")

texts = st.one_of(st.none(), st.sampled_from(["", " ", "A", "b ", "\\tC", "Señor", "x" * 40]))
currencies = st.one_of(st.none(), st.sampled_from(["USD", "usd", " EUR", "EURO", "US1", "US$", "USD\\n", "", "JPY"]))
availability = st.one_of(st.none(), st.sampled_from(["", "InStock", "https://schema.org/InStock",
                                                     "http://schema.org/OutOfStock", "instock", "SoldOut"]))
prices = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.5, 1.0, 2.25, 10.0, 99.99, 1000.0]))
rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "https://a.example/p", "https://www.b.example/q?utm_x=1"]),
        st.sampled_from([None, "", "C1", "C2"]),
        st.integers(0, 200).map(lambda h: dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)),
        texts, texts, texts, st.sampled_from([None, "", "001", "002", " 003"]), prices, currencies,
        availability, st.sampled_from([None, "S1", "S2", "S3", "s1 "]),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=rows)
def test_split_routes_every_row_once(spark, data):
    df = spark.createDataFrame(data, OFFER)
    valid, rejected = quality.split_quality(df)
    assert valid.count() + rejected.count() == len(data)
    assert rejected.filter(F.col("reject_reasons") == "").count() == 0
    merged = valid.unionByName(rejected.drop("reject_reasons"))
    assert as_multiset(merged.collect()) == as_multiset(df.collect())


@SETTINGS
@given(data=rows)
def test_price_position_bounds_and_partitioning(spark, data):
    df = spark.createDataFrame(data, OFFER)
    staged = curate.stage_offers(df)
    result = marts.price_position(staged).collect()
    for r in result:
        assert float(r.minimum_price) <= r.median_price <= float(r.maximum_price)
        assert r.observed_offer_count >= max(r.observed_seller_count, 1)
    reshuffled = marts.price_position(curate.stage_offers(df.repartition(7)))
    assert as_multiset(reshuffled.collect()) == as_multiset(result)
    assert sum(r.observed_offer_count for r in result) == staged.count()


@SETTINGS
@given(data=rows)
def test_offer_facts_keep_every_row(spark, data):
    df = spark.createDataFrame(data, OFFER)
    merchants = spark.createDataFrame([(1, "S1", "a.example", "EU", "DE", dt.date(2020, 1, 1)),
                                       (2, "s1", "b.example", "US", "US", dt.date(2021, 1, 1))],
                                      "merchant_id long, seller_name string, domain string, market string, "
                                      "country_code string, listed_since date")
    catalog = spark.createDataFrame([(1, "001", "K", "A", "P", "G > S", 1.0, True)],
                                    "product_id long, gtin string, sku string, brand string, product_name string, "
                                    "category string, list_price_usd double, is_benchmark boolean")
    facts = kpis.offer_facts(df, merchants, catalog)
    assert facts.count() == len(data)
    assert facts.filter(F.col("merchant_id") == 2).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_operators_have_no_python_step(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    staged = curate.stage_offers(t.offer_snapshot)
    for df in (marts.price_position(staged), marts.offer_price_index(staged), quality.validate_offers(t.offer_snapshot),
               curate.convert_currency(t.offer_snapshot, t.fx_rates), curate.canonicalize_offers(t.offer_snapshot)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_per_row_figures_use_no_window(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    for df in (marts.offer_comparison(t.offer_snapshot), marts.offer_price_index(curate.stage_offers(t.offer_snapshot))):
        assert "Window" not in _plan(df)


def test_scans_are_pruned_and_filtered(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    plan = _plan(marts.price_position(curate.stage_offers(t.offer_snapshot)))
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,0.0)]" in plan
    assert "availability" not in plan.split("ReadSchema:")[1].split("\\n")[0]
