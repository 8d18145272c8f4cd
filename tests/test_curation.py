"""Curation, KPI and risk operators on small made-up rows and brute-force checks on the
odd-rows copy of the tables."""

import collections
import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from offerlens.operators import curate, identity, kpis, operations
from offerlens.sources.tables import Tables
from tests.support import tables_dir

T0 = dt.datetime(2026, 2, 2, 12, 0, tzinfo=dt.timezone.utc)
OFFER = ("source_url string, crawl_id string, observed_at timestamp, name string, brand string, "
         "sku string, gtin string, price double, currency string, availability string, seller string")


def row(url="https://a.example/p", name="P", brand="B", sku="K", gtin="G", price=1.0, currency="USD",
        availability=None, seller="S", when=T0, crawl="C"):
    return (url, crawl, when, name, brand, sku, gtin, price, currency, availability, seller)


@pytest.mark.parametrize(
    "url, canonical",
    [("HTTPS://WWW.Shop.Example/p/1?utm_source=x&color=red&gclid=1#top", "https://shop.example/p/1?color=red"),
     ("https://shop.example/p?fbclid=1&utm_x=2", "https://shop.example/p"),
     ("https://shop.example/P/a?b=1&a=2", "https://shop.example/P/a?b=1&a=2"),
     ("", None), (None, None), ("not a url", None), ("https:///path", None)],
)
def test_canonical_url(spark, url, canonical):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(curate.canonical_url(F.col("u"))).first()[0] == canonical


@pytest.mark.parametrize(
    "gtin, g14, ok",
    [("4006381333931", "04006381333931", True), ("4006381333932", "04006381333932", False),
     (" 96385074 ", "00000096385074", True), ("123", None, None), ("12345678901234567", None, None),
     ("00012345600012", "00012345600012", True), (None, None, None)],
)
def test_gtin14(spark, gtin, g14, ok):
    df = spark.createDataFrame([row(gtin=gtin, availability=" https://schema.org/InStock ")], OFFER)
    r = curate.canonicalize_offers(df).first()
    assert (r.gtin14, r.gtin_check_ok, r.availability_token) == (g14, ok, "InStock")


def test_suppress_domains(spark):
    offers = spark.createDataFrame(
        [row(url=u) for u in ["https://Shop.Example/p", "https://www.shop.example./q", "https://a.b.shop.example/x",
                              "https://notshop.example/p", "https://example/p", None, ""]], OFFER)
    blocklist = spark.createDataFrame([("WWW.SHOP.EXAMPLE.", "r", T0)], "domain string, reason string, added_at timestamp")
    kept = sorted(str(r.source_url) for r in curate.suppress_domains(offers, blocklist).collect())
    assert kept == ["", "None", "https://example/p", "https://notshop.example/p"]


def test_resolve_products(spark):
    offers = spark.createDataFrame([
        row(gtin=" 111 ", brand="Acme", sku="A1"), row(gtin=None, brand="ACME ", sku="A1"),
        row(gtin="222", brand="Beta", sku="B1"), row(gtin="333", brand="beta", sku="B1"),
        row(gtin=None, brand="Beta", sku="B1"), row(gtin="", brand="Gamma", sku="G1"),
        row(gtin=None, brand=None, sku=None, name=" Lamp "), row(gtin=None, brand=None, sku="Z", name=None),
    ], OFFER)
    got = [(r.product_id, r.match_rule, r.ambiguous) for r in curate.resolve_products(offers).collect()]
    assert sorted(got, key=str) == sorted([
        ("gtin:111", "gtin", False), ("gtin:111", "brand_sku_gtin", False), ("gtin:222", "gtin", True),
        ("gtin:333", "gtin", True), ("sku:beta|B1", "brand_sku", True), ("sku:gamma|G1", "brand_sku", False),
        ("name:|Lamp", "brand_name", False), (None, "unresolved", False)], key=str)


def test_convert_currency_as_of(spark):
    d = dt.date
    rates = spark.createDataFrame(
        [("EUR", d(2026, 2, 3), 1.1, "a"), ("EUR", d(2026, 2, 3), 1.1, "a"), ("EUR", d(2026, 2, 3), 1.2, "b"),
         (" eur", d(2026, 2, 6), 1.3, "a"), ("usd", d(2026, 2, 3), 2.0, "b")],
        "currency string, rate_date date, usd_per_unit double, publisher string")
    offers = spark.createDataFrame(
        [row(currency="EUR", price=10.0, when=T0), row(currency="EUR", price=10.0, when=T0 + dt.timedelta(days=2)),
         row(currency="eur ", price=10.0, when=T0 + dt.timedelta(days=5)), row(currency="USD\n", price=3.0),
         row(currency="JPY", price=10.0), row(currency=None, price=10.0)], OFFER)
    got = [(r.currency, str(r.rate_date), r.usd_per_unit, r.price_usd) for r in curate.convert_currency(offers, rates).collect()]
    assert sorted(got, key=str) == sorted([
        ("EUR", "None", None, None), ("EUR", "2026-02-03", pytest.approx(1.15), pytest.approx(11.5)),
        ("eur ", "2026-02-06", 1.3, 13.0), ("USD\n", "2026-02-02", 1.0, 3.0),
        ("JPY", "None", None, None), (None, "None", None, None)], key=str)


def test_deduplicate_pages(spark):
    pages = spark.createDataFrame(
        [("https://b.example", "C", T0, "<p>1</p>", "D"), ("https://a.example", "C", T0, "<p>1</p>", "D"),
         (None, "C", T0 - dt.timedelta(hours=1), "<p>1</p>", "D"), ("https://c.example", "C", T0, "<p>2</p>", None),
         ("https://c.example", None, T0, "<p>2</p>", None)],
        "source_url string, crawl_id string, observed_at timestamp, html string, source_digest string")
    got = sorted((str(r.crawl_id), r.content_id[:6], str(r.source_url), r.duplicate_count)
                 for r in curate.deduplicate_pages(pages).collect())
    import hashlib
    h = hashlib.sha256(b"<p>2</p>").hexdigest()[:6]
    assert got == [("C", "D", "None", 2), ("C", h, "https://c.example", 0), ("None", h, "https://c.example", 0)]


def test_base32_checksum(spark):
    import base64
    import hashlib
    blobs = [b"", b"a", bytes(range(256)) * 3]
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    got = [r[0] for r in df.select(operations.sha1_base32(F.col("b"))).collect()]
    assert got == [base64.b32encode(hashlib.sha1(b).digest()).decode() for b in blobs]


ODD = tables_dir("odd")
needs_odd = pytest.mark.skipif(not os.path.isdir(ODD), reason="odd-rows tables not present")


@needs_odd
def test_identity_clusters_match_union_find(spark):
    rows = duckdb.sql(f"SELECT gtin, brand, sku FROM read_parquet('{ODD}/offer_snapshot.parquet')").fetchall()
    parent, counts = {}, collections.Counter()

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, b, s in rows:
        g, b, s = (g or "").strip() or None, (b or "").strip().lower() or None, (s or "").strip() or None
        ids = ([f"gtin:{g}"] if g else []) + ([f"sku:{b}|{s}"] if b and s else [])
        for i in ids:
            parent.setdefault(i, i)
            counts[i] += 1
        if len(ids) == 2:
            ra, rb = find(ids[0]), find(ids[1])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    want = {(i, min(m), len(m), counts[i]) for m in members.values() for i in m}
    got = {tuple(r) for r in identity.product_identity_clusters(Tables(spark, ODD).offer_snapshot).collect()}
    assert got == want


@needs_odd
def test_approximate_kpis_within_their_error(spark):
    t = Tables(spark, ODD)
    facts = kpis.offer_facts(t.offer_snapshot, t.merchant_directory, t.product_catalog).cache()
    exact = {(r.observation_date, r.market): r.observed_product_count for r in kpis.observed_products(facts).collect()}
    approx = {(r.observation_date, r.market): r.approx_product_count for r in kpis.observed_products_approx(facts).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)

    usd = curate.convert_currency(facts, t.fx_rates).filter(F.col("is_valid") & F.col("price_usd").isNotNull())
    groups = collections.defaultdict(list)
    for r in usd.select("category", "market", "observation_date", "price_usd").collect():
        groups[(r.category, r.market, r.observation_date)].append(r.price_usd)
    quantiles = kpis.category_price_quantiles_approx(curate.convert_currency(facts, t.fx_rates)).collect()
    assert len(quantiles) == len(groups)
    for q in quantiles:
        values = sorted(groups[(q.category, q.market, q.observation_date)])
        n = len(values)
        assert q.offer_count == n
        for p, v in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75), (0.9, q.p90)):
            import math
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, n / 100)


@needs_odd
def test_seller_price_competitiveness_matches_brute_force(spark):
    import math

    from offerlens.plans.kpis import seller_price_competitiveness_job

    got = {(r.seller, r.category, r.observation_week): r for r in seller_price_competitiveness_job(spark, ODD).collect()}
    t = Tables(spark, ODD)
    from offerlens.operators import marts

    indexed = marts.offer_price_index(curate.stage_offers(t.offer_snapshot))
    rows = curate.enrich_offers(indexed, t.merchant_directory, t.product_catalog).filter(
        F.col("price_index").isNotNull()).select("seller", "category", "observed_at", "price_index").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        day = r.observed_at.date()
        groups[(r.seller, r.category, day - dt.timedelta(days=day.weekday()))].append(r.price_index)
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        g = got[k]
        n = len(values)
        assert g.priced_offers == n
        assert g.median_price_index == values[math.ceil(n / 2) - 1]
        assert g.cheaper_share == pytest.approx(sum(v < 1 for v in values) / n)
        assert g.pricier_share == pytest.approx(sum(v > 1 for v in values) / n)


def test_long_identifier_chain_is_one_cluster(spark):
    # A made-up chain gtin:0 - sku:b|0 - gtin:1 - sku:b|1 - ... of 41 identifiers.
    rows = []
    for i in range(20):
        rows.append(row(gtin=f"{i:03d}", brand="b", sku=f"{i:03d}"))
        rows.append(row(gtin=f"{i + 1:03d}", brand="b", sku=f"{i:03d}"))
    clusters = identity.product_identity_clusters(spark.createDataFrame(rows, OFFER)).collect()
    assert len(clusters) == 41
    assert {(r.cluster_id, r.cluster_size) for r in clusters} == {("gtin:000", 41)}


def test_small_graph_is_kept_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    links = [(i, i + 1) for i in range(40) if i != 25]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src int, dst int")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        labels = identity.connected_labels(spark.range(41).selectExpr("int(id) v"), edges)
        assert labels.rdd.getNumPartitions() == 1
        assert dict(labels.collect()) == {i: 0 if i <= 25 else 26 for i in range(41)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _gaps_one_by_one(offered, catalog):
    """The gaps by comparing each merchant-week with each product."""
    rows = [(p, None if brand is None else brand.strip().lower(), *rest) for p, brand, *rest in catalog]
    seen = [(m, w, r) for m, w, g in offered for r in rows if g is not None and g == r[4]]
    ids = {(m, w, r[0]) for m, w, r in seen if w is not None and r[0] is not None}
    carried = {(m, r[1], r[2]) for m, _, r in seen}
    return [(m, w, p, brand, category, name, gtin, (m, brand, category) in carried)
            for m, w in {(m, w) for m, w, _ in offered} for p, brand, category, name, gtin, benchmark in rows
            if benchmark and brand is not None and category is not None and (m, w, p) not in ids]


def test_assortment_gap_detail_shuffles_no_listed_products(spark):
    w1, w2 = dt.date(2026, 2, 2), dt.date(2026, 2, 9)
    catalog = [(1, " Acme", "Tools", "Saw", "g1", True), (2, "acme ", "Tools", "File", "g2", True), (3, "Acme", "Toys", "Kite", "g3", True),
               (4, "Bolt", "Toys", "Ball", None, True), (5, "Bolt", "Toys", "Dice", "g5", False), (6, "Bolt", None, "Cup", "g6", True),
               # Repeated ids, a repeated row, and rows without an id or a brand.
               (1, "Cone", "Lamps", "Saw", "g7", True), (2, "acme ", "Tools", "File", "g2", True),
               (None, "Acme", "Tools", "Rope", "g8", True), (9, None, "Tools", "Nail", "g9", True)]
    offered = [(10, w1, "g1"), (10, w1, None), (10, w2, "g2"), (10, w2, "g2"), (11, w1, "g5"), (11, w2, "g6"), (12, w1, "none"),
               (12, w2, "g7"), (13, w1, None), (14, w1, "g8"), (15, None, "g3"), (15, w1, "g9")]
    found = kpis.assortment_gap_detail(
        spark.createDataFrame(offered, "merchant_id long, observation_week date, offered_gtin string"),
        spark.createDataFrame(catalog, "product_id long, brand string, category string, product_name string, gtin string, is_benchmark boolean"),
    )
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(_gaps_one_by_one(offered, catalog))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(merchant_id\S+ observation_week\S+ product_id", plan)
