"""Market KPIs over validated, resolved and enriched offers.

``offer_facts`` builds the shared input once: local validity, resolved product identity
and merchant/market/category enrichment. The KPIs are grouped aggregates over it; group
counts are small (days x markets, markets x merchants), so the few windows here run on
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.columns import (
    ends_in_stock,
    product_key,
    safe_ratio,
    strip_text,
    strip_unicode,
    utc_date,
    utc_week_start_date,
)
from offerlens.functions.joins import bounded_broadcast
from offerlens.operators.curate import enrich_offers, resolve_product_ids
from offerlens.operators.quality import validate_offers


def offer_facts(offers: DataFrame, merchants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offers with is_valid, product_id, match_rule, ambiguous, merchant_id, market,
    category and observation_date (UTC date)."""
    validated = validate_offers(offers)
    resolved = resolve_product_ids(validated)
    return enrich_offers(resolved, merchants, catalog).withColumn(
        "observation_date", utc_date("observed_at")
    )


def observed_products(facts: DataFrame) -> DataFrame:
    """Distinct resolved products with a valid observation, per UTC day and market."""
    return (
        facts.filter("is_valid")
        .groupBy("observation_date", "market")
        .agg(F.count_distinct("product_id").alias("observed_product_count"))
    )


def observed_products_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of observed_products for very large offer volumes."""
    return (
        facts.filter("is_valid")
        .groupBy("observation_date", "market")
        .agg(F.approx_count_distinct("product_id", rsd).alias("approx_product_count"))
    )


def valid_offer_rate(facts: DataFrame) -> DataFrame:
    """Valid / attempted offer observations per crawl and market."""
    return (
        facts.groupBy("crawl_id", "market")
        .agg(
            F.count(F.lit(1)).alias("attempted_count"),
            F.count_if("is_valid").alias("valid_count"),
        )
        .withColumn("valid_offer_rate", safe_ratio("valid_count", "attempted_count"))
    )


def median_price_index(facts: DataFrame) -> DataFrame:
    """Market median price over the median across all markets, per product, currency, day."""
    priced = facts.filter(
        F.col("is_valid") & F.col("price").isNotNull() & F.col("product_id").isNotNull()
    )
    per_market = priced.groupBy("product_id", "currency", "market", "observation_date").agg(
        F.median("price").alias("market_median_price"),
        F.count(F.lit(1)).alias("offer_count"),
    )
    comparable = priced.groupBy("product_id", "currency", "observation_date").agg(
        F.median("price").alias("comparable_median_price")
    )
    keys = ["product_id", "currency", "observation_date"]
    m = per_market.alias("m")
    c = comparable.alias("c")
    joined = m.join(c, [F.col(f"m.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys])
    return joined.select(
        F.col("m.product_id"),
        F.col("m.currency"),
        F.col("m.market"),
        F.col("m.observation_date"),
        F.col("m.market_median_price"),
        F.col("c.comparable_median_price"),
        F.when(
            F.col("c.comparable_median_price") != 0,
            F.col("m.market_median_price") / F.col("c.comparable_median_price"),
        ).alias("median_price_index"),
        F.col("m.offer_count"),
    )


def _known_availability():
    return F.col("availability").isNotNull() & (F.col("availability") != "")


def category_availability(facts: DataFrame) -> DataFrame:
    """In-stock / known availability per category, market and UTC day over valid rows."""
    known = _known_availability()
    return (
        facts.filter("is_valid")
        .groupBy("category", "market", "observation_date")
        .agg(
            F.count_if(known).alias("known_count"),
            F.count_if(known & ends_in_stock("availability")).alias("in_stock_count"),
        )
        .withColumn("availability_rate", safe_ratio("in_stock_count", "known_count"))
    )


def category_price_quantiles_approx(facts_usd: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate US-dollar quartiles and 90th percentile per category, market, UTC day."""
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        facts_usd.filter(F.col("is_valid") & F.col("price_usd").isNotNull())
        .groupBy("category", "market", "observation_date")
        .agg(F.count(F.lit(1)).alias("offer_count"), q.alias("_q"))
        .select(
            "category",
            "market",
            "observation_date",
            "offer_count",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p90"),
        )
    )


def assortment_gaps(facts: DataFrame, merchants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Benchmark products of each brand and category not observed per market and week.

    The expected grid is (brand, category) x market x week, all three bounded dimensions;
    the observed side is a distinct set of (product, market, week) from a broadcast join of
    valid offers to the benchmark catalog on GTIN.
    """
    expected = catalog.filter(F.col("is_benchmark") & F.col("category").isNotNull()).select(
        "product_id",
        F.lower(strip_unicode("brand")).alias("brand"),
        "category",
        strip_text("gtin").alias("_gtin"),
    )
    expected_counts = expected.groupBy("brand", "category").agg(
        F.count(F.lit(1)).alias("expected_count")
    )
    valid = facts.filter("is_valid").withColumn("observation_week", utc_week_start_date("observed_at"))
    weeks = valid.select("observation_week").distinct()
    markets = merchants.filter(F.col("market").isNotNull()).select("market").distinct()
    # Both sides of this product are lookups (catalog pairs and directory markets), so its
    # size check is cheap; the weeks come from the offers and are only streamed past it.
    expected_markets = expected_counts.crossJoin(bounded_broadcast(markets, bound_by=merchants))
    grid = weeks.crossJoin(bounded_broadcast(expected_markets))
    observed = (
        valid.filter(F.col("market").isNotNull())
        .select("market", "observation_week", strip_text("gtin").alias("_gtin"))
        .join(bounded_broadcast(expected.filter(F.col("_gtin").isNotNull()), bound_by=catalog), "_gtin")
        .select("product_id", "brand", "category", "market", "observation_week")
        .distinct()
        .groupBy("brand", "category", "market", "observation_week")
        .agg(F.count(F.lit(1)).alias("observed_count"))
    )
    keys = ["brand", "category", "market", "observation_week"]
    return (
        grid.join(observed, keys, "left")
        .withColumn("observed_count", F.coalesce("observed_count", F.lit(0)).cast("long"))
        .withColumn("gap_count", F.col("expected_count") - F.col("observed_count"))
        .select(*keys, "expected_count", "observed_count", "gap_count")
    )


def seller_coverage(facts: DataFrame, k: int = 5) -> DataFrame:
    """Each merchant's share of its market's products; the top ``k`` dense ranks per market."""
    rows = facts.filter(
        F.col("is_valid")
        & F.col("merchant_id").isNotNull()
        & F.col("market").isNotNull()
        & F.col("product_id").isNotNull()
    )
    per_market = rows.groupBy("market").agg(F.count_distinct("product_id").alias("market_product_count"))
    per_merchant = rows.groupBy("market", "merchant_id").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    shares = per_merchant.join(per_market, "market").withColumn(
        "coverage_share", F.col("product_count") / F.col("market_product_count")
    )
    rank = Window.partitionBy("market").orderBy(F.col("coverage_share").desc())
    return (
        shares.withColumn("coverage_rank", F.dense_rank().over(rank))
        .filter(F.col("coverage_rank") <= k)
        .select("market", "merchant_id", "product_count", "market_product_count", "coverage_share", "coverage_rank")
    )


def availability_conflicts(staged: DataFrame) -> DataFrame:
    """Product-days where one known availability is in stock and another is not."""
    known = staged.filter(F.col("availability").isNotNull())
    return (
        known.withColumns(
            {
                "product_key": product_key("gtin", "sku", "product_name"),
                "observation_date": utc_date("observed_at"),
            }
        )
        .groupBy("product_key", "observation_date")
        .agg(
            F.bool_or(ends_in_stock("availability")).alias("_any_in"),
            F.bool_or(~ends_in_stock("availability")).alias("_any_out"),
        )
        .filter(F.col("_any_in") & F.col("_any_out"))
        .select("product_key", "observation_date")
    )


def failed_sources(ledger: DataFrame) -> DataFrame:
    """File names whose latest attempt (started_at, then attempt_id) failed."""
    latest = ledger.groupBy("file_name").agg(
        F.max_by("status", F.struct("started_at", "attempt_id")).alias("status")
    )
    return latest.filter(F.col("status") == "failed").select("file_name")


def market_alerts(
    staged: DataFrame, ledger: DataFrame, facts: DataFrame, min_sellers: int = 3
) -> DataFrame:
    """HIGH availability conflicts, MEDIUM failed source files, INFO thin market coverage."""
    high = availability_conflicts(staged).select(
        F.lit("HIGH").alias("severity"),
        F.lit("availability_conflict").alias("alert_type"),
        F.col("product_key").alias("subject"),
        "observation_date",
    )
    medium = failed_sources(ledger).select(
        F.lit("MEDIUM").alias("severity"),
        F.lit("source_failed").alias("alert_type"),
        F.col("file_name").alias("subject"),
        F.lit(None).cast("date").alias("observation_date"),
    )
    info = (
        facts.filter(F.col("market").isNotNull())
        .groupBy("market", "observation_date")
        .agg(F.count_distinct("merchant_id").alias("_merchants"))
        .filter(F.col("_merchants") < min_sellers)
        .select(
            F.lit("INFO").alias("severity"),
            F.lit("limited_coverage").alias("alert_type"),
            F.col("market").alias("subject"),
            "observation_date",
        )
    )
    return high.unionByName(medium).unionByName(info)


def executive_kpis(facts: DataFrame, price_index: DataFrame, elevated: DataFrame) -> DataFrame:
    """Executive overview per market and UTC day with at least one offer."""
    known = _known_availability()
    valid = F.col("is_valid")
    main = facts.groupBy("market", "observation_date").agg(
        F.count_distinct(F.when(valid, F.col("product_id"))).alias("observed_products"),
        F.count_distinct(F.when(valid, F.col("merchant_id"))).alias("merchants"),
        F.count_if(valid).alias("_valid"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(valid & known & ends_in_stock("availability")).alias("_in_stock"),
        F.count_if(valid & known).alias("_known"),
    )
    mpi = (
        price_index.filter(F.col("median_price_index").isNotNull())
        .groupBy("market", "observation_date")
        .agg(F.median("median_price_index").alias("median_price_index"))
    )
    risk = elevated.groupBy(F.col("market"), F.col("event_day").alias("observation_date")).agg(
        F.sum("elevated_event_count").alias("elevated_risk_events")
    )
    a, b, c = main.alias("a"), mpi.alias("b"), risk.alias("c")
    keys = ["market", "observation_date"]
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left").join(
        c, [F.col(f"a.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys], "left"
    )
    return joined.select(
        F.col("a.market").alias("market"),
        F.col("a.observation_date").alias("observation_date"),
        F.col("a.observed_products").alias("observed_products"),
        F.col("a.merchants").alias("merchants"),
        safe_ratio(F.col("a._valid"), F.col("a._rows")).alias("valid_offer_rate"),
        F.col("b.median_price_index").alias("median_price_index"),
        safe_ratio(F.col("a._in_stock"), F.col("a._known")).alias("availability_rate"),
        F.coalesce(F.col("c.elevated_risk_events"), F.lit(0)).cast("long").alias("elevated_risk_events"),
    )


def seller_price_competitiveness(
    indexed: DataFrame, merchants: DataFrame, catalog: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Each seller's price position per category and Monday-start UTC week: priced offers,
    the approximate median of their price index (offer price over the product's daily
    median), and the shares priced below and above that median.

    The median is a bounded sketch (percentile_approx), so a hot seller's group keeps a
    fixed-size buffer instead of every distinct index value.
    """
    priced = enrich_offers(indexed.filter(F.col("price_index").isNotNull()), merchants, catalog)
    return (
        priced.withColumn("observation_week", utc_week_start_date("observed_at"))
        .groupBy("seller", "category", "observation_week")
        .agg(
            F.count(F.lit(1)).alias("priced_offers"),
            F.percentile_approx("price_index", 0.5, accuracy).alias("median_price_index"),
            (F.count_if(F.col("price_index") < 1) / F.count(F.lit(1))).alias("cheaper_share"),
            (F.count_if(F.col("price_index") > 1) / F.count(F.lit(1))).alias("pricier_share"),
        )
    )


def merchant_assortment_gaps(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per merchant, brand, category and Monday-start UTC week, within the brand-categories
    the merchant carried that week: benchmark products expected, observed and missing.

    A merchant carries a (brand, category) in a week when one of its valid offers matches a
    benchmark product of it by GTIN. Rows exist only for carried pairs, so the output grows
    with what merchants actually offer, not with merchants x catalog.
    """
    expected = catalog.filter(F.col("is_benchmark") & F.col("category").isNotNull()).select(
        "product_id",
        F.lower(strip_unicode("brand")).alias("brand"),
        "category",
        strip_text("gtin").alias("_gtin"),
    )
    expected_counts = expected.groupBy("brand", "category").agg(F.count(F.lit(1)).alias("expected_count"))
    matched = (
        facts.filter(F.col("is_valid") & F.col("merchant_id").isNotNull())
        .select(
            "merchant_id",
            utc_week_start_date("observed_at").alias("observation_week"),
            strip_text("gtin").alias("_gtin"),
        )
        .join(bounded_broadcast(expected.filter(F.col("_gtin").isNotNull()), bound_by=catalog), "_gtin")
    )
    observed = matched.groupBy("merchant_id", "brand", "category", "observation_week").agg(
        F.count_distinct("product_id").alias("observed_count")
    )
    return (
        observed.join(bounded_broadcast(expected_counts, bound_by=catalog), ["brand", "category"])
        .withColumn("gap_count", F.col("expected_count") - F.col("observed_count"))
        .select("merchant_id", "brand", "category", "observation_week", "expected_count", "observed_count", "gap_count")
    )


def offered_gtins(facts: DataFrame) -> DataFrame:
    """(merchant_id, observation_week, offered_gtin) of valid offers, each once; the GTIN may be NULL."""
    valid = facts.filter(F.col("is_valid") & F.col("merchant_id").isNotNull())
    return valid.select(
        "merchant_id", utc_week_start_date("observed_at").alias("observation_week"), strip_unicode("gtin").alias("offered_gtin")
    ).distinct()


def assortment_gap_detail(offered: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every benchmark product that a merchant did not offer in a week in which it offered anything.

    ``offered`` comes from ``offered_gtins``. ``carried`` tells whether the merchant ever offered a
    product of that brand and category. The result is far larger than what it is made from, so offers
    are compared per merchant, and only with products of brand-categories that they touch; weeks are
    added last. No shuffle is as large as the result.
    """
    # Spark sizes tasks by what they read, which is little beside what they return, so their number is given.
    tasks = int(offered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    products = catalog.withColumn("brand", F.lower(strip_unicode("brand")))
    found = offered.join(
        bounded_broadcast(products.filter(F.col("gtin").isNotNull()), bound_by=catalog), F.col("offered_gtin") == F.col("gtin")
    )
    expected = products.filter(F.col("is_benchmark") & F.col("category").isNotNull()).select(
        "brand", "category", "product_id", "product_name", "gtin"
    )
    ranges = bounded_broadcast(expected.select("brand", "category").distinct(), bound_by=catalog)
    expected = bounded_broadcast(expected, bound_by=catalog)
    weeks = bounded_broadcast(offered.select("merchant_id", "observation_week").distinct())

    pair, product = ["merchant_id", "brand", "category"], ["merchant_id", "product_id"]
    # Should the catalog repeat a product_id, it counts as offered in all its rows, but as carried only where the GTIN is.
    repeated = found.select(*product).join(expected, "product_id").select(*pair, F.lit(False).alias("carried"))
    touched = (
        found.select(*pair, F.lit(True).alias("carried")).unionByName(repeated)
        .repartition(tasks, *pair).groupBy(*pair).agg(F.bool_or("carried").alias("carried"))
    )
    offered_weeks = found.repartition(tasks, *product).groupBy(*product).agg(F.collect_set("observation_week").alias("offered_weeks"))
    compared = touched.join(expected, ["brand", "category"]).join(offered_weeks, product, "left")
    untouched = offered.select("merchant_id").distinct().repartition(tasks).crossJoin(ranges).join(touched, pair, "left_anti")
    listed = compared.unionByName(
        untouched.join(expected, ["brand", "category"]).withColumns({"carried": F.lit(False), "offered_weeks": F.lit(None)})
    )
    was_offered = F.coalesce(F.array_contains("offered_weeks", F.col("observation_week")), F.lit(False))
    return listed.join(weeks, "merchant_id").filter(~was_offered).select(
        "merchant_id", "observation_week", "product_id", "brand", "category", "product_name", "gtin", "carried"
    )
