"""Curation: staging, canonical forms, page deduplication, domain suppression, merchant and
catalog enrichment, product resolution, currency conversion and conformed dimensions.

Lookups (merchant directory, product catalog, FX rates, blocklist) are reduced to one row
per join key before joining and broadcast only behind a row-count bound; everything that
grows with the offers is joined with shuffle joins that AQE can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.columns import (
    host_suffixes,
    normalize_domain,
    strip_text,
    strip_unicode,
    trim_spaces_to_null,
    url_host,
    utc_date,
)
from offerlens.functions.joins import bounded_broadcast
from offerlens.operators.quality import PRICE_DECIMAL

STAGED_COLUMNS = [
    "source_url", "crawl_id", "observed_at", "product_name", "brand_name", "sku", "gtin",
    "price", "currency", "availability", "seller",
]


# ---------------------------------------------------------------- staging

def stage_offers(offers: DataFrame) -> DataFrame:
    """Typed staging view: rows with price >= 0; text trimmed of spaces with blank as NULL;
    price as DECIMAL(18,4); currency upper-cased without trimming."""
    return offers.filter(F.col("price") >= 0).select(
        "source_url",
        "crawl_id",
        "observed_at",
        trim_spaces_to_null("name").alias("product_name"),
        trim_spaces_to_null("brand").alias("brand_name"),
        trim_spaces_to_null("sku").alias("sku"),
        trim_spaces_to_null("gtin").alias("gtin"),
        F.col("price").try_cast(PRICE_DECIMAL).alias("price"),
        F.upper("currency").alias("currency"),
        "availability",
        "seller",
    )


# ---------------------------------------------------------------- canonical forms

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*)://"
_TRACKING_EXACT = ("gclid", "fbclid")


def canonical_url(url: str | Column) -> Column:
    """Lower-case scheme and host, no leading 'www.', no fragment, no tracking parameters
    (names starting 'utm_', or 'gclid', 'fbclid'); NULL when there is no host."""
    u = F.col(url) if isinstance(url, str) else url
    scheme = F.regexp_extract(u, _SCHEME, 1)
    authority = F.regexp_extract(u, _SCHEME + r"([^/?#]*)", 2)
    path = F.regexp_extract(u, _SCHEME + r"[^/?#]*([^?#]*)", 2)
    has_query = u.rlike(_SCHEME + r"[^?#]*\?")
    query = F.regexp_extract(u, r"^[^?#]*\?([^#]*)", 1)
    params = F.filter(
        F.split(query, "&"),
        lambda p: ~(
            F.substring_index(p, "=", 1).startswith("utm_")
            | F.substring_index(p, "=", 1).isin(*_TRACKING_EXACT)
        ),
    )
    kept = F.when(has_query & (query != ""), F.array_join(params, "&"))
    host = F.regexp_replace(F.lower(authority), r"^www\.", "")
    host_only = F.regexp_replace(F.regexp_replace(host, r"^[^@]*@", ""), r":[0-9]*$", "")
    built = F.concat(
        F.lower(scheme),
        F.lit("://"),
        host,
        path,
        F.when(F.coalesce(kept, F.lit("")) != "", F.concat(F.lit("?"), kept)).otherwise(F.lit("")),
    )
    return F.when((scheme != "") & (host_only != ""), built)


def gtin14(gtin: str | Column) -> Column:
    g = strip_unicode(F.col(gtin) if isinstance(gtin, str) else gtin)
    return F.when(g.rlike(r"^[0-9]{8,14}\z"), F.lpad(g, 14, "0"))


def gs1_check_ok(g14: Column) -> Column:
    """True when the last digit of a 14-digit GTIN is its GS1 check digit."""
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc
        + F.substring(g14, i + 1, 1).cast("int") * F.when(i % 2 == 0, 3).otherwise(1),
    )
    check = (F.lit(10) - weighted % 10) % 10
    return F.when(g14.isNotNull(), check == F.substring(g14, 14, 1).cast("int"))


def availability_token(availability: str) -> Column:
    """The last part of an availability URL, without surrounding whitespace; blank becomes NULL."""
    return strip_text(F.substring_index(F.col(availability), "/", -1))


def canonicalize_offers(offers: DataFrame) -> DataFrame:
    """Add canonical_url, availability_token, gtin14 and gtin_check_ok; row count unchanged."""
    return (
        offers.withColumn("canonical_url", canonical_url("source_url"))
        .withColumn("availability_token", availability_token("availability"))
        .withColumn("gtin14", gtin14("gtin"))
        .withColumn("gtin_check_ok", gs1_check_ok(F.col("gtin14")))
    )


# ---------------------------------------------------------------- pages

def content_identity(pages: DataFrame) -> Column:
    """source_digest, or the lower-case hex SHA-256 of the html when there is none."""
    return F.coalesce(F.col("source_digest"), F.sha2(F.col("html"), 256))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Earliest page per crawl and content identity, with the number of dropped copies.

    A single aggregate (min over an ordering struct) replaces a ranking window, so a hot
    crawl/digest group is combined map-side instead of landing in one task. Rows that tie
    on observed_at and source_url give the same output whichever wins, so the final html
    tie-break never changes the result and html stays out of the shuffle.
    """
    order = F.struct(
        F.col("observed_at").alias("observed_at"),
        F.col("source_url").isNull().alias("url_missing"),
        F.col("source_url").alias("source_url"),
    )
    return (
        pages.withColumn("content_id", content_identity(pages))
        .groupBy("crawl_id", "content_id")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            "crawl_id",
            "content_id",
            F.col("first.source_url").alias("source_url"),
            F.col("first.observed_at").alias("observed_at"),
            (F.col("n") - 1).alias("duplicate_count"),
        )
    )


# ---------------------------------------------------------------- domains

def suppress_domains(offers: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop offers whose host is a listed domain or one of its subdomains.

    Matching runs on distinct hosts, not on offers: hosts are exploded into their suffixes
    and joined to the blocklist by equality, and the (small) set of blocked hosts is then
    anti-joined to the offers on the host.
    """
    blocked_domains = blocklist.select(normalize_domain("domain").alias("suffix")).distinct()
    hosts = (
        offers.select(url_host("source_url").alias("host"))
        .filter(F.col("host").isNotNull())
        .distinct()
    )
    blocked_hosts = (
        hosts.select("host", F.explode(host_suffixes(F.col("host"))).alias("suffix"))
        .join(bounded_broadcast(blocked_domains, bound_by=blocklist), "suffix", "left_semi")
        .select("host")
        .distinct()
    )
    return (
        offers.withColumn("_host", url_host("source_url"))
        .join(blocked_hosts.withColumnRenamed("host", "_host"), "_host", "left_anti")
        .drop("_host")
    )


# ---------------------------------------------------------------- enrichment

def seller_match_key(c: str | Column) -> Column:
    return F.lower(strip_unicode(F.col(c) if isinstance(c, str) else c))


def merchant_lookup(merchants: DataFrame) -> DataFrame:
    """One row per normalized seller name: the smallest merchant_id and its market."""
    return (
        merchants.select(
            seller_match_key("seller_name").alias("_seller_key"), "merchant_id", "market"
        )
        .groupBy("_seller_key")
        .agg(
            F.min("merchant_id").alias("merchant_id"),
            F.min_by("market", "merchant_id").alias("market"),
        )
    )


def category_lookup(catalog: DataFrame) -> DataFrame:
    """One row per trimmed GTIN: the category of the smallest product_id."""
    return (
        catalog.select(strip_unicode("gtin").alias("_gtin_key"), "product_id", "category")
        .filter(F.col("_gtin_key").isNotNull())
        .groupBy("_gtin_key")
        .agg(F.min_by("category", "product_id").alias("category"))
    )


def enrich_offers(offers: DataFrame, merchants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add merchant_id, market and category; every input row is kept exactly once."""
    return (
        offers.withColumn("_seller_key", seller_match_key("seller"))
        .withColumn("_gtin_key", strip_unicode("gtin"))
        .join(bounded_broadcast(merchant_lookup(merchants), bound_by=merchants), "_seller_key", "left")
        .join(bounded_broadcast(category_lookup(catalog), bound_by=catalog), "_gtin_key", "left")
        .drop("_seller_key", "_gtin_key")
    )


def merchant_market_dimensions(merchants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_merchant, dim_market) from the merchant directory."""
    dim_merchant = merchants.select(
        "merchant_id",
        strip_unicode("seller_name").alias("seller_name"),
        normalize_domain("domain").alias("domain"),
        "market",
        "country_code",
        "listed_since",
    )
    dim_market = (
        merchants.filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.count_distinct("merchant_id").alias("merchant_count"),
            F.sort_array(F.collect_set("country_code")).alias("country_codes"),
        )
    )
    return dim_merchant, dim_market


# ---------------------------------------------------------------- product resolution

def _resolution_inputs(offers: DataFrame) -> DataFrame:
    return offers.withColumns(
        {
            "_gtin": strip_text("gtin"),
            "_sku": strip_text("sku"),
            "_brand": F.lower(strip_text("brand")),
            "_name": strip_text("name"),
        }
    )


def resolve_product_ids(offers: DataFrame) -> DataFrame:
    """Append product_id, match_rule and ambiguous to every offer row.

    Rules, first that applies: 'gtin'; 'brand_sku_gtin' (the one GTIN seen anywhere with
    that brand and SKU); 'brand_sku'; 'brand_name'; else 'unresolved'. The brand/SKU
    crosswalk is an aggregate over the whole input joined back by key.
    """
    prepared = _resolution_inputs(offers)
    crosswalk = (
        prepared.filter(
            F.col("_gtin").isNotNull() & F.col("_brand").isNotNull() & F.col("_sku").isNotNull()
        )
        .groupBy("_brand", "_sku")
        .agg(F.count_distinct("_gtin").alias("_gtin_count"), F.min("_gtin").alias("_only_gtin"))
    )
    # Rows without a brand/SKU pair cannot match the crosswalk; give them a deterministic
    # spread key instead of NULL so they do not all hash to one shuffle partition.
    has_pair = F.col("_brand").isNotNull() & F.col("_sku").isNotNull()
    spread = F.concat(
        F.lit("\u0000"), F.pmod(F.xxhash64("source_url", "observed_at", "seller", "name"), F.lit(1024)).cast("string")
    )
    keyed = prepared.withColumns(
        {
            "_brand_key": F.when(has_pair, F.col("_brand")).otherwise(F.lit("")),
            "_sku_key": F.when(has_pair, F.col("_sku")).otherwise(spread),
        }
    )
    crosswalk_keyed = crosswalk.withColumnsRenamed({"_brand": "_brand_key", "_sku": "_sku_key"})
    joined = keyed.join(crosswalk_keyed, ["_brand_key", "_sku_key"], "left").drop("_brand_key", "_sku_key")
    rule = (
        F.when(F.col("_gtin").isNotNull(), F.lit("gtin"))
        .when(has_pair & (F.col("_gtin_count") == 1), F.lit("brand_sku_gtin"))
        .when(has_pair, F.lit("brand_sku"))
        .when(F.col("_name").isNotNull(), F.lit("brand_name"))
        .otherwise(F.lit("unresolved"))
    )
    product_id = (
        F.when(rule == "gtin", F.concat(F.lit("gtin:"), F.col("_gtin")))
        .when(rule == "brand_sku_gtin", F.concat(F.lit("gtin:"), F.col("_only_gtin")))
        .when(rule == "brand_sku", F.concat(F.lit("sku:"), F.col("_brand"), F.lit("|"), F.col("_sku")))
        .when(
            rule == "brand_name",
            F.concat(F.lit("name:"), F.coalesce(F.col("_brand"), F.lit("")), F.lit("|"), F.col("_name")),
        )
    )
    ambiguous = has_pair & F.coalesce(F.col("_gtin_count") >= 2, F.lit(False))
    return (
        joined.withColumn("match_rule", rule)
        .withColumn("product_id", product_id)
        .withColumn("ambiguous", ambiguous)
        .drop("_gtin", "_sku", "_brand", "_name", "_gtin_count", "_only_gtin")
    )


def resolve_products(offers: DataFrame) -> DataFrame:
    """Per offer row: source_url, observed_at, seller, product_id, match_rule, ambiguous."""
    return resolve_product_ids(offers).select(
        "source_url", "observed_at", "seller", "product_id", "match_rule", "ambiguous"
    )


def product_dimension(resolved: DataFrame) -> DataFrame:
    """One row per resolved product_id: GTIN, usual brand and name, reach, first/last seen."""
    rows = resolved.filter(F.col("product_id").isNotNull()).withColumns(
        {"_brand": strip_text("brand"), "_name": strip_text("name"), "_seller": strip_text("seller")}
    )
    return rows.groupBy("product_id").agg(
        F.when(
            F.col("product_id").startswith("gtin:"), F.substring(F.col("product_id"), 6, 1 << 20)
        ).alias("gtin"),
        F.mode("_brand", deterministic=True).alias("brand"),
        F.mode("_name", deterministic=True).alias("product_name"),
        F.count(F.lit(1)).alias("offer_count"),
        F.count_distinct("_seller").alias("seller_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.bool_or("ambiguous").alias("ambiguous"),
    )


def merchant_dimension(merchants: DataFrame, offers: DataFrame) -> DataFrame:
    """Directory merchants with normalized name and domain and their observed activity."""
    enriched = offers.withColumn("_seller_key", seller_match_key("seller")).join(
        bounded_broadcast(merchant_lookup(merchants).select("_seller_key", "merchant_id"), bound_by=merchants),
        "_seller_key",
    )
    activity = enriched.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    dim, _ = merchant_market_dimensions(merchants)
    return (
        dim.join(activity, "merchant_id", "left")
        .select(
            "merchant_id",
            "seller_name",
            "domain",
            "market",
            "country_code",
            F.coalesce("offer_count", F.lit(0)).cast("long").alias("offer_count"),
            "first_observed_at",
            "last_observed_at",
        )
    )


# ---------------------------------------------------------------- currency

def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Per normalized currency and date, the mean of the distinct published rates, with the
    date of the next publication (the end of this rate's validity)."""
    per_day = (
        fx_rates.select(
            F.upper(strip_unicode("currency")).alias("_currency"), "rate_date", "usd_per_unit"
        )
        .distinct()
        .groupBy("_currency", "rate_date")
        .agg(F.avg("usd_per_unit").alias("usd_per_unit"))
    )
    # Rates are a small lookup (currencies x publication days); the window runs on it only.
    nxt = Window.partitionBy("_currency").orderBy("rate_date")
    return per_day.withColumn("_valid_until", F.lead("rate_date").over(nxt))


def convert_currency(offers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add rate_date, usd_per_unit and price_usd with the latest rate on or before the
    observation day (as-of join on validity ranges; USD is 1 on the observation day)."""
    rates = bounded_broadcast(daily_rates(fx_rates), bound_by=fx_rates)
    o = offers.withColumns(
        {"_currency": F.upper(strip_unicode("currency")), "_obs_date": utc_date("observed_at")}
    )
    cond = (
        (o["_currency"] == rates["_currency"])
        & (o["_obs_date"] >= rates["rate_date"])
        & (rates["_valid_until"].isNull() | (o["_obs_date"] < rates["_valid_until"]))
    )
    joined = o.join(rates, cond, "left")
    is_usd = o["_currency"] == "USD"
    rate = F.when(is_usd, F.lit(1.0)).otherwise(rates["usd_per_unit"])
    rate_date = F.when(is_usd, o["_obs_date"]).otherwise(rates["rate_date"])
    return joined.select(
        *[o[c] for c in offers.columns],
        rate_date.alias("rate_date"),
        rate.alias("usd_per_unit"),
        (o["price"] * rate).alias("price_usd"),
    )
