"""Offer quality and curation jobs over the offer_snapshot table and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import sinks
from offerlens.operators import curate, quality
from offerlens.session import new_workspace
from offerlens.sources.tables import Tables

# ---------------------------------------------------------------- expected results as DuckDB SQL

# Whitespace as Python's str.strip() sees it, in DuckDB's regular-expression syntax.
_WS = "[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"
# Each constant states, over the same tables, what the job of the same name returns.

LOCAL_REASONS_SQL = """concat_ws(',',
    CASE WHEN source_url IS NULL OR source_url = '' THEN 'missing_source_url' END,
    CASE WHEN crawl_id IS NULL OR crawl_id = '' THEN 'missing_crawl_id' END,
    CASE WHEN name IS NULL OR name = '' THEN 'missing_name' END,
    CASE WHEN price IS NULL THEN 'missing_price' WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN currency IS NULL OR length(currency) <> 3 OR upper(currency) <> currency
              OR lower(currency) = currency THEN 'invalid_currency' END)"""

VALIDATE_OFFERS_SQL = f"""
SELECT *, reject_reasons = '' AS is_valid
FROM (SELECT *, {LOCAL_REASONS_SQL} AS reject_reasons FROM offer_snapshot)
"""

SPLIT_QUALITY_SQL = f"""
SELECT * FROM (SELECT *, {LOCAL_REASONS_SQL} AS reject_reasons FROM offer_snapshot)
WHERE reject_reasons <> ''
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS reason_count
FROM (SELECT unnest(string_split({LOCAL_REASONS_SQL}, ',')) AS reason FROM offer_snapshot)
WHERE reason <> ''
GROUP BY reason ORDER BY reason
"""

STAGED_OFFERS_SQL = """
SELECT source_url, crawl_id, observed_at,
       nullif(trim(name, ' '), '') AS product_name, nullif(trim(brand, ' '), '') AS brand_name,
       nullif(trim(sku, ' '), '') AS sku, nullif(trim(gtin, ' '), '') AS gtin,
       CAST(price AS DECIMAL(18,4)) AS price, upper(currency) AS currency, availability, seller
FROM offer_snapshot WHERE price >= 0
"""

SILVER_OFFER_STANDARDIZE_SQL = """
WITH s AS (
  SELECT source_url, crawl_id, observed_at, name, brand, sku, gtin,
         TRY_CAST(price AS DECIMAL(18,4)) AS price, upper(trim(currency, ' ')) AS currency,
         availability, seller
  FROM offer_snapshot)
SELECT *, quality_errors = '' AS is_clean FROM (
  SELECT *, concat_ws(',',
    CASE WHEN source_url IS NULL THEN 'missing_source_url' END,
    CASE WHEN name IS NULL THEN 'missing_name' END,
    CASE WHEN price IS NULL OR price < 0 THEN 'invalid_price' END,
    CASE WHEN currency IS NOT NULL AND NOT regexp_matches(currency, '^[A-Z]{3}(\\n|\\r\\n|\\r)?$')
         THEN 'invalid_currency' END) AS quality_errors
  FROM s)
"""

CONTRACT_VIOLATIONS_SQL = """
WITH checks AS (
  SELECT source_url, crawl_id, observed_at, seller, [
    CASE WHEN source_url IS NULL THEN {'field': 'source_url', 'rule': 'required'} END,
    CASE WHEN crawl_id IS NULL THEN {'field': 'crawl_id', 'rule': 'required'} END,
    CASE WHEN observed_at IS NULL THEN {'field': 'observed_at', 'rule': 'required'} END,
    CASE WHEN name IS NULL THEN {'field': 'name', 'rule': 'required'} END,
    CASE WHEN currency IS NULL THEN {'field': 'currency', 'rule': 'required'} END,
    CASE WHEN source_url IS NOT NULL
          AND NOT regexp_full_match(source_url, '[A-Za-z][A-Za-z0-9+.\\-]*:\\S*')
         THEN {'field': 'source_url', 'rule': 'format'} END,
    CASE WHEN crawl_id = '' THEN {'field': 'crawl_id', 'rule': 'min_length'} END,
    CASE WHEN name = '' THEN {'field': 'name', 'rule': 'min_length'} END,
    CASE WHEN price < 0 THEN {'field': 'price', 'rule': 'minimum'} END,
    CASE WHEN currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}')
         THEN {'field': 'currency', 'rule': 'pattern'} END
  ] AS v FROM offer_snapshot)
SELECT source_url, crawl_id, observed_at, seller, x.field AS field, x.rule AS rule
FROM (SELECT *, unnest(list_filter(v, lambda e: e IS NOT NULL)) AS x FROM checks)
"""

DEDUPLICATE_PAGES_SQL = """
WITH p AS (SELECT *, coalesce(source_digest, sha256(html)) AS content_id FROM web_pages)
SELECT crawl_id, content_id,
       arg_min(source_url, (observed_at, source_url IS NULL, source_url, html)) AS source_url,
       min(observed_at) AS observed_at, count(*) - 1 AS duplicate_count
FROM p GROUP BY crawl_id, content_id
"""

ENRICH_OFFERS_SQL = """
WITH m AS (
  SELECT lower(trim(seller_name)) AS k, min(merchant_id) AS merchant_id,
         arg_min(market, merchant_id) AS market
  FROM merchant_directory GROUP BY 1),
c AS (
  SELECT trim(gtin) AS k, arg_min(category, product_id) AS category
  FROM product_catalog WHERE gtin IS NOT NULL GROUP BY 1)
SELECT o.*, m.merchant_id, m.market, c.category
FROM offer_snapshot o
LEFT JOIN m ON lower(trim(o.seller)) = m.k
LEFT JOIN c ON trim(o.gtin) = c.k
"""

CONVERT_CURRENCY_SQL = f"""
WITH r AS (
  SELECT cur, rate_date, avg(usd_per_unit) AS usd_per_unit FROM (
    SELECT DISTINCT upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS cur, rate_date,
           usd_per_unit FROM fx_rates)
  GROUP BY cur, rate_date),
o AS (
  SELECT *, upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS cur,
         CAST(timezone('UTC', observed_at) AS DATE) AS d
  FROM offer_snapshot),
j AS (
  SELECT o.*, (SELECT max(r.rate_date) FROM r WHERE r.cur = o.cur AND r.rate_date <= o.d) AS rd
  FROM o)
SELECT source_url, crawl_id, observed_at, name, brand, sku, gtin, price, currency, availability,
       seller,
       CASE WHEN cur = 'USD' THEN d ELSE rd END AS rate_date,
       CASE WHEN cur = 'USD' THEN 1.0
            ELSE (SELECT r.usd_per_unit FROM r WHERE r.cur = j.cur AND r.rate_date = j.rd) END
         AS usd_per_unit,
       price * CASE WHEN cur = 'USD' THEN 1.0
            ELSE (SELECT r.usd_per_unit FROM r WHERE r.cur = j.cur AND r.rate_date = j.rd) END
         AS price_usd
FROM j
"""


# Host of a URL, lower-cased, without a trailing '.' or a leading 'www.'.
_HOST = """regexp_replace(regexp_replace(lower(nullif(regexp_extract({url},
  '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '')), '\\.$', ''), '^www\\.', '')"""


def url_host_sql(url: str) -> str:
    return _HOST.replace("{url}", url)


def domain_sql(column: str) -> str:
    return f"regexp_replace(regexp_replace(lower(trim({column})), '\\.$', ''), '^www\\.', '')"


SUPPRESS_DOMAINS_SQL = f"""
WITH b AS (SELECT DISTINCT {domain_sql('domain')} AS d FROM domain_blocklist),
o AS (SELECT *, {url_host_sql('source_url')} AS h FROM offer_snapshot)
SELECT source_url, crawl_id, observed_at, name, brand, sku, gtin, price, currency, availability, seller
FROM o WHERE h IS NULL OR NOT EXISTS (SELECT 1 FROM b WHERE o.h = b.d OR ends_with(o.h, '.' || b.d))
"""

MERCHANT_DIMENSION_SQL = f"""
WITH m AS (
  SELECT lower(regexp_replace(seller_name, '^{_WS}+|{_WS}+$', '', 'g')) AS k, min(merchant_id) AS merchant_id
  FROM merchant_directory GROUP BY 1),
o AS (SELECT m.merchant_id, o.observed_at FROM offer_snapshot o
      JOIN m ON lower(regexp_replace(o.seller, '^{_WS}+|{_WS}+$', '', 'g')) = m.k),
a AS (SELECT merchant_id, count(*) AS n, min(observed_at) AS f, max(observed_at) AS l FROM o GROUP BY 1)
SELECT d.merchant_id, regexp_replace(d.seller_name, '^{_WS}+|{_WS}+$', '', 'g') AS seller_name,
       {domain_sql('d.domain')} AS domain, d.market, d.country_code,
       CAST(coalesce(a.n, 0) AS BIGINT) AS offer_count, a.f AS first_observed_at, a.l AS last_observed_at
FROM merchant_directory d LEFT JOIN a USING (merchant_id)
"""

CANONICALIZE_OFFERS_SQL = f"""
WITH u AS (
  SELECT *,
         regexp_extract(source_url, '^([A-Za-z][A-Za-z0-9+.\\-]*)://', 1) AS sch,
         regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1) AS auth,
         regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS pth,
         regexp_matches(source_url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^?#]*\\?') AS has_q,
         regexp_extract(source_url, '^[^?#]*\\?([^#]*)', 1) AS q,
         nullif(regexp_replace(regexp_extract(availability, '[^/]*$'), '^{_WS}+|{_WS}+$', '', 'g'), '')
           AS availability_token,
         regexp_replace(gtin, '^{_WS}+|{_WS}+$', '', 'g') AS g
  FROM offer_snapshot),
k AS (
  SELECT *,
         CASE WHEN has_q AND q <> '' THEN array_to_string(list_filter(string_split(q, '&'),
              lambda p: NOT (starts_with(split_part(p, '=', 1), 'utm_')
                             OR split_part(p, '=', 1) IN ('gclid', 'fbclid'))), '&') END AS kept,
         regexp_replace(lower(auth), '^www\\.', '') AS host,
         CASE WHEN regexp_full_match(g, '[0-9]{{8,14}}') THEN lpad(g, 14, '0') END AS gtin14
  FROM u)
SELECT source_url, crawl_id, observed_at, name, brand, sku, gtin, price, currency, availability, seller,
       CASE WHEN sch <> '' AND regexp_replace(regexp_replace(host, '^[^@]*@', ''), ':[0-9]*$', '') <> ''
            THEN lower(sch) || '://' || host || pth
                 || CASE WHEN coalesce(kept, '') <> '' THEN '?' || kept ELSE '' END END AS canonical_url,
       availability_token, gtin14,
       CASE WHEN gtin14 IS NOT NULL THEN
         (10 - list_sum(list_transform(range(13), lambda i: CAST(substr(gtin14, i + 1, 1) AS INTEGER)
                                             * CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END)) % 10) % 10
         = CAST(substr(gtin14, 14, 1) AS INTEGER) END AS gtin_check_ok
FROM k
"""


# ---------------------------------------------------------------- jobs

def validate_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer candidate with its local reject reasons and validity."""
    return quality.validate_offers(Tables(spark, tables_dir).offer_snapshot)


def split_quality_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the valid and the rejected set; return the rejected set with reasons."""
    offers = Tables(spark, tables_dir).offer_snapshot
    target = target or new_workspace(spark, "split_quality")
    judged = quality.validate_offers(offers)
    sinks.publish_table(judged.filter("is_valid").select(*offers.columns), f"{target}/valid")
    return sinks.publish_table(judged.filter("not is_valid").drop("is_valid"), f"{target}/rejected")


def reject_reason_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each local reject reason occurs, ordered by reason."""
    offers = Tables(spark, tables_dir).offer_snapshot
    return quality.reject_reason_counts(quality.validate_offers(offers))


def staged_offers_job(spark: SparkSession, tables_dir: str, view_name: str = "stg_product_offers") -> DataFrame:
    """Publish the staging view and return it."""
    return sinks.publish_view(curate.stage_offers(Tables(spark, tables_dir).offer_snapshot), view_name)


def silver_offer_standardize_job(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Standardize candidates, append clean rows to Silver and rejected rows to quarantine,
    and return every standardized row with its quality errors."""
    standardized = quality.standardize_offers(Tables(spark, tables_dir).offer_snapshot)
    target = target or new_workspace(spark, "silver")
    staged = sinks.publish_table(standardized, f"{target}/_standardized")
    sinks.append_table(staged.filter("is_clean").drop("quality_errors", "is_clean"), f"{target}/silver_offers")
    sinks.append_table(staged.filter("NOT is_clean").drop("is_clean"), f"{target}/quarantine_offers")
    return staged


def contract_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offer field that breaks the published offer data contract."""
    return quality.contract_violations(Tables(spark, tables_dir).offer_snapshot)


def canonicalize_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers with canonical URL, availability token and 14-digit GTIN."""
    return curate.canonicalize_offers(Tables(spark, tables_dir).offer_snapshot)


def deduplicate_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest page per crawl and content identity, with its duplicate count."""
    return curate.deduplicate_pages(Tables(spark, tables_dir).web_pages)


def suppress_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers outside blocklisted domains and their subdomains."""
    t = Tables(spark, tables_dir)
    return curate.suppress_domains(t.offer_snapshot, t.domain_blocklist)


def enrich_offers_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Offers with merchant, market and category; writes the merchant and market dimensions."""
    t = Tables(spark, tables_dir)
    target = target or new_workspace(spark, "enrich")
    dim_merchant, dim_market = curate.merchant_market_dimensions(t.merchant_directory)
    sinks.publish_table(dim_merchant, f"{target}/dim_merchant")
    sinks.publish_table(dim_market, f"{target}/dim_market")
    return curate.enrich_offers(t.offer_snapshot, t.merchant_directory, t.product_catalog)


def resolve_products_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Resolved product identity per offer; writes the product dimension and quarantines
    ambiguous matches for review."""
    offers = Tables(spark, tables_dir).offer_snapshot
    target = target or new_workspace(spark, "resolve")
    resolved = sinks.publish_table(curate.resolve_product_ids(offers), f"{target}/_resolved")
    sinks.publish_table(curate.product_dimension(resolved), f"{target}/dim_product")
    sinks.publish_table(resolved.filter("ambiguous"), f"{target}/ambiguous_matches")
    return resolved.select("source_url", "observed_at", "seller", "product_id", "match_rule", "ambiguous")


def convert_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers with the as-of US-dollar rate and price."""
    t = Tables(spark, tables_dir)
    return curate.convert_currency(t.offer_snapshot, t.fx_rates)


def product_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed product dimension over resolved offers."""
    offers = Tables(spark, tables_dir).offer_snapshot
    return curate.product_dimension(curate.resolve_product_ids(offers))


def merchant_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed merchant dimension with observed offer activity."""
    t = Tables(spark, tables_dir)
    return curate.merchant_dimension(t.merchant_directory, t.offer_snapshot)
