"""Mart jobs over the offer_snapshot table: price position, availability, assortment, Gold
daily aggregate, dashboard figures, trends, outliers and data tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from offerlens import sinks
from offerlens.operators import curate, marts, quality
from offerlens.session import new_workspace
from offerlens.sources.tables import Tables

# ---------------------------------------------------------------- expected results as DuckDB SQL

STAGED_SQL = """
  SELECT source_url, crawl_id, observed_at,
         nullif(trim(name, ' '), '') AS product_name, nullif(trim(brand, ' '), '') AS brand_name,
         nullif(trim(sku, ' '), '') AS sku, nullif(trim(gtin, ' '), '') AS gtin,
         CAST(price AS DECIMAL(18,4)) AS price, upper(currency) AS currency, availability, seller,
         coalesce(nullif(trim(gtin, ' '), ''), nullif(trim(sku, ' '), ''),
                  nullif(trim(name, ' '), '')) AS product_key,
         timezone('UTC', date_trunc('day', timezone('UTC', observed_at))) AS observation_date
  FROM offer_snapshot WHERE price >= 0"""

PRICE_POSITION_SQL = f"""
WITH k AS ({STAGED_SQL})
SELECT product_key, currency, observation_date,
       count(*) AS observed_offer_count, count(DISTINCT seller) AS observed_seller_count,
       min(price) AS minimum_price, max(price) AS maximum_price,
       median(price::DOUBLE) AS median_price,
       CASE WHEN median(price::DOUBLE) <> 0
            THEN sum(price::DOUBLE) / count(*) / median(price::DOUBLE) END AS average_price_index
FROM k GROUP BY product_key, currency, observation_date
"""

AVAILABILITY_RISK_SQL = f"""
WITH k AS ({STAGED_SQL})
SELECT product_key, observation_date, count(*) AS known_status_count,
       count(*) FILTER (WHERE availability LIKE '%InStock') / count(*) AS availability_rate,
       count(DISTINCT seller) AS observed_seller_count
FROM k WHERE availability IS NOT NULL GROUP BY product_key, observation_date
"""

BRAND_ASSORTMENT_SQL = f"""
WITH k AS ({STAGED_SQL})
SELECT brand_name,
       timezone('UTC', date_trunc('week', timezone('UTC', observed_at))) AS observation_week,
       count(DISTINCT product_key) AS observed_product_count,
       count(DISTINCT seller) AS observed_seller_count
FROM k WHERE brand_name IS NOT NULL GROUP BY 1, 2
"""

OFFER_PRICE_INDEX_SQL = f"""
WITH k AS ({STAGED_SQL}),
m AS (SELECT *, median(price::DOUBLE) OVER (PARTITION BY product_key, currency, observation_date)
                AS market_median_price FROM k)
SELECT source_url, crawl_id, observed_at, product_name, brand_name, sku, gtin, price, currency,
       availability, seller, product_key, observation_date, market_median_price,
       CASE WHEN market_median_price <> 0 THEN price::DOUBLE / market_median_price END AS price_index
FROM m
"""

STOCKOUT_TREND_SQL = f"""
WITH k AS ({STAGED_SQL}),
d AS (
  SELECT product_key, observation_date,
         1 - count(*) FILTER (WHERE availability LIKE '%InStock') / count(*) AS stockout_rate,
         count(DISTINCT seller) FILTER (WHERE NOT availability LIKE '%InStock')
           AS affected_seller_count
  FROM k WHERE availability IS NOT NULL GROUP BY 1, 2)
SELECT product_key, observation_date, stockout_rate,
       lag(stockout_rate) OVER (PARTITION BY product_key ORDER BY observation_date)
         AS previous_stockout_rate,
       stockout_rate - lag(stockout_rate) OVER (PARTITION BY product_key ORDER BY observation_date)
         AS stockout_change,
       affected_seller_count
FROM d
"""

PRICE_INDEX_TREND_SQL = f"""
WITH p AS ({PRICE_POSITION_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY product_key, currency
                                   ORDER BY observation_date DESC) AS recent FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY product_key, currency ORDER BY observation_date)
                  AS point_no,
             first_value(median_price) OVER (PARTITION BY product_key, currency
                                             ORDER BY observation_date) AS base
      FROM r WHERE recent <= 14)
SELECT product_key, currency, observation_date, point_no::INTEGER AS point_no, median_price,
       CASE WHEN base <> 0 THEN 100.0 * median_price / base END AS index_value
FROM k
"""

GOLD_MARKET_DAILY_SQL = """
WITH s AS (
  SELECT *, upper(trim(currency, ' ')) AS cur, TRY_CAST(price AS DECIMAL(18,4)) AS p
  FROM offer_snapshot),
c AS (
  SELECT * FROM s
  WHERE source_url IS NOT NULL AND name IS NOT NULL AND p IS NOT NULL AND p >= 0
    AND (cur IS NULL OR regexp_matches(cur, '^[A-Z]{3}(\\n|\\r\\n|\\r)?$')))
SELECT coalesce(gtin, sku, name) AS product_key, cur AS currency,
       CAST(timezone('UTC', observed_at) AS DATE) AS observation_date,
       count(*) AS offer_count, count(DISTINCT seller) AS seller_count,
       min(p) AS minimum_price, quantile_disc(p, 0.5) AS median_price, max(p) AS maximum_price,
       count(*) FILTER (WHERE availability LIKE '%InStock') / count(*) AS availability_rate
FROM c GROUP BY 1, 2, 3
"""

DASHBOARD_OVERVIEW_SQL = """
SELECT count(*) AS offer_count,
       count(DISTINCT coalesce(nullif(gtin, ''), nullif(sku, ''))) AS product_count,
       count(DISTINCT nullif(brand, '')) AS brand_count,
       count(DISTINCT nullif(seller, '')) AS seller_count,
       CASE WHEN count(DISTINCT currency) = 1 THEN min(currency) END AS currency,
       count(*) FILTER (WHERE availability <> '' AND availability LIKE '%InStock') AS in_stock,
       count(*) FILTER (WHERE availability <> '' AND NOT availability LIKE '%InStock')
         AS out_of_stock,
       CAST(round_even(100.0 * count(*) FILTER (WHERE availability <> ''
                                                  AND availability LIKE '%InStock')
                       / nullif(count(*) FILTER (WHERE availability <> ''), 0), 0) AS BIGINT)
         AS availability_rate,
       round(max(price) - min(price), 2) AS price_spread
FROM offer_snapshot
"""

OFFER_COMPARISON_SQL = """
WITH p AS (SELECT * FROM offer_snapshot WHERE price IS NOT NULL),
b AS (SELECT max(price) AS hi, min(price) AS lo FROM p)
SELECT name AS product, seller, price,
       CASE WHEN availability LIKE '%InStock' THEN 'In stock' ELSE 'Out of stock' END AS status,
       CASE WHEN price = hi THEN 'PREMIUM' WHEN price = lo THEN 'VALUE' ELSE 'MARKET' END
         AS position
FROM p, b
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(observed_at) AS max_observed_at FROM offer_snapshot),
a AS (SELECT max_observed_at,
             CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')
                         - epoch_us(max_observed_at)) / 1000000) AS BIGINT) AS age_seconds
      FROM m)
SELECT max_observed_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 72 * 3600 THEN 'error'
            WHEN age_seconds > 36 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

PRICE_OUTLIERS_SQL = f"""
WITH i AS ({OFFER_PRICE_INDEX_SQL}),
g AS (SELECT product_key, currency, observation_date, count(DISTINCT seller) AS group_seller_count
      FROM i GROUP BY 1, 2, 3)
SELECT i.source_url, i.seller, i.product_key, i.currency, i.observation_date, i.price,
       i.market_median_price, i.price_index, g.group_seller_count,
       CASE WHEN i.price_index > 1.25 THEN 'above' ELSE 'below' END AS direction
FROM i JOIN g
  ON i.product_key IS NOT DISTINCT FROM g.product_key AND i.currency IS NOT DISTINCT FROM g.currency
 AND i.observation_date = g.observation_date
WHERE g.group_seller_count >= 3 AND (i.price_index > 1.25 OR i.price_index < 0.75)
"""

MART_NOT_NULL_TESTS_SQL = f"""
WITH st AS ({STAGED_SQL}),
pp AS ({PRICE_POSITION_SQL}),
ar AS ({AVAILABILITY_RISK_SQL}),
ba AS ({BRAND_ASSORTMENT_SQL})
SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'stg_product_offers' AS model, 'source_url' AS column_name,
         count(*) FILTER (WHERE source_url IS NULL) AS failures FROM st
  UNION ALL SELECT 'stg_product_offers', 'crawl_id', count(*) FILTER (WHERE crawl_id IS NULL) FROM st
  UNION ALL SELECT 'stg_product_offers', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM st
  UNION ALL SELECT 'stg_product_offers', 'price', count(*) FILTER (WHERE price IS NULL) FROM st
  UNION ALL SELECT 'mart_price_position', 'product_key',
                   count(*) FILTER (WHERE product_key IS NULL) FROM pp
  UNION ALL SELECT 'mart_price_position', 'observed_offer_count',
                   count(*) FILTER (WHERE observed_offer_count IS NULL) FROM pp
  UNION ALL SELECT 'mart_availability_risk', 'product_key',
                   count(*) FILTER (WHERE product_key IS NULL) FROM ar
  UNION ALL SELECT 'mart_availability_risk', 'availability_rate',
                   count(*) FILTER (WHERE availability_rate IS NULL) FROM ar
  UNION ALL SELECT 'mart_assortment_gap', 'brand_name',
                   count(*) FILTER (WHERE brand_name IS NULL) FROM ba)
"""

# Whitespace as Python's str.strip() sees it, in DuckDB's regular-expression syntax.
_WS = "[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"

USD_PRICE_POSITION_SQL = f"""
WITH st AS ({STAGED_SQL}),
r AS (
  SELECT cur, rate_date, avg(usd_per_unit) AS usd_per_unit FROM (
    SELECT DISTINCT upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS cur, rate_date,
           usd_per_unit FROM fx_rates)
  GROUP BY cur, rate_date),
o AS (SELECT *, upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS cur,
             CAST(timezone('UTC', observed_at) AS DATE) AS d FROM st),
j AS (SELECT o.*, (SELECT max(r.rate_date) FROM r WHERE r.cur = o.cur AND r.rate_date <= o.d) AS rd FROM o),
u AS (SELECT j.*, CASE WHEN cur = 'USD' THEN 1.0
                       ELSE (SELECT r.usd_per_unit FROM r WHERE r.cur = j.cur AND r.rate_date = j.rd) END
                  * CAST(price AS DOUBLE) AS price_usd
      FROM j)
SELECT product_key, d AS observation_date, count(*) AS offer_count,
       count(DISTINCT currency) AS currency_count, min(price_usd) AS minimum_price_usd,
       max(price_usd) AS maximum_price_usd, median(price_usd) AS median_price_usd
FROM u WHERE price_usd IS NOT NULL GROUP BY 1, 2
"""
PRICE_CHANGE_ALERTS_SQL = f"""
WITH p AS ({PRICE_POSITION_SQL}),
l AS (SELECT product_key, currency, observation_date, median_price,
             lag(observation_date) OVER w AS previous_observation_date,
             lag(median_price) OVER w AS previous_median_price
      FROM p WINDOW w AS (PARTITION BY product_key, currency ORDER BY observation_date)),
c AS (SELECT *, CASE WHEN previous_median_price <> 0 THEN median_price / previous_median_price - 1.0 END
                  AS change_ratio FROM l)
SELECT product_key, currency, observation_date, previous_observation_date, previous_median_price,
       median_price, change_ratio, CASE WHEN change_ratio > 0 THEN 'up' ELSE 'down' END AS direction
FROM c WHERE abs(change_ratio) > 0.2
"""

# Declared not-null tests: (model, table builder key, columns).
NOT_NULL_TESTS = [
    ("stg_product_offers", "staged", ["source_url", "crawl_id", "currency", "price"]),
    ("mart_price_position", "price_position", ["product_key", "observed_offer_count"]),
    ("mart_availability_risk", "availability_risk", ["product_key", "availability_rate"]),
    ("mart_assortment_gap", "brand_assortment", ["brand_name"]),
]

FRESHNESS_AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- jobs

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.stage_offers(Tables(spark, tables_dir).offer_snapshot)


def _publish(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    target = target or new_workspace(spark, name)
    return sinks.publish_table(df, f"{target}/{name}")


def price_position_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the price-position mart (replaced on each run) and return it."""
    return _publish(spark, marts.price_position(_staged(spark, tables_dir)), "mart_price_position", target)


def availability_risk_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the availability mart (replaced on each run) and return it."""
    return _publish(spark, marts.availability_risk(_staged(spark, tables_dir)), "mart_availability_risk", target)


def brand_assortment_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the brand assortment mart (replaced on each run) and return it."""
    return _publish(spark, marts.brand_assortment(_staged(spark, tables_dir)), "mart_assortment_gap", target)


def offer_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged offer with its group median and price index."""
    return marts.offer_price_index(_staged(spark, tables_dir))


def gold_market_daily_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Silver standardization and quality split, then the Gold daily aggregate over clean
    rows, overwriting the Gold table (schema included)."""
    silver = quality.standardize_offers(Tables(spark, tables_dir).offer_snapshot)
    clean = silver.filter("is_clean").drop("quality_errors", "is_clean")
    return _publish(spark, marts.market_daily(clean), "gold_market_daily", target)


def dashboard_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline figures over all offer candidates."""
    return marts.overview_kpis(Tables(spark, tables_dir).offer_snapshot)


def offer_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PREMIUM / VALUE / MARKET label and stock status for each priced offer."""
    return marts.offer_comparison(Tables(spark, tables_dir).offer_snapshot)


def price_index_trend_job(spark: SparkSession, tables_dir: str, points: int = 14) -> DataFrame:
    """Median price indexed to the first of the last ``points`` observed days."""
    return marts.price_index_trend(marts.price_position(_staged(spark, tables_dir)), points)


def stockout_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-out rate per product-day and its change since the previous observed day."""
    return marts.stockout_trend(_staged(spark, tables_dir))


def price_outliers_job(
    spark: SparkSession, tables_dir: str, min_sellers: int = 3, band: float = 0.25
) -> DataFrame:
    """Offers priced outside 1 +/- band of the group median, with enough sellers."""
    return marts.price_outliers(marts.offer_price_index(_staged(spark, tables_dir), count_sellers=True), min_sellers, band)


def mart_tables(staged: DataFrame) -> dict[str, DataFrame]:
    return {
        "staged": staged,
        "price_position": marts.price_position(staged),
        "availability_risk": marts.availability_risk(staged),
        "brand_assortment": marts.brand_assortment(staged),
    }


def not_null_tests(tables: dict[str, DataFrame]) -> DataFrame:
    results = [marts.not_null_failures(tables[key], model, cols) for model, key, cols in NOT_NULL_TESTS]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def mart_not_null_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine declared not-null tests on staging and the three marts."""
    return not_null_tests(mart_tables(_staged(spark, tables_dir)))


def source_freshness_job(spark: SparkSession, tables_dir: str, as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest observation against the 36-hour and 72-hour thresholds."""
    return marts.source_freshness(Tables(spark, tables_dir).offer_snapshot, as_of)


def usd_price_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US-dollar price position per product and UTC day across currencies."""
    t = Tables(spark, tables_dir)
    staged = curate.stage_offers(t.offer_snapshot)
    converted = curate.convert_currency(staged, t.fx_rates)
    return marts.usd_price_position(converted)



def price_change_alerts_job(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Day-over-day median price moves beyond ``threshold`` per product and currency."""
    return marts.price_change_alerts(marts.price_position(_staged(spark, tables_dir)), threshold)
