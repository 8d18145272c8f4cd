"""KPI jobs over offers joined to the merchant directory and product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import sinks
from offerlens.functions.columns import product_key, utc_day_start
from offerlens.operators import curate, kpis, marts, matching, risk
from offerlens.plans import marts as marts_sql
from offerlens.session import new_workspace
from offerlens.sources.tables import Tables

# ---------------------------------------------------------------- expected results as DuckDB SQL

# Whitespace as Python's str.strip() sees it, in DuckDB's regular-expression syntax.
_WS = "[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"

_LOCAL_VALID = """(source_url IS NOT NULL AND source_url <> '' AND crawl_id IS NOT NULL
    AND crawl_id <> '' AND name IS NOT NULL AND name <> '' AND price IS NOT NULL AND price >= 0
    AND currency IS NOT NULL AND length(currency) = 3 AND upper(currency) = currency
    AND lower(currency) <> currency)"""


def _strip(column: str) -> str:
    """DuckDB text: surrounding whitespace removed, blank as NULL."""
    return f"nullif(regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


# Offers with validity, resolved product identity, merchant, market and category.
FACTS_SQL = f"""
  WITH p AS (
    SELECT o.*, {_LOCAL_VALID} AS is_valid,
           CAST(timezone('UTC', o.observed_at) AS DATE) AS observation_date,
           {_strip('o.gtin')} AS _g, {_strip('o.sku')} AS _s, lower({_strip('o.brand')}) AS _b,
           {_strip('o.name')} AS _n
    FROM offer_snapshot o),
  x AS (
    SELECT _b, _s, count(DISTINCT _g) AS _gc, min(_g) AS _only
    FROM p WHERE _g IS NOT NULL AND _b IS NOT NULL AND _s IS NOT NULL GROUP BY _b, _s),
  m AS (
    SELECT lower(regexp_replace(seller_name, '^{_WS}+|{_WS}+$', '', 'g')) AS k,
           min(merchant_id) AS merchant_id, arg_min(market, merchant_id) AS market
    FROM merchant_directory GROUP BY 1),
  c AS (
    SELECT regexp_replace(gtin, '^{_WS}+|{_WS}+$', '', 'g') AS k, arg_min(category, product_id) AS category
    FROM product_catalog WHERE gtin IS NOT NULL GROUP BY 1)
  SELECT p.*, m.merchant_id, m.market, c.category,
         CASE WHEN p._g IS NOT NULL THEN 'gtin:' || p._g
              WHEN p._b IS NOT NULL AND p._s IS NOT NULL AND x._gc = 1 THEN 'gtin:' || x._only
              WHEN p._b IS NOT NULL AND p._s IS NOT NULL THEN 'sku:' || p._b || '|' || p._s
              WHEN p._n IS NOT NULL THEN 'name:' || coalesce(p._b, '') || '|' || p._n END AS product_id,
         CASE WHEN p._g IS NOT NULL THEN 'gtin'
              WHEN p._b IS NOT NULL AND p._s IS NOT NULL AND x._gc = 1 THEN 'brand_sku_gtin'
              WHEN p._b IS NOT NULL AND p._s IS NOT NULL THEN 'brand_sku'
              WHEN p._n IS NOT NULL THEN 'brand_name' ELSE 'unresolved' END AS match_rule,
         coalesce(p._b IS NOT NULL AND p._s IS NOT NULL AND x._gc >= 2, false) AS ambiguous
  FROM p
  LEFT JOIN x ON p._b = x._b AND p._s = x._s
  LEFT JOIN m ON lower(regexp_replace(p.seller, '^{_WS}+|{_WS}+$', '', 'g')) = m.k
  LEFT JOIN c ON regexp_replace(p.gtin, '^{_WS}+|{_WS}+$', '', 'g') = c.k"""

RESOLVE_PRODUCTS_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT source_url, observed_at, seller, product_id, match_rule, ambiguous FROM f
"""

PRODUCT_DIMENSION_SQL = f"""
WITH f AS ({FACTS_SQL}),
r AS (SELECT *, {_strip('brand')} AS tb, {_strip('name')} AS tn, {_strip('seller')} AS ts
      FROM f WHERE product_id IS NOT NULL),
bm AS (SELECT product_id, arg_min(tb, (-n, tb)) AS brand FROM (
         SELECT product_id, tb, count(*) AS n FROM r WHERE tb IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
nm AS (SELECT product_id, arg_min(tn, (-n, tn)) AS product_name FROM (
         SELECT product_id, tn, count(*) AS n FROM r WHERE tn IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT product_id,
             CASE WHEN product_id LIKE 'gtin:%' THEN substr(product_id, 6) END AS gtin,
             count(*) AS offer_count, count(DISTINCT ts) AS seller_count,
             min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
             bool_or(ambiguous) AS ambiguous
      FROM r GROUP BY product_id)
SELECT a.product_id, a.gtin, bm.brand, nm.product_name, a.offer_count, a.seller_count,
       a.first_observed_at, a.last_observed_at, a.ambiguous
FROM a LEFT JOIN bm USING (product_id) LEFT JOIN nm USING (product_id)
"""

OBSERVED_PRODUCTS_SQL = f"""
WITH f AS ({FACTS_SQL})
SELECT observation_date, market, count(DISTINCT product_id) AS observed_product_count
FROM f WHERE is_valid GROUP BY observation_date, market
"""

MEDIAN_PRICE_INDEX_SQL = f"""
WITH f AS (SELECT * FROM ({FACTS_SQL}) WHERE is_valid AND price IS NOT NULL AND product_id IS NOT NULL),
m AS (SELECT product_id, currency, market, observation_date, median(price) AS mm, count(*) AS n
      FROM f GROUP BY 1, 2, 3, 4),
c AS (SELECT product_id, currency, observation_date, median(price) AS cm FROM f GROUP BY 1, 2, 3)
SELECT m.product_id, m.currency, m.market, m.observation_date, m.mm AS market_median_price,
       c.cm AS comparable_median_price, CASE WHEN c.cm <> 0 THEN m.mm / c.cm END AS median_price_index,
       m.n AS offer_count
FROM m JOIN c ON m.product_id = c.product_id AND m.currency IS NOT DISTINCT FROM c.currency
 AND m.observation_date = c.observation_date
"""

SELLER_COVERAGE_SQL = f"""
WITH f AS (SELECT * FROM ({FACTS_SQL})
           WHERE is_valid AND merchant_id IS NOT NULL AND market IS NOT NULL AND product_id IS NOT NULL),
mk AS (SELECT market, count(DISTINCT product_id) AS mpc FROM f GROUP BY 1),
me AS (SELECT market, merchant_id, count(DISTINCT product_id) AS pc FROM f GROUP BY 1, 2),
s AS (SELECT me.market, me.merchant_id, me.pc, mk.mpc, me.pc / mk.mpc AS share
      FROM me JOIN mk USING (market)),
r AS (SELECT *, dense_rank() OVER (PARTITION BY market ORDER BY share DESC) AS rk FROM s)
SELECT market, merchant_id, pc AS product_count, mpc AS market_product_count, share AS coverage_share,
       CAST(rk AS INTEGER) AS coverage_rank
FROM r WHERE rk <= 5
"""

ASSORTMENT_GAPS_SQL = f"""
WITH f AS (SELECT * FROM ({FACTS_SQL}) WHERE is_valid),
e AS (SELECT product_id, lower(regexp_replace(brand, '^{_WS}+|{_WS}+$', '', 'g')) AS brand, category,
             {_strip('gtin')} AS g
      FROM product_catalog WHERE is_benchmark AND category IS NOT NULL),
ec AS (SELECT brand, category, count(*) AS expected_count FROM e GROUP BY 1, 2),
w AS (SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', observed_at)) AS DATE) AS observation_week FROM f),
mk AS (SELECT DISTINCT market FROM merchant_directory WHERE market IS NOT NULL),
ob AS (SELECT e.brand, e.category, f.market,
              CAST(date_trunc('week', timezone('UTC', f.observed_at)) AS DATE) AS observation_week,
              count(DISTINCT e.product_id) AS observed_count
       FROM f JOIN e ON {_strip('f.gtin')} = e.g WHERE f.market IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT ec.brand, ec.category, mk.market, w.observation_week, ec.expected_count,
       coalesce(ob.observed_count, 0) AS observed_count,
       ec.expected_count - coalesce(ob.observed_count, 0) AS gap_count
FROM ec CROSS JOIN mk CROSS JOIN w
LEFT JOIN ob ON ob.brand = ec.brand AND ob.category = ec.category AND ob.market = mk.market
 AND ob.observation_week = w.observation_week
"""

VALID_OFFER_RATE_SQL = f"""
WITH e AS ({FACTS_SQL})
SELECT crawl_id, market, count(*) AS attempted_count, count(*) FILTER (WHERE is_valid) AS valid_count,
       count(*) FILTER (WHERE is_valid) / count(*) AS valid_offer_rate
FROM e GROUP BY crawl_id, market
"""

CATEGORY_AVAILABILITY_SQL = f"""
WITH e AS ({FACTS_SQL})
SELECT category, market, observation_date,
       count(*) FILTER (WHERE availability <> '') AS known_count,
       count(*) FILTER (WHERE availability <> '' AND availability LIKE '%InStock') AS in_stock_count,
       count(*) FILTER (WHERE availability <> '' AND availability LIKE '%InStock')
         / nullif(count(*) FILTER (WHERE availability <> ''), 0) AS availability_rate
FROM e WHERE is_valid GROUP BY 1, 2, 3
"""


# Current version of each news event, with its typed columns and all fields.
EVENTS_SQL = """
  WITH v AS (
    SELECT *, CAST(fields[1] AS BIGINT) AS event_id FROM news_events
    WHERE len(fields) >= 16 AND regexp_full_match(fields[1], '[+-]?[0-9]+')),
  cur AS (
    SELECT event_id, arg_max(export_file, (export_file, row_no)) AS export_file,
           arg_max(fields, (export_file, row_no)) AS fields
    FROM v GROUP BY event_id)
  SELECT event_id, export_file,
         CASE WHEN regexp_full_match(fields[2], '[0-9]{8}')
              THEN CAST(try_strptime(fields[2], '%Y%m%d') AS DATE) END AS event_date,
         fields[3] AS actor1, TRY_CAST(fields[10] AS DOUBLE) AS goldstein,
         CASE WHEN regexp_full_match(fields[11], '[+-]?[0-9]+') THEN TRY_CAST(fields[11] AS BIGINT) END
           AS num_mentions,
         CASE WHEN regexp_full_match(fields[15], '[0-9]{14}')
              THEN timezone('UTC', try_strptime(fields[15], '%Y%m%d%H%M%S')) END AS date_added,
         fields
  FROM cur"""

DISTINCT_NEWS_EVENTS_SQL = f"""
SELECT event_id, export_file, event_date, actor1, goldstein, num_mentions, date_added FROM ({EVENTS_SQL})
"""

RISK_EVENT_FACTS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
a AS (SELECT DISTINCT upper({_strip('alias')}) AS alias, organization_id, organization, market
      FROM org_aliases),
c AS (SELECT alias, count(DISTINCT organization_id) AS claims FROM a GROUP BY alias),
act AS (SELECT *, 'actor1' AS actor_role, upper({_strip('fields[3]')}) AS alias FROM e
        UNION ALL
        SELECT *, 'actor2' AS actor_role, upper({_strip('fields[5]')}) AS alias FROM e)
SELECT act.event_id, a.organization_id, act.actor_role, a.organization, a.market,
       CASE WHEN trim(act.fields[14]) <> '' THEN act.fields[14] END AS location_country,
       act.event_date, act.date_added, act.goldstein, act.num_mentions,
       'exact_alias' AS match_rule, 'v1' AS rule_version, 1.0 / c.claims AS match_confidence
FROM act JOIN a ON act.alias = a.alias JOIN c ON a.alias = c.alias
"""

ELEVATED_RISK_EVENTS_SQL = f"""
SELECT organization_id, market, CAST(timezone('UTC', date_added) AS DATE) AS event_day,
       count(DISTINCT event_id) AS elevated_event_count
FROM ({RISK_EVENT_FACTS_SQL})
WHERE -goldstein > 5.0 AND date_added IS NOT NULL
GROUP BY 1, 2, 3
"""

MARKET_ALERTS_SQL = f"""
WITH st AS ({marts_sql.STAGED_SQL}),
hi AS (
  SELECT 'HIGH' AS severity, 'availability_conflict' AS alert_type, product_key AS subject,
         d AS observation_date
  FROM (SELECT product_key, CAST(timezone('UTC', observed_at) AS DATE) AS d,
               bool_or(availability LIKE '%InStock') AS any_in,
               bool_or(NOT availability LIKE '%InStock') AS any_out
        FROM st WHERE availability IS NOT NULL GROUP BY 1, 2)
  WHERE any_in AND any_out),
me AS (
  SELECT 'MEDIUM' AS severity, 'source_failed' AS alert_type, file_name AS subject,
         CAST(NULL AS DATE) AS observation_date
  FROM (SELECT file_name, arg_max(status, (started_at, attempt_id)) AS status
        FROM processing_ledger GROUP BY file_name)
  WHERE status = 'failed'),
inf AS (
  SELECT 'INFO' AS severity, 'limited_coverage' AS alert_type, market AS subject, observation_date
  FROM ({FACTS_SQL}) WHERE market IS NOT NULL
  GROUP BY market, observation_date HAVING count(DISTINCT merchant_id) < 3)
SELECT * FROM hi UNION ALL SELECT * FROM me UNION ALL SELECT * FROM inf
"""

EXECUTIVE_KPIS_SQL = f"""
WITH f AS ({FACTS_SQL}),
main AS (
  SELECT market, observation_date,
         count(DISTINCT CASE WHEN is_valid THEN product_id END) AS observed_products,
         count(DISTINCT CASE WHEN is_valid THEN merchant_id END) AS merchants,
         count(*) FILTER (WHERE is_valid) / count(*) AS valid_offer_rate,
         count(*) FILTER (WHERE is_valid AND availability <> '' AND availability LIKE '%InStock')
           / nullif(count(*) FILTER (WHERE is_valid AND availability <> ''), 0) AS availability_rate
  FROM f GROUP BY market, observation_date),
mpi AS (
  SELECT market, observation_date, median(median_price_index) AS mpi
  FROM ({MEDIAN_PRICE_INDEX_SQL}) WHERE median_price_index IS NOT NULL GROUP BY 1, 2),
risk AS (
  SELECT market, event_day, sum(elevated_event_count) AS n
  FROM ({ELEVATED_RISK_EVENTS_SQL}) GROUP BY 1, 2)
SELECT main.market, main.observation_date, main.observed_products, main.merchants,
       main.valid_offer_rate, mpi.mpi AS median_price_index, main.availability_rate,
       CAST(coalesce(risk.n, 0) AS BIGINT) AS elevated_risk_events
FROM main
LEFT JOIN mpi ON main.market IS NOT DISTINCT FROM mpi.market
 AND main.observation_date = mpi.observation_date
LEFT JOIN risk ON main.market IS NOT DISTINCT FROM risk.market
 AND main.observation_date = risk.event_day
"""

ATTRIBUTE_RISK_SQL = f"""
WITH st AS ({marts_sql.STAGED_SQL}),
ch AS (SELECT * FROM ({marts_sql.STOCKOUT_TREND_SQL}) WHERE stockout_change > 0),
br AS (SELECT DISTINCT product_key, observation_date, upper({_strip('brand_name')}) AS alias
       FROM st WHERE brand_name IS NOT NULL),
a AS (SELECT DISTINCT upper({_strip('alias')}) AS alias, organization_id FROM org_aliases),
co AS (SELECT DISTINCT ch.product_key, ch.observation_date, ch.stockout_change, a.organization_id
       FROM ch
       JOIN br ON ch.product_key IS NOT DISTINCT FROM br.product_key
        AND ch.observation_date = br.observation_date
       JOIN a ON br.alias = a.alias),
ev AS (SELECT DISTINCT organization_id, event_id, CAST(timezone('UTC', date_added) AS DATE) AS d
       FROM ({RISK_EVENT_FACTS_SQL}) WHERE date_added IS NOT NULL)
SELECT co.product_key, co.observation_date, co.stockout_change, co.organization_id, ev.event_id,
       CAST(CAST(timezone('UTC', co.observation_date) AS DATE) - ev.d AS INTEGER) AS days_before
FROM co JOIN ev ON co.organization_id = ev.organization_id
 AND ev.d BETWEEN CAST(timezone('UTC', co.observation_date) AS DATE) - 3
              AND CAST(timezone('UTC', co.observation_date) AS DATE)
"""

MERCHANT_ASSORTMENT_GAPS_SQL = f"""
WITH f AS (SELECT * FROM ({FACTS_SQL}) WHERE is_valid AND merchant_id IS NOT NULL),
e AS (SELECT product_id, lower(regexp_replace(brand, '^{_WS}+|{_WS}+$', '', 'g')) AS brand, category,
             {_strip('gtin')} AS g
      FROM product_catalog WHERE is_benchmark AND category IS NOT NULL),
ec AS (SELECT brand, category, count(*) AS expected_count FROM e GROUP BY 1, 2),
ob AS (SELECT f.merchant_id, e.brand, e.category,
              CAST(date_trunc('week', timezone('UTC', f.observed_at)) AS DATE) AS observation_week,
              count(DISTINCT e.product_id) AS observed_count
       FROM f JOIN e ON {_strip('f.gtin')} = e.g GROUP BY 1, 2, 3, 4)
SELECT ob.merchant_id, ob.brand, ob.category, ob.observation_week, ec.expected_count, ob.observed_count,
       ec.expected_count - ob.observed_count AS gap_count
FROM ob JOIN ec USING (brand, category)
"""

ASSORTMENT_GAP_DETAIL_SQL = f"""
WITH o AS (
  SELECT DISTINCT merchant_id, CAST(date_trunc('week', timezone('UTC', observed_at)) AS DATE) AS observation_week,
         regexp_replace(gtin, '^{_WS}+|{_WS}+$', '', 'g') AS g
  FROM ({FACTS_SQL}) WHERE is_valid AND merchant_id IS NOT NULL),
c AS (SELECT product_id, lower(regexp_replace(brand, '^{_WS}+|{_WS}+$', '', 'g')) AS brand, category, product_name,
             gtin, is_benchmark FROM product_catalog),
ob AS (SELECT DISTINCT o.merchant_id, o.observation_week, c.product_id, c.brand, c.category FROM o JOIN c ON o.g = c.gtin)
SELECT w.merchant_id, w.observation_week, c.product_id, c.brand, c.category, c.product_name, c.gtin,
       EXISTS (SELECT 1 FROM ob WHERE ob.merchant_id = w.merchant_id AND ob.brand = c.brand
               AND ob.category = c.category) AS carried
FROM (SELECT DISTINCT merchant_id, observation_week FROM o) w CROSS JOIN c
WHERE c.is_benchmark AND c.category IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ob WHERE ob.merchant_id = w.merchant_id AND ob.observation_week = w.observation_week
  AND ob.product_id = c.product_id)
"""

# Compares every pair of names, which only suits small tables.
CATALOG_NAME_MATCH_SQL = f"""
WITH o AS (
  SELECT {_strip('name')} AS name, count(*) AS offer_count FROM ({FACTS_SQL}) f
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog c
                    WHERE f.product_id = 'gtin:' || regexp_replace(c.gtin, '^{_WS}+|{_WS}+$', '', 'g'))
  GROUP BY 1),
n AS (SELECT *, list_distinct(regexp_extract_all(lower(name), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS w
      FROM o WHERE name IS NOT NULL),
c AS (SELECT product_id, category,
             list_distinct(regexp_extract_all(lower(product_name), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS v FROM product_catalog),
s AS (SELECT n.name, n.offer_count, c.product_id, c.category,
             len(list_intersect(w, v)) / (len(w) + len(v) - len(list_intersect(w, v))) AS similarity
      FROM n CROSS JOIN c WHERE len(w) > 0 AND len(v) > 0),
b AS (SELECT *, max(similarity) OVER (PARTITION BY name) AS best FROM s)
SELECT name, min(product_id) AS product_id, arg_min(category, product_id) AS category, best AS similarity,
       count(*) > 1 AS ambiguous, any_value(offer_count) AS offer_count
FROM b WHERE similarity = best AND best >= 0.75 GROUP BY name, best
"""

# ---------------------------------------------------------------- jobs

def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.offer_facts(t.offer_snapshot, t.merchant_directory, t.product_catalog)


def observed_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct resolved products with a valid observation per day and market."""
    return kpis.observed_products(_facts(spark, tables_dir))


def observed_products_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct resolved products per day and market."""
    return kpis.observed_products_approx(_facts(spark, tables_dir))


def valid_offer_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid / attempted offers per crawl and market."""
    return kpis.valid_offer_rate(_facts(spark, tables_dir))


def median_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market median over all-market median per product, currency and day."""
    return kpis.median_price_index(_facts(spark, tables_dir))


def category_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-stock share of known availability per category, market and day."""
    return kpis.category_availability(_facts(spark, tables_dir))


def category_price_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate US-dollar price quantiles per category, market and day."""
    t = Tables(spark, tables_dir)
    facts = curate.convert_currency(_facts(spark, tables_dir), t.fx_rates)
    return kpis.category_price_quantiles_approx(facts)


def assortment_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark products not observed per brand, category, market and week."""
    t = Tables(spark, tables_dir)
    return kpis.assortment_gaps(_facts(spark, tables_dir), t.merchant_directory, t.product_catalog)


def seller_coverage_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k merchants per market by share of the market's products."""
    return kpis.seller_coverage(_facts(spark, tables_dir), k)


def market_alerts_job(spark: SparkSession, tables_dir: str, min_sellers: int = 3) -> DataFrame:
    """Availability conflicts, failed source files and thinly covered markets."""
    t = Tables(spark, tables_dir)
    staged = curate.stage_offers(t.offer_snapshot)
    return kpis.market_alerts(staged, t.processing_ledger, _facts(spark, tables_dir), min_sellers)


def executive_kpis_job(
    spark: SparkSession, tables_dir: str, threshold: float = 5.0, target: str | None = None
) -> DataFrame:
    """Executive overview per market and day, including elevated risk events."""
    t = Tables(spark, tables_dir)
    target = target or new_workspace(spark, "executive_kpis")
    # Read three times: by the counts, and by the medians of each market and of all markets.
    columns = ["market", "observation_date", "is_valid", "product_id", "merchant_id", "availability", "price", "currency"]
    facts = sinks.publish_table(_facts(spark, tables_dir).select(*columns), f"{target}/offer_facts")
    facts_risk = risk.risk_event_facts(risk.current_events(t.news_events), t.org_aliases)
    elevated = risk.elevated_risk_events(facts_risk, threshold)
    return kpis.executive_kpis(facts, kpis.median_price_index(facts), elevated)


def distinct_news_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per news event."""
    return risk.distinct_news_events(Tables(spark, tables_dir).news_events)


def risk_event_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event x organization x actor facts from alias matches."""
    t = Tables(spark, tables_dir)
    return risk.risk_event_facts(risk.current_events(t.news_events), t.org_aliases)


def elevated_risk_events_job(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Distinct elevated events per organization, market and day."""
    return risk.elevated_risk_events(risk_event_facts_job(spark, tables_dir), threshold)


def attribute_risk_job(spark: SparkSession, tables_dir: str, lookback_days: int = 3) -> DataFrame:
    """Rising stock-outs linked to recent events of the brand's organization."""
    t = Tables(spark, tables_dir)
    staged = curate.stage_offers(t.offer_snapshot)
    changes = marts.stockout_trend(staged)
    facts = risk.risk_event_facts(risk.current_events(t.news_events), t.org_aliases)
    keyed = staged.withColumns(
        {
            "product_key": product_key("gtin", "sku", "product_name"),
            "observation_date": utc_day_start("observed_at"),
        }
    )
    return risk.attribute_risk(changes, keyed, facts, t.org_aliases, lookback_days)


def seller_price_competitiveness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's price position against product medians, per category and week."""
    t = Tables(spark, tables_dir)
    indexed = marts.offer_price_index(curate.stage_offers(t.offer_snapshot))
    return kpis.seller_price_competitiveness(indexed, t.merchant_directory, t.product_catalog)


def merchant_assortment_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark depth gaps per merchant, brand, category and week, within carried pairs."""
    return kpis.merchant_assortment_gaps(_facts(spark, tables_dir), Tables(spark, tables_dir).product_catalog)


def assortment_gap_detail_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The benchmark products missing per merchant and week."""
    target = target or new_workspace(spark, "assortment_gaps")
    # Used three times; a small table next to the offers.
    offered = sinks.publish_table(kpis.offered_gtins(_facts(spark, tables_dir)), f"{target}/offered_gtins")
    return kpis.assortment_gap_detail(offered, Tables(spark, tables_dir).product_catalog)


def catalog_name_match_job(
    spark: SparkSession, tables_dir: str, min_similarity: float = 0.75, target: str | None = None
) -> DataFrame:
    """Catalog products by name for offers without a catalog GTIN; ambiguous matches also go to a review table."""
    t = Tables(spark, tables_dir)
    untied = matching.without_catalog_gtin(curate.resolve_product_ids(t.offer_snapshot), t.product_catalog)
    target = target or new_workspace(spark, "name_match")
    matched = sinks.publish_table(matching.catalog_name_match(untied, t.product_catalog, min_similarity), f"{target}/catalog_name_match")
    sinks.publish_table(matched.filter("ambiguous"), f"{target}/ambiguous_names")
    return matched
