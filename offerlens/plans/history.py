"""Jobs on prices and stock over time, with their expected results as DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens import sinks
from offerlens.operators import curate, history, kpis, risk
from offerlens.plans.kpis import _WS, FACTS_SQL, RISK_EVENT_FACTS_SQL, _strip
from offerlens.session import new_workspace
from offerlens.sources.tables import Tables

OFFER_HISTORY_SQL = f"""
WITH f AS (
  SELECT product_id, lower({_strip('seller')}) AS seller, currency, observed_at, price,
         {_strip("split_part(availability, '/', -1)")} AS a
  FROM ({FACTS_SQL}) WHERE is_valid AND product_id IS NOT NULL AND {_strip('seller')} IS NOT NULL),
s AS (
  SELECT * FROM f QUALIFY row_number() OVER (
    PARTITION BY product_id, seller, currency, observed_at ORDER BY price, a NULLS LAST) = 1),
c AS (
  SELECT *, CASE WHEN lag(price) OVER w IS NOT DISTINCT FROM price AND lag(a) OVER w IS NOT DISTINCT FROM a
                 THEN 0 ELSE 1 END AS changed
  FROM s WINDOW w AS (PARTITION BY product_id, seller, currency ORDER BY observed_at)),
r AS (SELECT *, sum(changed) OVER (PARTITION BY product_id, seller, currency ORDER BY observed_at) AS run FROM c),
p AS (SELECT product_id, seller, currency, run, min(observed_at) AS valid_from, max(observed_at) AS last_observed_at,
             min(price) AS price, min(a) AS availability, count(*) AS n
      FROM r GROUP BY 1, 2, 3, 4)
SELECT product_id, seller, currency, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id, seller, currency ORDER BY valid_from) AS valid_to,
       last_observed_at, price, availability, n AS observation_count
FROM p
"""

LIKE_FOR_LIKE_PRICE_CHANGE_SQL = f"""
WITH w AS (
  SELECT market, merchant_id, product_id, currency,
         CAST(date_trunc('week', timezone('UTC', observed_at)) AS DATE) AS observation_week, median(price) AS price
  FROM ({FACTS_SQL})
  WHERE is_valid AND merchant_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND isfinite(price)
  GROUP BY ALL),
c AS (
  SELECT regexp_replace(gtin, '^{_WS}+|{_WS}+$', '', 'g') AS g, arg_min(category, product_id) AS category
  FROM (SELECT * FROM product_catalog WHERE gtin IS NOT NULL) GROUP BY 1),
r AS (
  SELECT w.*, c.category, w.price / b.price AS ratio
  FROM w LEFT JOIN c ON w.product_id = 'gtin:' || c.g
  LEFT JOIN w b ON b.merchant_id = w.merchant_id AND b.product_id = w.product_id AND b.currency = w.currency
   AND b.observation_week = w.observation_week - 7)
SELECT market, category, observation_week, count(*) AS series_count, count(ratio) AS matched_count,
       count(ratio) / count(*) AS coverage_share, exp(avg(ln(ratio))) AS price_ratio
FROM r GROUP BY 1, 2, 3
"""

EVENT_MARKET_IMPACT_SQL = f"""
WITH rates AS (
  SELECT upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS cur, rate_date, avg(usd_per_unit) AS rate
  FROM (SELECT DISTINCT upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS currency, rate_date, usd_per_unit
        FROM fx_rates) GROUP BY 1, 2),
a AS (SELECT DISTINCT upper({_strip('alias')}) AS alias, organization_id FROM org_aliases),
o AS (
  SELECT a.organization_id, f.observation_date AS d, f.product_id, f.availability,
         f.price * CASE WHEN f.currency = 'USD' THEN 1.0 ELSE (
           SELECT arg_max(rate, rate_date) FROM rates
           WHERE cur = f.currency AND rate_date <= f.observation_date) END AS usd
  FROM ({FACTS_SQL}) f JOIN a ON upper({_strip('f.brand')}) = a.alias WHERE f.is_valid),
e AS (
  SELECT organization_id, CAST(timezone('UTC', date_added) AS DATE) AS event_day, count(DISTINCT event_id) AS n
  FROM ({RISK_EVENT_FACTS_SQL}) WHERE -goldstein > 5.0 AND date_added IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT e.organization_id, e.event_day, e.n, o.d >= e.event_day AS after, o.*
  FROM e JOIN o ON o.organization_id = e.organization_id AND o.d BETWEEN e.event_day - 3 AND e.event_day + 2),
s AS (
  SELECT organization_id, event_day, n,
         count(*) FILTER (NOT after AND availability <> '' AND NOT availability LIKE '%InStock')
           / nullif(count(*) FILTER (NOT after AND availability <> ''), 0) AS stockout_rate_before,
         count(*) FILTER (after AND availability <> '' AND NOT availability LIKE '%InStock')
           / nullif(count(*) FILTER (after AND availability <> ''), 0) AS stockout_rate_after
  FROM j GROUP BY 1, 2, 3 HAVING count(*) FILTER (after) > 0 AND count(*) FILTER (NOT after) > 0),
p AS (
  SELECT organization_id, event_day, product_id, median(usd) FILTER (NOT after) AS b, median(usd) FILTER (after) AS c
  FROM j WHERE product_id IS NOT NULL AND usd IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT organization_id, event_day, median(c / b) AS price_ratio FROM p WHERE b <> 0 AND c IS NOT NULL GROUP BY 1, 2)
SELECT s.organization_id, s.event_day, s.n AS elevated_event_count, s.stockout_rate_before, s.stockout_rate_after,
       m.price_ratio
FROM s LEFT JOIN m ON s.organization_id = m.organization_id AND s.event_day = m.event_day
"""


def offer_history_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Periods of equal price and availability per product, seller and currency, stored as a table."""
    offers = history.valid_resolved_offers(Tables(spark, tables_dir).offer_snapshot)
    target = target or new_workspace(spark, "offer_history")
    return sinks.publish_table(history.offer_history(offers), f"{target}/offer_history")


def like_for_like_price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price change over the same merchants' same products, with coverage beside it."""
    t = Tables(spark, tables_dir)
    facts = kpis.offer_facts(t.offer_snapshot, t.merchant_directory, t.product_catalog)
    return history.like_for_like_price_change(facts.drop("category"), t.product_catalog)


def event_market_impact_job(spark: SparkSession, tables_dir: str, threshold: float = 5.0, window_days: int = 3) -> DataFrame:
    """Stock-outs and prices of brand organizations before and after days with elevated events."""
    t = Tables(spark, tables_dir)
    offers = curate.convert_currency(history.valid_resolved_offers(t.offer_snapshot), t.fx_rates)
    facts = risk.risk_event_facts(risk.current_events(t.news_events), t.org_aliases)
    return history.event_market_impact(offers, facts, t.org_aliases, threshold, window_days)
