"""Operations jobs: event export selection, pending sources, crawl operations report,
quality gate and product identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import sinks
from offerlens.operators import curate, identity, operations
from offerlens.plans import marts as marts_sql
from offerlens.plans import offers as offers_sql
from offerlens.plans.marts import FRESHNESS_AS_OF, mart_tables
from offerlens.session import new_workspace
from offerlens.sources import events
from offerlens.sources.tables import Tables

SELECT_EVENT_EXPORTS_SQL = """
WITH l AS (
  SELECT fetch_id, fetched_at, ln, pos,
         list_filter(regexp_split_to_array(ln, '\\s+'), lambda t: t <> '') AS toks
  FROM (SELECT fetch_id, fetched_at, unnest(regexp_split_to_array(body, '\\r\\n|\\r|\\n')) AS ln,
               generate_subscripts(regexp_split_to_array(body, '\\r\\n|\\r|\\n'), 1) AS pos
        FROM feed_manifests)),
c AS (
  SELECT fetch_id, arg_min(toks, pos) AS toks FROM l
  WHERE toks[-1] LIKE '%.export.CSV.zip' GROUP BY fetch_id)
SELECT m.fetch_id, m.fetched_at, c.toks[-1] AS export_url,
       regexp_extract(c.toks[-1], '[^/]*$') AS export_file, c.toks[2] AS md5,
       CASE WHEN c.toks IS NULL THEN 'no_event_export' END AS error
FROM feed_manifests m LEFT JOIN c USING (fetch_id)
"""


CRAWL_OPERATIONS_SQL = f"""
WITH l AS (
  SELECT crawl_id,
         sum(input_bytes) FILTER (WHERE status = 'succeeded') AS ib,
         sum(records_read) FILTER (WHERE status = 'succeeded') AS rr,
         sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at IS NOT NULL) AS us,
         sum(cost_usd) AS cost
  FROM processing_ledger WHERE crawl_id IS NOT NULL GROUP BY crawl_id),
p AS (SELECT crawl_id, count(*) AS pages, count(DISTINCT {offers_sql.url_host_sql('source_url')}) AS domains
      FROM web_pages WHERE crawl_id IS NOT NULL GROUP BY crawl_id),
d AS (SELECT crawl_id, sum(duplicate_count) AS dup
      FROM ({offers_sql.DEDUPLICATE_PAGES_SQL}) WHERE crawl_id IS NOT NULL GROUP BY crawl_id),
o AS (SELECT crawl_id, count(*) AS offers,
             count(*) FILTER (WHERE reasons <> '') AS rejected,
             count(*) FILTER (WHERE nullif(regexp_replace(gtin, '^{offers_sql._WS}+|{offers_sql._WS}+$', '', 'g'), '')
                              IS NOT NULL) / count(*) AS gc
      FROM (SELECT *, {offers_sql.LOCAL_REASONS_SQL} AS reasons FROM offer_snapshot)
      WHERE crawl_id IS NOT NULL GROUP BY crawl_id),
c AS (SELECT crawl_id FROM l UNION SELECT crawl_id FROM p UNION SELECT crawl_id FROM o)
SELECT c.crawl_id, CAST(coalesce(l.ib, 0) AS BIGINT) AS input_bytes,
       CAST(coalesce(l.rr, 0) AS BIGINT) AS records_read,
       CAST(coalesce(floor(l.us / 1000000), 0) AS BIGINT) AS elapsed_seconds,
       coalesce(l.cost, 0.0) AS cost_usd, CAST(coalesce(p.pages, 0) AS BIGINT) AS pages,
       CAST(coalesce(d.dup, 0) AS BIGINT) AS duplicate_pages, CAST(coalesce(p.domains, 0) AS BIGINT) AS domains,
       CAST(coalesce(p.domains, 0) - lag(coalesce(p.domains, 0)) OVER (ORDER BY c.crawl_id) AS BIGINT)
         AS domain_change,
       CAST(coalesce(o.offers, 0) AS BIGINT) AS offers, CAST(coalesce(o.rejected, 0) AS BIGINT) AS rejected_offers,
       o.gc AS gtin_completeness
FROM c LEFT JOIN l USING (crawl_id) LEFT JOIN p USING (crawl_id) LEFT JOIN d USING (crawl_id)
LEFT JOIN o USING (crawl_id)
"""

QUALITY_GATE_SQL = f"""
WITH nn AS ({marts_sql.MART_NOT_NULL_TESTS_SQL}),
fr AS ({marts_sql.SOURCE_FRESHNESS_SQL}),
pp AS ({marts_sql.PRICE_POSITION_SQL}),
st AS ({marts_sql.STAGED_SQL}),
md AS (SELECT DISTINCT lower(regexp_replace(seller_name, '^{offers_sql._WS}+|{offers_sql._WS}+$', '', 'g')) AS k
       FROM merchant_directory),
checks AS (
  SELECT model || '.' || column_name AS check_name, 'not_null' AS check_kind, failures FROM nn
  UNION ALL SELECT 'freshness', 'freshness', CASE WHEN status = 'error' THEN 1 ELSE 0 END FROM fr
  UNION ALL SELECT 'price_position_key', 'unique',
                   count(*) - count(DISTINCT (product_key, currency, observation_date)) FROM pp
  UNION ALL SELECT 'seller_in_directory', 'relationship', count(*) FROM st
            WHERE seller IS NOT NULL
              AND lower(regexp_replace(seller, '^{offers_sql._WS}+|{offers_sql._WS}+$', '', 'g'))
                  NOT IN (SELECT k FROM md)
  UNION ALL SELECT 'availability_values', 'accepted_values', count(*) FROM (
              SELECT nullif(regexp_replace(regexp_extract(availability, '[^/]*$'),
                                           '^{offers_sql._WS}+|{offers_sql._WS}+$', '', 'g'), '') AS tok
              FROM st)
            WHERE tok IS NOT NULL AND tok NOT IN ('InStock', 'OutOfStock', 'PreOrder', 'BackOrder',
                                                  'LimitedAvailability', 'SoldOut', 'Discontinued'))
SELECT check_name, check_kind, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
UNION ALL
SELECT 'quality_passed', 'verdict', CAST(count(*) FILTER (WHERE failures <> 0) AS BIGINT),
       count(*) FILTER (WHERE failures <> 0) = 0
FROM checks
"""

PARSE_CAPTURE_INDEX_SQL = """
WITH v AS (
  SELECT collection, CASE WHEN json_valid(line) THEN line END AS j
  FROM capture_index WHERE NOT regexp_full_match(line, '\\s*')),
l AS (SELECT collection, j AS line, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM v),
f AS (
  SELECT collection, is_obj,
         CASE WHEN is_obj THEN json_extract_string(line, '$.url') END AS url,
         CASE WHEN is_obj THEN json_extract_string(line, '$.timestamp') END AS "timestamp",
         CASE WHEN is_obj THEN json_extract_string(line, '$.filename') END AS filename,
         CASE WHEN is_obj THEN json_extract_string(line, '$.offset') END AS o,
         CASE WHEN is_obj THEN json_extract_string(line, '$.length') END AS n,
         CASE WHEN is_obj THEN json_extract_string(line, '$.digest') END AS digest,
         CASE WHEN is_obj THEN json_extract_string(line, '$.status') END AS status,
         CASE WHEN is_obj THEN json_extract(line, '$.url') IS NOT NULL AND json_extract(line, '$.timestamp') IS NOT NULL
              AND json_extract(line, '$.filename') IS NOT NULL AND json_extract(line, '$.offset') IS NOT NULL
              AND json_extract(line, '$.length') IS NOT NULL AND json_extract(line, '$.digest') IS NOT NULL
              AND json_extract(line, '$.status') IS NOT NULL END AS all_present
  FROM l)
SELECT collection, url, "timestamp", filename,
       CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS "offset",
       CASE WHEN regexp_full_match(n, '[+-]?[0-9]+') THEN TRY_CAST(n AS BIGINT) END AS length,
       digest, status,
       CASE WHEN NOT is_obj THEN 'malformed_line'
            WHEN all_present AND regexp_full_match(o, '[+-]?[0-9]+') AND regexp_full_match(n, '[+-]?[0-9]+')
            THEN NULL ELSE 'missing_or_invalid_field' END AS error
FROM f
"""


def select_event_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event export each fetched update manifest announces."""
    return events.select_event_exports(Tables(spark, tables_dir).feed_manifests)


def pending_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced source files without a succeeded processing record for their checksum."""
    t = Tables(spark, tables_dir)
    exports = events.select_event_exports(t.feed_manifests)
    return operations.pending_sources(operations.announced_files(t.warc_files, exports), t.processing_ledger)


def crawl_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-crawl operations report."""
    t = Tables(spark, tables_dir)
    return operations.crawl_operations(t.web_pages, t.offer_snapshot, t.processing_ledger)


def quality_gate_job(
    spark: SparkSession, tables_dir: str, target: str | None = None, as_of=FRESHNESS_AS_OF
) -> DataFrame:
    """Run the data checks and reduce them to one verdict; the marts are built once into a
    candidate area, checked there, and published only when the verdict passes. Returns the
    check rows."""
    t = Tables(spark, tables_dir)
    target = target or new_workspace(spark, "quality_gate")
    candidates = {
        name: sinks.publish_table(df, f"{target}/candidates/{name}")
        for name, df in mart_tables(curate.stage_offers(t.offer_snapshot)).items()
        if name != "staged"
    }
    checks = operations.offer_checks(t.offer_snapshot, t.merchant_directory, as_of).unionByName(
        operations.mart_checks(
            candidates["price_position"], candidates["availability_risk"], candidates["brand_assortment"]
        )
    )
    checks = sinks.publish_table(operations.quality_verdict(checks), f"{target}/quality_checks")
    passed = checks.filter(F.col("check_name") == "quality_passed").select("passed").first()
    if passed is not None and passed["passed"]:
        for name, df in candidates.items():
            sinks.publish_table(df, f"{target}/marts/{name}")
    return checks


def product_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of GTIN and brand/SKU identifiers."""
    return identity.product_identity_clusters(Tables(spark, tables_dir).offer_snapshot)
