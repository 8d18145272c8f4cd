"""Jobs over the crawl index and web-archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import sinks
from offerlens.functions.markup import product_node_count
from offerlens.operators import extract
from offerlens.plans.offers import domain_sql, url_host_sql
from offerlens.plans.operations import PARSE_CAPTURE_INDEX_SQL
from offerlens.session import new_workspace
from offerlens.sources import archives, loads
from offerlens.sources.tables import Tables

DEFAULT_URL_PATTERN = "*.example/p/*"
DEFAULT_COLLECTION = "CRAWL-2026-06"

FETCH_COLUMNS = ["url", "filename", "offset", "length", "status", "record", "error"]

# Expected result of select_captures with the default pattern, as DuckDB SQL over the
# parsed index (the parsing statement lives with the other operations statements).
SELECT_CAPTURES_SQL = f"""
WITH c AS ({PARSE_CAPTURE_INDEX_SQL}),
k AS (SELECT *, regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://', '') AS bare
      FROM c WHERE error IS NULL AND collection = '{DEFAULT_COLLECTION}' AND status = '200'),
h AS (SELECT *, regexp_replace(lower(regexp_extract(bare, '^([^/?#]*)', 1)), '^www\\.', '') AS host,
             substr(bare, length(regexp_extract(bare, '^([^/?#]*)', 1)) + 1) AS rest
      FROM k)
SELECT url, "timestamp", filename, "offset", length, digest, status FROM h
WHERE (host = 'example' OR ends_with(host, '.example')) AND starts_with(rest, '/p/')
ORDER BY host || rest, "timestamp", "offset" LIMIT 10
"""

MERCHANT_CAPTURE_MANIFEST_SQL = f"""
WITH c AS (
  SELECT *, {url_host_sql('url')} AS host FROM ({PARSE_CAPTURE_INDEX_SQL}) WHERE error IS NULL AND status = '200'),
d AS (SELECT DISTINCT {domain_sql('domain')} AS domain FROM merchant_directory WHERE trim(domain) <> ''),
k AS (SELECT * FROM (SELECT DISTINCT collection FROM capture_index) CROSS JOIN d)
SELECT k.collection, k.domain, CASE WHEN c.url IS NULL THEN 'failed' ELSE 'success' END AS source_status,
       c.url, c."timestamp", c.filename, c."offset", c.length, c.digest,
       CASE WHEN c.url IS NULL THEN 'no successful capture of ' || k.domain || ' in ' || k.collection END AS error
FROM k LEFT JOIN c ON c.collection = k.collection AND (c.host = k.domain OR ends_with(c.host, '.' || k.domain))
"""
PAGE_COLUMNS = ["url", "filename", "offset", "status", "html", "html_bytes"]


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.parse_capture_index(Tables(spark, tables_dir).capture_index)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return archives.fetch_archive_records(archives.parse_capture_index(t.capture_index), t.warc_files)


def parse_capture_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed capture rows, flagging unusable lines."""
    return _captures(spark, tables_dir)


def select_captures_job(
    spark: SparkSession,
    tables_dir: str,
    url_pattern: str = DEFAULT_URL_PATTERN,
    collection: str = DEFAULT_COLLECTION,
    limit: int = 10,
) -> DataFrame:
    """Up to ``limit`` successful captures of a collection matching a URL pattern."""
    return archives.select_captures(_captures(spark, tables_dir), url_pattern, collection, limit)


def fetch_archive_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable capture's decompressed archive record, or its error."""
    return _records(spark, tables_dir).select(*FETCH_COLUMNS)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page rows (body after the archive and HTTP headers) from archive records."""
    return archives.archive_pages(_records(spark, tables_dir)).select(*PAGE_COLUMNS)


def archive_product_offers_job(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Offers extracted from archived captures of status 200; captures whose record cannot
    be fetched or decompressed are recorded with their error."""
    records = _records(spark, tables_dir)
    target = target or new_workspace(spark, "archive_offers")
    sinks.publish_table(
        records.filter(F.col("error").isNotNull()).drop("record"), f"{target}/capture_errors"
    )
    pages = archives.capture_pages(archives.archive_pages(records))
    return extract.page_offers(pages)


def live_capture_audit_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per usable capture: requested, retrieved and decoded sizes and Product node count;
    the audit rows are also written as a JSON result file."""
    records = _records(spark, tables_dir)
    page = F.when(F.col("record").isNotNull(), archives.record_page(F.col("record")))
    audited = records.withColumn("_page", page).select(
        F.col("url").alias("source_url"),
        F.col("digest").alias("source_digest"),
        F.col("length").alias("requested_compressed_bytes"),
        F.octet_length("record").cast("long").alias("retrieved_warc_bytes"),
        F.col("_page.html_bytes").alias("decoded_html_bytes"),
        F.when(
            F.col("record").isNotNull(),
            product_node_count(extract.jsonld_blocks(F.col("_page.html"))),
        ).alias("product_nodes"),
        "status",
    )
    target = target or new_workspace(spark, "capture_audit")
    published = sinks.publish_table(audited, f"{target}/capture_audit")
    sinks.write_json(published, f"{target}/capture_audit_json")
    return published


def merchant_capture_manifest_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Captures to fetch for every merchant's site in every crawl, with the lookups that found none.

    The captures are stored first, by crawl; the failed lookups are told from them and stored beside.
    """
    t = Tables(spark, tables_dir)
    target = target or new_workspace(spark, "merchant_captures")
    found = sinks.publish_table(archives.site_captures(_captures(spark, tables_dir), t.merchant_directory), f"{target}/captures", ["collection"])
    failed = sinks.publish_table(
        archives.failed_lookups(t.capture_index.select("collection"), t.merchant_directory, found), f"{target}/failed_lookups", ["collection"]
    )
    both = found.withColumn("source_status", F.lit("success")).unionByName(failed.withColumn("source_status", F.lit("failed")), allowMissingColumns=True)
    return both.select("collection", "domain", "source_status", *archives.SITE_CAPTURE_FIELDS, "error")


def incremental_archive_load_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load archives not yet loaded into checked offers; returns what is known of each file."""
    t = Tables(spark, tables_dir)
    return loads.load_archives(t.warc_files, t.capture_index, target or new_workspace(spark, "archive_load"))
