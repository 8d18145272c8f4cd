"""Folder sources: saved HTML pages, zipped event exports and stored discovery manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.archive import EXPORT_ROWS, export_reader
from offerlens.operators.operations import sha1_base32


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """(file, content) of the files below ``path`` whose names match ``pattern``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return found.load(path).select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file"), "content")


def read_html_pages(spark: SparkSession, path: str, base_url: str, crawl_id: str, observed_at) -> DataFrame:
    """One page row per ``*.html`` file below ``path``, as ``html_pages`` gives it."""
    return html_pages(_files(spark, path, "*.html"), base_url, crawl_id, observed_at)


def html_pages(files: DataFrame, base_url: str, crawl_id: str, observed_at) -> DataFrame:
    """Page rows of saved files (file, content): source_url (``base_url`` plus the file name),
    crawl_id, observed_at, html (UTF-8, invalid bytes replaced), source_digest (base32 SHA-1
    of the file), byte_size and file_name."""
    return files.select(
        F.concat(F.lit(base_url), "file").alias("source_url"),
        F.lit(crawl_id).alias("crawl_id"),
        F.lit(observed_at).cast("timestamp").alias("observed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
        sha1_base32(F.col("content")).alias("source_digest"),
        F.octet_length("content").cast("long").alias("byte_size"),
        F.col("file").alias("file_name"),
    )


def read_event_archives(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Rows of every ``*.zip`` below ``path``, as ``event_archive_rows`` gives them."""
    return event_archive_rows(_files(spark, path, "*.zip"), limit)


def event_archive_rows(archives: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows of the first member of each archive (file, content) as (file, row_no, fields).

    ``limit`` of None or 0 reads every row; otherwise at most ``limit`` rows per file. Archives
    that cannot be read give no rows here and are listed by ``unreadable_archives``.
    """
    rows = archives.select("file", "content").mapInArrow(export_reader(limit), EXPORT_ROWS)
    return rows.where(F.col("error").isNull()).drop("error")


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """(file, error) of the archives (file, content) that cannot be read."""
    rows = archives.select("file", "content").mapInArrow(export_reader(1), EXPORT_ROWS)
    return rows.where(F.col("error").isNotNull()).select("file", "error")


MANIFEST_SCHEMA = (
    "generated_at string, "
    "common_crawl struct<status string, collection string, query string, "
    "captures array<struct<url string, timestamp string, filename string, offset bigint, "
    "length bigint, digest string, status string>>, error string>, "
    "gdelt struct<status string, latest_event_url string, error string>"
)


def read_source_manifests(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Stored discovery manifests (JSON files) as (captures, source_health).

    captures: one row per capture listed by a successful crawl-index lookup.
    source_health: one row per manifest and source with its status and error, so one failed
    source does not hide the other.
    """
    manifests = (
        spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)
        .withColumn("manifest", F.col("_metadata.file_path"))
    )
    captures = manifests.filter(F.col("common_crawl.status") == "success").select(
        "manifest",
        F.col("common_crawl.collection").alias("collection"),
        F.col("common_crawl.query").alias("query"),
        F.inline("common_crawl.captures"),
    )
    crawl = manifests.select(
        "manifest",
        "generated_at",
        F.lit("common_crawl").alias("source"),
        F.col("common_crawl.status").alias("status"),
        F.col("common_crawl.query").alias("detail"),
        F.size(F.coalesce("common_crawl.captures", F.array())).cast("long").alias("result_count"),
        F.col("common_crawl.error").alias("error"),
    )
    feed = manifests.select(
        "manifest",
        "generated_at",
        F.lit("gdelt").alias("source"),
        F.col("gdelt.status").alias("status"),
        F.col("gdelt.latest_event_url").alias("detail"),
        F.when(F.col("gdelt.latest_event_url").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("result_count"),
        F.col("gdelt.error").alias("error"),
    )
    return captures, crawl.unionByName(feed)


OFFER_EXPORT_SCHEMA = (
    "source_url string, crawl_id string, observed_at timestamp, name string, brand string, "
    "sku string, gtin string, price decimal(18,4), currency string, availability string, seller string"
)


def read_offer_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an offer CSV export back with its declared schema (nothing inferred, so GTINs
    keep their leading zeros)."""
    return (
        spark.read.schema(OFFER_EXPORT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
