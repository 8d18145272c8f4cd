"""Incremental loading of crawl archives into checked offers, one file at a time.

Below the target folder, every run appends its rows under its own name: valid offers, rejected
offers with their reasons, captures that could not be read, and last a ledger row for each file.
Of a file's runs only the one in its latest ledger row counts. A replayed file's offers therefore
replace its earlier ones as a whole, and what a broken-off run left behind never shows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.extract import page_offers
from offerlens.operators.operations import sha1_base32
from offerlens.operators.quality import validate_offers
from offerlens.sinks import existing_table
from offerlens.sources import archives
from offerlens.streaming.common import table_or_empty

OUTCOME = ["file_name", "checksum", "input_bytes", "captures", "failed_captures", "offers", "valid_offers", "rejected_offers", "status"]
LEDGER = (
    "file_name string, checksum string, input_bytes bigint, captures bigint, failed_captures bigint, offers bigint, "
    "valid_offers bigint, rejected_offers bigint, status string, finished_at timestamp, run string"
)


def current_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The latest ledger row of each file."""
    ledger = table_or_empty(spark, f"{target}/ledger", LEDGER)
    latest = F.max_by(F.struct(*ledger.columns), F.struct("finished_at", "run")).alias("row")
    return ledger.groupBy("file_name").agg(latest).select("row.*")


def loaded(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """Rows of ``offers``, ``rejected_offers`` or ``failed_captures`` that count now; None before the first."""
    stored = existing_table(spark, f"{target}/{table}")
    return None if stored is None else stored.join(current_ledger(spark, target).select("file_name", "run"), ["file_name", "run"], "left_semi")


def load_archives(warc_files: DataFrame, index_lines: DataFrame, target: str) -> DataFrame:
    """Load new, changed and failed archive files; return the ledger row of each file of ``warc_files``.

    A file is done once a run over the same content (by checksum) read all its captures. Repeated
    index lines count once.
    """
    spark, run = warc_files.sparkSession, f"run-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, table: str) -> DataFrame:
        path = f"{target}/{table}/run={run}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    files = warc_files.select(
        F.col("filename").alias("file_name"), sha1_base32(F.col("content")).alias("checksum"), F.octet_length("content").cast("long").alias("input_bytes")
    )
    done = current_ledger(spark, target).filter(F.col("status") == "succeeded").select("file_name", "checksum")
    pending = stored(files.join(done, ["file_name", "checksum"], "left_anti"), "pending")

    captures = archives.parse_capture_index(index_lines).filter(F.col("error").isNull() & (F.col("status") == "200"))
    captures = captures.distinct().join(pending.select(F.col("file_name").alias("filename")), "filename", "left_semi")
    records = stored(archives.fetch_archive_records(captures, warc_files).withColumnRenamed("filename", "file_name"), "records")
    stored(records.filter(F.col("error").isNotNull()).drop("record"), "failed_captures")
    pages = archives.capture_pages(archives.archive_pages(records), ["file_name"])
    offers = stored(validate_offers(page_offers(pages, ["file_name"])), "checked_offers")
    stored(offers.filter("is_valid").drop("is_valid", "reject_reasons"), "offers")
    stored(offers.filter("NOT is_valid").drop("is_valid"), "rejected_offers")

    read = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("captures"), F.count("error").alias("failed_captures"))
    checked = offers.groupBy("file_name").agg(F.count(F.lit(1)).alias("offers"), F.count_if("is_valid").alias("valid_offers"))
    outcome = pending.join(read, "file_name", "left").join(checked, "file_name", "left").fillna(0, ["captures", "failed_captures", "offers", "valid_offers"])
    outcome = outcome.withColumn("rejected_offers", F.col("offers") - F.col("valid_offers")).withColumn(
        "status", F.when(F.col("failed_captures") > 0, F.lit("failed")).otherwise(F.lit("succeeded"))
    )
    stored(outcome.select(*OUTCOME, F.current_timestamp().alias("finished_at")), "ledger")
    return current_ledger(spark, target).join(warc_files.select(F.col("filename").alias("file_name")), "file_name", "left_semi").select(*OUTCOME)
