"""Operations: pending source files, per-crawl operations report and the publish gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.columns import strip_text, url_host
from offerlens.functions.joins import bounded_broadcast
from offerlens.operators import curate, marts
from offerlens.operators.quality import validate_offers

_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_of_hex160(hex40: Column) -> Column:
    """RFC 4648 base32 of a 160-bit value given as 40 hex digits (32 characters, no padding).

    Every 5 hex digits (20 bits) become 4 base32 characters, so the encoding stays a JVM
    expression over fixed-width slices.
    """
    def char(i):
        group = F.conv(F.substring(hex40, (i / 4).cast("int") * 5 + 1, 5), 16, 10).cast("long")
        shift = F.lit(15) - (i % 4) * 5
        digit = F.floor(group / F.pow(F.lit(2), shift)).cast("long") % 32
        return F.substring(F.lit(_BASE32_ALPHABET), (digit + 1).cast("int"), 1)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), char), "")


def sha1_base32(content: Column) -> Column:
    return base32_of_hex160(F.sha1(content))


def announced_files(warc_files: DataFrame, exports: DataFrame) -> DataFrame:
    """(source_kind, file_name, checksum) of every announced source file."""
    warc = warc_files.select(
        F.lit("warc").alias("source_kind"),
        F.col("filename").alias("file_name"),
        sha1_base32(F.col("content")).alias("checksum"),
    )
    events = (
        exports.filter(F.col("export_file").isNotNull())
        .select(
            F.lit("events").alias("source_kind"),
            F.col("export_file").alias("file_name"),
            F.col("md5").alias("checksum"),
        )
        .distinct()
    )
    return warc.unionByName(events)


def pending_sources(announced: DataFrame, ledger: DataFrame) -> DataFrame:
    """Announced files with no succeeded ledger row for the same name and checksum, with
    reason never_processed, checksum_mismatch or not_succeeded."""
    succeeded = ledger.filter(F.col("status") == "succeeded").select("file_name", "checksum").distinct()
    per_file = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count_if(F.col("status") == "succeeded").alias("_succeeded"),
    )
    pending = announced.join(succeeded, ["file_name", "checksum"], "left_anti")
    reason = (
        F.when(F.col("_attempts").isNull(), F.lit("never_processed"))
        .when(F.col("_succeeded") > 0, F.lit("checksum_mismatch"))
        .otherwise(F.lit("not_succeeded"))
    )
    return pending.join(per_file, "file_name", "left").select(
        "source_kind", "file_name", "checksum", reason.alias("reason")
    )


def crawl_operations(pages: DataFrame, offers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per crawl: processing figures from the ledger, page and domain figures from pages,
    offer, reject and GTIN completeness figures from offers."""
    crawled = ledger.filter(F.col("crawl_id").isNotNull())
    succeeded = F.col("status") == "succeeded"
    runs = crawled.groupBy("crawl_id").agg(
        F.sum(F.when(succeeded, F.col("input_bytes"))).alias("input_bytes"),
        F.sum(F.when(succeeded, F.col("records_read"))).alias("records_read"),
        F.sum(
            F.when(
                F.col("finished_at").isNotNull(),
                F.unix_micros("finished_at") - F.unix_micros("started_at"),
            )
        ).alias("_elapsed_micros"),
        F.sum("cost_usd").alias("cost_usd"),
    )
    page_rows = pages.filter(F.col("crawl_id").isNotNull())
    page_stats = page_rows.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct(url_host("source_url")).alias("domains"),
    )
    duplicates = (
        curate.deduplicate_pages(page_rows)
        .groupBy("crawl_id")
        .agg(F.sum("duplicate_count").alias("duplicate_pages"))
    )
    validated = validate_offers(offers.filter(F.col("crawl_id").isNotNull()))
    offer_stats = validated.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(~F.col("is_valid")).alias("rejected_offers"),
        (F.count_if(strip_text("gtin").isNotNull()) / F.count(F.lit(1))).alias("gtin_completeness"),
    )
    crawls = (
        runs.select("crawl_id")
        .unionByName(page_stats.select("crawl_id"))
        .unionByName(offer_stats.select("crawl_id"))
        .distinct()
    )
    report = (
        crawls.join(runs, "crawl_id", "left")
        .join(page_stats, "crawl_id", "left")
        .join(duplicates, "crawl_id", "left")
        .join(offer_stats, "crawl_id", "left")
    )
    # One row per crawl: the previous-crawl lookup runs over that small report only.
    by_name = Window.orderBy("crawl_id")
    domains = F.coalesce("domains", F.lit(0)).cast("long")
    return report.select(
        "crawl_id",
        F.coalesce("input_bytes", F.lit(0)).cast("long").alias("input_bytes"),
        F.coalesce("records_read", F.lit(0)).cast("long").alias("records_read"),
        F.coalesce(F.floor(F.col("_elapsed_micros") / 1_000_000), F.lit(0)).cast("long").alias("elapsed_seconds"),
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("duplicate_pages", F.lit(0)).cast("long").alias("duplicate_pages"),
        domains.alias("domains"),
        (domains - F.lag(domains).over(by_name)).alias("domain_change"),
        F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
        F.coalesce("rejected_offers", F.lit(0)).cast("long").alias("rejected_offers"),
        F.col("gtin_completeness").cast("double").alias("gtin_completeness"),
    )


# Availability tokens accepted by the data tests.
ACCEPTED_AVAILABILITY = [
    "InStock", "OutOfStock", "PreOrder", "BackOrder", "LimitedAvailability", "SoldOut", "Discontinued",
]


def _rows(*checks: tuple[str, str, Column]) -> Column:
    """An array of (check_name, check_kind, failures) structs, for ``inline``."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"), F.lit(kind).alias("check_kind"), failures.cast("long").alias("failures")
            )
            for name, kind, failures in checks
        ]
    )


def offer_checks(offers: DataFrame, merchants: DataFrame, as_of, error_hours: int = 72) -> DataFrame:
    """Checks over the offers in one aggregation pass: the staging view's not-null tests,
    freshness of the newest observation, sellers missing from the merchant directory and
    availability tokens outside the accepted values (the last three over staged rows)."""
    directory = merchants.select(curate.seller_match_key("seller_name").alias("_k")).distinct()
    matched = offers.withColumn("_k", curate.seller_match_key("seller")).join(
        bounded_broadcast(directory.withColumn("_in_directory", F.lit(True)), bound_by=merchants), "_k", "left"
    )
    staged = (F.col("price") >= 0)
    staged_price = F.col("price").try_cast("decimal(18,4)")
    token = strip_text(F.substring_index(F.col("availability"), "/", -1))
    stats = matched.agg(
        F.max("observed_at").alias("_newest"),
        F.count_if(staged & F.col("source_url").isNull()).alias("_url"),
        F.count_if(staged & F.col("crawl_id").isNull()).alias("_crawl"),
        F.count_if(staged & F.col("currency").isNull()).alias("_currency"),
        F.count_if(staged & staged_price.isNull()).alias("_price"),
        F.count_if(staged & F.col("seller").isNotNull() & F.col("_in_directory").isNull()).alias("_orphans"),
        F.count_if(staged & token.isNotNull() & ~token.isin(*ACCEPTED_AVAILABILITY)).alias("_tokens"),
    )
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("_newest")
    stale = F.when(F.col("_newest").isNull() | (age > F.lit(error_hours * 3600 * 1_000_000)), 1).otherwise(0)
    return stats.select(
        F.inline(
            _rows(
                ("stg_product_offers.source_url", "not_null", F.col("_url")),
                ("stg_product_offers.crawl_id", "not_null", F.col("_crawl")),
                ("stg_product_offers.currency", "not_null", F.col("_currency")),
                ("stg_product_offers.price", "not_null", F.col("_price")),
                ("freshness", "freshness", stale),
                ("seller_in_directory", "relationship", F.col("_orphans")),
                ("availability_values", "accepted_values", F.col("_tokens")),
            )
        )
    )


def mart_checks(positions: DataFrame, availability: DataFrame, assortment: DataFrame) -> DataFrame:
    """Not-null and key checks on the three marts (one small aggregate each)."""
    keys = F.struct(*[F.col(c) for c in marts.PRICE_KEYS])
    pp = positions.agg(
        F.count_if(F.col("product_key").isNull()).alias("_key"),
        F.count_if(F.col("observed_offer_count").isNull()).alias("_count"),
        (F.count(F.lit(1)) - F.count_distinct(keys)).alias("_dupes"),
    ).select(F.inline(_rows(
        ("mart_price_position.product_key", "not_null", F.col("_key")),
        ("mart_price_position.observed_offer_count", "not_null", F.col("_count")),
        ("price_position_key", "unique", F.col("_dupes")),
    )))
    ar = availability.agg(
        F.count_if(F.col("product_key").isNull()).alias("_key"),
        F.count_if(F.col("availability_rate").isNull()).alias("_rate"),
    ).select(F.inline(_rows(
        ("mart_availability_risk.product_key", "not_null", F.col("_key")),
        ("mart_availability_risk.availability_rate", "not_null", F.col("_rate")),
    )))
    ba = assortment.agg(F.count_if(F.col("brand_name").isNull()).alias("_brand")).select(
        F.inline(_rows(("mart_assortment_gap.brand_name", "not_null", F.col("_brand"))))
    )
    return pp.unionByName(ar).unionByName(ba)


def quality_verdict(checks: DataFrame) -> DataFrame:
    """Checks with ``passed``, plus the 'quality_passed' verdict row (failures = failed checks)."""
    checks = checks.withColumn("passed", F.col("failures") == 0)
    verdict = checks.agg(
        F.lit("quality_passed").alias("check_name"),
        F.lit("verdict").alias("check_kind"),
        F.count_if(~F.col("passed")).cast("long").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)
    return checks.unionByName(verdict)
