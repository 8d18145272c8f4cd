"""Offer validation, the Silver standardization and data-contract checks.

Two rule sets exist and stay separate:

* ``validate_offers`` applies the local rules to candidates as stored (reasons
  ``missing_source_url``, ``missing_crawl_id``, ``missing_name``, ``missing_price`` or
  ``negative_price``, ``invalid_currency``).
* ``standardize_offers`` applies the Silver rules after trimming and upper-casing the
  currency and casting the price (codes ``missing_source_url``, ``missing_name``,
  ``invalid_price``, ``invalid_currency``).

All rules are row-wise Column expressions, so they run inside whole-stage codegen with no
shuffle and work on streaming DataFrames too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.columns import is_blank, join_reasons

OFFER_COLUMNS = [
    "source_url", "crawl_id", "observed_at", "name", "brand", "sku", "gtin",
    "price", "currency", "availability", "seller",
]

PRICE_DECIMAL = "decimal(18,4)"


def local_rules() -> list[tuple[str, Column]]:
    """(reason, condition) pairs of the local quality rules, in reporting order."""
    currency = F.col("currency")
    currency_ok = (
        (F.char_length(currency) == 3)
        & (F.upper(currency) == currency)
        & (F.lower(currency) != currency)
    )
    price = F.col("price")
    return [
        ("missing_source_url", is_blank("source_url")),
        ("missing_crawl_id", is_blank("crawl_id")),
        ("missing_name", is_blank("name")),
        ("missing_price", price.isNull()),
        ("negative_price", price.isNotNull() & (price < 0)),
        ("invalid_currency", currency.isNull() | ~F.coalesce(currency_ok, F.lit(False))),
    ]


def validate_offers(
    candidates: DataFrame, extra_rules: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """Add ``reject_reasons`` (comma-joined, '' if none) and ``is_valid`` to every row.

    ``extra_rules`` lets callers append their own (reason, condition) pairs.
    """
    reasons = join_reasons(*local_rules(), *extra_rules)
    return candidates.withColumn("reject_reasons", reasons).withColumn(
        "is_valid", F.col("reject_reasons") == ""
    )


def valid_offers(candidates: DataFrame) -> DataFrame:
    """Rows that pass the local rules, unchanged."""
    return validate_offers(candidates).filter("is_valid").drop("reject_reasons", "is_valid")


def split_quality(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route each row to exactly one of (valid, rejected); only rejected rows carry reasons.

    Both sides derive from one projection, so a caller that writes both should persist or
    checkpoint ``candidates`` first to avoid computing the input twice.
    """
    validated = validate_offers(candidates)
    valid = validated.filter("is_valid").drop("reject_reasons", "is_valid")
    rejected = validated.filter(~F.col("is_valid")).drop("is_valid")
    return valid, rejected


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Occurrences of each reason among validated rows; a row counts once per reason."""
    reasons = validated.filter(F.col("reject_reasons") != "").select(
        F.explode(F.split("reject_reasons", ",")).alias("reason")
    )
    return (
        reasons.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("reason_count"))
        .orderBy("reason")
    )


def silver_rules() -> list[tuple[str, Column]]:
    """(code, condition) pairs of the Silver rules, evaluated on standardized columns."""
    price = F.col("price")
    return [
        ("missing_source_url", F.col("source_url").isNull()),
        ("missing_name", F.col("name").isNull()),
        ("invalid_price", price.isNull() | (price < 0)),
        # Java's '$' also matches before one final line break, which the rule tolerates.
        ("invalid_currency", ~F.col("currency").rlike("^[A-Z]{3}$")),
    ]


def standardize_offers(candidates: DataFrame) -> DataFrame:
    """Silver standardization: trimmed upper-case currency, DECIMAL(18,4) price, and
    ``quality_errors`` (comma-joined, '' if none) with ``is_clean``."""
    standardized = candidates.withColumns(
        {
            # trim() removes U+0020 only, as the Silver contract requires.
            "currency": F.upper(F.trim(F.col("currency"))),
            "price": F.col("price").try_cast(PRICE_DECIMAL),
        }
    )
    return standardized.withColumn("quality_errors", join_reasons(*silver_rules())).withColumn(
        "is_clean", F.col("quality_errors") == ""
    )


# '\z' so that a trailing line break does not pass.
_URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:\S*\z"
_CURRENCY_PATTERN = r"^[A-Z]{3}$"


def contract_violations(offers: DataFrame) -> DataFrame:
    """One row per offer, field and broken rule of the published offer data contract."""
    c = F.col
    checks = [
        ("source_url", "required", c("source_url").isNull()),
        ("crawl_id", "required", c("crawl_id").isNull()),
        ("observed_at", "required", c("observed_at").isNull()),
        ("name", "required", c("name").isNull()),
        ("currency", "required", c("currency").isNull()),
        ("source_url", "format", c("source_url").isNotNull() & ~c("source_url").rlike(_URI_PATTERN)),
        ("crawl_id", "min_length", c("crawl_id") == ""),
        ("name", "min_length", c("name") == ""),
        ("price", "minimum", c("price") < 0),
        # '\z' so that a trailing line break does not pass.
        ("currency", "pattern", c("currency").isNotNull() & ~c("currency").rlike(r"^[A-Z]{3}\z")),
    ]
    broken = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))
                for field, rule, cond in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        offers.select("source_url", "crawl_id", "observed_at", "seller", broken.alias("v"))
        .filter(F.size("v") > 0)
        .select("source_url", "crawl_id", "observed_at", "seller", F.inline("v"))
    )


def run_metrics(pages: DataFrame, validated: DataFrame) -> DataFrame:
    """One row of run metrics for pages and their validated offer candidates.

    Each part is a global aggregate (partial aggregation on every partition, one row out),
    and the one-row results are cross-joined.
    """
    page_stats = pages.agg(
        F.count(F.lit(1)).alias("source_pages"),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("source_bytes"),
    )
    valid = F.col("is_valid")
    offer_stats = validated.agg(
        F.count(F.lit(1)).alias("product_offer_rows"),
        F.count_if(valid).alias("valid_offer_rows"),
        F.count_if(~valid).alias("rejected_offer_rows"),
        F.count_distinct(F.when(valid, F.col("brand"))).alias("distinct_brands"),
        F.array_join(F.sort_array(F.collect_set(F.when(valid, F.col("currency")))), ",").alias("currencies"),
    )
    reasons = reject_reason_counts(validated).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("reason", "reason_count"))),
                lambda r: F.concat(r["reason"], F.lit("="), r["reason_count"].cast("string")),
            ),
            ",",
        ).alias("reject_reasons")
    )
    rate = F.when(
        F.col("product_offer_rows") > 0,
        F.bround(F.col("valid_offer_rows") / F.col("product_offer_rows"), 4),
    ).otherwise(F.lit(0.0))
    return (
        page_stats.crossJoin(offer_stats)
        .crossJoin(reasons)
        .select(
            "source_pages",
            "source_bytes",
            "product_offer_rows",
            "valid_offer_rows",
            "rejected_offer_rows",
            F.coalesce("reject_reasons", F.lit("")).alias("reject_reasons"),
            rate.cast("double").alias("valid_offer_rate"),
            "distinct_brands",
            "currencies",
        )
    )
