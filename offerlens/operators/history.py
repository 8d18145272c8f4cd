"""Prices and stock over time: durable offer periods, like-for-like price changes and what
happened around news events.

Everything that grows with the offers is aggregated by day or week first. Windows and joins over
time then see one row per period, so a product or seller with a large share of all offers does not
become one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.columns import ends_in_stock, strip_unicode, utc_date, utc_week_start_date
from offerlens.functions.joins import bounded_broadcast
from offerlens.operators.curate import availability_token, category_lookup, resolve_product_ids
from offerlens.operators.quality import validate_offers
from offerlens.operators.risk import alias_lookup

SERIES = ["product_id", "seller", "currency"]


def valid_resolved_offers(offers: DataFrame) -> DataFrame:
    """Valid offers with the product identity that all offers together give them."""
    return resolve_product_ids(validate_offers(offers)).filter("is_valid")


# ---------------------------------------------------------------- periods of equal price and stock

def _joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (valid_from, last_observed_at, state, observation_count) with neighbours of equal state joined."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = periods.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_time))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("last_observed_at").alias("last_observed_at"),
        F.min("state").alias("state"),
        F.sum("observation_count").alias("observation_count"),
    ).drop("_run")


def offer_history(offers: DataFrame) -> DataFrame:
    """One row per product, seller, currency and period in which price and availability stayed the same.

    ``offers`` are valid and resolved. At each moment the lowest price counts, with the smallest
    availability of that price. Periods leave no gaps: each ends where the next one starts, the
    latest is open. The result depends on the set of observations alone, not on their order or
    repetition. Periods are found within each day first and then joined across days.
    """
    seller = F.lower(strip_unicode("seller"))
    token = availability_token("availability")
    observed = offers.filter(F.col("product_id").isNotNull() & (seller != "")).select(
        "product_id", seller.alias("seller"), "currency", "observed_at", utc_date("observed_at").alias("_day"),
        F.struct("price", token.isNull().alias("unknown"), token.alias("availability")).alias("state"),
    )
    moments = (
        observed.repartition(*SERIES, "_day")
        .groupBy(*SERIES, "_day", "observed_at")
        .agg(F.min("state").alias("state"))
        .select(*SERIES, "_day", F.col("observed_at").alias("valid_from"), F.col("observed_at").alias("last_observed_at"), "state", F.lit(1).cast("long").alias("observation_count"))
    )
    periods = _joined_periods(_joined_periods(moments, [*SERIES, "_day"]).drop("_day"), SERIES)
    following = F.lead("valid_from").over(Window.partitionBy(*SERIES).orderBy("valid_from"))
    return periods.select(
        *SERIES, "valid_from", following.alias("valid_to"), "last_observed_at",
        F.col("state.price").alias("price"), F.col("state.availability").alias("availability"), "observation_count",
    )


# ---------------------------------------------------------------- like-for-like prices

def like_for_like_price_change(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly price ratio per market and category over series present in both weeks.

    ``facts`` are enriched, resolved offers. A series is a merchant's product in one currency; its
    weekly price is a median. ``price_ratio`` is the geometric mean of price over last week's
    price, so a series that appears or disappears moves ``coverage_share`` only.
    """
    series = ["market", "merchant_id", "product_id", "currency"]
    price = F.col("price").cast("double")
    usable = facts.filter(
        F.col("is_valid") & F.col("merchant_id").isNotNull() & F.col("product_id").isNotNull() & (price > 0) & (price < float("inf"))
    )
    weekly = usable.groupBy(*series, utc_week_start_date("observed_at").alias("observation_week")).agg(F.median(price).alias("price"))
    # A series has one row a week here.
    in_time = Window.partitionBy(*series).orderBy("observation_week")
    week_before = F.lag("observation_week").over(in_time) == F.date_sub("observation_week", 7)
    compared = weekly.withColumn("_ratio", F.when(week_before, F.col("price") / F.lag("price").over(in_time)))
    gtin = F.when(F.col("product_id").startswith("gtin:"), F.substring("product_id", 6, 1 << 20))
    with_category = compared.withColumn("_gtin_key", gtin).join(
        bounded_broadcast(category_lookup(catalog), bound_by=catalog), "_gtin_key", "left"
    )
    return (
        with_category.groupBy("market", "category", "observation_week")
        .agg(F.count(F.lit(1)).alias("series_count"), F.count("_ratio").alias("matched_count"), F.exp(F.avg(F.ln("_ratio"))).alias("price_ratio"))
        .select("market", "category", "observation_week", "series_count", "matched_count", (F.col("matched_count") / F.col("series_count")).alias("coverage_share"), "price_ratio")
    )


# ---------------------------------------------------------------- before and after events

def event_market_impact(
    offers: DataFrame, facts: DataFrame, org_aliases: DataFrame, threshold: float = 5.0, window_days: int = 3
) -> DataFrame:
    """Stock-outs and prices of an organization's offers before and after days with elevated events.

    ``offers`` are valid, resolved and priced in US dollars (price_usd); ``facts`` are risk event
    facts. Offers are counted per organization and day, prices per product, day and value, before
    the days around each event pick them up: windows that overlap multiply daily counts only.
    """
    orgs = alias_lookup(org_aliases).select("alias", "organization_id").distinct()
    owned = offers.withColumn("alias", F.upper(strip_unicode("brand"))).join(bounded_broadcast(orgs, bound_by=org_aliases), "alias")
    owned = owned.withColumn("day", utc_date("observed_at"))
    known = F.col("availability") != ""
    stock = owned.groupBy("organization_id", "day").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(known).alias("known"), F.count_if(known & ~ends_in_stock("availability")).alias("missing")
    )
    prices = (
        owned.filter(F.col("product_id").isNotNull() & F.col("price_usd").isNotNull())
        .groupBy("organization_id", "day", "product_id", "price_usd")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    elevated = facts.filter((-F.col("goldstein") > threshold) & F.col("date_added").isNotNull())
    events = elevated.groupBy("organization_id", utc_date("date_added").alias("event_day")).agg(
        F.count_distinct("event_id").alias("elevated_event_count")
    )
    around = events.withColumn("offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))).select(
        "organization_id", "event_day", "elevated_event_count", F.date_add("event_day", F.col("offset")).alias("day"), (F.col("offset") >= 0).alias("after")
    )

    def total(column: str, after: bool):
        return F.sum(F.when(F.col("after") == after, F.col(column)).otherwise(0))

    def rate(after: bool):
        return F.try_divide(total("missing", after).cast("double"), total("known", after).cast("double"))

    keys = ["organization_id", "event_day"]
    rates = (
        around.join(stock, ["organization_id", "day"])
        .groupBy(*keys, "elevated_event_count")
        .agg(rate(False).alias("stockout_rate_before"), rate(True).alias("stockout_rate_after"), total("offers", False).alias("_before"), total("offers", True).alias("_after"))
        .filter("_before > 0 AND _after > 0")
    )

    def median(after: bool):
        return F.percentile(F.when(F.col("after") == after, F.col("price_usd")), 0.5, F.col("times"))

    ratios = (
        around.join(prices, ["organization_id", "day"])
        .groupBy(*keys, "product_id")
        .agg(median(False).alias("before"), median(True).alias("after"))
        .filter(F.col("before") != 0)
        .groupBy(*keys)
        .agg(F.median(F.col("after") / F.col("before")).alias("price_ratio"))
    )
    return rates.join(ratios, keys, "left").select(*keys, "elevated_event_count", "stockout_rate_before", "stockout_rate_after", "price_ratio")
