"""Market marts over staged or clean offers.

Group keys follow the offer data model: ``product_key = coalesce(gtin, sku, name)`` and a
UTC day or week. Medians are computed with grouped aggregates (partial aggregation, so a hot
product is combined map-side), and per-row figures that need the group median join the
one-row-per-group aggregate back instead of running a window over a possibly hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.columns import (
    ends_in_stock,
    in_stock_flag,
    product_key,
    seconds_between,
    utc_date,
    utc_day_start,
    utc_week_start,
)

PRICE_KEYS = ["product_key", "currency", "observation_date"]


def _staged_keys(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {
            "product_key": product_key("gtin", "sku", "product_name"),
            "observation_date": utc_day_start("observed_at"),
        }
    )


def price_position(staged: DataFrame) -> DataFrame:
    """Per product_key, currency and UTC day: counts, price range, interpolated median and
    the mean of price / median (NULL when the median is 0).

    mean(price / median) = (sum(price) / count) / median because the median is constant in
    the group, so one aggregate suffices.
    """
    price = F.col("price").cast("double")
    agg = _staged_keys(staged).groupBy(*PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("observed_offer_count"),
        F.count_distinct("seller").alias("observed_seller_count"),
        F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"),
        F.median(price).alias("median_price"),
        F.sum(price).alias("_price_sum"),
    )
    index = F.when(
        F.col("median_price") != 0,
        F.col("_price_sum") / F.col("observed_offer_count") / F.col("median_price"),
    )
    return agg.withColumn("average_price_index", index).drop("_price_sum")


def offer_price_index(staged: DataFrame, count_sellers: bool = False) -> DataFrame:
    """Each staged offer with its group's interpolated median and price / median.

    With ``count_sellers`` it also has the group's number of distinct sellers (group_seller_count).

    The median is a grouped aggregate joined back on the group key (null-safe), which AQE
    can split for a hot key, instead of a window over the whole group.
    """
    keyed = _staged_keys(staged)
    sellers = [F.count_distinct("seller").alias("group_seller_count")] if count_sellers else []
    medians = keyed.groupBy(*PRICE_KEYS).agg(
        F.median(F.col("price").cast("double")).alias("market_median_price"), *sellers
    )
    m = medians.alias("m")
    k = keyed.alias("k")
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"m.{c}")) for c in PRICE_KEYS]
    joined = k.join(m, cond, "inner")
    return joined.select(
        *[F.col(f"k.{c}") for c in keyed.columns],
        F.col("m.market_median_price"),
        F.when(
            F.col("m.market_median_price") != 0,
            F.col("k.price").cast("double") / F.col("m.market_median_price"),
        ).alias("price_index"),
        *([F.col("m.group_seller_count")] if count_sellers else []),
    )


def availability_risk(staged: DataFrame) -> DataFrame:
    """Per product_key and UTC day over rows with known availability (across currencies)."""
    return (
        _staged_keys(staged)
        .filter(F.col("availability").isNotNull())
        .groupBy("product_key", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("known_status_count"),
            (F.sum(in_stock_flag("availability")) / F.count(F.lit(1))).alias("availability_rate"),
            F.count_distinct("seller").alias("observed_seller_count"),
        )
    )


def brand_assortment(staged: DataFrame) -> DataFrame:
    """Per brand and Monday-start UTC week: distinct products and sellers observed."""
    return (
        staged.filter(F.col("brand_name").isNotNull())
        .withColumn("observation_week", utc_week_start("observed_at"))
        .groupBy("brand_name", "observation_week")
        .agg(
            F.count_distinct(product_key("gtin", "sku", "product_name")).alias(
                "observed_product_count"
            ),
            F.count_distinct("seller").alias("observed_seller_count"),
        )
    )


def market_daily(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Gold daily aggregate per product_key (as stored), currency and UTC date, with an
    approximate median (percentile_approx) and availability over all rows."""
    return (
        clean.withColumns(
            {"product_key": product_key("gtin", "sku", "name"), "observation_date": utc_date("observed_at")}
        )
        .groupBy(*PRICE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("offer_count"),
            F.count_distinct("seller").alias("seller_count"),
            F.min("price").alias("minimum_price"),
            F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
            F.max("price").alias("maximum_price"),
            (F.sum(in_stock_flag("availability")) / F.count(F.lit(1))).alias("availability_rate"),
        )
    )


def _non_empty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def overview_kpis(offers: DataFrame) -> DataFrame:
    """Dashboard headline figures over all candidate rows, as one row."""
    product = F.coalesce(_non_empty("gtin"), _non_empty("sku"))
    known = F.col("availability").isNotNull() & (F.col("availability") != "")
    stats = offers.agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.count_distinct(product).alias("product_count"),
        F.count_distinct(_non_empty("brand")).alias("brand_count"),
        F.count_distinct(_non_empty("seller")).alias("seller_count"),
        F.count_distinct("currency").alias("_currencies"),
        F.min("currency").alias("_any_currency"),
        F.count_if(known & ends_in_stock("availability")).alias("in_stock"),
        F.count_if(known).alias("_known"),
        F.max("price").alias("_max_price"),
        F.min("price").alias("_min_price"),
    )
    return stats.select(
        "offer_count",
        "product_count",
        "brand_count",
        "seller_count",
        F.when(F.col("_currencies") == 1, F.col("_any_currency")).alias("currency"),
        "in_stock",
        (F.col("_known") - F.col("in_stock")).alias("out_of_stock"),
        F.when(
            F.col("_known") > 0, F.bround(F.lit(100.0) * F.col("in_stock") / F.col("_known"), 0)
        ).cast("long").alias("availability_rate"),
        F.round(F.col("_max_price") - F.col("_min_price"), 2).cast("double").alias("price_spread"),
    )


def offer_comparison(offers: DataFrame) -> DataFrame:
    """Label each priced offer PREMIUM (overall maximum), VALUE (minimum) or MARKET.

    The overall extremes are a one-row global aggregate cross-joined as a broadcast, which
    keeps the per-row labelling fully parallel (no single-partition window).
    """
    priced = offers.filter(F.col("price").isNotNull())
    bounds = priced.agg(F.max("price").alias("_max"), F.min("price").alias("_min"))
    # A global aggregate has exactly one row, so this broadcast is bounded by construction.
    labelled = priced.crossJoin(F.broadcast(bounds))
    position = (
        F.when(F.col("price") == F.col("_max"), F.lit("PREMIUM"))
        .when(F.col("price") == F.col("_min"), F.lit("VALUE"))
        .otherwise(F.lit("MARKET"))
    )
    status = F.when(ends_in_stock("availability"), F.lit("In stock")).otherwise(F.lit("Out of stock"))
    return labelled.select(
        F.col("name").alias("product"), "seller", "price", status.alias("status"), position.alias("position")
    )


def price_index_trend(positions: DataFrame, points: int = 14) -> DataFrame:
    """Per product_key and currency, the last ``points`` observed days indexed to 100 at the
    first kept day. Runs on the mart (one row per group and day), not on offers."""
    group = ["product_key", "currency"]
    latest_first = Window.partitionBy(*group).orderBy(F.col("observation_date").desc())
    kept = positions.withColumn("_recent", F.row_number().over(latest_first)).filter(
        F.col("_recent") <= points
    )
    oldest_first = Window.partitionBy(*group).orderBy("observation_date")
    ranked = kept.withColumn("point_no", F.row_number().over(oldest_first)).withColumn(
        "_base", F.first("median_price").over(oldest_first)
    )
    return ranked.select(
        *group,
        "observation_date",
        "point_no",
        "median_price",
        F.when(F.col("_base") != 0, F.lit(100.0) * F.col("median_price") / F.col("_base")).alias(
            "index_value"
        ),
    )


def stockout_trend(staged: DataFrame) -> DataFrame:
    """Per product_key and UTC day with known availability: stock-out rate, its change since
    the product's previous observed day, and distinct sellers not in stock that day."""
    known = _staged_keys(staged).filter(F.col("availability").isNotNull())
    not_in_stock = ~ends_in_stock("availability")
    daily = known.groupBy("product_key", "observation_date").agg(
        (F.lit(1.0) - F.sum(in_stock_flag("availability")) / F.count(F.lit(1))).alias("stockout_rate"),
        F.count_distinct(F.when(not_in_stock, F.col("seller"))).alias("affected_seller_count"),
    )
    prev = Window.partitionBy("product_key").orderBy("observation_date")
    return daily.withColumn("previous_stockout_rate", F.lag("stockout_rate").over(prev)).select(
        "product_key",
        "observation_date",
        "stockout_rate",
        "previous_stockout_rate",
        (F.col("stockout_rate") - F.col("previous_stockout_rate")).alias("stockout_change"),
        "affected_seller_count",
    )


def price_outliers(indexed: DataFrame, min_sellers: int = 3, band: float = 0.25) -> DataFrame:
    """Offers whose price index lies outside 1 +/- band, in groups with at least
    ``min_sellers`` distinct sellers.

    ``indexed`` comes from ``offer_price_index`` with seller counts.
    """
    direction = (
        F.when(F.col("price_index") > 1 + band, F.lit("above"))
        .when(F.col("price_index") < 1 - band, F.lit("below"))
    )
    return indexed.filter(F.col("group_seller_count") >= min_sellers).select(
        "source_url",
        "seller",
        "product_key",
        "currency",
        "observation_date",
        "price",
        "market_median_price",
        "price_index",
        "group_seller_count",
        direction.alias("direction"),
    ).filter(F.col("direction").isNotNull())


def not_null_failures(table: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column: model, column_name, failures (NULL rows), passed."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures"))
                    for c in columns
                ]
            )
        )
    )
    return stacked.select(
        F.lit(model).alias("model"), "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def source_freshness(offers: DataFrame, as_of, warn_hours: int = 36, error_hours: int = 72) -> DataFrame:
    """Age of the newest observation against warn and error thresholds, as one row."""
    newest = offers.agg(F.max("observed_at").alias("max_observed_at"))
    age = seconds_between(F.col("max_observed_at"), F.lit(as_of).cast("timestamp"))
    status = (
        F.when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") > error_hours * 3600, F.lit("error"))
        .when(F.col("age_seconds") > warn_hours * 3600, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.withColumn("age_seconds", age).withColumn("status", status)


def usd_price_position(staged_usd: DataFrame) -> DataFrame:
    """Per product_key and UTC date across currencies, on US-dollar prices."""
    return (
        staged_usd.filter(F.col("price_usd").isNotNull())
        .withColumns(
            {
                "product_key": product_key("gtin", "sku", "product_name"),
                "observation_date": utc_date("observed_at"),
            }
        )
        .groupBy("product_key", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("offer_count"),
            F.count_distinct("currency").alias("currency_count"),
            F.min("price_usd").alias("minimum_price_usd"),
            F.max("price_usd").alias("maximum_price_usd"),
            F.median("price_usd").alias("median_price_usd"),
        )
    )



def price_change_alerts(positions: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Product-days whose median price moved by more than ``threshold`` (as a share) since
    the product's previous observed day in the same currency.

    Runs on the price-position mart (one row per product, currency and day), so each window
    partition holds one product's observed days only.
    """
    group = ["product_key", "currency"]
    previous = Window.partitionBy(*group).orderBy("observation_date")
    with_previous = positions.select(
        *group,
        "observation_date",
        "median_price",
        F.lag("observation_date").over(previous).alias("previous_observation_date"),
        F.lag("median_price").over(previous).alias("previous_median_price"),
    )
    change = F.when(
        F.col("previous_median_price") != 0,
        F.col("median_price") / F.col("previous_median_price") - F.lit(1.0),
    )
    return (
        with_previous.withColumn("change_ratio", change)
        .filter(F.abs(F.col("change_ratio")) > threshold)
        .withColumn("direction", F.when(F.col("change_ratio") > 0, F.lit("up")).otherwise(F.lit("down")))
        .select(
            *group,
            "observation_date",
            "previous_observation_date",
            "previous_median_price",
            "median_price",
            "change_ratio",
            "direction",
        )
    )
