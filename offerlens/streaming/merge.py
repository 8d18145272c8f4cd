"""Incremental maintenance of the price-position mart.

Staged offers are kept in a store partitioned by (observation day, key bucket, batch_id);
the mart is partitioned by (observation day, key bucket). Each increment:

1. writes its staged rows to the store under its own batch_id (a replay overwrites them);
2. finds the (day, bucket) partitions that they fall in and, where the mart has these already, its
   groups (product, currency, day);
3. recomputes exactly those groups from the store (partition-pruned read) and writes them with
   the partitions' other mart rows, which are carried over as they are.

Late rows update their own past day, and applying an increment twice leaves the same mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.columns import product_key, utc_date
from offerlens.operators.curate import STAGED_COLUMNS, stage_offers
from offerlens.operators.marts import price_position
from offerlens.sinks import existing_table
from offerlens.streaming.common import file_stream, run_available, table_or_empty, write_batch_partition
from offerlens.streaming.silver import OFFER_SCHEMA

KEY_BUCKETS = 8
MART_COLUMNS = [
    "product_key", "currency", "observation_date", "observed_offer_count", "observed_seller_count",
    "minimum_price", "maximum_price", "median_price", "average_price_index",
]


def _partitioned(staged: DataFrame, buckets: int) -> DataFrame:
    key = product_key("gtin", "sku", "product_name")
    return staged.withColumns(
        {
            "day": utc_date("observed_at"),
            "bucket": F.pmod(F.hash(key, F.col("currency")), F.lit(buckets)),
        }
    )


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows of a (day, bucket) partition together, so that it has few files; large ones are split among tasks."""
    return rows.hint("rebalance", "day", "bucket")


GROUP = ["day", "bucket", "product_key", "currency"]


def _same_group() -> Column:
    """Whether a row belongs to a touched group, whose columns are named touched_..."""
    same = F.col("day") == F.col("touched_day")
    for column in GROUP[1:]:
        same &= F.col(column).eqNullSafe(F.col(f"touched_{column}"))
    return same


def _within(table: DataFrame, partitions: list[tuple]) -> DataFrame:
    """Rows of ``table`` in these (day, bucket) partitions; the files of other days are not read."""
    wanted = F.broadcast(table.sparkSession.createDataFrame(partitions, "day date, bucket int"))
    return table.filter(F.col("day").isin(sorted({day for day, _ in partitions}))).join(wanted, ["day", "bucket"], "left_semi")


def merge_increment(increment: DataFrame, batch_id: int, store: str, mart: str, buckets: int = KEY_BUCKETS) -> None:
    """Apply one increment of raw offers to the store and the mart (idempotent per batch)."""
    spark = increment.sparkSession
    # The touched (day, bucket) pairs are few (days in the increment x buckets); they are
    # collected as the rows are written, and broadcast with that known size.
    seen = Observation()
    staged = _gathered(_partitioned(stage_offers(increment), buckets))
    staged = staged.observe(seen, F.collect_set(F.struct("day", "bucket")).alias("touched"))
    write_batch_partition(staged, store, batch_id, partition_by=["day", "bucket"])
    touched = {tuple(pair) for pair in seen.get["touched"]}
    if not touched:
        return
    current = existing_table(spark, mart)
    merged = set()
    if current is not None:
        days = sorted({day for day, _ in touched})
        merged = touched & {tuple(r) for r in current.filter(F.col("day").isin(days)).select("day", "bucket").distinct().collect()}
    stored = spark.read.parquet(store)
    # A partition that the mart does not have yet is computed whole, without a search for its touched groups.
    rows = _within(stored, list(touched - merged)).select(*STAGED_COLUMNS)
    if merged:
        keyed = _within(stored, list(merged)).withColumn("product_key", product_key("gtin", "sku", "product_name"))
        groups = keyed.filter(F.col("batch_id") == batch_id).select(*(F.col(c).alias(f"touched_{c}") for c in GROUP)).distinct()
        rows = rows.unionByName(keyed.join(groups, _same_group(), "left_semi").select(*STAGED_COLUMNS))
    recomputed = price_position(rows).withColumns(
        {
            "day": utc_date("observation_date"),
            "bucket": F.pmod(F.hash(F.col("product_key"), F.col("currency")), F.lit(buckets)),
        }
    )
    if merged:
        untouched = _within(current, list(merged)).join(groups, _same_group(), "left_anti")
        recomputed = recomputed.unionByName(untouched)
    (
        _gathered(recomputed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "bucket")
        .parquet(mart)
    )


def price_position_merge_stream(
    spark: SparkSession,
    source: str,
    store: str,
    mart: str,
    checkpoint: str,
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Merge every available increment file of ``source`` into the mart, then stop."""
    increments = file_stream(spark, source, OFFER_SCHEMA, fmt, file_pattern, max_files_per_trigger)
    query = (
        increments.writeStream.foreachBatch(lambda df, bid: merge_increment(df, bid, store, mart))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_mart(spark: SparkSession, mart: str) -> DataFrame:
    schema = (
        "product_key string, currency string, observation_date timestamp, observed_offer_count long, "
        "observed_seller_count long, minimum_price decimal(18,4), maximum_price decimal(18,4), "
        "median_price double, average_price_index double, day date, bucket int"
    )
    return table_or_empty(spark, mart, schema).select(*MART_COLUMNS)

