"""Source discovery: per source, a crawl's successful captures for a URL pattern, or the
feed's latest announced event export, stored as a manifest of success or failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import sinks
from offerlens.plans.archives import DEFAULT_COLLECTION, DEFAULT_URL_PATTERN
from offerlens.session import new_workspace
from offerlens.sources import archives, events
from offerlens.sources.tables import Tables


# Captures that one manifest lists, about; a longer result is spread over several manifests.
CAPTURES_PER_MANIFEST = 10_000


def discovery_manifest(captures: DataFrame, manifests: DataFrame, url_pattern: str, collection: str) -> DataFrame:
    """Manifests that together list every successful capture matching ``url_pattern``.

    A crawl lookup that finds nothing failed with 'no_captures'. The feed side, the same in each
    manifest, keeps the export of the latest fetched manifest that announces one.
    """
    selected = archives.matching_captures(captures, url_pattern, collection)
    parts = selected.agg(F.ceil(F.count(F.lit(1)) / CAPTURES_PER_MANIFEST).alias("parts"))
    parts = parts.select(F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)).alias("part"), "parts")
    key = F.xxhash64("url", "timestamp", "filename", "offset")
    listed = selected.crossJoin(F.broadcast(parts.where("part = 0").select("parts")))
    listed = listed.groupBy(F.pmod(key, F.greatest("parts", F.lit(1))).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(*archives.CAPTURE_COLUMNS))).alias("captures")
    )
    # A single manifest may list nothing; of several, those without captures are left out.
    listed = parts.join(listed, "part", "left").where("parts <= 1 or captures is not null")
    crawl = listed.withColumn("captures", F.coalesce("captures", F.array())).select(
        F.struct(
            F.when(F.size("captures") > 0, "success").otherwise("failed").alias("status"),
            F.lit(collection).alias("collection"),
            F.lit(url_pattern).alias("query"),
            F.col("captures"),
            F.when(F.size("captures") == 0, "no_captures").alias("error"),
        ).alias("common_crawl")
    )
    exports = events.select_event_exports(manifests)
    latest = exports.filter(F.col("export_url").isNotNull()).agg(
        F.max_by("export_url", F.struct("fetched_at", "fetch_id")).alias("url")
    )
    feed = latest.select(
        F.struct(
            F.when(F.col("url").isNotNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
            F.col("url").alias("latest_event_url"),
            F.when(F.col("url").isNull(), F.lit("no_event_export")).alias("error"),
        ).alias("gdelt")
    )
    return crawl.crossJoin(feed).select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("generated_at"),
        "common_crawl",
        "gdelt",
    )


def flatten_manifest(manifest: DataFrame) -> DataFrame:
    """Scalar rows of the manifests: status, query or URL, result count, results, error."""
    crawl = manifest.select(
        "generated_at",
        F.lit("common_crawl").alias("source"),
        F.col("common_crawl.status").alias("status"),
        F.col("common_crawl.query").alias("detail"),
        F.size("common_crawl.captures").cast("long").alias("result_count"),
        F.array_join(F.transform("common_crawl.captures", lambda c: c["url"]), " ").alias("results"),
        F.col("common_crawl.error").alias("error"),
    )
    feed = manifest.select(
        "generated_at",
        F.lit("gdelt").alias("source"),
        F.col("gdelt.status").alias("status"),
        F.lit(None).cast("string").alias("detail"),
        F.when(F.col("gdelt.latest_event_url").isNotNull(), 1).otherwise(0).cast("long").alias("result_count"),
        F.col("gdelt.latest_event_url").alias("results"),
        F.col("gdelt.error").alias("error"),
    )
    return crawl.unionByName(feed.distinct())


def source_discovery_job(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    url_pattern: str = DEFAULT_URL_PATTERN,
    collection: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Discover both sources, store the manifests as JSON and return them flattened."""
    t = Tables(spark, tables_dir)
    captures = archives.parse_capture_index(t.capture_index)
    manifest = discovery_manifest(captures, t.feed_manifests, url_pattern, collection)
    target = target or new_workspace(spark, "discovery")
    stored = sinks.publish_table(manifest, f"{target}/manifest_table")
    sinks.write_json(stored, f"{target}/manifests")
    return flatten_manifest(stored)
