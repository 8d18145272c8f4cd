"""Event feed streams: manifest-driven export ingestion and windowed risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.columns import parse_utc_digits
from offerlens.operators.risk import DATE_ADDED, EVENT_FIELD_COUNT, EVENT_ID, GOLDSTEIN
from offerlens.sources.events import select_event_exports
from offerlens.streaming.common import file_stream, run_available, table_or_empty, write_batch_partition

MANIFEST_SCHEMA = "fetch_id long, fetched_at timestamp, body string"
EVENT_SCHEMA = "export_file string, row_no long, fields array<string>"
LEDGER_SCHEMA = "file_name string, checksum string, fetch_id long, status string, records_read long, batch_id long"


def _files_to_ingest(exports: DataFrame, earlier: DataFrame) -> DataFrame:
    """(export_file, checksum, fetch_id): listed and waiting files that no earlier batch ingested."""
    waiting = earlier.filter(F.col("status") == "waiting").select("export_file", "checksum", "fetch_id")
    return (
        exports.filter(F.col("export_file").isNotNull())
        .select("export_file", F.col("md5").alias("checksum"), "fetch_id")
        .unionByName(waiting)
        .groupBy("export_file")
        .agg(F.min_by("checksum", "fetch_id").alias("checksum"), F.min("fetch_id").alias("fetch_id"))
        .join(earlier.filter(F.col("status") == "succeeded").select("export_file"), "export_file", "left_anti")
    )


def ingest_manifest_batch(
    manifests: DataFrame, batch_id: int, event_rows: DataFrame, target: str
) -> None:
    """One micro-batch of manifests: record fetches that list no export as failed, and
    ingest the rows of every listed export file not ingested by an earlier batch, recording
    each ingestion (file name, checksum, rows) in the processing ledger. A listed export whose
    rows have not arrived is recorded as waiting; every later batch looks for it again."""
    spark = manifests.sparkSession
    exports = select_event_exports(manifests).persist()
    earlier = table_or_empty(spark, f"{target}/ledger", LEDGER_SCHEMA).filter(F.col("batch_id") < batch_id)
    new_files = _files_to_ingest(exports, earlier.withColumnRenamed("file_name", "export_file")).persist()
    try:
        failed = exports.filter(F.col("error").isNotNull()).select("fetch_id", "fetched_at", "error")
        write_batch_partition(failed, f"{target}/failed_fetches", batch_id)
        # Lets the scan skip the events of files that come before or after the new ones.
        first, last = new_files.agg(F.min("export_file"), F.max("export_file")).first()
        rows = event_rows.filter(F.col("export_file").between(F.lit(first), F.lit(last)))
        rows = rows.join(new_files.select("export_file"), "export_file", "left_semi")
        write_batch_partition(rows, f"{target}/events", batch_id)
        read_back = table_or_empty(spark, f"{target}/events", EVENT_SCHEMA + ", batch_id long").filter(
            F.col("batch_id") == batch_id
        )
        counts = read_back.groupBy("export_file").agg(F.count(F.lit(1)).alias("records_read"))
        ledger = new_files.join(counts, "export_file", "left").select(
            F.col("export_file").alias("file_name"),
            "checksum",
            "fetch_id",
            F.when(F.col("records_read") > 0, "succeeded").otherwise("waiting").alias("status"),
            F.coalesce("records_read", F.lit(0)).cast("long").alias("records_read"),
        )
        write_batch_partition(ledger, f"{target}/ledger", batch_id)
    finally:
        new_files.unpersist()
        exports.unpersist()


def event_feed_ingest(
    spark: SparkSession,
    manifest_source: str,
    event_rows: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Poll manifests as a stream and ingest each listed export file exactly once."""
    manifests = file_stream(spark, manifest_source, MANIFEST_SCHEMA, fmt, file_pattern, max_files_per_trigger)
    query = (
        manifests.writeStream.foreachBatch(lambda df, bid: ingest_manifest_batch(df, bid, event_rows, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def ingested_events(spark: SparkSession, target: str) -> DataFrame:
    return table_or_empty(spark, f"{target}/events", EVENT_SCHEMA + ", batch_id long").select(
        "export_file", "row_no", "fields"
    )


# ---------------------------------------------------------------- risk alerts

def elevated_windows(events: DataFrame, threshold: float, lateness: str, window: str = "15 minutes") -> DataFrame:
    """Streaming count of distinct elevated events per event-time window.

    Rows need all fields and a valid date added; a republished event id counts once
    (deduplicated within the watermark, so state is bounded by the lateness)."""
    usable = (
        events.filter(F.size("fields") >= EVENT_FIELD_COUNT)
        .withColumn("date_added", parse_utc_digits(F.get(F.col("fields"), DATE_ADDED)))
        .filter(F.col("date_added").isNotNull())
        .withColumn("event_id", F.get(F.col("fields"), EVENT_ID))
        .withColumn("goldstein", F.get(F.col("fields"), GOLDSTEIN).try_cast("double"))
    )
    unique = usable.withWatermark("date_added", lateness).dropDuplicatesWithinWatermark(["event_id"])
    return (
        unique.filter(-F.col("goldstein") > threshold)
        .groupBy(F.window("date_added", window))
        .agg(F.count(F.lit(1)).alias("elevated_event_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "elevated_event_count",
        )
    )


def risk_event_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    threshold: float = 5.0,
    lateness: str = "4 days",
    fmt: str = "parquet",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = 1,
    state_partitions: int | None = None,
) -> None:
    """Run the windowed alert counts over all available event files, then stop.

    Update mode emits each window whenever its count changes, open windows included; every
    micro-batch's updates are logged in their own batch partition, and the current count of
    a window is its latest update (``risk_windows``).

    ``state_partitions`` sizes the state store (the shuffle partitions of the stateful
    steps). It takes effect when the query first starts and is then kept by the checkpoint;
    by default the session's ``spark.sql.shuffle.partitions`` is used.
    """
    events = file_stream(spark, source, EVENT_SCHEMA, fmt, file_pattern, max_files_per_trigger)
    writer = (
        elevated_windows(events, threshold, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch_partition(df, f"{target}/window_updates", bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    run_available(query)


def risk_windows(spark: SparkSession, target: str) -> DataFrame:
    """Current elevated-event count per window: the latest logged update of each window."""
    updates = table_or_empty(
        spark,
        f"{target}/window_updates",
        "window_start timestamp, window_end timestamp, elevated_event_count long, batch_id long",
    )
    return updates.groupBy("window_start", "window_end").agg(
        F.max_by("elevated_event_count", "batch_id").alias("elevated_event_count")
    )
