"""Streams equal their batch definitions; restarts and replayed batches add nothing.

All offers, pages, manifests and events here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from offerlens.streaming import events, merge

T0 = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)


def offer(i, crawl, day, price, currency="USD", name="P", seller="S", gtin="G"):
    return (f"https://a.example/p/{i}", crawl, T0 + dt.timedelta(days=day), name, "B", "K", gtin, price,
            currency, "https://schema.org/InStock" if i % 2 else None, seller)


def land(df, path, crawl):
    df.filter(F.col("crawl_id") == crawl).coalesce(1).write.mode("overwrite").parquet(f"{path}/{crawl}")


def event_row(eid, export, row_no, added, goldstein, n=16):
    fields = [str(eid), added[:8], "ACME", "", "", "", "", "", "", goldstein, "1", "1", "0", "US", added, "u"]
    return (export, row_no, fields[:n])


def test_risk_stream_counts_each_event_once(spark, tmp_path):
    rows = [event_row(1, "20260202100000.export.CSV.zip", 0, "20260202100100", "-7.0"),
            event_row(2, "20260202100000.export.CSV.zip", 1, "20260202101400", "-9.5"),
            event_row(3, "20260202100000.export.CSV.zip", 2, "20260202101500", "-2.0"),
            event_row(4, "20260202100000.export.CSV.zip", 3, "2026020210", "-8.0"),
            event_row(5, "20260202100000.export.CSV.zip", 4, "20260202101600", "-8.0", n=12),
            event_row(1, "20260202101500.export.CSV.zip", 0, "20260202100100", "-7.0"),
            event_row(6, "20260202101500.export.CSV.zip", 1, "20260201235900", "-6.0")]
    df = spark.createDataFrame(rows, events.EVENT_SCHEMA)
    w = str(tmp_path)
    for name in ("20260202100000", "20260202101500"):
        df.filter(F.col("export_file").startswith(name)).coalesce(1).write.parquet(f"{w}/in/{name}")
        events.risk_event_stream(spark, f"{w}/in", f"{w}/out", f"{w}/ck", file_pattern="*.parquet")
    got = {(r.window_start.strftime("%d %H:%M"), r.elevated_event_count) for r in events.risk_windows(spark, f"{w}/out").collect()}
    assert got == {("02 10:00", 2), ("01 23:45", 1)}


def test_event_feed_ingests_each_file_once(spark, tmp_path):
    ev = spark.createDataFrame([("1.export.CSV.zip", 0, ["a"]), ("1.export.CSV.zip", 1, ["b"]),
                                ("2.export.CSV.zip", 0, ["c"]), ("3.export.CSV.zip", 0, ["d"])], events.EVENT_SCHEMA)
    m = [(1, T0, "1 m1 http://f.example/1.export.CSV.zip"), (2, T0, "1 m1 http://f.example/1.export.CSV.zip"),
         (3, T0, "2 m2 http://f.example/2.mentions.CSV.zip"), (4, T0, "9 m9 http://f.example/2.export.CSV.zip")]
    manifests = spark.createDataFrame(m, events.MANIFEST_SCHEMA)
    w = str(tmp_path)
    for fid in (1, 2, 3):
        manifests.filter(F.col("fetch_id") == fid).coalesce(1).write.parquet(f"{w}/in/{fid}")
    events.event_feed_ingest(spark, f"{w}/in", ev, f"{w}/feed", f"{w}/ck", file_pattern="*.parquet")
    manifests.filter(F.col("fetch_id") == 4).coalesce(1).write.parquet(f"{w}/in/4")
    events.event_feed_ingest(spark, f"{w}/in", ev, f"{w}/feed", f"{w}/ck", file_pattern="*.parquet")
    events.event_feed_ingest(spark, f"{w}/in", ev, f"{w}/feed", f"{w}/ck", file_pattern="*.parquet")
    got = sorted((r.export_file, r.row_no) for r in events.ingested_events(spark, f"{w}/feed").collect())
    assert got == [("1.export.CSV.zip", 0), ("1.export.CSV.zip", 1), ("2.export.CSV.zip", 0)]
    assert spark.read.parquet(f"{w}/feed/failed_fetches").count() == 1
    assert spark.read.parquet(f"{w}/feed/ledger").count() == 2


def test_late_export_is_ingested_by_a_later_batch(spark, tmp_path):
    line = "1 m{0} http://f.example/{0}.export.CSV.zip"
    first, second = (spark.createDataFrame([(i, T0, line.format(i))], events.MANIFEST_SCHEMA) for i in (1, 2))
    late = spark.createDataFrame([("1.export.CSV.zip", 0, ["a"])], events.EVENT_SCHEMA)
    events.ingest_manifest_batch(first, 0, late.limit(0), str(tmp_path))
    assert events.ingested_events(spark, str(tmp_path)).count() == 0
    for batch in (1, 2):
        events.ingest_manifest_batch(second, batch, late, str(tmp_path))
    assert [r.export_file for r in events.ingested_events(spark, str(tmp_path)).collect()] == ["1.export.CSV.zip"]


def test_merge_splits_a_large_day_among_tasks(spark, tmp_path):
    same_day = spark.range(40_000).select(
        F.concat(F.lit("https://a.example/p/"), "id").alias("source_url"), F.lit("C1").alias("crawl_id"), F.lit(T0).alias("observed_at"),
        F.lit("P").alias("name"), F.lit("B").alias("brand"), F.lit("K").alias("sku"), F.lit("G").alias("gtin"), F.lit(1.0).alias("price"),
        F.lit("USD").alias("currency"), F.lit(None).cast("string").alias("availability"), F.sha2(F.col("id").cast("string"), 256).alias("seller"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        merge.merge_increment(same_day, 0, f"{tmp_path}/store", f"{tmp_path}/mart")
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "store").rglob("*.parquet"))) > 1
    assert [r.observed_offer_count for r in merge.read_mart(spark, f"{tmp_path}/mart").collect()] == [40_000]
