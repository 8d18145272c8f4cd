"""Contiguous shards of nearly equal byte size.

Documents are ordered by id and spread over range partitions. Each partition's total size and
row count, added up over the partitions before it, turn local running sums into global ones;
the shards are cut where the global sum passes equal targets. Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.session import ensure_context_checkpoint_dir
from offerlens.sources.tables import read_table


def balanced_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus one. A document belongs to the shard in which the
    middle of its bytes falls, so shards differ from the equal target by less than the longest
    document. ``slot`` numbers a shard's documents from 0. A NULL text has size 1 and the CRC
    of an empty text; NULL ids come first; repeated rows are placed next to each other. An empty
    table gives no rows. Other columns are ignored.
    """
    ensure_context_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        # Splits even a doc_id that very many rows carry; equal rows may swap places freely.
        F.monotonically_increasing_id().alias("tie"),
    )
    order = ["doc_id", "size", "text_crc32", "tie"]
    # Stored once, so both passes see the same partitions.
    placed = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
    )
    whole = totals.agg(F.sum("bytes").alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*order)
    middle = F.col("first_byte") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cut = (
        placed.join(F.broadcast(starts), "part")
        .join(F.broadcast(whole))
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("first_row") + F.row_number().over(inside) - 1)
    )
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen byte-balanced shards of the ``documents`` table."""
    return balanced_shards(read_table(spark, tables_dir, "documents"))
