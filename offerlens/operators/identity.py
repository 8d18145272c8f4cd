"""Product identity clusters: connected components of identifiers that co-occur on offers.

Identifiers are ``gtin:<gtin>`` and ``sku:<brand>|<sku>``. Components are found with
min-label propagation over the distinct identifier edges: each round every identifier
takes the smallest label among itself and its neighbours (a join plus a grouped min,
combined map-side) and then its label's label, until no label changes. Each round's labels are checkpointed to the
session's shared checkpoint folder, which cuts the growing lineage and lets a lost executor
resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.columns import strip_text
from offerlens.functions.joins import DEFAULT_BROADCAST_ROWS
from offerlens.session import stored


def offer_identifiers(offers: DataFrame) -> DataFrame:
    """Each offer's identifiers as an array (0 to 2 entries)."""
    gtin = strip_text("gtin")
    brand = F.lower(strip_text("brand"))
    sku = strip_text("sku")
    gtin_id = F.when(gtin.isNotNull(), F.concat(F.lit("gtin:"), gtin))
    sku_id = F.when(brand.isNotNull() & sku.isNotNull(), F.concat(F.lit("sku:"), brand, F.lit("|"), sku))
    return offers.select(gtin_id.alias("gtin_id"), sku_id.alias("sku_id"))


def connected_labels(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(v, label): the smallest vertex of each vertex's component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (both directions).
    Each round every vertex takes the smallest label among itself and its neighbours (one
    grouped min), then the label which that vertex had before the round. A label is always a
    vertex of the same component, so the jump is safe, and it shortens long chains to about
    logarithmically many rounds. Labels are broadcast up to a bound, so that a round shuffles
    once. A round flags vertices whose label dropped, so convergence is read from the checkpointed
    round itself.
    """
    labels, count = stored(vertices.select("v", F.col("v").alias("label")))
    for _ in range(max_rounds):
        known = F.broadcast(labels) if count <= DEFAULT_BROADCAST_ROWS else labels
        offered = edges.join(known, edges["src"] == known["v"]).select(F.col("dst").alias("v"), "label")
        current = labels.select("v", "label", F.col("label").alias("_previous"))
        smallest = (
            current.unionByName(offered, allowMissingColumns=True)
            .groupBy("v")
            .agg(F.min("label").alias("label"), F.min("_previous").alias("_previous"))
        )
        targets = known.select(F.col("v").alias("_target"), F.col("label").alias("_target_label"))
        updated, _ = stored(
            smallest.join(targets, smallest["label"] == targets["_target"], "left")
            .select(
                "v",
                F.least("label", F.coalesce("_target_label", "label")).alias("label"),
                "_previous",
            )
            .withColumn("_dropped", F.col("label") < F.col("_previous"))
        )
        labels = updated.select("v", "label")
        if updated.filter("_dropped").isEmpty():
            return labels
    raise RuntimeError(f"identity clusters did not converge in {max_rounds} rounds")


def product_identity_clusters(offers: DataFrame) -> DataFrame:
    """One row per identifier: cluster_id (smallest identifier of its component),
    cluster_size and offer_count (rows carrying the identifier)."""
    ids = offer_identifiers(offers)
    counts = (
        ids.select(F.explode(F.array_compact(F.array("gtin_id", "sku_id"))).alias("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("offer_count"))
    )
    pairs = ids.filter(F.col("gtin_id").isNotNull() & F.col("sku_id").isNotNull()).select(
        F.col("gtin_id").alias("src"), F.col("sku_id").alias("dst")
    )
    edges = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    # Stored once: every round joins them.
    edges, _ = stored(edges)
    labels = connected_labels(counts.select("v"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        counts.join(labels, "v")
        .join(sizes, "label")
        .select(
            F.col("v").alias("identifier"),
            F.col("label").alias("cluster_id"),
            "cluster_size",
            "offer_count",
        )
    )
