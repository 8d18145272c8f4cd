"""Matching of offers to catalog products by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.columns import strip_text, strip_unicode
from offerlens.functions.joins import bounded_broadcast

# Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def name_words(name: Column) -> Column:
    """Distinct words of a name in lower case, in order of appearance."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(WORD), F.lit(0)))


def without_catalog_gtin(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved offers that no GTIN ties to a catalog product."""
    tied = catalog.filter(F.col("gtin").isNotNull()).select(F.concat(F.lit("gtin:"), strip_unicode("gtin")).alias("product_id"))
    return resolved.join(bounded_broadcast(tied.distinct(), bound_by=catalog), "product_id", "left_anti")


def _with_prefix(sets: DataFrame, frequencies: DataFrame, min_similarity: float) -> DataFrame:
    """Word sets (id, word) with ``words``, rarest first, and ``prefix``, those of which similar sets share one.

    Two sets can only be that similar if they share a large part of the larger one. Leaving out
    one word fewer than that part therefore leaves a word in common.
    """
    order = F.struct(F.coalesce("products", F.lit(0)).alias("products"), "word")
    sorted_sets = sets.join(frequencies, "word", "left").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(order)), lambda w: w["word"]).alias("words")
    )
    shared = F.ceil(F.size("words") * min_similarity - 1e-9)
    return sorted_sets.withColumn("prefix", F.slice("words", F.lit(1), (F.size("words") - shared + 1).cast("int")))


def catalog_name_match(offers: DataFrame, catalog: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """The catalog product with the most similar name for each distinct offer name.

    Similarity is the share of common words among all words of two names; ``min_similarity`` is
    above 0. Ties go to the smallest product_id and are marked ``ambiguous``. Names meet only
    through their rarest words, so common words like a brand create no pairs; each pair is then
    compared in full.
    """
    names = offers.groupBy(strip_text("name").alias("name")).agg(F.count(F.lit(1)).alias("offer_count"))
    names = names.filter(F.col("name").isNotNull()).withColumn("id", F.md5("name"))
    products = catalog.select("product_id", "category", name_words(F.col("product_name")).alias("words")).filter(F.size("words") > 0)
    # Products whose names have the same words tie with every offer.
    groups = products.groupBy(F.array_sort("words").alias("words")).agg(
        F.min(F.struct("product_id", "category")).alias("first"), F.count(F.lit(1)).alias("products")
    )
    frequencies = bounded_broadcast(
        groups.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("products"))
    )
    offered = _with_prefix(names.select("id", F.explode(name_words(F.col("name"))).alias("word")), frequencies, min_similarity)
    listed = groups.select(F.col("first.product_id").alias("id"), F.explode("words").alias("word"))
    listed = _with_prefix(listed, frequencies, min_similarity).join(groups.select(F.col("first.product_id").alias("id"), "first", "products"), "id")

    o = offered.select("id", "words", "prefix", F.explode("prefix").alias("word"))
    c = listed.select(F.col("words").alias("_words"), F.col("prefix").alias("_prefix"), "first", "products", F.explode("prefix").alias("word"))
    smaller, larger = F.least(F.size("words"), F.size("_words")), F.greatest(F.size("words"), F.size("_words"))
    common = F.size(F.array_intersect("words", "_words"))
    pairs = (
        o.join(c, "word")
        .filter(smaller >= larger * min_similarity - 1e-9)
        # Of several common words in the prefixes, one pair is enough.
        .filter(F.get(F.array_intersect("prefix", "_prefix"), F.lit(0)) == F.col("word"))
        .select("id", (common / (F.size("words") + F.size("_words") - common)).alias("similarity"), "first", "products")
        .filter(F.col("similarity") >= min_similarity)
    )
    tied = pairs.groupBy("id", "similarity").agg(F.min("first").alias("first"), F.sum("products").alias("products"))
    best = tied.groupBy("id").agg(F.max(F.struct("similarity", "first", "products")).alias("best"))
    return names.join(best, "id").select(
        "name", "best.first.product_id", "best.first.category", "best.similarity", (F.col("best.products") > 1).alias("ambiguous"), "offer_count"
    )
