"""Removal of boilerplate lines that many sites carry, with DataFrame functions only.

Each line's hash gets a HyperLogLog sketch of the sites it occurs on; sketches of parts of the
corpus merge by aggregation. Lines clearly on many sites are boilerplate, lines clearly on few
are not, and lines whose estimate is near the threshold get an exact count of distinct sites.
Pages that many sites copy also consist of such lines; their lines keep the same neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.session import ensure_context_checkpoint_dir
from offerlens.sources.tables import read_table

SKETCH_BITS = 12
# Three standard errors of a sketch of that size, and one site for rounding.
ERROR_SHARE, ERROR_SITES = 0.05, 1.0
KEY = ["line1", "line2"]
TEXT = ["_text1", "_text2"]
# Line keys up to this many (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000


def _hashes(value: Column) -> tuple[Column, Column]:
    """128 bits of hash as two longs."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def site_sketches(documents: DataFrame, site: str = "source") -> DataFrame:
    """(line1, line2, sites): a sketch of the sites of each distinct non-blank line.

    Sketches of several batches of documents merge with ``hll_union_agg``.
    """
    found = documents.select(F.col(site).alias("site"), F.explode(_lines(F.col("text"))).alias("line"))
    first, second = _hashes(F.trim("line"))
    found = found.where(F.trim("line") != "").select("site", first.alias("line1"), second.alias("line2"))
    return found.groupBy(*KEY).agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))


def boilerplate_lines(documents: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """(line1, line2) of the lines found on ``min_sites`` distinct sites or more."""
    margin = max(ERROR_SITES, ERROR_SHARE * min_sites)
    estimate = F.hll_sketch_estimate("sites")
    judged = site_sketches(documents, site).select(*KEY, estimate.alias("estimate"))
    judged = judged.where(F.col("estimate") >= min_sites - margin).checkpoint()
    near = judged.where(F.col("estimate") <= min_sites + margin).select(*KEY)
    first, second = _hashes(F.trim("line"))
    found = documents.select(F.col(site).alias("site"), F.explode(_lines(F.col("text"))).alias("line"))
    found = found.select("site", first.alias("line1"), second.alias("line2"))
    if near.count() <= BROADCAST_LINES:
        near = F.broadcast(near)
    else:
        found = found.distinct()  # a very frequent line then meets the join once a site
    exact = found.join(near, KEY).groupBy(*KEY).agg(F.countDistinct("site").alias("n")).where(F.col("n") >= min_sites)
    return judged.where(F.col("estimate") > min_sites + margin).select(*KEY).unionByName(exact.select(*KEY))


def _placed_lines(documents: DataFrame, shared: DataFrame) -> DataFrame:
    """The shared lines of each distinct text with their place and the lines before and after (0 at an edge)."""
    text1, text2 = _hashes(F.col("text"))
    lines = F.filter(F.transform(_lines(F.col("text")), lambda line: F.trim(line)), lambda line: line != "")
    texts = documents.select(text1.alias("_text1"), text2.alias("_text2"), lines.alias("line"))
    hashed = F.transform("line", lambda line: F.xxhash64(line))
    edge = F.array(F.lit(0).cast("long"))
    near = {"before": F.concat(edge, hashed), "after": F.concat(F.slice(hashed, 2, F.greatest(F.size("line"), F.lit(1))), edge)}
    texts = texts.where(F.size("line") > 0).select(*TEXT, "line", *(column.alias(name) for name, column in near.items()))
    found = texts.select(*TEXT, F.posexplode(F.arrays_zip("line", "before", "after")).alias("place", "found"))
    first, second = _hashes(F.col("found.line"))
    found = found.where(F.col("found.line").isNotNull()).select(*TEXT, "place", first.alias("line1"), second.alias("line2"), "found.before", "found.after")
    return found.join(shared, KEY).groupBy(*TEXT, "place").agg(*(F.min(c).alias(c) for c in [*KEY, "before", "after"]))


def _usual_neighbours(placed: DataFrame, min_sites: int) -> DataFrame:
    """(line1, line2, usual_before, usual_after): the neighbour that a line has in over half of its places.

    It is NULL where neighbours change. Edits of a copied page leave most neighbours as they are.
    A copied text counts once: lines of fewer than ``min_sites`` different texts only reach that
    many sites as copies, and keep the neighbour they have most often.
    """
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("near")) for side in ("before", "after")))
    counts = placed.select(*KEY, F.inline(sides)).groupBy(*KEY, "side", "near").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side, value: F.when(F.col("side") == side, value)
    most = {side: F.max(of(side, F.struct("n", "near"))) for side in ("before", "after")}
    places = {side: F.sum(of(side, F.col("n"))) for side in most}
    fixed = {side: (m["n"] * 2 > places[side]) | (places[side] < min_sites) for side, m in most.items()}
    usual = [F.when(fixed[side], m["near"]).alias(f"usual_{side}") for side, m in most.items()]
    return counts.groupBy(*KEY).agg(*usual)


def _removed_lines(documents: DataFrame, shared: DataFrame, few: bool, min_sites: int) -> DataFrame:
    """(_text1, _text2, _removed): hashes of the boilerplate lines of each distinct text.

    Lines that usually stand together form a block. A block is boilerplate if one of its lines has
    changing neighbours on a side; in a copied page each line has its usual ones.
    """
    placed = _placed_lines(documents, shared).checkpoint()
    usual = _usual_neighbours(placed, min_sites)
    placed = placed.join(F.broadcast(usual) if few else usual, KEY)
    order = Window.partitionBy(*TEXT).orderBy("place")
    last = lambda name: F.lag(name).over(order)
    tied = (last("place") == F.col("place") - 1) & (last("usual_after") == F.col("line1")) & (F.col("usual_before") == last("line1"))
    placed = placed.withColumn("starts", F.when(tied, 0).otherwise(1)).withColumn("block", F.sum("starts").over(order))
    loose = F.col("usual_before").isNull() | F.col("usual_after").isNull()
    placed = placed.withColumn("loose", F.max(loose).over(Window.partitionBy(*TEXT, "block")))
    return placed.where("loose").groupBy(*TEXT).agg(F.collect_set("line1").alias("_removed"))


def remove_boilerplate(documents: DataFrame, min_sites: int = 10, site: str = "source", counts: bool = True) -> DataFrame:
    """The documents with boilerplate lines taken out of their texts, plus two line counts.

    ``n_lines`` counts a text's lines and ``n_removed`` those taken out; they replace columns of
    these names. Without ``counts`` the columns stay those of ``documents``. Boilerplate stands beside
    changing lines; shared lines that keep their neighbours belong to a page that many sites
    copy, and stay for document deduplication. Lines are compared without the spaces around them; blank lines stay. NULL and empty texts stay as
    they are, a NULL site counts as no site, repeated rows change alike, and every other column
    is passed through. ``n_chars``, if there, follows the new text.
    """
    ensure_context_checkpoint_dir(documents.sparkSession)
    shared = boilerplate_lines(documents, min_sites, site).checkpoint()
    few = shared.count() <= BROADCAST_LINES
    # Equal texts lose equal lines, so the lines to remove are kept by text, not by row.
    removed = _removed_lines(documents, F.broadcast(shared) if few else shared, few, min_sites)
    text1, text2 = _hashes(F.col("text"))
    marked = documents.withColumns({"_text1": text1, "_text2": text2}).join(removed, TEXT, "left")
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("_removed", F.xxhash64(F.trim(line))))
    marked = marked.withColumn("_kept", F.when(F.col("_removed").isNotNull(), F.array_join(kept, "\n")))
    n_lines = F.coalesce(F.size(_lines(F.col("text"))), F.lit(0))
    n_kept = F.when(F.col("_kept").isNotNull(), F.size(_lines(F.col("_kept")))).otherwise(n_lines)
    new = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.col("_kept").isNotNull(), F.length("_kept").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    added = {"n_lines": n_lines, "n_removed": n_lines - n_kept} if counts else {}
    columns = [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in documents.columns if c not in added]
    return marked.select(*columns, *(column.alias(name) for name, column in added.items()))


def remove_boilerplate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without lines that ten or more sites share."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))
