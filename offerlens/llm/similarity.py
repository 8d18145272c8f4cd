"""Exact near-duplicate join on word shingles, by prefix filters under several token orders.

Two documents link when the Jaccard similarity of their shingle sets reaches the threshold.
If it does, they share a token among the first few of each set, whatever global order the
tokens are sorted by. The first order puts rare shingles first, so documents that only share
a common passage never meet; further orders thin out the candidates before the sets are
compared. Frequencies come from a counting sketch of fixed size, which only shapes the order:
the result is exact for any order.

Large groups of near copies don't produce all their pairs. Each shared token first links its
documents to one hub, the document with the fewest tokens rarer than it. Only pairs that are
still in different groups after that are compared one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import NOT_SPACE, find_words, mix, sliced, text_bytes, window_hashes
from offerlens.operators.identity import connected_labels
from offerlens.session import ensure_context_checkpoint_dir, stored
from offerlens.sources.tables import read_table

SKETCH_BITS = 22
SKETCH_PARTS = 64
# Seeds of the further token orders, in which longer prefixes must share several tokens.
OTHER_ORDERS = (0x51ED270B, 0x2545F491)
EXTRA_PERCENT = 6
# About how many documents of a token the others meet before all that are still apart meet.
LEADERS = 48
# Document keys up to this many (8 to 16 bytes each) are broadcast to pick texts; more are joined.
BROADCAST_KEYS = 4_000_000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, NULL has none."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, NOT_SPACE, lower=True)
    at, hashes = window_hashes(words, size)
    cuts = np.searchsorted(words.owners[at], np.arange(len(column) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        whole = 0
        for h in own.tolist():
            whole = (whole * 0x9E3779B97F4A7C15 + h) % (1 << 64)
        sets[i] = mix(np.array([whole], np.uint64) + np.uint64(len(own)))
    return sets


def _fingerprint(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits of a set, as two signed longs."""
    both = np.array([tokens.sum(dtype=np.uint64), mix(tokens ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)])
    high, low = mix(both).view(np.int64).tolist()
    return high, low


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingle_frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each of 2**SKETCH_BITS hash buckets are, on a log scale.

    Every task counts its own documents' shingles into one array; parts of the arrays are
    added up in parallel. What reaches the driver has a fixed size of 4 MB.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in sliced(batches):
            for tokens in shingle_sets(batch.column("text"), size):
                np.add.at(total, (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
        if total.any():
            parts = np.minimum(total, 0xFFFF).astype(np.uint16).reshape(SKETCH_PARTS, -1)
            for i, part in enumerate(parts):
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint16)
                sums[part] = sums.get(part, 0) + found.astype(np.int64)
        for part, total in sums.items():
            levels = np.ceil(2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [levels.tobytes()]})

    schema = "part int, counts binary"
    counted = texts.select("text").mapInArrow(count, schema)
    levels = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.uint8)
    for row in counted.repartition(SKETCH_PARTS, "part").mapInArrow(add, schema).collect():
        levels[row.part] = np.frombuffer(row.counts, np.uint8)
    return levels.reshape(-1)


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _overlap(a: str, b: str, percent: int) -> F.Column:
    """Smallest intersection with which sets of these sizes link."""
    return F.ceil(F.lit(percent) * (F.col(a) + F.col(b)) / F.lit(100 + percent) - F.lit(1e-6))


def _may_link(percent: int) -> F.Column:
    """Size and position filter for two postings (n, at) and (other_n, other_at) of one token."""
    need = _overlap("n", "other_n", percent)
    sizes = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    return sizes & (F.col("at") <= F.col("n") - need) & (F.col("other_at") <= F.col("other_n") - need)


def _order_prefixes(sets: list[np.ndarray], percent: int) -> dict[str, pa.Array]:
    """The first tokens of each set under every further order."""
    return {
        f"order{k}": _longs([s[np.argsort(mix(s ^ np.uint64(seed)))[: _order_length(len(s), percent)]] for s in sets])
        for k, seed in enumerate(OTHER_ORDERS)
    }


def _order_length(n: int, percent: int) -> int:
    return min(_prefix_length(n, percent) + n * EXTRA_PERCENT // 100, n)


def _shares_orders(percent: int) -> F.Column:
    """Whether a and b share enough prefix tokens under every further order.

    A set of n tokens has at most n - overlap tokens outside the other one, so of the longer
    prefix, the one that reaches less far in the order, all but so many must be shared.
    """
    need, enough = _overlap("a_n", "b_n", percent), F.lit(True)
    for k in range(len(OTHER_ORDERS)):
        least = F.least(*(F.size(f"{s}_order{k}") - F.col(f"{s}_n") + need for s in "ab"))
        enough &= F.size(F.array_intersect(f"a_order{k}", f"b_order{k}")) >= F.greatest(least, F.lit(1))
    return enough


def _with_sets(texts: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, columns: str, describe) -> DataFrame:
    """The pairs with ``describe``'s columns of both sets, as a_... and b_..., from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = shingle_sets(batch.column("text"), size)
            high, low = zip(*map(_fingerprint, sets))
            yield pa.RecordBatch.from_pydict({"high": pa.array(high, pa.int64()), "low": pa.array(low, pa.int64())} | describe(sets))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    wanted, count = stored(wanted.select("class", "high", "low", "n", "smallest"))
    keys = wanted.select(F.col("smallest").alias("key")).distinct()
    if count <= BROADCAST_KEYS:
        keys, wanted = F.broadcast(keys), F.broadcast(wanted)
    sets = (
        texts.join(keys, texts["id"].eqNullSafe(keys["key"]), "left_semi")
        .select("text")
        .mapInArrow(run, f"high long, low long, {columns}")
        .join(wanted.drop("smallest"), ["high", "low"])
        .drop("high", "low")
        .dropDuplicates(["class"])
    )
    for side in "ab":
        own = sets.select(*(F.col(c).alias(side if c == "class" else f"{side}_{c}") for c in sets.columns))
        pairs = pairs.join(own, side)
    return pairs


def _linked(texts: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the threshold.

    Pairs first have to pass the filters of all further orders; only then whole sets meet.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_tokens"), batch.column("b_tokens")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    orders = ", ".join(f"order{k} array<long>" for k in range(len(OTHER_ORDERS)))
    pairs = _with_sets(texts, classes, pairs.checkpoint(), size, orders, lambda sets: _order_prefixes(sets, percent))
    pairs = pairs.where(_shares_orders(percent)).select("a", "b").checkpoint()
    pairs = _with_sets(texts, classes, pairs, size, "tokens array<long>", lambda sets: {"tokens": _longs(sets)})
    return pairs.select("a", "b", "a_tokens", "b_tokens").mapInArrow(compare, "a long, b long").checkpoint()


def _groups(edges: DataFrame) -> DataFrame:
    """(class, label) for every class in a link."""
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = both.unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    both, _ = stored(both.distinct())
    return connected_labels(both.select(F.col("src").alias("v")).distinct(), both).withColumnRenamed("v", "class")


def _apart(shared: DataFrame, groups: DataFrame, leaders: int | None) -> DataFrame:
    """Pairs of postings (class, n, at) and (other, other_n, other_at) of a token that are in different groups.

    With ``leaders``, the others are about so many of the token's classes, the same ones for
    tokens of the same classes.
    """
    labelled = shared.join(groups, "class", "left").withColumn("label", F.coalesce("label", "class"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("classes"))
    labelled = labelled.join(mixed.where("least < most").select("token", "classes"), "token").select("token", "class", "n", "at", "label", "classes").checkpoint()
    others = labelled
    if leaders:
        place = F.pmod(F.xxhash64("class"), F.lit(1 << 20)) * F.col("classes")
        others = labelled.where(place < leaders << 20)
    others = others.select("token", *(F.col(c).alias(o) for c, o in (("class", "other"), ("n", "other_n"), ("at", "other_at"), ("label", "other_label"))))
    once = F.col("class") != F.col("other") if leaders else F.col("class") < F.col("other")
    return labelled.join(others, (labelled["token"] == others["token"]) & once & (F.col("label") != F.col("other_label")))


def _row_keys(id: str) -> list[F.Column]:
    """128 bits of hash of a document's id and text: rows that repeat have equal ones."""
    return [F.xxhash64(id, "text").alias("row1"), F.xxhash64(F.lit(1), id, "text").alias("row2")]


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Repeated rows are one document. Documents without shingles all stay. Of a group in which
    no document has an id, every different text stays. All columns are passed through.
    """
    groups = near_duplicates(documents, size, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("row1", "row2").distinct()
    keyed = documents.select("*", *(k.alias(f"_{n}") for k, n in zip(_row_keys("doc_id"), ("row1", "row2"))))
    first = first.select(F.col("row1").alias("_row1"), F.col("row2").alias("_row2"))
    kept = keyed.join(first, ["_row1", "_row2"], "left_semi").dropDuplicates(["_row1", "_row2"])
    return kept.select(*(F.col(f"`{c}`") for c in documents.columns))


def near_duplicates(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and the row's hashes row1, row2.

    Texts are lower-cased (A-Z) and split at ASCII white space; a document's set holds its
    distinct shingles of ``size`` words. Documents link at a similarity of ``percent`` or more;
    ``component_id`` is the smallest doc_id that links reach. A NULL or blank text has no
    shingles and links with nothing. Repeated rows are documents of their own that link with
    each other; a NULL doc_id stays NULL and is never chosen as the smallest one unless the
    whole component has no other. Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_context_checkpoint_dir(spark)
    texts = documents.select(F.col("doc_id").alias("id"), "text", *_row_keys("doc_id"))
    levels = spark.sparkContext.broadcast(shingle_frequency_levels(texts, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = shingle_sets(batch.column("text"), size)
            prefixes = []
            for tokens in sets:
                level = levels.value[(tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.argsort(level, kind="stable")
                prefixes.append(tokens[order[: _prefix_length(len(tokens), percent) if len(tokens) else 0]])
            marks = [_fingerprint(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([m[0] for m in marks], pa.int64()),
                    pa.array([m[1] for m in marks], pa.int64()),
                    batch.column("row1"),
                    batch.column("row2"),
                    _longs(prefixes),
                ],
                ["id", "n", "high", "low", "row1", "row2", "prefix"],
            )

    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            *(T.StructField(c, T.LongType()) for c in ("n", "high", "low", "row1", "row2")),
            T.StructField("prefix", T.ArrayType(T.LongType())),
        ]
    )
    described = texts.mapInArrow(describe, schema).checkpoint()
    # Documents with equal sets are one class from here on.
    classes = (
        described.where("n > 0")
        .groupBy("high", "low")
        .agg(F.min("id").alias("smallest"), F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix"))
        .withColumn("class", F.monotonically_increasing_id())
        .checkpoint()
    )
    postings = classes.select("class", "n", F.posexplode("prefix").alias("at", "token"))
    # Counts are combined before they are shuffled, and a join can split a very frequent token.
    several = postings.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = postings.join(several.select("token"), "token").checkpoint()

    pair = [F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")]
    hubs = shared.groupBy("token").agg(F.min(F.struct("at", "n", "class")).alias("hub"))
    hubs = hubs.select("token", *(F.col(f"hub.{c}").alias(o) for c, o in (("at", "other_at"), ("n", "other_n"), ("class", "other"))))
    to_hubs = shared.join(hubs, "token").where((F.col("class") != F.col("other")) & _may_link(percent))
    groups = _groups(_linked(texts, classes, to_hubs.select(*pair).distinct(), size, percent))

    # Near copies are often too far from the hub but close to many others. Meeting a limited number of
    # leaders joins nearly all of them, so that few are left to be compared with all others.
    for leaders in (LEADERS, None):
        apart = _apart(shared, groups, leaders).where(_may_link(percent))
        links = _linked(texts, classes, apart.select(*pair).distinct(), size, percent)
        # A group is known by the links of its classes to the smallest one.
        known = groups.select(F.col("class").alias("a"), F.col("label").alias("b")).where("a != b")
        groups = _groups(known.unionByName(links))

    members = classes.select("class", "high", "low", "smallest").join(groups, "class", "left")
    members = members.withColumn("label", F.coalesce("label", "class"))
    smallest = members.groupBy("label").agg(F.min("smallest").alias("component_id"))
    members = members.join(smallest, "label").select("high", "low", "component_id", F.lit(True).alias("found"))
    return (
        described.drop("prefix")
        .join(members, ["high", "low"], "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.when(F.col("found"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
            "row1",
            "row2",
        )
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
