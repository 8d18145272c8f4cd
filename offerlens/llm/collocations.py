"""Phrases whose words stand together far more often than their parts would by chance.

Counts are streams of (words, count), one for each phrase length. Words and pairs are counted
first; longer phrases are only counted where all their pairs are frequent. The streams are then
merged in prefix order, where a phrase follows its own beginnings, and in suffix order, where it
follows its own endings. One pass over each order gives every phrase the counts of its parts and
tells whether a longer phrase always surrounds it; no count is looked up by key.

Words are handled as 64-bit hashes that include the language, and get their text back at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.words import LOWER, byte_set, find_words, mix, sliced, text_bytes
from offerlens.session import new_workspace
from offerlens.sources.tables import read_table

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
# Marks that end a piece of text: no phrase goes past them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = byte_set(bytes(b for b in range(128) if b not in BREAKS + b" \t"))
BREAK_BYTES = np.isin(np.arange(256), list(BREAKS))
SLICE_BYTES = 2 << 20
BLOCK_WORDS = 1 << 20
# Distinct phrases and words that a task gathers before it passes them on; words of text for each range of keys.
WAITING_PHRASES = 1 << 22
WAITING_WORDS = 1 << 20
PART_WORDS = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
# Bits of the filter for each frequent phrase, and the most bits it ever has (32 MB).
BITS_PER_PHRASE = 32
MOST_BITS = 1 << 28
GROUPS = 64


def _language_hashes(languages: pa.Array) -> np.ndarray:
    found = languages.dictionary_encode()
    hashes = [hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in found.dictionary.to_pylist()]
    return np.frombuffer(b"".join(hashes), np.uint64)[found.indices.to_numpy()]


def _word_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, piece, text number, start, end) of all words of a batch (lang, text), in order."""
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, WORD_BYTES, lower=True)
    owners = words.owners
    hashes = mix(words.hashes + _language_hashes(batch.column("lang"))[owners])
    # A piece starts at the first word after a break, and at the first word of a text.
    begins = np.zeros(len(hashes) + 1, np.int32)
    begins[np.searchsorted(words.starts, np.flatnonzero(BREAK_BYTES[data]))] = 1
    begins[words.first[:-1]] = 1
    return hashes, np.cumsum(begins[:-1], dtype=np.int32), owners, words.starts, words.ends


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a place of each distinct key, how often that key occurs)."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    return order[first], np.diff(np.append(first, len(keys)))


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[start:end]``, with A-Z in lower case."""
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[places]]))


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word (lang, word, text) occurs in documents (lang, text), as ``f``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in sliced(batches, size=SLICE_BYTES):
            hashes, _, owners, starts, ends = _word_stream(batch)
            first, n = _distinct(hashes)
            texts = _texts(text_bytes(batch.column("text"))[0], starts[first], ends[first])
            columns = [batch.column("lang").take(pa.array(owners[first])), pa.array(hashes[first].view(np.int64)), texts, pa.array(n)]
            waiting.append(pa.RecordBatch.from_arrays(columns, ["lang", "word", "text", "f"]))
            if sum(found.num_rows for found in waiting) > WAITING_WORDS:
                yield _added(waiting)
                waiting = []
        if waiting:
            yield _added(waiting)

    def _added(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        words = pa.concat_batches(found)
        hashes, counts = (words.column(c).to_numpy() for c in ("word", "f"))
        order = np.argsort(hashes)
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)[: len(order)])
        words = words.take(pa.array(order[first]))
        return words.set_column(3, "f", pa.array(np.add.reduceat(counts[order], first) if len(first) else counts))

    found = documents.select("lang", "text").mapInArrow(count, "lang string, word long, text string, f long")
    return found.groupBy("lang", "word", "text").agg(F.sum("f").alias("f"))


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """One key for each ``size`` words in a row."""
    n = max(len(hashes) - size + 1, 0)
    return mix(reduce(lambda keys, k: keys * BASE + hashes[k : k + n], range(size), np.zeros(n, np.uint64)))


def phrase_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the keys of phrases (``words``, all of ``size`` words), of a bounded size.

    It grows with the number of phrases up to 32 MB. A phrase may be taken for a frequent one by
    chance, which costs some counting but never changes a count.
    """
    bits = min(max(phrases.count() * BITS_PER_PHRASE, 1 << 16), MOST_BITS)
    bits = 1 << (bits - 1).bit_length()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().view(np.uint64)
            places = _keys(words, size)[::size] & np.uint64(bits - 1)
            marks = np.left_shift(np.uint64(1), places & np.uint64(63)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(marks)], ["at", "marks"])

    marked = phrases.select("words").mapInArrow(mark, "at long, marks long").groupBy("at").agg(F.bit_or("marks").alias("marks")).toArrow()
    bitmap = np.zeros(bits >> 6, np.int64)
    bitmap[marked["at"].to_numpy()] = marked["marks"].to_numpy()
    return bitmap.view(np.uint8)


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, words, count) of each distinct phrase, a row of ``words``, in the order of keys."""
    keys = mix(reduce(lambda keys, word: keys * BASE + word, words.T, np.zeros(len(words), np.uint64)))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], words[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def count_phrases(documents: DataFrame, sizes: range, known: np.ndarray, known_size: int, least: int, parts: int) -> DataFrame:
    """How often each phrase (``words``) of the given sizes occurs, as ``f``, where that is ``least`` or more.

    Phrases count only where each ``known_size`` words of theirs are in the bitmap ``known``. Each
    task adds up its own phrases and deals them out by key; then each of ``parts`` ranges of keys is
    added up on its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {size: [] for size in sizes}
        for batch in sliced(batches, size=SLICE_BYTES):
            hashes, pieces, *_ = _word_stream(batch)
            for at in range(0, len(hashes), BLOCK_WORDS):
                block = slice(at, at + BLOCK_WORDS + max(sizes) - 1)
                for size, words, found in _counted(hashes[block], pieces[block], shared.value):
                    waiting[size].append((words, found))
                    if sum(len(f) for _, f in waiting[size]) > WAITING_PHRASES:
                        yield _dealt(size, waiting[size])
                        waiting[size] = []
        yield from (_dealt(size, found) for size, found in waiting.items() if found)

    def _counted(hashes: np.ndarray, pieces: np.ndarray, bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        places = _keys(hashes, known_size) & np.uint64(len(bitmap) * 8 - 1)
        frequent = bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1
        for size in sizes:
            # A phrase that starts beyond the block belongs to the next one.
            n = min(max(len(hashes) - size + 1, 0), BLOCK_WORDS)
            inside = pieces[:n] == pieces[size - 1 :][:n]
            for k in range(size - known_size + 1):
                inside &= frequent[k : k + n]
            starts = np.flatnonzero(inside)
            first, found = _distinct(_keys(hashes, size)[starts])
            yield size, hashes[starts[first][:, None] + np.arange(size)], found

    def _dealt(size: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, words, counts = _summed(*map(np.concatenate, zip(*found)))
        ends = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        blocks = [
            pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(values)])
            for values, width in ((np.ascontiguousarray(words), 8 * size), (counts.astype(np.int64), 8))
        ]
        return pa.RecordBatch.from_arrays([pa.array([size] * parts), pa.array(range(parts)), *blocks], ["size", "part", "words", "counts"])

    def add(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        words, counts = (np.frombuffer(b"".join(blocks[c].to_pylist()), np.uint64) for c in ("words", "counts"))
        size = key[0].as_py()
        _, words, counts = _summed(words.reshape(-1, size), counts.astype(np.int64))
        words, counts = words[counts >= least], counts[counts >= least]
        ends = np.arange(len(counts) + 1, dtype=np.int32) * size
        return pa.table({"words": pa.ListArray.from_arrays(ends, words.reshape(-1).view(np.int64)), "f": counts})

    found = documents.select("lang", "text").mapInArrow(count, "size long, part long, words binary, counts binary")
    return found.groupBy("size", "part").applyInArrow(add, "words array<long>, f long")


def association(a: str, n: str, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact for products of up to 38 digits."""
    wide = [F.col(c).cast("decimal(19,0)") for c in (a, n)]
    return F.call_function("div", wide[0] * wide[1] * F.lit(1000).cast("decimal(4,0)"), left.cast("decimal(19,0)") * right.cast("decimal(19,0)"))


def _parts(phrases: DataFrame, order: Column, side: str) -> DataFrame:
    """Adds the counts of each phrase's beginnings (in prefix order) or endings (in suffix order).

    ``<side>1`` to ``<side>4`` are the counts of the last phrases of that many words seen so far,
    which are its own parts. If a longer phrase occurs just as often, no other one can continue
    this phrase, so that one comes next: ``<side>_longer``.
    """
    window = Window.partitionBy(F.get(order, F.lit(0))).orderBy(order)
    size = F.size("words")
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {f"{side}{k}": F.last(F.when(size == k, F.col("f")), ignorenulls=True).over(so_far) for k in range(1, LONGEST)}
    longer = (F.lead(size).over(window) == size + 1) & (F.lead("f").over(window) == F.col("f"))
    carried = {c: F.last(c, ignorenulls=True).over(so_far) for c in ("lang", "n")} if side == "left" else {}
    return phrases.withColumns(parts | carried | {f"{side}_longer": F.coalesce(longer, F.lit(False))})


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, by how much they exceed chance.

    Columns: lang, rank (from 1), phrase, a (its occurrences, ``least`` or more), l and r (those of
    its two parts, at the cut with the lowest score), n (words of the language) and score. Phrases
    that a longer one always surrounds are left out. A NULL text has no words; a NULL language is
    'und'. Ties go by a, then by phrase in byte order. Repeated rows count each time; other
    columns are ignored.
    """
    spark, folder = documents.sparkSession, new_workspace(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").filter(F.col("text").isNotNull())

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.filter(F.col("f") >= least)
    singles = frequent.select(F.array("word").alias("words"), "f", "lang")
    parts = (totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS + 1
    pairs = stored(count_phrases(texts, range(2, 3), phrase_filter(singles, 1), 1, least, parts), "pairs")
    longer = stored(count_phrases(texts, range(3, LONGEST + 1), phrase_filter(pairs, 2), 2, least, parts), "longer")

    phrases = singles.join(totals, "lang").unionByName(pairs.unionByName(longer), allowMissingColumns=True)
    merged = _parts(_parts(phrases, F.col("words"), "left"), F.reverse("words"), "right")
    whole = merged.filter((F.size("words") > 1) & ~F.col("left_longer") & ~F.col("right_longer"))
    cuts = []
    for k in range(1, LONGEST):
        # The other part has as many words as are left.
        rest = F.coalesce(*[F.when(F.size("words") - k == j, F.col(f"right{j}")) for j in range(1, LONGEST)])
        cut = F.struct(association("f", "n", F.col(f"left{k}"), rest).alias("score"), F.lit(k).alias("k"), F.col(f"left{k}").alias("l"), rest.alias("r"))
        cuts.append(F.when(F.size("words") > k, cut))
    scored = whole.withColumn("cut", F.array_min(F.array(*cuts))).select("lang", "words", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # A language's phrases compete in groups first, so that no task sorts all of them.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(GROUPS))).orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("place", F.rank().over(group)).filter(F.col("place") <= top)
    leading = leading.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top).drop("place")
    spelled = (
        leading.select("*", F.posexplode("words").alias("at", "word"))
        .join(frequent.select("word", F.col("text")), "word")
        .groupBy("lang", "words", "a", "l", "r", "n", "score")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    )
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
