"""Removal of byte strings that occur earlier in the corpus, by merging Burrows-Wheeler transforms.

A first pass picks anchors, the smallest hash of a short string in every window of ``length``
bytes; equal windows have equal anchors. A bitmap of fixed size tells which anchors may occur
twice. The pieces of text around those meet by anchor, and pieces without a possible match for
any of their windows are left out. Shards of the others are sorted once, each giving a
Burrows-Wheeler transform; the transforms are merged by refining their interleave until it holds
for ``length`` bytes. Its intervals with such a common prefix are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import gram_hashes, sliced, text_bytes
from offerlens.session import ensure_context_checkpoint_dir
from offerlens.sources.tables import read_table

GRAM = 40
BITMAP_BITS = 28
# Anchors are low hashes, so only their lower bits are evenly spread.
BITMAP_MASK = np.uint64((1 << BITMAP_BITS) - 1)
BITMAP_PARTS = 64
# Symbols by which one refinement round extends the common prefix.
STEP = 4
SHARD_BYTES = 1 << 16
MERGE_BYTES = 1 << 19
BROADCAST_KEYS = 4_000_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours, in logarithmically many steps."""
    have = 1
    while have < width:
        shift = min(have, width - have)
        values = pick(values[:-shift], values[shift:])
        have += shift
    return values


def anchors(grams: np.ndarray, length: int) -> np.ndarray:
    """Of a text's gram hashes, each that is the lowest of some window, for every place it is at."""
    reach = length - GRAM + 1
    if len(grams) < reach:
        return grams[:0]
    edge = np.zeros(reach - 1, np.uint64)
    return grams[grams == _slide(np.concatenate([edge, _slide(grams, reach, np.minimum), edge]), reach, np.maximum)]


def anchored_runs(grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor) of each run of a text's windows with one anchor."""
    reach = length - GRAM + 1
    if len(grams) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), grams[:0]
    lowest = _slide(grams, reach, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    return starts, np.diff(np.append(starts, len(lowest))), lowest[starts]


def _pad(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as symbols from 1, each with STEP zeros behind, and whether a place is a piece's."""
    joined = b"".join(p + bytes(STEP) for p in pieces)
    sizes = np.array([len(p) for p in pieces])
    real = np.repeat(np.tile([True, False], len(pieces)), np.stack([sizes, np.full(len(pieces), STEP)], 1).reshape(-1))
    symbols = np.frombuffer(joined, np.uint8).astype(np.uint16) + 1
    symbols[~real] = 0
    used = np.unique(symbols[real])
    table = np.zeros(258, np.uint8)
    table[used] = np.arange(1, len(used) + 1)  # UTF-8 uses fewer than 255 byte values
    return table[symbols], real


def _transform(symbols: np.ndarray, real: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(what stands before each suffix, its place), suffixes sorted by ``length`` symbols."""
    padded = np.concatenate([symbols, np.zeros(length, np.uint8)])
    views = np.lib.stride_tricks.sliding_window_view(padded, length)[: len(symbols)][real]
    ended = np.minimum.accumulate(views != 0, axis=1)
    keys = np.ascontiguousarray(views * ended).view(f"S{length}").reshape(-1)
    places = np.concatenate([np.flatnonzero(~real), np.flatnonzero(real)[np.argsort(keys, kind="stable")]])
    return before[places], places


def equal_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, group) of every suffix of the pieces (each followed by STEP places): suffixes are
    in one group if their first ``length`` bytes are equal and inside their pieces."""
    symbols, real = _pad(pieces)
    grams = np.zeros(len(symbols), np.uint32)
    for k in range(STEP, 0, -1):
        grams[STEP:] = grams[STEP:] << np.uint32(8) | symbols[STEP - k : len(symbols) - k]
    # Nothing stands before a piece's first places: their grams would reach into the one before.
    starts = np.flatnonzero(real & ~np.concatenate([[False], real[:-1]]))
    grams[(starts[:, None] + np.arange(STEP)).reshape(-1)] = 0
    values, before = np.unique(grams, return_inverse=True)
    before = before.astype(np.uint16 if len(values) <= 1 << 16 else np.uint32)
    ends = np.flatnonzero(~real)[STEP - 1 :: STEP] + 1
    cuts = np.unique(np.concatenate([[0], ends[np.searchsorted(ends, np.arange(SHARD_BYTES, len(symbols), SHARD_BYTES))], [len(symbols)]]))
    shards = [_transform(symbols[a:b], real[a:b], before[a:b], length) for a, b in zip(cuts[:-1], cuts[1:])]
    transforms = np.concatenate([t for t, _ in shards])
    places = np.concatenate([p + a for (_, p), a in zip(shards, cuts)])
    ended = [int((~real[a:b]).sum()) for a, b in zip(cuts[:-1], cuts[1:])]

    kind = np.uint8 if len(shards) <= 256 else np.uint16
    last = np.repeat(np.arange(len(shards)), ended).astype(kind)
    interleave = np.repeat(np.arange(len(shards)), np.diff(cuts)).astype(kind)
    groups = np.zeros(len(symbols), np.int32)
    n_groups = 1
    for _ in range(0, length, STEP):
        by_shard = np.argsort(interleave, kind="stable")
        previous = np.empty_like(transforms)
        previous[by_shard] = transforms
        source = np.argsort(previous, kind="stable")[len(last) :]
        interleave = np.concatenate([last, interleave[source]])
        gram, group = previous[source], groups[source]
        new = np.ones(len(symbols), bool)
        new[len(last) + 1 :] = (gram[1:] != gram[:-1]) | (group[1:] != group[:-1])
        groups = np.cumsum(new, dtype=np.int32)
        if groups[-1] == n_groups:
            break
        n_groups = groups[-1]
    out = np.empty(len(symbols), np.int64)
    out[np.argsort(interleave, kind="stable")] = places
    return out, groups


def repeated_starts(pieces: list[bytes], windows: np.ndarray, length: int) -> list[np.ndarray]:
    """For pieces in corpus order, which of each piece's first ``windows[i]`` windows came earlier."""
    places, groups = equal_windows(pieces, length)
    first = np.full(groups[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, groups, places)
    seen = np.zeros(len(places), bool)
    seen[places] = places > first[groups]
    starts = np.cumsum([0, *(len(p) + STEP for p in pieces[:-1])])
    return [np.flatnonzero(seen[a : a + n]) for a, n in zip(starts, windows)]


def may_repeat(pieces: list[bytes], windows: np.ndarray, length: int) -> np.ndarray:
    """Which pieces have a window whose hash occurs again: all others hold no repeat."""
    hashes = gram_hashes(np.frombuffer(b"".join(pieces), np.uint8), length)
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    owners = np.repeat(np.arange(len(pieces)), windows)
    hashes = hashes[np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows - starts, windows)]
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(pieces), bool)
    found[owners[order[again]]] = found[owners[order[again + 1]]] = True
    return found


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Bitmap over anchor hashes: set where two or more anchors of the corpus fall.

    Its size is fixed (32 MB). In a larger corpus more bits are set without a repeat, which
    sends more text to the comparison but changes no result.
    """
    part_bits = BITMAP_BITS - 6

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = text_bytes(batch.column("text"))
            grams = gram_hashes(data, GRAM)
            found = [anchors(grams[a : max(b - GRAM + 1, a)], length) for a, b in zip(offsets[:-1], offsets[1:])]
            hashes = np.sort(np.concatenate(found) & BITMAP_MASK).astype(np.uint32)
            cuts = np.searchsorted(hashes, np.arange(BITMAP_PARTS + 1, dtype=np.int64) << part_bits)
            parts = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITMAP_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())], ["part", "hashes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, hashes in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, twice = seen.setdefault(part, (np.zeros(1 << part_bits, bool), np.zeros(1 << part_bits, bool)))
                at = np.frombuffer(hashes.as_buffer(), np.uint32) & np.uint32((1 << part_bits) - 1)
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        for part, (_, twice) in seen.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "hashes": [np.packbits(twice).tobytes()]})

    bitmap = np.zeros((BITMAP_PARTS, (1 << part_bits) // 8), np.uint8)
    schema = "part int, hashes binary"
    for row in texts.select("text").mapInArrow(list_anchors, schema).repartition(BITMAP_PARTS, "part").mapInArrow(count, schema).collect():
        bitmap[row.part] = np.frombuffer(row.hashes, np.uint8)
    return bitmap.reshape(-1)


def _repeats_by_anchor(length: int):
    """Compares pieces that arrive sorted by anchor and corpus order; yields repeated bytes."""

    def compare(group: list[tuple]) -> Iterator[tuple]:
        likely = may_repeat([row[-1] for row in group], np.array([row[4] for row in group]), length)
        group = [row for row, repeats in zip(group, likely) if repeats]
        if not group:
            return
        pieces = [row[-1] for row in group]
        found = repeated_starts(pieces, np.array([row[4] for row in group]), length)
        for (_, text1, text2, start, _, _), seen in zip(group, found):
            for run in np.split(seen, np.flatnonzero(np.diff(seen) > 1) + 1) if len(seen) else []:
                yield text1, text2, start + int(run[0]), start + int(run[-1]) + length

    def find(rows: Iterator[tuple]) -> Iterator[tuple]:
        waiting, size = [], 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            distinct: dict[bytes, tuple] = {}
            last = None
            for row in group:
                _, text1, text2, start, windows, piece = row
                if (text1, text2, start) == last:
                    continue  # a repeated row is the same document
                last = (text1, text2, start)
                if distinct.setdefault(piece, row) is not row:
                    yield text1, text2, start, start + windows - 1 + length
            if len(distinct) > 1 or any(_repeats_itself(row[4], row[-1], length) for row in distinct.values()):
                waiting += distinct.values()
                size += sum(map(len, distinct))
            if size > MERGE_BYTES:
                yield from compare(waiting)
                waiting, size = [], 0
        if waiting:
            yield from compare(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = find(rows)
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["text1", "text2", "from", "to"])

    return run


def _repeats_itself(windows: int, piece: bytes, length: int) -> bool:
    """Whether a piece may hold equal windows: then the bytes common to all windows recur."""
    return windows > length or windows > 1 and piece.find(piece[windows - 1 : length], windows) >= 0


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes.

    A byte is removed if a string of ``length`` bytes over it also starts earlier: in a document
    with a smaller doc_id, or earlier in the same one. Strings never cross documents and are
    judged on the input. NULL ids come last; a doc_id on several texts orders them by hash; fully
    repeated rows are one document and get equal results. NULL and empty texts have no bytes.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_context_checkpoint_dir(spark)
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), "text").alias("text2"))
    # Whole copies need no comparison: all but the first are repeats from end to end.
    copied = texts.where(F.octet_length("text") >= length).groupBy("text1", "text2").agg(F.min(order).alias("first"), F.max(order).alias("final"))
    copied = copied.where("first < final").select("text1", "text2", "first").checkpoint()
    if copied.count() <= BROADCAST_KEYS:
        copied = F.broadcast(copied)
    texts = texts.join(copied, ["text1", "text2"], "left").withColumn("copy", F.coalesce(order > F.col("first"), F.lit(False))).drop("first")
    firsts = texts.where(~F.col("copy")).select("doc_id", "text", "text1", "text2")
    bitmap = spark.sparkContext.broadcast(repeated_anchors(firsts, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in sliced(batches):
            data, offsets = text_bytes(batch.column("text"))
            grams = gram_hashes(data, GRAM)
            owners, columns, pieces = [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                starts, windows, anchor = anchored_runs(grams[a : max(b - GRAM + 1, a)], length)
                bit = anchor & BITMAP_MASK
                kept = np.flatnonzero(bits[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8)) & 1)
                raw = data[a:b].tobytes()
                pieces += [raw[s : s + n - 1 + length] for s, n in zip(starts[kept].tolist(), windows[kept].tolist())]
                owners.append(np.full(len(kept), i))
                columns.append((anchor[kept].view(np.int64), starts[kept], windows[kept]))
            rows = batch.select(["doc_id", "text1", "text2"]).take(pa.array(np.concatenate(owners)))
            anchor, starts, windows = map(np.concatenate, zip(*columns))
            arrays = [pa.array(anchor), *rows.columns[1:], pa.array(starts.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(pieces, pa.binary()), rows.column(0)]
            yield pa.RecordBatch.from_arrays(arrays, ["anchor", "text1", "text2", "start", "windows", "piece", "doc_id"])

    schema = T.StructType([*T.StructType.fromDDL("anchor long, text1 long, text2 long, start int, windows int, piece binary"), texts.schema["doc_id"]])
    pieces = firsts.mapInArrow(cut, schema).repartition("anchor")
    pieces = pieces.sortWithinPartitions("anchor", F.asc_nulls_last("doc_id"), "text1", "text2", "start").drop("doc_id")
    repeats = pieces.mapInArrow(_repeats_by_anchor(length), "text1 long, text2 long, from int, to int")
    repeats = repeats.groupBy("text1", "text2").agg(F.collect_list(F.struct("from", "to")).alias("repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for i, (copy, repeats) in enumerate(zip(batch.column("copy").to_pylist(), batch.column("repeats").to_pylist())):
                own = data[offsets[i] : offsets[i + 1]]
                change = np.zeros(len(own) + 1, np.int64)
                spans = [(0, len(own))] if copy else [(r["from"], r["to"]) for r in repeats or []]
                if spans:
                    starts, ends = zip(*spans)
                    np.add.at(change, list(starts), 1)
                    np.add.at(change, list(ends), -1)
                gone = np.cumsum(change[:-1]) > 0
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
                found.append((len(own), int(gone.sum()), n_spans, own[~gone].tobytes()))
            arrays = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])
    return texts.join(repeats, ["text1", "text2"], "left").select("doc_id", "text", "copy", "repeats").mapInArrow(remove, schema)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the ``documents`` without strings of 100 bytes that occurred before."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
