"""Search of documents for passages of benchmark questions and answers.

Every window of ten consecutive item words goes into one Aho-Corasick automaton. Documents
and items are normalised alike (A-Z in lower case; words of letters, digits and characters
beyond ASCII), so a document is scanned once, in one pass over its normalised text, and hits
are mapped back to the original characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import ALPHANUMERIC, LOWER, covered, find_words, sliced
from offerlens.sources.tables import read_table

# Bytes to themselves in lower case, or to a space if they separate words.
NORMALISED = bytes(int(LOWER[b]) if ALPHANUMERIC[LOWER[b]] else 32 for b in range(256))
# Item text for one automaton; a larger benchmark is searched in several blocks of this size.
BLOCK_BYTES = 16_000_000


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISED).split()


def _spelled(words: list[bytes]) -> str:
    """Words between single spaces; each byte is one character, which the automaton needs."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """Automaton over the windows of the items; each leads to (words in it, items that have it)."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised_words(text.encode())
        for start in range(max(len(words) - size, 0) + 1 if words else 0):
            window = words[start : start + size]
            windows.setdefault(_spelled(window), (len(window), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    if windows:
        automaton.make_automaton()
    return automaton


def _matches(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
    """(whether each word is inside a window, items whose windows occur)."""
    inside, items = np.zeros(len(words), bool), set()
    spelled = _spelled(words)
    found = list(automaton.iter(spelled)) if words and len(automaton) else []
    if found:
        spaces = np.flatnonzero(np.frombuffer(spelled.encode("latin-1"), np.uint8) == ord(" "))
        for end, (_, (length, names)) in zip(np.searchsorted(spaces, [end for end, _ in found]), found):
            inside[end - length : end] = True
            items |= names
    return inside, items


def _spans(text: str, hits: list[int]) -> list[dict[str, int]]:
    """Runs of neighbouring hits as character positions (start, end) in the original text."""
    if not hits:
        return []
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
    character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    return [{"start": int(character[words.starts[r[0]]]), "end": int(character[words.ends[r[-1]]])} for r in runs]


FOUND = "n_words long, hits array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, hits (word indexes), items and spans.

    ``hits`` are the document's words inside any occurrence of an item's window of ``size``
    words; an item of fewer words is one window. ``items`` are the ids, in order, of items with
    such windows; ``spans`` are the runs of hits as (start, end) characters of the original
    text. NULL and empty texts have no words and find nothing, as do items without words; an
    item without an id counts as the empty id. Repeated items count once, repeated documents
    are rows of their own, and other columns are ignored.
    """
    found = documents.select("doc_id", "text")
    blocks = _item_blocks(benchmark)
    for left, items in enumerate(blocks, 1 - len(blocks)):
        schema = T.StructType([*documents.select("doc_id", "text").schema, *T.StructType.fromDDL(FOUND)])
        if left == 0:
            schema = T.StructType([f for f in schema if f.name != "text"])
        found = found.mapInArrow(_search(items, size, schema.names), schema)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without those that contain a window of an item, all columns as they are."""

    def clean(items: Broadcast):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(items.value, size)
            for batch in sliced(batches):
                texts = ((text or "").encode() for text in batch.column("text").to_pylist())
                hit = [_matches(automaton, normalised_words(text))[0].any() for text in texts]
                yield batch.filter(pa.array(np.logical_not(hit)))

        return search

    for items in _item_blocks(benchmark):
        documents = documents.mapInArrow(clean(items), documents.schema)
    return documents


def _item_blocks(benchmark: DataFrame) -> list[Broadcast]:
    """The items (id, text) in blocks of about BLOCK_BYTES of text each, whatever their number."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where(F.col("text").isNotNull())
    size_of_all = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size_of_all // BLOCK_BYTES
    shipped = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shipped.append(spark.sparkContext.broadcast([tuple(row) for row in own.collect()]))
    return shipped


def _search(shipped: Broadcast, size: int, names: list[str]):
    """Search of one block of items; hits of earlier blocks are carried along."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shipped.value, size)
        for batch in sliced(batches):
            texts = batch.column("text").to_pylist()
            columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text")}
            earlier = batch.schema.get_field_index("hits") >= 0
            rows = []
            for i, text in enumerate(texts):
                words = normalised_words((text or "").encode())
                inside, items = _matches(automaton, words)
                if earlier:
                    inside[batch.column("hits")[i].as_py()] = True
                    items |= set(batch.column("items")[i].as_py())
                hits = np.flatnonzero(inside).tolist()
                rows.append((len(words), hits, sorted(items), _spans(text, hits)))
            for (name, kind), values in zip(ARROW_TYPES.items(), zip(*rows)):
                columns[name] = pa.array(values, kind)
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    return search


ARROW_TYPES = {
    "n_words": pa.int64(),
    "hits": pa.list_(pa.int32()),
    "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
}


def contamination_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each of the ``documents`` that occur in ``benchmark`` items, and which items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "spans",
    )
