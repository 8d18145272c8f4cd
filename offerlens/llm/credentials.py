"""Passwords, keys and other secrets in texts.

Patterns find secrets that announce themselves: assignments, access keys and long hexadecimal
strings. Secrets without such a mark are told by how they are spelled: one character Markov model
describes random strings and another ordinary identifiers, and a string whose log-likelihood
ratio is high enough is reported too. Both models are trained from labelled samples.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import sliced, text_bytes
from offerlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
SHORTEST = {"assign": 12, "access": 18, "hex": 16, "random": 16}

ALPHABET = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
SIZE = len(ALPHABET)
CODES = np.full(256, SIZE, np.uint8)
CODES[list(ALPHABET)] = range(SIZE)
HEX_DIGITS = np.isin(np.arange(256), list(b"0123456789abcdef"))
# A random string must be this many times likelier (natural logarithm) under its model: among
# ordinary text, secrets are about that rare.
LEAST_RATIO = 14.0
# Weight of a character's overall frequency in its frequency after another character.
SMOOTHING = 5.0

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
SAMPLES = "value string, secret boolean"


def _runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest runs of marked bytes within each text."""
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts], after[cuts - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    long = ends - starts >= shortest
    return starts[long], ends[long]


def _marked(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, start of the secret itself) of all secrets found by pattern, in order."""
    found = [(s, 2, e, s) for s, e in zip(*map(np.ndarray.tolist, _runs(data, offsets, HEX_DIGITS[data], SHORTEST["hex"])))]
    signs = np.flatnonzero((data == ord("=")) | (data == ord(":")))
    raw = data.tobytes()
    for i in np.unique(np.searchsorted(offsets, signs, "right") - 1).tolist():
        for m in ASSIGNMENT.finditer(raw, offsets[i], offsets[i + 1]):
            if m.end(2) - m.start(2) >= SHORTEST["assign"]:
                found.append((m.start(), 0, m.end(), m.start(2)))
    if ACCESS_KEY.search(raw):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS_KEY.finditer(raw, a, b) if m.end() - m.start() >= SHORTEST["access"]]
    return sorted(found)


def _other_strings(data: np.ndarray, offsets: np.ndarray, marked: list[tuple[int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Long strings of the alphabet that don't lie inside a secret found by pattern."""
    starts, ends = _runs(data, offsets, CODES[data] < SIZE, SHORTEST["random"])
    if not marked:
        return starts, ends
    # The furthest end of all secrets that start at or before each string.
    at = np.array([m[0] for m in marked])
    reach = np.concatenate([[0], np.maximum.accumulate([m[2] for m in marked])])
    outside = reach[np.searchsorted(at, starts, "right")] < ends
    return starts[outside], ends[outside]


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Samples (value, secret) from a corpus: what the patterns find is secret, other long strings are not.

    Patterns mostly find hexadecimal strings, so each document adds one random string of the
    whole alphabet: the digest of its id. A NULL text or id adds nothing.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = text_bytes(batch.column("text"))
            marked = _marked(data, offsets)
            raw = data.tobytes()
            secret = [raw[value:end].decode() for _, _, end, value in marked]
            other = [raw[s:e].decode() for s, e in zip(*_other_strings(data, offsets, marked))]
            labels = pa.array([True] * len(secret) + [False] * len(other), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(secret + other, pa.string()), labels], ["value", "secret"])

    digest = F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256)))
    drawn = documents.filter(F.col("doc_id").isNotNull()).select(F.rtrim(digest, F.lit("=")).alias("value"), F.lit(True).alias("secret"))
    return documents.select("text").mapInArrow(sample, SAMPLES).unionByName(drawn)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character after another, from labelled samples (value, secret).

    All samples count. What reaches the driver are the numbers of character pairs: a table of
    fixed size. Values without a label are ignored, as are characters outside the alphabet.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE + 1, SIZE + 1), np.int64)
        for batch in batches:
            secret = batch.column("secret").to_numpy(zero_copy_only=False).astype(bool)
            for label in (0, 1):
                data, offsets = text_bytes(batch.column("value").filter(pa.array(secret == bool(label))))
                before = CODES[np.append(0, data)[:-1]] if len(data) else data
                before[offsets[:-1][offsets[:-1] < len(data)]] = SIZE
                places = before.astype(np.int64) * (SIZE + 1) + CODES[data]
                counts[label] += np.bincount(places, minlength=(SIZE + 1) ** 2).reshape(SIZE + 1, SIZE + 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.reshape(-1)[at])], ["pair", "n"])

    known = samples.filter(F.col("secret").isNotNull() & F.col("value").isNotNull()).select("value", "secret")
    rows = known.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(2 * (SIZE + 1) ** 2)
    counts[[r.pair for r in rows]] = [r.n for r in rows]
    counts = counts.reshape(2, SIZE + 1, SIZE + 1)[:, :, :SIZE]
    overall = counts.sum(1, keepdims=True) + 1
    overall /= overall.sum(2, keepdims=True)
    ordinary, random = np.log((counts + SMOOTHING * overall) / (counts.sum(2, keepdims=True) + SMOOTHING))
    return random - ordinary


def log_ratios(ratios: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each string ``data[start:end]``: above 0, it is likelier random."""
    found = np.zeros(len(starts))
    for i, (s, e) in enumerate(zip(starts.tolist(), ends.tolist())):
        codes = CODES[data[s:e]]
        found[i] = ratios[SIZE, codes[0]] + ratios[codes[:-1], codes[1:]].sum()
    return found


def find_secrets(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) in order of place.

    Kinds are ``assign``, ``access`` and ``hex``, found by pattern, and ``random``, other strings
    that the trained models tell from ordinary ones. Places count characters; the end is
    exclusive. NULL and empty texts have no spans. Rows may repeat; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = text_bytes(batch.column("text"))
            marked = _marked(data, offsets)
            starts, ends = _other_strings(data, offsets, marked)
            random = log_ratios(ratios, data, starts, ends) >= LEAST_RATIO
            places = [m[:3] for m in marked] + [(s, 3, e) for s, e in zip(starts[random].tolist(), ends[random].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _spans(data, offsets, sorted(places))], ["doc_id", "spans"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("spans", SPANS)])
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def _spans(data: np.ndarray, offsets: np.ndarray, places: list[tuple[int, int, int]]) -> pa.Array:
    """The spans of each text, with places counted in characters from the text's start."""
    by_text = defaultdict(list)
    for place in places:
        by_text[int(np.searchsorted(offsets, place[0], "right")) - 1].append(place)
    rows = [[] for _ in offsets[1:]]
    for i, found in by_text.items():
        # A character is counted at its first byte.
        characters = np.append(0, np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80))
        rows[i] = [(KINDS[k], int(characters[s - offsets[i]]), int(characters[e - offsets[i]])) for s, k, e in found]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in rows], pa.list_(kind))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def secret_report(found: DataFrame) -> DataFrame:
    """Per document, how many secrets of each pattern there are, a digest of those and all spans as text."""
    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(by_pattern), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def secret_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, with models trained on strings of the same table."""
    documents = read_table(spark, tables_dir, "documents")
    return secret_report(find_secrets(documents, train(labelled_samples(documents))))
