"""Language-model scores of whole texts: log10 probability of all words and the end of a text.

A causal self-attention model, fitted to all training documents, spells the words in subwords,
given the subwords before. Each text is split into subwords once, for training and for its score.
Beside it stands a plain baseline from the counts of whole words. The most frequent words, a fixed
number, are broadcast with their counts; counts of all other words reach the documents through a join.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import attention
from offerlens.llm.words import LOWER, NOT_SPACE, Words, find_words, sliced, text_bytes
from offerlens.session import ensure_context_checkpoint_dir
from offerlens.sources.tables import read_table

# The end of a text counts as a word; no word has this hash in practice.
END = 0
FREQUENT_WORDS = 1 << 17
# The attention model learns in tasks of about so many words each.
TASK_WORDS = 1 << 22
# Each text is learnt in one of so many rounds; the tasks' weights are averaged after each. That fits
# held-out text as well as two passes over all texts, averaged after each pass.
ROUNDS = 4
# Weights are added up as whole multiples of this, so that the order of the tasks doesn't matter.
WEIGHT_UNIT = 2.0**-40
WAITING_WORDS = 1 << 22
BLOCK_IDS = 1 << 18
# Different words whose subwords a task keeps. Frequent ones come early, so later ones are not kept.
REMEMBERED_WORDS = 1 << 18
# Vectors of counts and weights are added up in so many parts.
VECTOR_PARTS = 64
SPACE = "▁"


def _merged(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def per_group(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of values[edges[i]:edges[i + 1]]; a sum does not depend on the groups around it."""
    sums = np.bincount(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), values, minlength=len(edges) - 1)
    return sums.astype(np.int64) if values.dtype.kind in "bi" else sums


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): occurrences of each word hash; every text has one END."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in sliced(batches):
            words = find_words(*text_bytes(batch.column("text")), NOT_SPACE, lower=True).hashes.view(np.int64)
            found, n = np.unique(words, return_counts=True)
            hashes += [found, np.array([END])]
            counts += [n, np.array([batch.num_rows])]
            waiting += len(found)
            if waiting > WAITING_WORDS:
                found, n = _merged(hashes, counts)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])
                hashes, counts, waiting = hashes[:1], counts[:1], 0
        found, n = _merged(hashes, counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent_from(counts: DataFrame) -> int:
    """A count that at most FREQUENT_WORDS words reach, from a histogram over powers of 2**(1/8)."""
    step = F.floor(F.log2("n") * 8).alias("step")
    words, least = 0, 1 << 62
    for row in sorted(counts.groupBy(step).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect(), reverse=True):
        words += row.words
        if words > FREQUENT_WORDS:
            break
        least = row.least
    return least


class Subwords:
    """Subword ids of lower-case words; a last id beyond the vocabulary ends and starts texts."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.edge = self.model.get_piece_size()
        # Hashes of the words met so far, in order, with the place and number of their ids in ``ids``.
        self.known, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def starting(self) -> np.ndarray:
        """Marks the subwords that start a word, and the id that ends texts."""
        return np.array([self.model.id_to_piece(i).startswith(SPACE) for i in range(self.edge)] + [True])

    def of_texts(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, with one ``edge`` at each text's end; number of ids of each word)."""
        found, first, at = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, found)
        met = np.zeros(len(found), bool)
        inner = place < len(self.known)
        met[inner] = self.known[place[inner]] == found[inner]
        new = np.flatnonzero(~met)
        spelled, new_lengths = self._spell(texts, words, first[new])
        new_starts = len(self.ids) + np.cumsum(new_lengths) - new_lengths
        starts, lengths = np.empty((2, len(found)), np.int64)
        starts[met], lengths[met] = self.starts[place[met]], self.lengths[place[met]]
        starts[new], lengths[new] = new_starts, new_lengths
        flat = np.concatenate([self.ids, spelled])
        self._remember(found[new], new_starts, new_lengths, flat)
        own = lengths[at]
        ends = np.cumsum(own)
        places = np.repeat(starts[at] - (ends - own), own) + np.arange(int(own.sum()))
        text_ends = np.append(0, ends)[words.first[1:]]
        return np.insert(flat[places], text_ends, self.edge), own

    def _spell(self, texts: pa.Array, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the chosen words in order, number of ids of each)."""
        data = LOWER[text_bytes(texts)[0]].tobytes()
        spans = zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())
        spelled = self.model.encode([data[a:b].decode(errors="replace") for a, b in spans], num_threads=1)
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        return np.fromiter((i for ids in spelled for i in ids), np.int32, int(lengths.sum())), lengths

    def _remember(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> None:
        """Keeps new words, whose ids are in ``flat`` after those of the known ones, while there is room."""
        room = REMEMBERED_WORDS - len(self.known)
        if room <= 0 or not len(hashes):
            return
        hashes, starts, lengths = hashes[:room], starts[:room], lengths[:room]
        self.ids = flat[: starts[-1] + lengths[-1]].copy()
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]


def encode_texts(texts: DataFrame, subword_model: bytes, columns: str = "", describe: Callable[[Words], dict] = lambda words: {}) -> DataFrame:
    """The rows with the subword ids of their text as bytes, ``ids``, in its place.

    ``place`` is a hash of doc_id and text; ``columns`` are those that ``describe`` returns for the words.
    """
    kept = [field for field in texts.schema if field.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(subword_model)
        for batch in sliced(batches):
            words = find_words(*text_bytes(batch.column("text")), NOT_SPACE, lower=True)
            ids, own = subwords.of_texts(batch.column("text"), words)
            ids = ids.astype(np.min_scalar_type(subwords.edge))
            ends = np.concatenate([[0], np.cumsum(per_group(own, words.first) + 1)]) * ids.itemsize
            found = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            names = [*(field.name for field in kept), "place"]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in names} | {"ids": found} | describe(words))

    schema = T.StructType([*kept, *T.StructType.fromDDL("place long, ids binary" + columns)])
    return texts.select("*", F.xxhash64("doc_id", "text").alias("place")).mapInArrow(encode, schema)


Texts = Iterator[tuple[np.ndarray, np.ndarray]]


def _blocks(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Texts:
    """(ids, lengths) of some texts at a time: about BLOCK_IDS ids, or one longer text."""
    for batch in batches:
        _, offsets, data = batch.column("ids").buffers()
        at = np.frombuffer(offsets, np.int32)[batch.column("ids").offset :][: batch.num_rows + 1].astype(np.int64) // kind.itemsize
        ids, start = np.frombuffer(data, kind), 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(at, at[start] + BLOCK_IDS, "right")) - 1, start + 1)
            yield ids[at[start] : at[end]].astype(np.int32), np.diff(at[start : end + 1])
            start = end


def _summed(encoded: DataFrame, vocabulary: int, size: int, work: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """Adds up the ``size`` whole numbers that ``work`` returns for the texts of each partition.

    Tasks pass them on in VECTOR_PARTS parts, without zeros; the parts are added up in parallel.
    """
    kind = np.min_scalar_type(vocabulary - 1)
    length = -(-size // VECTOR_PARTS)

    def packed(part: int, values: np.ndarray) -> pa.RecordBatch:
        cells = np.flatnonzero(values)
        columns = {"part": [part], "cells": [cells.astype(np.int32)], "numbers": [values[cells].astype(np.int64)]}
        return pa.RecordBatch.from_pydict(columns, schema=pa.schema({"part": pa.int32(), "cells": pa.list_(pa.int32()), "numbers": pa.list_(pa.int64())}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = work(_blocks(batches, kind))
        for part in range(VECTOR_PARTS):
            own = values[part * length : (part + 1) * length]
            if own.any():
                yield packed(part, own)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, numbers in zip(batch.column("part").to_pylist(), batch.column("cells"), batch.column("numbers")):
                sums.setdefault(part, np.zeros(length, np.int64))[cells.values.to_numpy()] += numbers.values.to_numpy()
        for part, values in sums.items():
            yield packed(part, values)

    schema = "part int, cells array<int>, numbers array<long>"
    found = encoded.select("ids").mapInArrow(run, schema).repartition("part").mapInArrow(add, schema).toArrow()
    values = np.zeros(length * VECTOR_PARTS, np.int64)
    for part, cells, numbers in zip(found["part"].to_pylist(), found["cells"], found["numbers"]):
        values[part * length + cells.values.to_numpy()] = numbers.values.to_numpy()
    return values[:size]


def train_attention(texts: DataFrame, subword_model: bytes, n_words: int) -> attention.Model:
    """The attention model, fitted to all texts (of ``n_words`` words)."""
    return fit_attention(encode_texts(texts, subword_model), Subwords(subword_model).starting(), n_words)


def fit_attention(encoded: DataFrame, starting: np.ndarray, n_words: int) -> attention.Model:
    """The attention model, fitted to all texts that ``encode_texts`` returned (of ``n_words`` words).

    ``starting`` is that of the ``Subwords``. What a task learns, and in which order, follows from
    the texts alone, not from their files. In each round every task trains the model on its own texts of that round; then the weights are
    averaged, those of a subword by how often each task met it.
    """
    vocabulary = len(starting)

    def number(texts: Texts) -> np.ndarray:
        return sum((np.bincount(ids, minlength=vocabulary) for ids, _ in texts), np.zeros(vocabulary, np.int64))

    dealt = encoded.select("place", "ids").repartition(-(-n_words // TASK_WORDS) or 1, "place").sortWithinPartitions("place")
    encoded = dealt.select(F.pmod("place", F.lit(ROUNDS)).alias("round"), "ids").checkpoint()
    rounds = [encoded.where(F.col("round") == i) for i in range(ROUNDS)]
    counts_of = [_summed(part, vocabulary, vocabulary, number) for part in rounds]
    counts = sum(counts_of)
    classes = attention.first_classes(counts)
    for _ in range(4):
        size = 2 * attention.CLASSES * vocabulary
        near = _summed(encoded, vocabulary, size, lambda texts: sum((attention.neighbour_counts(*t, classes) for t in texts), np.zeros(size, np.int64)))
        classes = attention.regrouped(classes, near, counts)
    model = attention.new_model(classes, counts, starting)
    names = list(model.weights)
    ends = np.cumsum([w.size for w in model.weights.values()])

    def learn(texts: Texts, counts: np.ndarray) -> np.ndarray:
        """How far one task moves each weight, times the task's share of the round's ``counts``."""
        own = np.zeros(vocabulary, np.int64)

        def counted() -> Texts:
            for ids, lengths in texts:
                own[:] += np.bincount(ids, minlength=vocabulary)
                yield ids, lengths

        trained = attention.train(model, counted()).weights
        shares = {name: own.sum() / max(counts.sum(), 1) for name in names} | {"token": (own / np.maximum(counts, 1))[:, None]}
        moved = [((trained[name].astype(float) - model.weights[name]) * shares[name]).reshape(-1) for name in names]
        return np.rint(np.concatenate(moved) / WEIGHT_UNIT)

    for part, met in zip(rounds, counts_of):
        moved = np.split(_summed(part, vocabulary, int(ends[-1]), lambda texts: learn(texts, met)) * WEIGHT_UNIT, ends[:-1])
        weights = {name: (model.weights[name] + m.reshape(model.weights[name].shape)).astype(np.float32) for name, m in zip(names, moved)}
        model = attention.Model(weights, classes, model.shares, model.starts)
    return model


def spelled_words(model: attention.Model, ids: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability, given the text before, of each word and of each text's end.

    ``ids`` and ``lengths`` are those of ``Subwords.of_texts``; text i has the words ``first[i]`` to
    ``first[i + 1]``. A word is spelled when its subwords come and then anything but a subword that
    would continue it. So the words that can come next and the end of the text share a probability of 1.
    Several words in a row may stand as one.
    """
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Each text before has one id for its end.
    starts = np.cumsum(lengths) - lengths + texts
    ends = np.append(0, np.cumsum(lengths))[first[1:]] + np.arange(len(first) - 1)
    found, boundary = model.log10(ids, per_group(lengths, first) + 1)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    inner = np.ones(len(ids), bool)
    inner[ends] = False
    words = np.bincount(owner, found[inner], minlength=len(lengths))
    return words - boundary[starts] + boundary[starts + lengths], found[ends] - boundary[ends]


def language_model_scores(documents: DataFrame, training: DataFrame | Column, subword_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words (split at ASCII white space, A-Z in lower case) and one end. With c the
    token's count among the N training tokens and V distinct ones, ``base_score`` adds up
    log10((c + 1) / (N + V + 1)); ``n_known`` counts tokens with c > 0. ``score`` is the log10
    probability of the text under the attention model. A NULL or empty text is only an end. Repeated
    rows get equal results; other columns are ignored. ``training`` has doc_id and text, or is a
    condition that picks documents.
    """
    spark = documents.sparkSession
    ensure_context_checkpoint_dir(spark)
    subword_model = Path(subword_file).read_bytes()
    if isinstance(training, Column):
        texts = documents.select("doc_id", "text", F.lit(True).alias("scored"), F.coalesce(training, F.lit(False)).alias("learnt"))
    else:
        texts = documents.select("doc_id", "text", F.lit(True).alias("scored"), F.lit(False).alias("learnt"))
        texts = texts.union(training.select("doc_id", "text", F.lit(False), F.lit(True)))
    counts = count_words(texts.where("learnt")).checkpoint()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n, unit = totals[0], -np.log10(totals[0] + totals[1] + 1)
    frequent = counts.where(F.col("n") >= _frequent_from(counts)).toPandas().sort_values("word")
    # One entry more, so that a search past the end finds no word.
    known_words = np.append(frequent["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    known = spark.sparkContext.broadcast((known_words, np.append(frequent["n"].to_numpy(np.int64), 0)))

    def describe(words: Words) -> dict:
        frequent, counts = known.value
        hashes, first = words.hashes.view(np.int64), words.first
        at = np.searchsorted(frequent, hashes)
        found = np.where(frequent[at] == hashes, counts[at], 0)
        end = np.searchsorted(frequent, END)
        ends = counts[end] if frequent[end] == END else 0
        rare = np.flatnonzero(found == 0)
        cuts = pa.array(np.searchsorted(words.owners[rare], np.arange(len(first))).astype(np.int32))
        return {
            "n_tokens": pa.array(words.counts + 1),
            "frequent": pa.array(per_group(found > 0, first) + int(ends > 0)),
            "bonus": pa.array(per_group(np.log10(found + 1), first) + np.log10(ends + 1)),
            "words": pa.ListArray.from_arrays(cuts, pa.array(hashes[rare])),
        }

    columns = ", n_tokens long, frequent long, bonus double, words array<long>"
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    encoded = encode_texts(numbered, subword_model, columns, describe).checkpoint()
    starting = Subwords(subword_model).starting()
    model = spark.sparkContext.broadcast(fit_attention(encoded.where("learnt"), starting, n))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for ids, lengths in _blocks([batch], np.min_scalar_type(len(starting) - 1)):
                # All words of a text as one, and its end.
                spelled, ended = spelled_words(model.value, ids, lengths - 1, np.arange(len(lengths) + 1))
                scores.append(spelled + ended)
            yield batch.drop_columns(["ids"]).append_column("score", pa.array(np.concatenate(scores)))

    results = encoded.where("scored").select("doc_id", "row", "n_tokens", "frequent", "bonus", "ids")
    schema = T.StructType([*(field for field in results.schema if field.name != "ids"), T.StructField("score", T.DoubleType())])
    rare = encoded.where("scored").select("row", F.explode("words").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_bonus"))
    return results.mapInArrow(score, schema).join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("bonus") + F.coalesce("rare_bonus", F.lit(0.0)) + F.col("n_tokens") * F.lit(float(unit))).alias("base_score"),
        "score",
    )


def language_model_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores all ``documents``; a seventh of the ids, by checksum, is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    subwords = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = language_model_scores(documents, ~held_out, subwords)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
