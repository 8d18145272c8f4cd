"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Weights are fitted with the FTRL-proximal method: every coordinate has its own learning rate,
and an L1 penalty keeps weights at zero until their evidence is strong. What remains is a few
thousand weights, which are broadcast to score the whole corpus in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import ALPHANUMERIC, LOWER, find_words, mix, sliced, text_bytes, window_hashes
from offerlens.sources.tables import read_table

FEATURE_BITS = 22
STEM_BYTES = 5
# At most so many labelled documents are used to fit the weights.
TRAINING_DOCUMENTS = 20_000
PASSES = 6
LEARNING_RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 16.0, 0.1
# Toxic examples are about a tenth of the labels.
TOXIC_WEIGHT = 5.0
TOXIC_FROM = 0.7


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word, word start, word pair and pair around one word."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ALPHANUMERIC, lower=True)
    owners = words.owners
    stems = np.zeros(len(owners), np.uint64)
    for k in range(STEM_BYTES):
        at = np.minimum(words.starts + k, words.ends - 1)
        stems = stems << np.uint64(8) | np.where(words.starts + k < words.ends, LOWER[data[at]], 0).astype(np.uint64)
    found = [(owners, mix(words.hashes + np.uint64(1))), (owners, mix(stems))]
    for step in (1, 2):
        at, pairs = window_hashes(words, 2, step)
        found.append((owners[at], mix(pairs + np.uint64(step))))
    features = np.concatenate([f for _, f in found]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([o for o, _ in found]), features.astype(np.int64)


def fit(examples: list[np.ndarray], toxic: list[int]) -> tuple[float, np.ndarray, np.ndarray]:
    """(bias, features, weights) with the non-zero weights after PASSES over the examples."""
    bias = 1 << FEATURE_BITS
    gradients, squares = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z, n = gradients[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2)

    for _ in range(PASSES):
        for features, label in zip(examples, toxic):
            at = np.append(features, bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            error *= TOXIC_WEIGHT if label else 1.0
            n = squares[at]
            gradients[at] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / LEARNING_RATE * w
            squares[at] = n + error**2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    return float(final[-1]), kept, final[kept]


def train(documents: DataFrame, labels: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Fits weights to labelled documents: at most TRAINING_DOCUMENTS ids, picked by hash.

    A document labelled more than once is toxic if any label says so. NULL ids and labels are
    left out. Without labels every score is one half.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            owners, features = text_features(batch.column("text"))
            pairs = np.unique(owners << FEATURE_BITS | features)
            cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) << FEATURE_BITS)
            values = pa.array((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), lists], ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, toxic = [], []
        for batch in batches:
            examples += [row.values.to_numpy() for row in batch.column("features")]
            toxic += batch.column("toxic").to_pylist()
        bias, features, weights = fit(examples, toxic)
        yield pa.RecordBatch.from_pydict({"bias": [bias], "features": [features.tolist()], "weights": [weights.tolist()]})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("toxic").cast("int"), "text")
    schema = T.StructType([texts.schema["doc_id"], T.StructField("toxic", T.IntegerType()), T.StructField("features", T.ArrayType(T.IntegerType()))])
    # The sample is bounded, and its order is fixed, so a repeated task learns the same weights.
    sample = texts.mapInArrow(extract, schema).repartition(1).sortWithinPartitions(F.xxhash64("doc_id", "features"))
    row = sample.mapInArrow(learn, "bias double, features array<long>, weights array<double>").first()
    if row is None:  # no labels to learn from
        return 0.0, np.zeros(0, np.int64), np.zeros(0)
    return row.bias, np.array(row.features, np.int64), np.array(row.weights)


def toxicity_scores(documents: DataFrame, model: tuple[float, np.ndarray, np.ndarray]) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on).

    A feature counts once however often the text repeats it, so long texts aren't toxic for
    their length. NULL and empty texts get the score of a text without any evidence. Repeated
    rows get equal scores; other columns are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, features, values = shipped.value
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[features] = values
        for batch in sliced(batches):
            owners, found = text_features(batch.column("text"))
            telling = np.flatnonzero(weights[found])
            pairs = np.unique(owners[telling] << FEATURE_BITS | found[telling])
            evidence = weights[pairs & ((1 << FEATURE_BITS) - 1)]
            sums = bias + np.bincount(pairs >> FEATURE_BITS, evidence, minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            predicted = pa.array((scores >= TOXIC_FROM).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all ``documents``; a third of the ids, by checksum, is held out from training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(documents, labels.where(~held_out))
    return toxicity_scores(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
