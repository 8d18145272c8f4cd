"""Token counts of whole texts for a sentencepiece BPE model, without encoding every word.

No piece of such a model continues past the start of a new word, so a text's tokens are those
of its pre-tokens: a run of spaces with the word after it. Each vocabulary string is encoded
once up front; those that come back as one token are proven to count as one wherever they
stand as a pre-token. Only other pre-tokens are merged by the model, once per process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.words import sliced, text_bytes
from offerlens.sources.tables import read_table

SPACE = "▁"
PRE_TOKEN = re.compile(" *[^ ]+| +")
# Pre-tokens whose counts a process keeps. Frequent ones come early, so later ones are not kept.
REMEMBERED = 1 << 20


class TokenCounter:
    """Counts tokens as the model's own encoder does, without begin or end tokens."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece spans several words: texts of this model can't be counted word by word")
        words = [p.replace(SPACE, " ") for p in pieces if p.startswith(SPACE) and len(p) > 1]
        self.counts = {w: 1 for w, n in zip(words, self._encoded(words)) if n == 1} | {" ": 1}

    def _encoded(self, pre_tokens: list[str]) -> list[int]:
        """The encoder puts one space before each text, which stands for the pre-token's own."""
        return [len(ids) for ids in self.model.encode([p[1:] for p in pre_tokens], num_threads=1)]

    def count(self, texts: list[str | None]) -> list[int]:
        split = [PRE_TOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.counts))
        counts = self.counts if len(self.counts) < REMEMBERED else dict(self.counts)
        counts.update(zip(new, self._encoded(new)))
        return [sum(map(counts.__getitem__, pre_tokens)) for pre_tokens in split]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    A NULL text counts as empty and has no tokens. Rows may repeat; other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in sliced(batches):
            texts = batch.column("text")
            sizes = np.diff(text_bytes(texts)[1])
            tokens = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), tokens], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = documents.select("doc_id", "text").mapInArrow(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table under the 32,000-piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
