"""Alignment of two tokenizers' tokens over the same texts.

One tokenizer is a byte-level BPE, the other a sentencepiece BPE. Both cover the same bytes, so
their tokens can be compared by where they end: places where tokens of both end cut a text into
groups, the smallest parts that both write with whole tokens. The last tokens of a group end
together and are linked. Counts of linked pairs over the corpus tell which tokens stand for
each other.

Two tokens that end together are equal, or one is the end of the other. That bounds the number of
different links by the vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from offerlens.llm.words import sliced
from offerlens.session import new_workspace
from offerlens.sources.tables import read_table

SPACE = "▁"
# Pieces of text whose groups a process keeps. Frequent ones come early, so later ones are not kept.
REMEMBERED = 1 << 18
LONE_SPACE = re.compile(r"\s ")
WORD_END = re.compile(r"(?<=\S)(?= )")


def byte_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own byte, the characters from U+0100 on for the
    others, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """Bytes of each token id of a byte-level tokenizer file; special tokens have none."""
    described = json.loads(tokenizer)
    vocabulary, byte = described["model"]["vocab"], byte_of_characters()
    special = {t["content"] for t in described["added_tokens"]}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if token not in special:
            tokens[i] = bytes(map(byte.__getitem__, token))
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each token id of a sentencepiece model; control and unknown tokens have none."""
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if SPACE in piece.lstrip(SPACE):
            raise ValueError("a piece spans several words: texts of this model can't be encoded word by word")
        if model.is_byte(i):
            tokens.append(bytes([int(piece[1:-1], 16)]))
        else:
            tokens.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
    return tokens


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """Sorted codes (A id * number of B tokens + B id) of all pairs that can end together."""
    by_bytes: tuple[dict, dict] = ({}, {})
    for known, tokens in zip(by_bytes, (a_tokens, b_tokens)):
        for i, token in enumerate(tokens):
            known.setdefault(token, []).append(i)
    size = len(b_tokens)
    codes = [a * size + b for a, t in enumerate(a_tokens) for k in range(len(t)) for b in by_bytes[1].get(t[k:], ())]
    codes += [a * size + b for b, t in enumerate(b_tokens) for k in range(1, len(t)) for a in by_bytes[0].get(t[k:], ())]
    return np.unique(np.array(codes, np.int64))


class Aligned(NamedTuple):
    """A piece of text: its groups as text (``a1,a2|b1;a3|b2``), the links at their ends, packed, and its tokens."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


class Aligner:
    """Encodes texts with both tokenizers and cuts the tokens into groups."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_tokens, self.b_tokens = byte_level_tokens(tokenizer), piece_tokens(self.b)
        self.links = possible_links(self.a_tokens, self.b_tokens)
        self.space = [self.b.piece_to_id(SPACE)]
        self.known: dict[str, Aligned | None] = {}

    def align(self, texts: list[str | None]) -> list[list[Aligned]]:
        """The aligned pieces of each text; none where a tokenizer doesn't give the text back.

        Neither tokenizer has tokens that continue from the end of a word into the space after
        it, so texts are cut there and every distinct piece is encoded only once.
        """
        cut = [_pieces(t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        found = self.known if len(self.known) < REMEMBERED else dict(self.known)
        a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        # The model puts one space before each text, which stands for the piece's own.
        b = self.b.encode([p[1:] for p in new], num_threads=1)
        found.update(zip(new, self._groups(new, a, [ids or self.space for ids in b])))
        rows = [list(map(found.__getitem__, pieces)) for pieces in cut]
        return [[] if None in row else row for row in rows]

    def _groups(self, pieces: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[Aligned | None]:
        a_bytes, b_bytes, size = self.a_tokens.__getitem__, self.b_tokens.__getitem__, len(self.b_tokens)
        rows, codes = [], array("q")
        for piece, a, b in zip(pieces, a_ids, b_ids):
            x, y = list(map(a_bytes, a)), list(map(b_bytes, b))
            if not b"".join(x) == b"".join(y) == piece.encode():
                rows.append(None)
                continue
            a_ends, b_ends = dict(zip(accumulate(map(len, x)), count(1))), dict(zip(accumulate(map(len, y)), count(1)))
            groups, i, j = [], 0, 0
            for end in sorted(a_ends.keys() & b_ends.keys()):
                to_i, to_j = a_ends[end], b_ends[end]
                groups.append(f"{_decimal(a[i:to_i])}|{_decimal(b[j:to_j])}")
                codes.append(a[to_i - 1] * size + b[to_j - 1])
                i, j = to_i, to_j
            rows.append((";".join(groups), len(codes), len(a), len(b)))
        packed = np.searchsorted(self.links, np.frombuffer(codes, np.int64)).astype(np.int32).tobytes()
        aligned, start = [], 0
        for row in rows:
            if row:
                groups, end, n_a, n_b = row
                aligned.append(Aligned(groups, packed[4 * start : 4 * end], n_a, n_b))
                start = end
            else:
                aligned.append(None)
        return aligned


def _decimal(ids: list[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


def _pieces(text: str) -> list[str]:
    """A space and the text, cut before each space that follows a word."""
    if LONE_SPACE.search(text) or text[0] == " ":
        return WORD_END.split(" " + text)
    return list(map(" ".__add__, text.split(" ")))


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    # Tasks already use all cores; the library's own threads would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(tokenizer, model)


def _aligned(documents: DataFrame, files: tuple[str, str], columns: dict[str, pa.DataType], row: Callable) -> DataFrame:
    content = documents.sparkSession.sparkContext.broadcast((Path(files[0]).read_text(), Path(files[1]).read_bytes()))
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(c, from_arrow_type(t)) for c, t in columns.items())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*content.value)
        for batch in sliced(batches):
            rows = map(row, aligner.align(batch.column("text").to_pylist()))
            values = [pa.array(column, kind) for column, kind in zip(zip(*rows), columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", *columns])

    return documents.select("doc_id", "text").mapInArrow(align, schema)


def aligned_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document: doc_id and groups, an array of (a, b) token ids that cover the same text.

    The text is encoded with one space before it. NULL and empty texts have no groups, and neither
    have texts that a tokenizer doesn't give back unchanged. Rows may repeat; other columns are ignored.
    """
    ids = pa.list_(pa.int32())
    kind = pa.list_(pa.struct([("a", ids), ("b", ids)]))

    def groups(pieces: list[Aligned]) -> tuple[list[dict]]:
        both = (group.split("|") for piece in pieces for group in piece.groups.split(";"))
        return ([{"a": [*map(int, a.split(","))], "b": [*map(int, b.split(","))]} for a, b in both],)

    return _aligned(documents, (byte_level_file, piece_file), {"groups": kind}, groups)


def _digest(pieces: list[Aligned]) -> tuple[int, int, str, bytes]:
    if not pieces:
        return 0, 0, "", b""
    texts, links, n_a, n_b = zip(*pieces)
    return sum(n_a), sum(n_b), hashlib.sha256(";".join(texts).encode()).hexdigest(), b"".join(links)


def link_counts(linked: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` possible links occurs in the packed ``links`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int32), minlength=size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["link", "n"])

    # At most one row for each possible link reaches the driver.
    found = linked.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    return counts


def link_statistics(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per document: its token, group and link counts, and how common its links are in the corpus.

    ``n_best`` counts links that are the most frequent ones of their sentencepiece token, ties
    included; ``count_sum`` adds up how often each link occurs in all documents. ``groups_sha256``
    is a digest of the groups. Documents without groups (see ``aligned_tokens``) have zeros and ''.
    """
    spark = documents.sparkSession
    columns = {"n_a": pa.int64(), "n_b": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary()}
    path = new_workspace(spark, "token-links")
    # Stored, so that the texts are encoded only once.
    _aligned(documents, (byte_level_file, piece_file), columns, _digest).write.option("compression", "zstd").parquet(path)
    linked = spark.read.parquet(path)

    a_tokens = byte_level_tokens(Path(byte_level_file).read_text())
    b_tokens = piece_tokens(sentencepiece.SentencePieceProcessor(model_file=piece_file))
    links = possible_links(a_tokens, b_tokens)
    counts = link_counts(linked, len(links))
    highest = np.zeros(len(b_tokens), np.int64)
    np.maximum.at(highest, links % len(b_tokens), counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[links % len(b_tokens)]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            found = [np.frombuffer(packed, np.int32) for packed in batch.column("links").to_pylist()]
            numbers = [[len(f), int(best[f].sum()), int(counts[f].sum())] for f in found]
            n, n_best, total = (pa.array(column, pa.int64()) for column in np.array(numbers, np.int64).reshape(-1, 3).T)
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*kept, n, n, n_best, total], names)

    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL("n_a long, n_b long, groups_sha256 string, n_groups long, n_links long, n_best long, count_sum long")])
    names = schema.names
    return linked.mapInArrow(weigh, schema)


def link_statistics_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Link statistics of the ``documents`` table for the 50,000-token and the 32,000-piece vocabularies."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_dir, "documents")
    return link_statistics(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
