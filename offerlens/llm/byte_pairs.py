"""Byte-level BPE encoding and decoding through a sentencepiece model made from the ranks.

The vocabulary's byte strings become pieces by writing each byte as one character; a piece's
score is its negative rank, so the encoder joins the lowest-ranked pair first, as byte-level
BPE does. The model is serialised directly from the vocabulary: nothing is trained. Texts are
split into pre-tokens, each encoded on its own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from offerlens.llm.words import sliced
from offerlens.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes are written as the characters from here on, all beyond white space and control codes.
FIRST_CHARACTER = 0x100
BYTE_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}
# Pieces of text whose ids a process keeps. Frequent ones come early, so later ones are not kept.
REMEMBERED = 1 << 18
# Text encoded at once: its pieces are Python objects, which take many times as much.
ENCODED_BYTES = 1 << 19


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message: length-delimited bytes, a varint or a float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model whose id for each piece is its rank; one unknown piece follows."""
    pieces = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if rank != len(pieces):
            raise ValueError(f"ranks must be gapless from 0; {len(pieces)} is missing")
        text = "".join(map(BYTE_CHARACTERS.__getitem__, token)).encode()
        pieces.append(_field(1, _field(1, text) + _field(2, float(-rank)) + _field(3, 1)))
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(pieces) - 1)  # BPE, size, unknown id
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file: base64 and number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def _newer_characters() -> dict[str, set[str]]:
    """Characters that only the splitting engine here counts as letters (or as numbers).

    It follows a newer version of Unicode than the tiktoken library, whose split counts.
    """
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    newer = {}
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        newer[kind] = set(regex.findall(kind, characters)) - set(known.decode(known.encode_ordinary(characters)))
    return newer


SPLIT = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=1)
def _careful_split() -> regex.Pattern:
    """The split without the newer characters; much slower, so only for texts that have some."""
    pattern = SPLIT_PATTERN
    for kind, characters in _newer_characters().items():
        if characters:
            pattern = pattern.replace(kind, f"[{kind}--[{''.join(sorted(characters))}]]")
    return regex.compile(pattern, regex.V1)


def split_text(text: str) -> list[str]:
    """Pre-tokens of a text."""
    if text.isascii() or all(map(set.isdisjoint, _newer_characters().values(), (text, text))):
        return SPLIT.findall(text)
    return _careful_split().findall(text)


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(ranks))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text.

        A pre-token never continues past a space that stands before a word, so texts are cut
        there first and every distinct piece is split and encoded only once.
        """
        cut = [_pieces(t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        split = [split_text(piece) for piece in new]
        words = self._encode_pre_tokens(list(set().union(*split)))
        # Ids are packed while they are put together: far fewer objects than lists of numbers.
        packed = [b"".join(map(words.__getitem__, pre_tokens)) for pre_tokens in split]
        room = max(REMEMBERED - len(self.known), 0)
        self.known.update(zip(new, packed))
        ids = [array("I", b"".join(map(self.known.__getitem__, pieces))).tolist() for pieces in cut]
        for piece in new[room:]:
            del self.known[piece]
        return ids

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> dict[str, bytes]:
        """Packed ids by pre-token; one that is itself in the vocabulary is one token."""
        ranks = [self.ranks.get(p.encode()) for p in pre_tokens]
        merged = [p for p, rank in zip(pre_tokens, ranks) if rank is None]
        spelled = [p.encode().decode("latin-1").translate(BYTE_CHARACTERS) for p in merged]
        whole = {p: array("I", (rank,)).tobytes() for p, rank in zip(pre_tokens, ranks) if rank is not None}
        ids = self.model.encode(spelled, num_threads=1)
        return whole | {p: array("I", found).tobytes() for p, found in zip(merged, ids)}

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


LONE_SPACE = re.compile(r" (?!\S)")
WORD_START = re.compile(r"(?= \S)")


def _pieces(text: str) -> list[str]:
    """The text cut before each space that stands before a word."""
    if LONE_SPACE.search(text):
        return WORD_START.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


@lru_cache(maxsize=1)
def _byte_pairs(content: bytes) -> BytePairs:
    return BytePairs(read_ranks(content))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, ids (token ids of the whole text) and the decoded bytes.

    A NULL or empty text has no ids. Rows may repeat; other columns are ignored.
    """
    return _encoded(documents, rank_file, {"ids": pa.list_(pa.int32()), "decoded": pa.binary()}, lambda ids, decoded: (ids, decoded))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas)
    and of the decoded bytes, in lower-case hex."""

    decimal = [str(i) for i in range(len(read_ranks(Path(rank_file).read_bytes())))]

    def digest(ids: list[int], decoded: bytes) -> tuple[int, str, str]:
        joined = ",".join(map(decimal.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()

    columns = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _encoded(documents, rank_file, columns, digest)


def _encoded(documents: DataFrame, rank_file: str, columns: dict[str, pa.DataType], row: Callable) -> DataFrame:
    content = documents.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(c, from_arrow_type(t)) for c, t in columns.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _byte_pairs(content.value)
        for batch in sliced(batches, size=ENCODED_BYTES):
            rows = [row(ids, coder.decode(ids)) for ids in coder.encode(batch.column("text").to_pylist())]
            values = [pa.array(column, kind) for column, kind in zip(zip(*rows), columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", *columns])

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def token_digests_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table under the multilingual 50,000-token vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
