"""Quality rules on how much of a text repeats itself.

Rolling hashes of word n-grams find the characters that lie inside repeated n-grams of
several lengths and inside repeated lines. Pages of honest prose repeat little of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerlens.llm.words import NOT_SPACE, SPACES, Words, covered, find_words, mix, sliced, text_bytes, window_hashes
from offerlens.sources.tables import read_table

# Largest share of characters (percent) inside repeats of n-grams, by n-gram length.
REPEATED_NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
# Largest share of characters (percent) in lines that occurred earlier in the text.
REPEATED_LINE_LIMIT = 20
SYMBOLS = b"#*$%&|<>"
SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS))
MIN_WORDS = 20
REPEAT_WINDOW = 8
REPEATED_WORDS_LIMIT = 30
# Text measured at once; the arrays beside it take many times as much.
MEASURED_BYTES = 1 << 19

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COLUMNS = ", ".join(f"{c} long" for c in MEASURES) + ", base_failed boolean, kept boolean, line_coverage double, ngram_coverage map<int,double>"


def _repeats(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that occur twice or more in their text: all, and all but the first."""
    at, hashes = window_hashes(words, size)
    keys = mix(hashes + words.owners[at].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    earlier[order[:-1][same]] = True
    return at[later | earlier], at[later]


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """(lines with a word that equal an earlier line, their characters)."""
    if b"\n" not in text:
        return 0, 0
    seen: set[bytes] = set()
    n = chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            n += 1
            chars += len(line.decode(errors="replace").translate(dict.fromkeys(SPACES)))
        elif line.strip(SPACES):
            seen.add(line)
    return n, chars


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and repetition coverage of each text."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, NOT_SPACE, lower=False)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    def per_word(flags: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags if values is None else flags * values, dtype=np.int64)])[words.first])

    # A character is counted at its first byte.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    lengths = characters[words.ends] - characters[words.starts]
    raw = data.tobytes()
    lines = [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    total = len(words.hashes)
    word_chars = per_word(lengths)
    repeated, _ = _repeats(words, REPEAT_WINDOW)
    found = {
        "n_words": words.counts.astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": per_text(SYMBOL_BYTES[data]),
        "n_dup_lines": np.array([n for n, _ in lines], np.int64),
        "n_repeat_words": per_word(covered(repeated, REPEAT_WINDOW, total)),
    }
    whole = np.maximum(word_chars, 1)
    found["lines"] = np.array([chars for _, chars in lines], np.int64) * 100 / whole
    for size in REPEATED_NGRAM_LIMITS:
        _, later = _repeats(words, size)
        found[f"ngram{size}"] = per_word(covered(later, size, total), lengths) * 100 / whole
    return found


def _verdicts(m: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(basic rule failed, kept) for each measured text."""
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > REPEATED_WORDS_LIMIT * m["n_words"])
    kept = ~failed & (m["lines"] <= REPEATED_LINE_LIMIT)
    for size, limit in REPEATED_NGRAM_LIMITS.items():
        kept &= m[f"ngram{size}"] <= limit
    return failed, kept


def drop_repetitive(documents: DataFrame) -> DataFrame:
    """The documents that ``repetition_rules`` keeps, all columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=MEASURED_BYTES):
            yield batch.filter(pa.array(_verdicts(measure(batch.column("text")))[1]))

    return documents.mapInArrow(keep, documents.schema)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, whether a basic rule failed and whether it is kept.

    Basic rules ask for 20 words and for at most 30 % of the words inside eight-word windows
    that the text repeats. A document that passes is kept if the shares of its characters in
    repeated n-grams (``ngram_coverage``, percent by length) and repeated lines
    (``line_coverage``) stay within the limits. A NULL or empty text has no words and fails.
    Every row is judged alone, so repeated rows get equal results; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=MEASURED_BYTES):
            m = measure(batch.column("text"))
            failed, kept = _verdicts(m)
            n, sizes = batch.num_rows, list(REPEATED_NGRAM_LIMITS)
            coverage = pa.MapArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * len(sizes)),
                pa.array(np.tile(np.array(sizes, np.int32), n)),
                pa.array(np.stack([m[f"ngram{s}"] for s in sizes], 1).reshape(-1)),
            )
            columns = [batch.column("doc_id"), *(pa.array(m[c]) for c in MEASURES), pa.array(failed), pa.array(kept), pa.array(m["lines"]), coverage]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(COLUMNS)])
    names = schema.names
    return documents.select("doc_id", "text").mapInArrow(judge, schema)


def repetition_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return repetition_rules(read_table(spark, tables_dir, "documents"))
