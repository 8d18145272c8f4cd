"""Words of many texts at once, found and hashed in numpy on the texts' UTF-8 bytes.

The operators of this package look at words through 64-bit hashes. A word is a maximal run
of "word bytes"; bytes of multi-byte characters always count as word bytes, so runs of bytes
and runs of characters are the same thing. Work is done block by block, so memory follows
the block size plus eight bytes a word, also for a very long text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 1 << 21
# Polynomial hashes modulo 2**64 are weak for long inputs; longer words get a digest.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_set(inside: bytes) -> np.ndarray:
    """Lookup table by byte value: True for the given bytes and all bytes from 128."""
    table = np.zeros(256, bool)
    table[128:] = True
    table[list(inside)] = True
    return table


SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Everything except the six ASCII white-space characters.
NOT_SPACE = byte_set(bytes(b for b in range(128) if b not in SPACES))
# ASCII letters in lower case, digits and every character beyond ASCII.
ALPHANUMERIC = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets): text i is bytes[offsets[i]:offsets[i + 1]]; NULL is empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def sliced(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts in order; those of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool) -> Words:
    """Words of the texts that ``text_bytes`` returned; ``lower`` folds A-Z first."""
    breaks = np.unique(offsets)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = _block_end(data, breaks, word_bytes, at, lower)
        block = LOWER[data[at:end]] if lower else data[at:end]
        cuts = breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, end)] - at
        inside = word_bytes[block]
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        before[cuts], after[cuts[cuts > 0] - 1] = False, False
        s = np.flatnonzero(inside & ~before)
        e = np.flatnonzero(inside & ~after) + 1
        hashes.append(_hash_runs(block, s, e))
        starts.append(s + at)
        ends.append(e + at)
        at = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    s = np.concatenate(starts)
    return Words(np.concatenate(hashes), s, np.concatenate(ends), np.searchsorted(s, offsets))


def _block_end(data: np.ndarray, breaks: np.ndarray, word_bytes: np.ndarray, at: int, lower: bool) -> int:
    """End of the block from ``at``: never inside a word."""
    end = at + BLOCK_BYTES
    while end < len(data):
        part = data[end - 1 : end - 1 + BLOCK_BYTES]
        gaps = np.flatnonzero(~word_bytes[LOWER[part] if lower else part])
        text_end = breaks[np.searchsorted(breaks, end)]
        found = end + int(gaps[0]) if len(gaps) else end + BLOCK_BYTES
        if len(gaps) or text_end <= found:
            return int(min(found, text_end))
        end = found
    return len(data)


def _hash_runs(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(1 << max(len(block) - 1, 1).bit_length())
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block] * up[: len(block)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(block[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each place (for sizes up to LONG_WORD)."""
    up, down = _powers(1 << min(max(len(data), 1), BLOCK_BYTES + size).bit_length())
    hashes = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for at in range(0, len(hashes), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes[at : at + BLOCK_BYTES] = mix((sums[size:] - sums[:-size]) * down[: len(sums) - size])
    return hashes


def window_hashes(words: Words, size: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each window of ``size`` words, ``step`` apart, inside one text."""
    reach = (size - 1) * step
    n = max(len(words.hashes) - reach, 0)
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words.hashes[k * step : k * step + n]
    owners = words.owners
    at = np.flatnonzero(owners[:n] == owners[reach:])
    return at, mix(hashes[at] + np.uint64(size))


def covered(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each of ``total`` places, whether a run of ``length`` from one of ``first`` covers it."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + length, total), -1)
    return np.cumsum(change[:-1]) > 0
