"""Plain versions of the corpus operators for small inputs, one document at a time."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def repetition(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed


def components(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """(doc_id, set size, smallest linked doc_id) by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = lower_words(text)
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        smallest[g] += [doc_id] if doc_id is not None else []
    return [(doc_id, len(s), min(smallest[g], default=None)) for (doc_id, _), s, g in zip(rows, sets, group)]


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """(doc_id, bytes, removed, spans, rest) for documents with different ids."""
    seen: set[bytes] = set()
    out = []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        spans = sum(1 for g, _ in itertools.groupby(gone) if g)
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def unigram_scores(rows: list[tuple], training: list[tuple]) -> list[tuple]:
    """(doc_id, tokens, known tokens, training tokens, base score); None is a text's end."""
    counts = Counter(itertools.chain.from_iterable([*lower_words(t), None] for _, t in training))
    total, distinct = sum(counts.values()), len(counts)
    out = []
    for doc_id, text in rows:
        tokens = [*lower_words(text), None]
        score = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        out.append((doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, score))
    return out


def passages(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    """(words, words inside item windows, ids of items with such windows)."""
    words = LETTERS.findall((text or "").translate(UPPER))
    hit, found = set(), set()
    for item, item_text in items:
        own = LETTERS.findall((item_text or "").translate(UPPER))
        windows = {tuple(own[i : i + size]) for i in range(max(len(own) - size, 0) + 1)} if own else set()
        for window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
