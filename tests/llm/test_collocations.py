"""Collocations against counts of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from offerlens.llm import collocations

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if a >= least and len(p) > 1]
        inner = {
            p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]
        }
        scored = []
        for p in set(frequent) - inner:
            cuts = [(1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "été", "a-b", "x" * 300, "\N{GRINNING FACE}"]
    rows = [(None, None), ("en", ""), (None, "new york"), ("en", " \t.,;")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", "und", None]), text + rng.choice(["", "new york city the"])))
    rows += rows[:50]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(5)
    for least, top in ((3, 2000), (20, 7)):
        found = collocations.collocations(documents, least, top)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect())) == counted(rows, least, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_long_texts_are_counted_in_blocks(spark, monkeypatch):
    text = "a b c d " * 5000
    documents = spark.createDataFrame([("en", text)], "lang string, text string")
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 1000)
    assert sorted(map(tuple, collocations.collocations(documents, 100).collect())) == counted([("en", text)], 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 10**15 + 9, 10**12 + 11, 10**12 + 7
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.lit(left).alias("l"), F.lit(right).alias("r"))
    assert row.select(collocations.association("a", "n", F.col("l"), F.col("r"))).first()[0] == 1000 * a * n // (left * right)


def test_phrase_counts_are_added_up_in_ranges_of_keys(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=60)) for _ in range(40)]
    documents = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(3)
    everything = np.full(1 << 10, 255, np.uint8)
    found = collocations.count_phrases(documents, range(2, 4), everything, 2, least=30, parts=7)
    expected = Counter(tuple(words[i : i + size]) for words in map(str.split, texts) for size in (2, 3) for i in range(61 - size))
    assert sorted(row.f for row in found.collect()) == sorted(n for n in expected.values() if n >= 30)
