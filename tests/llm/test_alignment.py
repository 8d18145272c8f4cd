"""Aligned tokens against a plain walk over both tokenizers' own results."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from offerlens.llm import alignment

TEXTS = [
    "", None, " ", "  ", "a ", " a", "a  b", "a \n b\n\n  c ", "x▁y", "don't 's   \x1c b", "<|endoftext|> <s>", "\x00 \x85 x",
    "é ﬁ Ⅳ 日本語 テスト", "tab\t x\t", "　 x   y", "👩‍👧 👍🏽", " " * 50, "a" * 3000, "word and word " * 200, "word and word",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(tokens):
    return [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]


def walked(text, files):
    """Groups of (A ids, B ids), found by looking at every end."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    if not text:
        return []
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    with open(files[0]) as file:
        table = alignment.byte_level_tokens(file.read())
    a_bytes = [table[i] for i in a]
    table = alignment.piece_tokens(b_model)
    b_bytes = [table[i] for i in b]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    cuts = [(i + 1, b_ends.index(end) + 1) for i, end in enumerate(a_ends) if end in b_ends]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip([(0, 0), *cuts], cuts)]


def test_groups_and_statistics(spark, files):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    groups = {i: walked(t, files) for i, t in enumerate(TEXTS)}
    found = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.aligned_tokens(documents, *files).collect()}
    assert found == groups

    links = {i: [(a[-1], b[-1]) for a, b in g] for i, g in groups.items()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in alignment.link_statistics(documents, *files).collect():
        g, pairs = groups[row.doc_id], links[row.doc_id]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert row.n_groups == row.n_links == len(g)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if g else "")
        assert row.n_best == sum(counts[p] == highest[p[1]] for p in pairs)
        assert row.count_sum == sum(counts[p] for p in pairs)


def test_empty_table(spark, files):
    assert alignment.link_statistics(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_possible_links():
    """Only equal tokens, or one that ends the other, can end together."""
    a, b = [b"ab", b"b", b""], [b"b", b"cab", b"x"]
    assert alignment.possible_links(a, b).tolist() == [0 * 3 + 0, 0 * 3 + 1, 1 * 3 + 0, 1 * 3 + 1]
