"""Corpus operators against brute force, on small texts made up for these tests."""

import os
import random
from pathlib import Path
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from offerlens.llm import attention, boilerplate, byte_pairs, contamination, language_model, repetition, shards, similarity, suffixes, token_counts, toxicity
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"
RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def _texts() -> list[str | None]:
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abdeioñé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, footer = prose(120), "All rights reserved by the makers of this page.\n"
    near = base.replace(base.split()[60], "changed", 1)
    odd = [None, "", " \n\t ", "one", "two words", "X" * 5000, "spam " * 400, "# $ %\n" * 30, "'s 😀😀  　 ▁ 中文 123", "a\r\n\r\nb  c ", "<s> <|endoftext|>"]
    pages = [f"{prose(60)}\n{footer}{prose(40)}" for _ in range(12)]
    return [*odd, base, base, near, base.upper(), f"{prose(30)} {base} {prose(200)}", prose(4000), *pages, *(prose(rng.randint(5, 90)) for _ in range(20))]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    full = [(i, t, "en", f"site{k % 12}", len(t or ""), "clash", "clash") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The same texts with a repeated row, a repeated id and missing ids."""
    extra = [rows[12], (rows[12][0], "another text with the same id"), (None, rows[13][1]), (None, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in [*rows, *extra]], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repetition_counts(documents, rows):
    got = found(repetition.repetition_rules(documents), "doc_id", *repetition.MEASURES, "base_failed")
    assert got == sorted(((i, *brute.repetition(t)) for i, t in rows), key=repr)


def test_repetition_keeps_prose_and_drops_loops(documents, rows):
    kept = {r.doc_id for r in repetition.drop_repetitive(documents).collect()}
    assert {i for i, t in rows if t and len(t.split()) >= 20 and len(set(t.split())) > 15} == kept


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates(odd, size, percent):
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    got = found(similarity.near_duplicates(odd, size, percent), "doc_id", "n_shingles", "component_id")
    assert got == sorted(brute.components(rows, size, percent), key=repr)


def test_one_near_duplicate_stays(documents, rows):
    kept = similarity.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, first in brute.components(rows, 5, 80) if i == first}


@pytest.mark.parametrize("length", [60, 100])
def test_repeated_strings(documents, rows, length):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeats(documents, length).collect()}
    assert got == {i: tuple(rest) for i, *rest in brute.without_repeats(rows, length)}


@pytest.mark.parametrize("shard", [40, 200, 1 << 16])
def test_merged_transforms_find_equal_windows(monkeypatch, shard):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", shard)
    rng = random.Random(shard)
    for _ in range(40):
        base = bytes(rng.choice(b"ab\x00\xc3") for _ in range(200))
        cuts = [rng.randint(0, 140) for _ in range(8)]
        pieces = [base[a : a + rng.randint(20, 60)] for a in cuts]
        seen, expected = set(), []
        for piece in pieces:
            windows = [piece[i : i + 20] for i in range(len(piece) - 19)]
            expected.append([i for i, w in enumerate(windows) if w in seen or seen.add(w)])
        got = suffixes.repeated_starts(pieces, np.array([len(p) - 19 for p in pieces]), 20)
        assert [g.tolist() for g in got] == expected


def test_language_model(documents, rows):
    training = documents.where("doc_id % 2 = 0")
    got = language_model.language_model_scores(documents, training, tokenizer(PIECES)).collect()
    expected = {r[0]: r[1:] for r in brute.unigram_scores(rows, [r for r in rows if r[0] % 2 == 0])}
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert r.base_score == pytest.approx(expected[r.doc_id][3])
        assert -1e6 < r.score < 0


def test_language_model_scores_each_text_by_itself(documents):
    """Neither the order of the rows nor the texts in the same batch change a text's score."""
    scores = []
    for order in ("doc_id", "-doc_id"):
        ordered = documents.repartition(1).sortWithinPartitions(F.expr(order))
        got = language_model.language_model_scores(ordered, documents, tokenizer(PIECES)).join(documents, "doc_id")
        scores.append({r.doc_id: (r.text, r.score) for r in got.collect()})
    for i, (text, score) in scores[0].items():
        assert scores[1][i][1] == pytest.approx(score, rel=1e-6)
        assert all(s == pytest.approx(score, rel=1e-6) for t, s in scores[0].values() if t == text)


def test_language_model_score_is_all_from_the_attention_model(monkeypatch, spark):
    """The score is the attention model's probability of all subwords and the end, whichever way training texts are given."""
    models = []
    fit = language_model.fit_attention
    monkeypatch.setattr(language_model, "fit_attention", lambda *args: models.append(fit(*args)) or models[-1])
    texts = spark.createDataFrame([(i, f"common words {i % 7} stand here") for i in range(60)] + [(60, None), (61, "new Words")], "doc_id long, text string")
    learnt = F.col("doc_id") < 50
    got = language_model.language_model_scores(texts, learnt, tokenizer(PIECES)).join(texts, "doc_id").collect()
    subwords = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    assert len(got) == 62
    for r in got:
        ids = [i for word in (r.text or "").lower().split() for i in subwords.encode(word)] + [subwords.get_piece_size()]
        found, boundary = models[0].log10(np.array(ids, np.int32), np.array([len(ids)]))
        assert r.score == pytest.approx(found.sum() - boundary[0], rel=1e-5)
    again = language_model.language_model_scores(texts, texts.where(learnt), tokenizer(PIECES)).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx({r.doc_id: r.score for r in got}, rel=1e-6)


def test_vectors_of_all_tasks_are_added_up(spark):
    """Sums of vectors are exact, also at their last cells and for large and negative numbers."""
    texts = spark.range(500).selectExpr("id as doc_id", "concat('w', id) as text").repartition(9)
    encoded = language_model.encode_texts(texts, Path(tokenizer(PIECES)).read_bytes())
    size = 10 * language_model.VECTOR_PARTS + 3

    def work(blocks):
        values = np.zeros(size, np.int64)
        values[[0, 77, size - 1]] = np.array([1, -(1 << 50), 3]) * sum(len(lengths) for _, lengths in blocks)
        return values

    found = language_model._summed(encoded, 32001, size, work)
    assert np.flatnonzero(found).tolist() == [0, 77, size - 1]
    assert found[[0, 77, size - 1]].tolist() == [500, -500 << 50, 1500]


def test_encoder_remembers_a_limited_number_of_pieces(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    coder = byte_pairs.BytePairs({bytes([b]): b for b in range(256)})
    for start in (0, 40, 1000):
        texts = [f"word{i} again{i}" for i in range(start, start + 60)]
        assert [coder.decode(ids).decode() for ids in coder.encode(texts)] == texts
        assert len(coder.known) <= 50


def test_attention_model_stays_finite_with_large_weights():
    ids, lengths = np.random.default_rng(3).integers(0, 50, 5000).astype(np.int32), np.full(10, 500)
    model = attention.new_model(np.arange(51) % attention.CLASSES, np.bincount(ids, minlength=51), np.arange(51) % 3 == 0)
    model.weights = {name: w * 100 for name, w in model.weights.items()}
    model.weights["bias"] -= 1000
    assert np.isfinite(model.log10(ids, lengths)).all()
    assert all(np.isfinite(w).all() for w in attention.train(model, [(ids, lengths)]).weights.values())


def test_next_words_and_the_end_add_up_to_one():
    """With two subwords that start a word and one that continues it, all words can be listed."""
    start, other, more, end = 0, 1, 2, 3
    model = attention.new_model(np.array([0, 1, 1, 2]), np.array([50, 20, 30, 40]), np.array([True, True, False, True]), seed=4)
    for context in ([], [[other, more]], [[start]] * 11):
        total = 0.0
        for first in (start, other):
            for length in range(60):
                words = [*context, [first] + [more] * length]
                ids = np.array([i for word in words for i in word] + [end], np.int32)
                spelled, ended = language_model.spelled_words(model, ids, np.array([len(w) for w in words]), np.array([0, len(words)]))
                total += 10 ** spelled[-1]
        ids = np.array([i for word in context for i in word] + [end], np.int32)
        _, ended = language_model.spelled_words(model, ids, np.array([len(w) for w in context], np.int64), np.array([0, len(context)]))
        assert total + 10 ** ended[0] == pytest.approx(1, abs=1e-4)


def test_attention_model_learns_from_all_texts(monkeypatch, spark):
    """Each of 4,000 texts counts, also when several tasks share the training."""
    texts = spark.range(4000).selectExpr("id as doc_id", "concat('common ', if(id % 2 = 0, 'even', 'odd')) as text")
    subwords = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    counts = np.bincount([i for word in ("common", "even", "common", "odd") for i in subwords.encode(word)], minlength=subwords.get_piece_size() + 1)
    monkeypatch.setattr(language_model, "TASK_WORDS", 3000)
    model = language_model.train_attention(texts, subwords.serialized_model_proto(), 12000)
    counts[-1] = 2  # each text has an end
    expected = counts * 2000 + 0.1
    assert model.shares == pytest.approx(np.log10(expected / np.bincount(model.classes, expected)[model.classes]))
    again = language_model.train_attention(texts.repartition(7), subwords.serialized_model_proto(), 12000)
    assert all((again.weights[name] == w).all() for name, w in model.weights.items())


def test_passages(spark, documents, rows):
    words = rows[11][1].split()
    items = [("b", " ".join(words[5:30])), ("a", "TWO, words!"), ("c", None), ("d", "..."), ("e", "not in any text at all " * 3)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, len(r.hits), r.items) for r in contamination.find_passages(documents, benchmark).collect()}
    assert got == {i: brute.passages(t, items, 10) for i, t in rows}
    texts = dict(rows)
    spans = {r.doc_id: r.spans for r in contamination.find_passages(documents, benchmark).collect()}
    assert [texts[12][s.start : s.end] for s in spans[12]] == ["two words"]
    clean = {r.doc_id for r in contamination.drop_contaminated(documents, benchmark).collect()}
    assert clean == {i for i, (_, hits, _) in got.items() if not hits}


def test_passages_in_several_blocks(monkeypatch, spark, documents, rows):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    items = [(str(k), " ".join(rows[11][1].split()[k : k + 12])) for k in range(0, 40, 4)]
    got = contamination.find_passages(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, len(r.hits), r.items) for r in got.collect()} == {i: brute.passages(t, items, 10) for i, t in rows}


def test_shards_are_balanced_and_gapless(odd):
    got = shards.balanced_shards(odd, 4).collect()
    assert sorted((r.size, r.text_crc32) for r in got) == sorted((len(t) + 1, zlib.crc32(t)) for t in ((r.text or "").encode() for r in odd.collect()))
    target, longest = sum(r.size for r in got) / 4, max(r.size for r in got)
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - target) <= longest


def test_token_counts(documents, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    got = found(token_counts.token_counts(documents, tokenizer(PIECES)), "doc_id", "n_bytes", "n_tokens")
    assert got == sorted(((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows), key=repr)


def test_byte_pairs_match_the_library_and_decode(documents, rows):
    with open(tokenizer(RANKS), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in byte_pairs.encode_documents(documents, tokenizer(RANKS)).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows}


def test_lines_on_many_sites_go(documents, rows):
    got = {r.doc_id: r for r in boilerplate.remove_boilerplate(documents, min_sites=10).collect()}
    footer = "All rights reserved by the makers of this page."
    for i, text in rows:
        lines = text.split("\n") if text is not None else []
        kept = [line for line in lines if line != footer]
        assert got[i].text == ("\n".join(kept) if text is not None else None)
        assert got[i].n_removed == len(lines) - len(kept)


def test_short_pages_lose_boilerplate_and_copied_pages_stay(spark):
    footer = ["All rights reserved by the makers of this page.", "Terms of use", "Contact the makers of this page"]
    copied = [f"Line {k} of a story that many sites carry" for k in range(6)]
    pages = [[f"Own {k}", *footer] for k in range(12)]
    copies = [copied[:3] + ["Added here"] * (k == 5) + copied[3:] for k in range(12)]
    rows = [(i, "\n".join(lines), f"site{i % 12}") for i, lines in enumerate(pages + copies)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(table).collect()}
    assert got == {i: f"Own {i}" if i < 12 else text for i, text, _ in rows}


def test_footer_after_a_few_different_lines_is_boilerplate(spark):
    """120 pages of 30 sites end in one of four lines and the footer."""
    rows = [(i, f"Own text {i}\nEnd of part {i % 4}\nA footer", f"site{i // 4}", "kept", 7) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string, n_removed int")
    found = boilerplate.remove_boilerplate(table).collect()
    assert all("footer" not in r.text and r.n_lines == 3 for r in found)
    plain = boilerplate.remove_boilerplate(table, counts=False)
    assert plain.columns == table.columns and {(r.n_lines, r.n_removed) for r in plain.collect()} == {("kept", 7)}


def test_lines_equal_an_exact_count_of_sites(spark):
    """Lines in changing surroundings go if ten distinct sites or more have them, whatever their frequency."""
    rng = random.Random(8)
    shared = [f"Shared line {k}" for k in range(24)]
    rows = []
    for i in range(900):
        site, picked = rng.randrange(25), rng.sample(range(24), 3)
        # Line k is only on the first k + 1 sites.
        lines = [line for k in picked if site <= k for line in (f"Own {i} {k}", shared[k])]
        rows.append((i, "\n".join([*lines, f"End {i}"]), f"site{site}"))
    sites = {line: {site for _, text, site in rows if line in text.split("\n")} for line in shared}
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    expected = {i: "\n".join(line for line in text.split("\n") if len(sites.get(line, ())) < 10) for i, text, _ in rows}
    assert {r.doc_id: r.text for r in found} == expected


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randint(0, 200)}" for _ in range(n)]
    # Invented insults: the classifier has to find out which words matter.
    rows = [(i, " ".join(prose(40) + (["grumblehead", "oafish"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1200)]
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    got = toxicity.toxicity_scores(table, model).join(table.select("doc_id", "toxic"), "doc_id").where("doc_id % 3 = 1 or toxic is null").collect()
    assert all(r.predicted == (r.toxic or 0) and 0 <= r.score <= 1 for r in got)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [
        repetition.repetition_rules(none), similarity.near_duplicates(none), suffixes.remove_repeats(none), shards.balanced_shards(none),
        language_model.language_model_scores(none, none, tokenizer(PIECES)), contamination.find_passages(none, benchmark),
        token_counts.token_counts(none, tokenizer(PIECES)), byte_pairs.encode_documents(none, tokenizer(RANKS)), boilerplate.remove_boilerplate(none),
        toxicity.toxicity_scores(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_language_model_spells_a_known_word_once(monkeypatch):
    content = Path(tokenizer(PIECES)).read_bytes()
    subwords, asked = language_model.Subwords(content), []
    spell = subwords._spell
    monkeypatch.setattr(subwords, "_spell", lambda texts, words, chosen: asked.append(len(chosen)) or spell(texts, words, chosen))
    for texts in (["Some words, some more", None, ""], ["more Words, or", "some"], ["or more"]):
        column = language_model.pa.array(texts, "string")
        words = language_model.find_words(*language_model.text_bytes(column), language_model.NOT_SPACE, lower=True)
        found, fresh = subwords.of_texts(column, words), language_model.Subwords(content).of_texts(column, words)
        assert [a.tolist() for a in found] == [a.tolist() for a in fresh]
    assert asked == [3, 1, 0]


@pytest.mark.parametrize("rows_of", [repetition.drop_repetitive, repetition.repetition_rules])
def test_quality_rules_measure_little_text_at_once(spark, monkeypatch, rows_of):
    """A batch may hold many megabytes of text, and the arrays beside it take many times as much."""
    sizes, measure, run = [], repetition.measure, []
    monkeypatch.setattr(repetition, "measure", lambda texts: sizes.append(texts.nbytes) or measure(texts))
    documents = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(documents), "mapInArrow", lambda self, function, schema: run.append(function))
    rows_of(documents)
    batch = language_model.pa.RecordBatch.from_pydict({"doc_id": range(300), "text": ["some words " * 900] * 300})
    assert sum(b.num_rows for b in run[0](iter([batch]))) in (0, 300)
    assert len(sizes) > 1 and max(sizes) < 600_000
