"""The corpus operators on whole texts, against plain Python versions over rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm import language_model
from postlens.llm.byte_pairs import PATTERN, BytePairs, encode_documents
from postlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from postlens.llm.language_model import pair_keys, score_texts, train_language_model
from postlens.llm.mixing import mix_sources, mixed_documents, n_words
from postlens.llm.quality import score_quality, train_quality
from postlens.llm.similarity import drop_similar_documents, similar_documents
from postlens.llm.token_files import WordEncoder, read_documents, read_token_files, write_token_files

WORDS = "the old house near a river was sold to some people from another town last year for little money".split()
rng = np.random.default_rng(3)
LONG = " ".join(rng.choice(WORDS, 600)) + " Äther öl  \n x"
NEAR = LONG.replace(" x", " changed ending")
TEXTS = [None, "", "  \n", "Same text", "same TEXT", "same text", "one two", LONG, NEAR, LONG, "n" * 30000, "é É", "don't!! 12 <|endoftext|>"]


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "Same text", "s", "kept")], "doc_id long, text string, source string, kept string").repartition(3)


def test_exact_duplicates(docs):
    for r in mark_exact_duplicates(docs).collect():
        group = [i for i, t in enumerate(TEXTS) if lower(t) == lower(TEXTS[r.doc_id])]
        assert r.keep_id == max(group) and r.kept == (r.doc_id == max(group))
        assert r.group_size == len(group) + (3 in group)
        assert r.text_sha256 == hashlib.sha256(lower(TEXTS[r.doc_id]).encode()).hexdigest()
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({max(i for i, u in enumerate(TEXTS) if lower(u) == lower(t)) for t in TEXTS})


def test_similar_documents(docs):
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in TEXTS]
    near = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    for r in similar_documents(docs).collect():
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == min([r.doc_id, *(i for i, s in enumerate(sets) if near(s, sets[r.doc_id]))])
    assert {7, 8, 9} & {r.doc_id for r in drop_similar_documents(docs).collect()} == {7}


def test_mix_takes_near_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 10 + i % 7) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mix_sources(docs, F.col("n"), F.lit(1.0)).select("source", "mix.*")
    total = 0
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("target").alias("target"), F.max("times").alias("times")).collect():
        assert abs(r.taken - r.target) <= 17 and r.times <= 3
        total += r.target
    assert total == pytest.approx(sum(r[2] for r in rows))


def test_mix_repeats_rows(docs):
    mixed = mixed_documents(docs, n_words("text"), F.lit(None).cast("double"))
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_byte_pairs_equal_a_whole_encoding(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = BytePairs(file.read())
    alphabet = ["a", "bc", " ", "\n", "é", "1", "'s", "!", " ", "　", "日本"]
    for _ in range(60):
        text = "".join(rng.choice(alphabet, 30000, p=rng.dirichlet(np.ones(len(alphabet)) / 3)))
        assert encoder.encode(text) == encoder.encoding.encode_ordinary(text)
    assert isinstance(encoder.encoding, tiktoken.Encoding) and encoder.encoding._pat_str == PATTERN
    for r in encode_documents(docs, path).collect():
        assert bytes(r.tokens.decoded).decode() == (TEXTS[r.doc_id] or "")


def test_token_files_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    parts = write_token_files(docs, path, str(tmp_path / "tokens"), end=2)
    start = 0
    for r in sorted(read_token_files(spark, str(tmp_path / "tokens"), parts).collect(), key=lambda r: r.start):
        ids = np.array([*plain.encode(TEXTS[r.key] or "", add_special_tokens=False).ids, 2], "<u4")
        assert bytes(r.ids) == ids.tobytes() and r.start == start
        start += len(ids)
    for keys in ([7], [3, 0, 99], []):
        got = sorted((r.key, bytes(r.ids)) for r in read_documents(spark, str(tmp_path / "tokens"), parts, keys).collect())
        assert got == sorted((r.key, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "tokens"), parts).collect() if r.key in keys)
        assert len(got) == {1: 1, 3: 3, 0: 0}[len(keys)]


def test_token_files_keep_large_keys(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    keys = [2**60 + 1, 2**60 + 2, -(2**60) - 1, 3]
    docs = spark.createDataFrame([(k, "some text") for k in keys], "doc_id long, text string")
    parts = write_token_files(docs, path, str(tmp_path / "tokens"), end=2)
    assert sorted(r.key for r in read_token_files(spark, str(tmp_path / "tokens"), parts).collect()) == sorted(keys)


def test_remembered_words_give_the_tokens_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    alphabet = list("aAbé ÉßÿÀ\t\n\r'sStT.,1²½İıΣσςŁ\u0301\u0338=e\u200b\x85\x1c中👍🏽ﬁ<|>_-")
    for _ in range(3000):
        text = "".join(rng.choice(alphabet, rng.integers(60)))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u2").tobytes()


def test_quality_learns_from_words_and_structure(spark):
    text = lambda i: " ".join(rng.choice(WORDS, 40)) if i % 2 else " ".join(w + "&&&" for w in rng.choice(WORDS, 40))
    rows = spark.createDataFrame([(i, text(i), i % 2) for i in range(600)], "id long, text string, label int")
    model = train_quality(rows.unionByName(rows.limit(20)), rows.where("id < 400"))
    got = score_quality(rows.where("id >= 400"), model).collect()
    assert np.mean([(r.score > 0.5) == r.label for r in got]) > 0.95
    empty = score_quality(spark.createDataFrame([(1, None)], "id long, text string"), train_quality(rows, rows.limit(0))).first()
    assert empty.score == 0.5


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    half = len(WORDS) // 2
    text = lambda i: " ".join(rng.choice(WORDS[:half] if i % 2 else WORDS[half:], 50))
    rows = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    model = train_language_model(rows.where("doc_id < 200"))
    logs = np.array([r.logs for r in model.words.collect()])
    assert np.allclose((10.0 ** logs).sum(axis=0) + 10.0 ** model.unknown, 1, atol=1e-4)
    scores = score_texts(rows.where("doc_id >= 200"), model).collect()
    assert np.mean([r.score > r.base_score for r in scores]) > 0.9
    assert all(r.n_tokens == 51 and r.n_known == 51 for r in scores)


def test_language_model_learns_what_follows_every_word(spark):
    names = [f"w{k}" for k in range(60)]
    rows = spark.createDataFrame([(i, " ".join(names[(7 * i + k) % 60] for k in range(30))) for i in range(300)], "doc_id long, text string")
    model = train_language_model(rows.where("doc_id < 200"))
    assert all(r.score > -0.2 * r.n_tokens for r in score_texts(rows.where("doc_id >= 200"), model).collect())

    found = model.words.collect()
    word, logs, fresh = np.array([r.word for r in found]).view(np.uint64), np.array([r.logs for r in found]), np.array([r.fresh for r in found])
    gain = {r.key: r.gain for r in model.pairs.collect()}
    for context, share in zip(word, fresh):
        after = [gain.get(k, 0) for k in pair_keys(np.full(len(word), context), word).view(np.int64).tolist()]
        assert np.isclose((10.0 ** (logs + share + after)).sum() + 10.0 ** (model.unknown + share), 1, atol=1e-4)


def test_base_scores_equal_word_counts_of_common_and_rare_words(spark, docs, monkeypatch):
    learned = [w for t in [*TEXTS[1::2], TEXTS[3]] for w in [*words(t), None]]  # the table holds row 3 twice
    count = Counter(learned)
    model = train_language_model(docs.where("doc_id % 2 = 1"))
    assert (model.n_tokens, model.vocabulary) == (len(learned), len(count))
    common = score_texts(docs, model).orderBy("doc_id").collect()
    for r in common:
        text = [*words(TEXTS[r.doc_id]), None]
        base = sum(np.log10((count[w] + 0.5) / (len(learned) + 0.5 * (len(count) + 1))) for w in text)
        assert (r.n_tokens, r.n_known) == (len(text), sum(w in count for w in text))
        assert np.isclose(r.base_score, base)
    monkeypatch.setattr(language_model, "HEAD", 0)
    assert np.allclose(score_texts(docs, model).orderBy("doc_id").collect(), common)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mark_exact_duplicates(none).count() == similar_documents(none).count() == 0
    assert score_texts(docs, train_language_model(none)).count() == docs.count()
    assert mix_sources(none, F.lit(1), F.lit(1.0)).count() == 0
