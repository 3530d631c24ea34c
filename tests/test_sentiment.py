"""Lexicon sentiment: worked examples, laws and an independent scorer."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import WORKED_POSTS, lookups, worked_posts
from postlens.operators.posts import with_body
from postlens.operators.sentiment import score_docs, sentence_scores


def _docs(df):
    return with_body(df).where(~F.col("empty")).withColumn("lang", F.lit("en"))


def test_worked_examples(spark):
    lex, neg, _ = lookups(spark)
    got = {r["id"]: r for r in score_docs(_docs(worked_posts(spark)), ["id"], lex, neg).collect()}
    for pid, _t, _s, score, magnitude in WORKED_POSTS:
        if score is None:
            assert pid not in got
            continue
        assert got[pid]["score"] == pytest.approx(score, abs=5e-9)
        assert got[pid]["magnitude"] == pytest.approx(magnitude, abs=5e-7)


def test_sentence_rows_of_a_mixed_post(spark):
    lex, neg, _ = lookups(spark)
    rows = sentence_scores(_docs(worked_posts(spark).where("id = 'p2'")), ["id"], lex, neg) \
        .orderBy("sentence").collect()
    assert [(r["sentence"], r["hits"], r["v"]) for r in rows] == [(0, 1, 3), (1, 1, -2), (2, 1, -3)]


def test_negation_window_is_three_tokens(spark):
    lex, neg, _ = lookups(spark)
    df = spark.createDataFrame([("a", "not x y happy", None), ("b", "not w x y happy", None),
                                ("c", "happy. not", None)], "id string, title string, selftext string")
    got = {r["id"]: r["score"] for r in score_docs(_docs(df), ["id"], lex, neg).collect()}
    assert got["a"] < 0 < got["b"]
    assert got["c"] > 0


def test_repeated_rows_score_alike(spark):
    lex, neg, _ = lookups(spark)
    df = spark.createDataFrame([("k1", "x", "good but bad. happy"), ("k2", "x", "good but bad. happy")],
                               "id string, title string, selftext string")
    got = [(r["score"], r["magnitude"]) for r in score_docs(_docs(df), ["id"], lex, neg).collect()]
    assert got[0] == got[1]


words = st.sampled_from(["happy", "great", "good", "bad", "terrible", "not", "the", "x", "Acme"])
seps = st.sampled_from([" ", " ", ". ", "! ", "\n", "?? ", " n't "])


@st.composite
def texts(draw):
    parts = draw(st.lists(st.tuples(words, seps), min_size=1, max_size=30))
    return "".join(w + s for w, s in parts)
