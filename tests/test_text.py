"""Body composition, sentence splitting and tokenization."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.functions.text import compose_body, has_text, split_sentences, tokens


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_body_skips_null_parts(spark):
    df = spark.createDataFrame([("t", "s"), (None, "s"), ("t", None), (None, None), ("t", "")],
                               "title string, selftext string")
    got = [r["b"] for r in df.select(compose_body().alias("b")).collect()]
    assert got == ["t\n\ns", "s", "t", None, "t\n\n"]


def test_blank_bodies_have_no_text(spark):
    df = spark.createDataFrame([("  ",), ("[ ]",), ("...!",), (None,), ("a",), ("7",)], "b string")
    got = [r["x"] for r in df.select(has_text("b").alias("x")).collect()]
    assert got == [False, False, False, False, True, True]


def test_sentences_split_and_skip_empty_pieces(spark):
    got = _one(spark, split_sentences("t"), "One. Two!! ... Three?\nFour\r\n\n")
    assert got == ["One", " Two", " Three", "Four\r"]


def test_contractions_become_not(spark):
    # straight and curly apostrophes, any case
    got = _one(spark, tokens(F.element_at(split_sentences("t"), 1)), "I DON'T and can’t")
    assert got == ["i", "do", "not", "and", "ca", "not"]


def test_tokens_are_letter_digit_runs(spark):
    # zero-width space and combining accent both split tokens; digits count
    text = "Café ab​cd été x2 \U0001F600 o'neil"
    got = _one(spark, tokens("t"), text)
    assert got == ["café", "ab", "cd", "e", "té", "x2", "o", "neil"]
