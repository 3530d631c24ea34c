"""Gazetteer entities: matching, overlaps, salience, sentiment and links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import GAZETTEER_SCHEMA, lookups, worked_posts
from postlens.operators.annotate import annotate, entity_table
from postlens.operators.entities import analysed_sentences, kept_mentions
from postlens.operators.names import unlinked_name_occurrences
from postlens.operators.posts import with_body


def _docs(df):
    return with_body(df).where(~F.col("empty")).withColumn("lang", F.lit("en"))


def test_worked_example_entities(spark):
    lex, neg, gaz = lookups(spark)
    row = annotate(_docs(worked_posts(spark)), ["id"], lex, neg, gaz).where("id = 'p2'").first()
    got = [(e["name"], e["salience"], e["magnitude"], e["score"], e["wikipedia"], e["mid"])
           for e in row["entity"]]
    assert [g[0] for g in got] == ["Acme", "Globex Labs"]
    assert got[0][1:4] == pytest.approx((0.75, 1.071203, 0.0767705), abs=1e-7)
    assert got[0][4:] == ("https://kb.example.org/wiki/Acme", "/m/acme")
    assert got[1][1:4] == pytest.approx((0.25, 0.612372, -0.612372), abs=1e-7)
    assert got[1][4:] == (None, "/m/globex_labs")


def test_posts_without_entities_get_an_empty_list(spark):
    lex, neg, gaz = lookups(spark)
    rows = annotate(_docs(worked_posts(spark)), ["id"], lex, neg, gaz).where("id != 'p2'").collect()
    assert rows and all(r["entity"] == [] for r in rows)


def test_overlap_rules_and_ambiguous_alias(spark):
    # "a b c": aliases "a b", "b c" (same length, both kept), "b" (inside both, dropped);
    # "d e f g": "e f g" starts later than "d e" and is longer, so "d e" stays and
    # "f" (inside "e f g") is dropped; alias "x" is ambiguous, equal priors -> smallest name.
    gaz = spark.createDataFrame([
        ("a b", "AB", 1.0, {}), ("b c", "BC", 1.0, {}), ("b", "B", 1.0, {}),
        ("d e", "DE", 1.0, {}), ("e f g", "EFG", 1.0, {}), ("f", "F", 1.0, {}),
        ("x", "Xb", 0.5, {}), ("x", "Xa", 0.5, {}), ("y", "Ylow", 0.1, {}), ("y", "Yhigh", 0.9, {}),
    ], GAZETTEER_SCHEMA)
    posts = spark.createDataFrame([("q", "A B C. D E F G. X Y", None)], "id string, title string, selftext string")
    rows = entity_table(_docs(posts), ["id"], None, None, gaz).collect()
    names = sorted(r["name"] for r in rows)
    assert names == ["AB", "BC", "DE", "EFG", "Xa", "Yhigh"]
    first = {r["name"]: r["first"] for r in rows}
    assert first["AB"] == 0 and first["DE"] == 1 and first["Xa"] == 2


def test_salience_laws(spark):
    _, _, gaz = lookups(spark)
    posts = spark.createDataFrame([("s", "Acme news", "Globex is here. Globex again. Acme")],
                                  "id string, title string, selftext string")
    rows = entity_table(_docs(posts), ["id"], None, None, gaz).collect()
    sal = {r["name"]: r["salience"] for r in rows}
    assert sum(sal.values()) == pytest.approx(1.0)
    assert all(0 < v <= 1 for v in sal.values())
    # Acme: title (2) + body (1) = 3; Globex: 1 + 1 = 2
    assert sal["Acme"] == pytest.approx(0.6) and sal["Globex"] == pytest.approx(0.4)


def test_case_is_ignored_but_accents_must_match(spark):
    gaz = spark.createDataFrame([("café", "Café", 1.0, {})], GAZETTEER_SCHEMA)
    posts = spark.createDataFrame([("u", "CAFÉ and cafe", None), ("v", "Cafe", None)],
                                  "id string, title string, selftext string")
    rows = entity_table(_docs(posts), ["id"], None, None, gaz).collect()
    assert [(r["id"], r["mentions"]) for r in rows] == [("u", 1)]


def test_unlinked_names(spark):
    _, _, gaz = lookups(spark)
    posts = spark.createDataFrame(
        [("n1", "Today Big Red Fox met Acme Co at Blue Lake Park Area Now", "and Kim")],
        "id string, title string, selftext string")
    docs = _docs(posts)
    got = sorted((r["start"], r["name"]) for r in
                 unlinked_name_occurrences(docs, kept_mentions(docs, ["id"], gaz)).collect())
    # runs are cut into pieces of three from their start; a piece that opens its sentence or
    # touches a gazetteer mention is no name, the others are
    assert got == [(1, "Kim"), (3, "Fox"), (8, "Blue Lake Park"), (11, "Area Now")]


def test_only_sentences_with_a_find_are_aggregated(spark):
    lex, neg, gaz = lookups(spark)
    texts = [("plain", "en", "one two\nthree four\nfive six"), ("named", "en", "one two\nthree four\nseen at acme")]
    docs = spark.createDataFrame(texts, "id string, lang string, body string")
    rows = analysed_sentences(docs, ["id"], lex, neg, gaz).collect()
    assert sorted((r["id"], r["sentence"], len(r["cands"])) for r in rows) == [("named", 0, 0), ("named", 2, 1), ("plain", 0, 0)]
    assert {r["id"]: len(r["entity"]) for r in annotate(docs, ["id"], lex, neg, gaz).collect()} == {"plain": 0, "named": 1}
