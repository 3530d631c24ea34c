"""Stored tables that follow a changed lexicon or lose deleted posts."""

from __future__ import annotations

from collections import Counter

import pytest
from fixtures import LEXICON_SCHEMA, NEGATORS, TERMS_SCHEMA
from pyspark.sql import functions as F

from postlens.operators.posts import latest_post_version
from postlens.operators.scored import score_latest_versions
from postlens.plans import erasure
from postlens.plans.common import Tables
from postlens.plans.rescoring import rescore_changed_lexicon, store_scores, stored_scores
from postlens.sources.posts import ROW_KEY


def scores(df):
    return {r["id"]: (r["lang"], r["score"], r["magnitude"]) for r in df.collect()}


def test_updated_store_equals_scoring_anew(spark, small, fresh):
    t = Tables(spark, small)
    posts = t.posts.drop(ROW_KEY)
    store_scores(spark, posts, t.lexicon, t.negators, t.stopwords, fresh)
    before = scores(stored_scores(spark, fresh))
    assert before == scores(score_latest_versions(posts, t.lexicon, t.negators, t.stopwords))
    # German is dropped, a word that no lexicon had is added, and others change or go.
    valence = F.when(F.col("valence") == -4, -3).otherwise(F.col("valence")).cast("int")
    new = t.lexicon.where("valence <> 0 and lang <> 'de'").withColumn("valence", valence)
    new = new.unionByName(spark.createDataFrame([("en", "the", 1), ("nl", "het", -2)], LEXICON_SCHEMA))
    moved = {r["id"]: r for r in rescore_changed_lexicon(spark, posts, new, t.negators, fresh).collect()}
    after = scores(stored_scores(spark, fresh))
    assert after == scores(score_latest_versions(posts, new, t.negators, t.stopwords))
    assert set(moved) == {i for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    for i, r in moved.items():
        assert (r["old_score"], r["old_magnitude"]) == before.get(i, (None, None, None))[1:]
        assert (r["new_score"], r["new_magnitude"]) == after.get(i, (None, None, None))[1:]
    assert rescore_changed_lexicon(spark, posts, new, t.negators, fresh).count() == 0
    # Back to the first lexicon, everything is as it was.
    rescore_changed_lexicon(spark, posts, t.lexicon, t.negators, fresh)
    assert scores(stored_scores(spark, fresh)) == before


def test_rescoring_needs_a_store(spark, fresh):
    empty = spark.createDataFrame([], LEXICON_SCHEMA)
    with pytest.raises(ValueError):
        rescore_changed_lexicon(spark, spark.createDataFrame([], "id string"), empty, spark.createDataFrame(NEGATORS, TERMS_SCHEMA), fresh)


def rows(df):
    return Counter(repr(r) for r in df.collect())


def test_deleted_posts_leave_every_table(spark, small, fresh):
    t = Tables(spark, small)
    tables = {name: getattr(t, name).drop(ROW_KEY) for name in erasure.holdings()}
    deleted = {r["id"] for r in latest_post_version(tables["posts"]).where("selftext in ('[deleted]', '[removed]')").collect()}
    erasure.copy_in_parts(tables, fresh)
    copy = lambda name: erasure.read_parts(spark, fresh, name).drop(erasure.PART)
    result = erasure.erase_deleted_posts(spark, fresh).collect()
    assert deleted and {r["id"] for r in result} == deleted
    for name, held in erasure.holdings().items():
        posts_of = held.with_post(tables[name])
        gone = Counter(r["_post"] for r in posts_of.select("_post").collect() if r["_post"] in deleted)
        assert {r["id"]: r[held.column] for r in result if r[held.column]} == dict(gone)
        stay = posts_of.where(F.col("_post").isNull() | ~F.col("_post").isin(list(deleted))).select(*held.schema.names)
        assert rows(copy(name)) == rows(stay)
    assert erasure.erase_deleted_posts(spark, fresh).count() == 0


def test_a_part_may_lose_all_its_rows_and_others_keep_their_files(spark, small, fresh):
    t = Tables(spark, small)
    tables = {name: getattr(t, name).drop(ROW_KEY).limit(0) for name in erasure.holdings()}
    row = t.posts.drop(ROW_KEY).limit(1)
    # Made-up posts: x was deleted, came back and was deleted again; y is there again.
    version = lambda i, shard, at, text: row.withColumns({"id": F.lit(i), "shard": F.lit(shard), "retrieved_on": F.lit(at).cast("long"), "selftext": F.lit(text)})
    posts = [version("x", "2017_01", 1, "hi"), version("x", "2017_02", 3, "[deleted]"), version("y", "2017_03", 1, "[removed]"),
             version("y", "2017_03", 2, "back"), version("z", "2017_01", 1, "[deleted] not")]
    for p in posts:
        tables["posts"] = tables["posts"].unionByName(p)
    tables["scored_ids"] = spark.createDataFrame([("x", "2017_01", "r"), (None, "2017_01", "r"), ("X", "2017_02", "r")], tables["scored_ids"].schema)
    erasure.copy_in_parts(tables, fresh)
    files = lambda: {r[0] for r in erasure.read_parts(spark, fresh, "posts").where("part = '2017_03'").select("_metadata.file_path").distinct().collect()}
    before = files()
    assert [tuple(r) for r in erasure.erase_deleted_posts(spark, fresh).collect()] == [("x", 2, 0, 1, 0, 0)]
    assert files() == before
    assert sorted((r["id"], r["retrieved_on"]) for r in erasure.read_parts(spark, fresh, "posts").collect()) == [("y", 1), ("y", 2), ("z", 1)]
    assert sorted(str(r["id"]) for r in erasure.read_parts(spark, fresh, "scored_ids").collect()) == ["None", "X"]
