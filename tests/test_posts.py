"""Selection of posts: exclusion of processed ids, caps and versions."""

from __future__ import annotations

from postlens.operators.posts import latest_post_version, limit_batch, newest_first, skip_processed
from postlens.sources.tables import read_table, read_table_or_empty

SCHEMA = "id string, title string, selftext string"


def test_anti_join_cases(spark, fresh):
    posts = spark.createDataFrame([("a", "t", "s"), ("b", "t", "s"), ("b", "t", "s")], SCHEMA)
    missing = read_table_or_empty(spark, fresh, "scored_ids")
    empty = spark.createDataFrame([], "id string")
    a = spark.createDataFrame([("a",)], "id string")
    a_twice = spark.createDataFrame([("a",), ("a",)], "id string")
    a_null = spark.createDataFrame([("a",), (None,)], "id string")
    assert sorted(r["id"] for r in skip_processed(posts, missing).collect()) == ["a", "b", "b"]
    assert sorted(r["id"] for r in skip_processed(posts, empty).collect()) == ["a", "b", "b"]
    for done in (a, a_twice, a_null):
        assert sorted(r["id"] for r in skip_processed(posts, done).collect()) == ["b", "b"]


def test_limit_keeps_repeats_and_is_repeatable(spark):
    posts = spark.createDataFrame([("c", "1", None), ("a", "2", None), ("b", "x", None), ("a", "2", None)], SCHEMA)
    first = [tuple(r) for r in limit_batch(posts, 3).collect()]
    assert first == [("a", "2", None), ("a", "2", None), ("b", "x", None)]
    assert [tuple(r) for r in limit_batch(posts.repartition(4), 3).collect()] == first


def test_newest_first(spark):
    df = spark.createDataFrame([("a", 5, "t", None), ("b", 9, "t", None), ("c", 9, "t", None)],
                               "id string, created_utc bigint, title string, selftext string")
    assert [r["id"] for r in newest_first(df, 2).collect()] == ["b", "c"]


def test_latest_version_tie_breaks(spark):
    rows = [("x", "2017_01", 1, 10, "c", "u", "t", "old", "l", 5, 1, False),
            ("x", "2017_02", 1, 20, "c", "u", "t", "b", "l", 5, 1, False),
            ("x", "2017_02", 1, 20, "c", "u", "t", "a", "l", 5, 1, False),
            ("x", "2017_02", 1, 20, "c", "u", "t", None, "l", 5, 1, False),
            ("y", "2017_01", 1, 10, "c", "u", "t", "s", "l", 1, 1, False),
            ("y", "2017_01", 1, 10, "c", "u", "t", "s", "l", 2, 0, False)]
    schema = ("id string, shard string, created_utc bigint, retrieved_on bigint, community string, "
              "author string, title string, selftext string, url string, num_comments bigint, "
              "ups bigint, over_18 boolean")
    got = {r["id"]: r for r in latest_post_version(spark.createDataFrame(rows, schema)).collect()}
    assert got["x"]["selftext"] == "a" and got["x"]["versions"] == 4
    assert got["y"]["num_comments"] == 2


def test_stored_tables_read_with_fixed_schemas(spark, small):
    posts = read_table(spark, small, "posts")
    assert posts.schema["created_utc"].dataType.simpleString() == "bigint"
    assert read_table(spark, small, "gazetteer").schema["metadata"].dataType.simpleString() == "map<string,string>"


def test_post_source_needs_a_query_or_a_topic(spark, small):
    import pytest

    from postlens.sources.posts import read_post_source
    from postlens.sources.tables import table_path

    with pytest.raises(ValueError):
        read_post_source(spark)
    posts = read_table(spark, small, "posts")
    batch = read_post_source(spark, "SELECT * FROM posts WHERE shard = '2017_01'", tables={"posts": posts})
    assert not batch.isStreaming and batch.columns == ["id", "title", "selftext"]
    stream = read_post_source(spark, "  ", topic=table_path(small, "post_messages"))
    assert stream.isStreaming and "error" in stream.columns


def test_caps_far_below_the_number_of_candidates(spark):
    ids = [None, "", *[f"{i * 7919 % 997:03d}" for i in range(1500)]]  # ids from the 998th on repeat
    rows = [(pid, i % 50, f"t{i}") for i, pid in enumerate(ids)]
    df = spark.createDataFrame(rows, "id string, created_utc long, title string").repartition(5)
    by_id = sorted((pid is not None, pid or "") for pid in ids)
    assert [r["id"] for r in limit_batch(df, 40).collect()] == [pid if known else None for known, pid in by_id[:40]]
    newest = sorted((-t, pid is not None, pid or "") for pid, t, _ in rows)[:40]
    assert [(-r["created_utc"], r["id"] or "") for r in newest_first(df, 40).collect()] == [(t, pid) for t, _, pid in newest]
