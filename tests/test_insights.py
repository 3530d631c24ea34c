"""Quotes, topics of communities and rated versions, over rows made up for the tests."""

from __future__ import annotations

import datetime

from postlens.operators.communities import over_represented
from postlens.operators.ratings import versions_when_rated


def test_equal_differences_are_ties(spark):
    # Community A has 10 of 30 posts.  X: 4 - 10 * 6 / 30 = 2; Y: 3 - 10 * 3 / 30 = 2; Z: 5 - 10 * 9 / 30 = 2.
    posts = [(f"a{i}", "A") for i in range(10)] + [(f"b{i}", "a") for i in range(20)]
    name = lambda n, inside, outside: [(f"a{i}", n) for i in range(inside)] + [(f"b{i}", n) for i in range(outside)]
    mentions = name("Z", 5, 4) + name("X", 4, 2) + name("Y", 3, 0) + name("few", 2, 0) + name("even", 3, 6)
    df = over_represented(spark.createDataFrame(posts, "id string, community string"),
                          spark.createDataFrame(mentions, "id string, name string"), k=2)
    assert [tuple(r) for r in df.orderBy("community", "rank").collect()] == [("A", 1, "X", 4, 2.0), ("A", 2, "Y", 3, 1.0)]
    everything = over_represented(spark.createDataFrame(posts, "id string, community string"),
                                  spark.createDataFrame(mentions, "id string, name string")).collect()
    assert sorted((r["community"], r["rank"], r["name"]) for r in everything) == [("A", 1, "X"), ("A", 2, "Y"), ("A", 3, "Z")]


def test_versions_when_rated(spark):
    at = lambda s: datetime.datetime.fromtimestamp(s, datetime.timezone.utc)
    columns = "id string, shard string, retrieved_on long, num_comments long, ups long, title string, selftext string"
    posts = spark.createDataFrame([
        ("p", "2017_01", 100, 1, 1, "t", "old"), ("p", "2017_01", 200, 1, 1, "t", "b"), ("p", "2017_01", 200, 2, 0, "t", "z"),
        ("p", "2017_02", 300, 1, 1, "t", "new"), ("q", "2017_01", 50, 1, 1, None, None), ("q", "2017_02", 60, 1, 1, None, None)], columns)
    ratings = [("p", "r1", 1, at(99)), ("p", "r1", 1, at(100)), ("p", "r1", 1, at(100)), ("p", "r2", 0, at(250)), ("p", "r3", -1, at(300)),
               ("q", "r1", 1, at(55)), ("P", "r1", 1, at(500))]
    got = sorted(((r["id"], r["rater"], int(r["rated_at"].timestamp())), (r["retrieved_on"], r["selftext"], r["changed"])) for r in
                 versions_when_rated(spark.createDataFrame(ratings, "id string, rater string, polarity int, rated_at timestamp"), posts).collect())
    assert [g[1] for g in got] == [(None, None, None), (None, None, None), (100, "old", True), (200, "z", True), (300, "new", False), (50, None, False)]
