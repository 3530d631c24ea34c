"""Reports over a tiny folder of tables built here, checked by hand.

All rows are made up for the test: a re-crawled post, a blank body, a post
in a language without lexicon entries, and days without posts.
"""

from __future__ import annotations

import datetime

import pytest

from postlens.plans import analysis, reading, reports

DAY = 86400
T0 = 1488326400  # 2017-03-01 00:00:00 UTC

POSTS = [
    # id, shard, created_utc, retrieved_on, community, author, title, selftext, url, comments, ups, over_18
    ("a1", "2017_03", T0 + 10, T0 + 100, "Tea", "u1", "Tea", "the tea is good", "u", 5, 1, False),
    ("a1", "2017_03", T0 + 10, T0 + 200, "Tea", "u1", "Tea", "the tea is bad", "u", 6, 1, False),
    ("a2", "2017_03", T0 + 3 * DAY, T0 + 3 * DAY, "Tea", "u2", "Bad", "the tea is not good", "u", 1, 0, False),
    ("a3", "2017_03", T0 + 3 * DAY + 5, T0 + 4 * DAY, "tea", "u2", "...", "  ", "u", 0, 0, False),
    ("a4", "2017_04", T0 + 9 * DAY, T0 + 9 * DAY, "Tea", "[deleted]", "o chá é bom", None, "u", 2, 3, True),
    ("a5", "2017_04", T0 + 9 * DAY + 7, T0 + 10 * DAY, "Tea", "u3", "Acme is good", "the Acme tea", "u", 9, 9, False),
]
POST_SCHEMA = ("id string, shard string, created_utc bigint, retrieved_on bigint, community string, "
               "author string, title string, selftext string, url string, num_comments bigint, "
               "ups bigint, over_18 boolean")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    tables = {
        "posts": (POSTS, POST_SCHEMA),
        "lexicon": ([("en", "good", 2), ("en", "bad", -2)], "lang string, term string, valence int"),
        "negators": ([("en", "not")], "lang string, term string"),
        "stopwords": ([("en", "the"), ("en", "is"), ("pt", "o"), ("pt", "é")], "lang string, term string"),
        "gazetteer": ([("acme", "Acme", 1.0, {"mid": "/m/acme"})],
                      "alias string, name string, prior double, metadata map<string,string>"),
        "scored_ids": ([("a2", "2017_03", "r1"), (None, "2017_03", "r1")], "id string, shard string, run string"),
        "prior_rejects": ([], "id string, error string, run string, rejected_at timestamp"),
        "post_ratings": ([], "id string, rater string, polarity int, rated_at timestamp"),
        "post_messages": ([], "msg_id bigint, publish_time timestamp, value binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_daily_trend_fills_gaps(spark, folder):
    rows = {r["day"]: r for r in reports.daily_sentiment_trend(spark, folder).collect()}
    first = datetime.date(2017, 3, 1)
    assert sorted(rows) == [first + datetime.timedelta(days=i) for i in range(10)]
    # a1 (latest crawl: "the tea is bad"), a2 ("not good"), a3 blank (rejected),
    # a4 Portuguese (unsupported), a5 positive.
    assert rows[first]["posts"] == 1 and rows[first]["mean_score"] < 0
    assert rows[first + datetime.timedelta(days=1)]["posts"] == 0
    assert rows[first + datetime.timedelta(days=1)]["mean_score"] is None
    assert rows[first + datetime.timedelta(days=3)]["posts"] == 1
    day9 = rows[first + datetime.timedelta(days=9)]
    assert day9["posts"] == 1 and day9["mean_score"] > 0
    # days 3..9: only a2 and a5 fall in the window
    assert day9["avg7"] == pytest.approx((rows[first + datetime.timedelta(days=3)]["mean_score"]
                                          + day9["mean_score"]) / 2)


def test_rejects_and_language(spark, folder):
    got = {r["id"]: r for r in analysis.split_rejects(spark, folder).collect()}
    assert got["a3"]["error"] == "empty_body"
    assert got["a4"]["error"] == "unsupported_language"
    assert got["a5"]["error"] is None and got["a5"]["score"] > 0
    langs = {r["id"]: (r["lang"], r["supported"]) for r in analysis.resolve_language(spark, folder).collect()}
    assert langs["a4"] == ("pt", False) and langs["a3"] == ("und", False) and langs["a5"] == ("en", True)


def test_community_and_author_reports(spark, folder):
    monthly = {(r["community"], r["month"]): r for r in reports.community_sentiment_monthly(spark, folder).collect()}
    # months follow creation time, not the shard a row was loaded into
    assert set(monthly) == {("Tea", "2017_03")}
    assert monthly[("Tea", "2017_03")]["posts"] == 3
    assert monthly[("Tea", "2017_03")]["negative"] == pytest.approx(2 / 3)
    authors = {r["author"]: r for r in reports.author_sentiment_profile(spark, folder).collect()}
    assert "[deleted]" not in authors and authors["u2"]["posts"] == 1


def test_selection_and_backlog(spark, folder):
    assert sorted(r["id"] for r in reading.skip_processed(spark, folder).collect()) == ["a1", "a1", "a3", "a4", "a5"]
    backlog = {r["shard"]: tuple(r)[1:] for r in reading.backlog_by_shard(spark, folder).collect()}
    assert backlog["2017_03"] == (3, 1, 0, 2) and backlog["2017_04"] == (2, 0, 0, 2)
    late = [tuple(r) for r in reading.late_loaded_posts(spark, folder).collect()]
    assert late == [("2017_04", "2017_03", 2, 22)]
