"""Alerts on falls of opinion, and the reconciliation of the stream with the stored posts.

All posts and messages are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from postlens import schemas
from postlens.plans.reconciliation import reconcile


def _message(msg_id, day, title, selftext=None, pid=None, hour=12):
    post = {"id": pid or f"p{msg_id}", "title": title, "selftext": selftext}
    value = json.dumps({k: v for k, v in post.items() if v is not None}).encode()
    return msg_id, datetime(2017, 4, day, hour, tzinfo=timezone.utc), value


def _write(path, messages):
    ids, times, values = zip(*messages)
    pq.write_table(pa.table({"msg_id": pa.array(ids, pa.int64()), "publish_time": pa.array(times, pa.timestamp("us", "UTC")),
                             "value": pa.array(values, pa.binary())}), path)


def test_reconciliation_publishes_changed_posts_once(spark, fresh, tmp_path):
    topic = tmp_path / "topic"
    topic.mkdir()
    same, moved = _message(1, 1, "Same", "text", "same"), _message(2, 1, "Old", "text", "moved")
    _write(topic / "a.parquet", [
        same, same, moved, _message(3, 2, "Older", None, "moved"), _message(4, 2, "Old", None, "moved"),
        _message(5, 1, "", None, "blank"), _message(6, 1, "Gone", None, "gone"), _message(7, 1, "x", None, "SAME"),
        (8, datetime(2017, 4, 1, tzinfo=timezone.utc), b"{not json")])
    # Published by a clock that is far ahead of this one.
    _write(topic / "b.parquet", [(9, datetime(2190, 1, 1, tzinfo=timezone.utc), moved[2])])

    def post(pid, title, selftext, crawled=1):
        return pid, "2017_04", 0, crawled, "c", "a", title, selftext, "u", 0, 0, False

    posts = spark.createDataFrame([post("same", "Same", "text", 2), post("same", "Before", "text"),
                                   post("moved", "New", None), post("blank", None, None), post("unpublished", "x", "y")],
                                  schemas.POSTS_TABLE)
    scored, refused = (spark.createDataFrame([(i,) for i in ids], "id string")
                       for ids in (["same", None, "moved"], ["moved", "gone"]))

    def rows(run):
        messages = spark.read.schema(schemas.MESSAGES_TABLE).parquet(str(topic))
        found = reconcile(messages, posts, scored, refused, str(topic), run).collect()
        return {r["id"]: (r["messages"], r["last_published"].year, r["outcome"], r["current"]) for r in found}

    first = {"same": (1, 2017, "scored", True), "moved": (4, 2190, "scored", False), "blank": (1, 2017, "waiting", False),
             "gone": (1, 2017, "rejected", None), "SAME": (1, 2017, "waiting", None)}
    assert rows("one") == first
    again = rows("two")
    assert {i: r[3] for i, r in again.items()} == {"same": True, "moved": True, "blank": True, "gone": None, "SAME": None}
    assert {i: r[0] for i, r in again.items()} == {"same": 1, "moved": 5, "blank": 2, "gone": 1, "SAME": 1}
    assert rows("three") == again
