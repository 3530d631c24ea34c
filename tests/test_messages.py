"""Message payloads: strict decoding and the encode/decode round trip."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.operators.messages import decode_messages, encode_messages

CASES = [
    (b'{"id":"a","title":"t","selftext":"s","x":"y"}', ("a", "t", "s", None)),
    (b'{"id":"a"}', ("a", None, None, None)),
    (b'{"id":7,"title":true}', ("7", "true", None, None)),
    (b'{"id":"a","selftext":{"k":[1,2]}}', ("a", None, '{"k":[1,2]}', None)),
    (b'{"title":"t"}', (None, None, None, "missing_id")),
    (b'{"ID":"a"}', (None, None, None, "missing_id")),
    (b'{"id":null}', (None, None, None, "missing_id")),
    (b'{"id":"a"', (None, None, None, "malformed_json")),
    (b'null', (None, None, None, "malformed_json")),
    (b'[{"id":"a"}]', (None, None, None, "malformed_json")),
    (b'', (None, None, None, "malformed_json")),
    (b'   ', (None, None, None, "malformed_json")),
    (b'{"id":"a"} trailing', (None, None, None, "malformed_json")),
    (b'{"id":"a"}]', (None, None, None, "malformed_json")),
    (b'{"id":"a"}{"id":"b"}', (None, None, None, "malformed_json")),
    (b'"just a string"', (None, None, None, "malformed_json")),
    (b'a\xff', (None, None, None, "invalid_utf8")),
    (b"{'id':'a'}", (None, None, None, "malformed_json")),
    (b'{"id":NaN}', (None, None, None, "malformed_json")),
    (b'{"id":"a","postlens_end_of_payload":2}', ("a", None, None, None)),
    (b' {"id":"a"}\n', ("a", None, None, None)),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_id bigint, value binary")
    got = {r["msg_id"]: r for r in decode_messages(df).collect()}
    for i, (value, expect) in enumerate(CASES):
        r = got[i]
        assert (r["id"], r["title"], r["selftext"], r["error"]) == expect, value
        assert (r["payload"] is None) == (expect[3] is None)
        if expect[3] is not None:
            assert bytes(r["payload"]) == value


def test_same_message_twice_gives_two_rows(spark):
    df = spark.createDataFrame([(1, b'{"id":"a"}'), (2, b'{"id":"a"}')], "msg_id bigint, value binary")
    assert decode_messages(df).where("error is null").count() == 2


text = st.one_of(st.none(), st.text(max_size=40))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=12), text, text), min_size=1, max_size=10))
def test_round_trip(spark, posts):
    df = spark.createDataFrame(posts, "id string, title string, selftext string")
    enc = encode_messages(df).selectExpr("id as orig", "encode(value, 'UTF-8') as value")
    dec = decode_messages(enc).collect()
    assert sorted(((r["id"], r["title"], r["selftext"], r["error"]) for r in dec), key=repr) == \
        sorted(((i, t, s, None) for i, t, s in posts), key=repr)
    for r in encode_messages(df).collect():
        assert '"title":null' not in r["value"] and '"selftext":null' not in r["value"]


def test_numbers_keep_their_text(spark):
    # Made-up payloads: numbers at the top, in nested values and inside strings.
    values = ['{"id": 1.10, "title": 1e3, "selftext": -0.50}', '{"id":7,"title":"1.10","selftext":"\\"title\\": 1.100"}',
              '{"x": {"id": 2.00}, "id": 12345678901234567890, "title": 2.0, "selftext": {"title": 3.10}}', '{"id": "007", "title": true}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)], "msg_id long, value binary")
    got = [(r["id"], r["title"], r["selftext"]) for r in decode_messages(df).orderBy("msg_id").collect()]
    assert got[0] == ("1.10", "1e3", "-0.50")
    assert got[1] == ("7", "1.10", '"title": 1.100')
    assert got[2][:2] == ("12345678901234567890", "2.0")
    assert got[3] == ("007", "true", None)
