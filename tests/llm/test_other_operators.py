"""Vectors, conversations and urls, over rows made up for the tests."""

from __future__ import annotations

import re
from inspect import signature

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.chats import render_conversations
from postlens.llm.embeddings import hashing, similar_vectors
from postlens.llm.url_filter import judge_urls

rng = np.random.default_rng(9)


def test_similar_vectors_equal_brute_force(spark):
    base = rng.normal(size=(60, 16))
    v = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.15, base[:5]])
    label = [i % 60 % 3 for i in range(len(v))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, v[0].tolist(), None)]
    rows = [(i, x.tolist(), k) for i, (x, k) in enumerate(zip(v, label))]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.array(label)[:, None] == label)
    near = links.copy()
    for _ in v:
        near = near @ near
    got = similar_vectors(df).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        if r.vec_id >= 900:
            assert r.n_links == 0 and r.component_id == r.vec_id and r.kept
        else:
            assert r.n_links == links[r.vec_id].sum() - 1 and r.component_id == near[r.vec_id].argmax()


def test_no_link_is_missed_in_a_group_of_ten_thousand_vectors():
    n, threshold = 10_000, 0.98
    bits, tables = hashing(n, threshold, signature(similar_vectors).parameters["miss"].default)
    apart = 1 - (1 - np.arccos(threshold) / np.pi) ** bits
    assert apart**tables * n * (n - 1) / 2 < 1


def test_only_longest_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "a <|im_end|> b"), ("assistant", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other")]
    rows += [(6, t, "user", "hi") for t in range(600)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {(r.conv_id, r.segment): r for r in render_conversations(df).collect()}
    assert sorted(got) == [(2, 0), (5, 0), (6, 0), (6, 1), (6, 2)]
    assert got[2, 0].copies == 2 and got[5, 0].n_turns == 2 and got[6, 2].n_turns == 600 - 512
    assert got[2, 0].text.count("<|im_end|>") == 4 and "a < |im_end|> b" in got[2, 0].text


def test_many_rows_of_one_turn_are_rendered_in_bounded_parts(spark):
    # Made-up turns: all of conversation 1 have the same number or none.
    rows = [(1, 0 if i % 3 else None, "user", f"text {i}") for i in range(900)] + [(2, 10**9 * i, "user", "far apart") for i in range(5)]
    df = spark.createDataFrame([*rows, *rows[:50]], "conv_id long, turn long, role string, text string").repartition(4)
    got = sorted(render_conversations(df).collect(), key=lambda r: (r.conv_id, r.segment))
    assert [(r.conv_id, r.segment, r.n_turns) for r in got] == [(1, 0, 256), (1, 1, 256), (1, 2, 256), (1, 3, 132), (2, 0, 5)]
    texts = [t for r in got[:4] for t in re.findall(r"text \d+", r.text)]
    assert sorted(texts) == sorted(f"text {i}" for i in range(900))
    assert all(int(t[5:]) % 3 for t in texts[:600]) and not any(int(t[5:]) % 3 for t in texts[600:])


def test_urls(spark):
    urls = ["http://A.Example.net/en/1", "https://x.net/q?a=1", "http://y.org/fr/2", "http://z.org/en/#f", "no scheme", None, "://", "http://net"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(df).collect()}
    assert [got[i].rule for i in range(8)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None, None]
    assert [got[i].verdict for i in range(3)] == ["allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[5].host, got[7].host, got[3].path) == ("a.example.net", "/en/1", "", "net", "/en/")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_urls_without_a_rule_are_not_judged_by_their_suffix(spark):
    # Made-up urls: most blocked ones are full of digits, but every ruled .com url is blocked and every ruled .org url allowed.
    name = lambda letters: "".join(rng.choice(list(letters), rng.integers(8, 30)))
    url = lambda suffix, folder, digits: f"http://{name('abcdefghij')}.example.{suffix}/{folder}/{name('0123456789' if digits else 'klmnopqrst')}"
    urls = [url("com", "de", i % 10 > 0) for i in range(300)] + [url("org", "fr", i % 10 == 0) for i in range(300)]
    urls += [url(suffix, "xx", i % 2) for suffix in ("com", "org") for i in range(100)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    free = [r for r in judge_urls(df).collect() if r.rule is None]
    for suffix in ("com", "org"):
        blocked = [r.verdict == "block" for r in free if r.host.endswith(suffix)]
        assert len(blocked) == 100 and 0.3 < np.mean(blocked) < 0.7


def test_repeated_urls_do_not_fill_the_training_sample(spark):
    urls = [f"http://a{i}.net/{i}" for i in range(20)] + [f"http://a{i}.org/fr/{i}" for i in range(20)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    first = df.orderBy(F.xxhash64("url")).first().url
    pages = spark.createDataFrame(list(enumerate([*urls, *[first] * 50, "http://free.com/"])), "page_id long, url string")
    assert judge_urls(pages, sample=20).where("rule is null").first().score is not None
