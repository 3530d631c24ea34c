"""The trie of shared beginnings against one built from whole conversations; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from postlens.llm.prefix_trie import conversation_trie
from postlens.llm.radix_tree import Node, deepest_first, insert, way

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = {}
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        out[inside[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return out


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "hi there  you"), ("use", "rhi")]
    talks = {c: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 5, 8]))] for c in range(1, 160)}
    talks |= {c: [("user", "hello"), ("assistant", "yes ?"), ("user", "go on")] for c in range(300, 340)}  # copies
    talks |= {c: [("user", f"only {c}")] for c in range(400, 480)}
    talks |= {500: [("user", "hi")] * 300, 2**60 + 1: []}
    rows = [(c, t, r or None, x or None, "extra") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, t or None, *rest) for c, t, *rest in rows]  # the first turn has no number
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", None)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(turns, ids).collect()
    want = brute_force(talks)
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r[c] for c in COLUMNS) for r in got} == want
    # Dealt to one task or to many, the trie is the same.
    for parts in (1, 12):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            again = conversation_trie(turns, ids).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert len(again) == len(got) and set(again) == set(got)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, "user", "a b", None)] * 2 + [(2, None, "user", "a b", None)]
    got = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2)]
    assert (got[1, 1].n_convs, got[1, 1].saved_tokens, got[1, 0].saved_tokens, got[1, 2].n_leaves) == (2, 2, 2, 1)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_tree_grows_through_all_layouts():
    rng = random.Random(1)
    keys = {bytes(rng.choice([range(256), range(40), range(3)][i % 3]) for i in range(rng.choice([4, 8, 12]))) for _ in range(4000)}
    keys |= {k[:4] for k in list(keys)[:500]} | {b"", *(bytes([b] * 4) for b in range(256))}
    root = Node(b"")
    for k in rng.sample(sorted(keys), len(keys)):
        insert(root, k, k)
    nodes = deepest_first(root)
    assert {n.value for n, _ in nodes if n.value is not None} == keys
    assert all(len(n.value) == length for n, length in nodes if n.value is not None)
    assert all(list(way(root, k))[-1].value == k for k in keys)
    assert {type(n.bytes) and (n.bytes is None, len(n.bytes or b"") == 256) for n, _ in nodes} == {(False, False), (False, True), (True, False)}
