"""Hard negatives against a comparison of all pairs, over vectors made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, anchors, positives=5, negatives=3):
    out = set()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    for a, _, label in rows:
        if a not in anchors:
            continue
        scored = [(-int(whole[i] @ whole[a]), i, k) for i, v, k in rows if i != a and len(v) == len(whole[a])]
        scored.sort()
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:negatives]
            out |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fit, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 40)  # several blocks of anchors
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(6, 20))
    rows = []
    for i in range(900):
        v = centre[i % 6] * rng.choice([0, 0.5, 1]) + rng.normal(size=20)
        rows.append((i, (v / np.linalg.norm(v)).tolist(), int(i % 6 == 5) if i % 2 else i % 3))
    rows += [(1000 + i, rows[i][1], rows[i + 1][2]) for i in range(60)]  # copies, so scores are tied
    rows += [(2000 + i, rng.normal(size=70).tolist(), i % 2) for i in range(40)]  # another length, over one word of signs
    rows += [(3000, [0.0] * 20, 1), (3010, [5.0] + [0.0] * 19, 1)]
    odd = [(4000, None, 1), (4010, [], 1), (4020, [None] * 20, 1), (4030, [float("nan")] * 20, 1), (4040, [float("inf")] * 20, 1),
           (4050, rows[0][1], None), (None, rows[0][1], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, {i for i, *_ in rows if i % 10 == 0})
    assert len(got) == len(want) > 500
    assert {tuple(r) for r in got} == want


def test_no_anchor_and_no_row(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1, "x")], SCHEMA)
    assert H.hard_negatives(df, F.lit(False)).count() == 0
    assert H.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_and_rule_out_most_pairs():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    v = rng.normal(size=(2000, 64))
    v = np.floor(256 * v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.int64)
    n = pa.array(np.arange(len(v)))
    vectors = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * 64, v.ravel())
    rows = next(H._coded(iter([pa.RecordBatch.from_arrays([n, n, n, vectors], names=["id", "label", "anchor", "vector"])])))
    signs = np.frombuffer(b"".join(rows.column("signs").to_pylist()), np.uint64).reshape(len(v), -1)
    codes = signs, rows.column("aligned").flatten().to_numpy().reshape(len(v), -1), rows.column("rest").to_numpy(), rows.column("size").to_numpy()
    some = np.zeros((100, 1), np.int64)
    low, high = H._Anchors(n.to_numpy()[:100], n.to_numpy()[:100], v[:100], some, some, True, 5).bounds(*codes)
    score = v @ v[:100].T
    assert (low <= score).all() and (score <= high).all()
    fifth = np.sort(score, axis=0)[-6]
    assert (high >= fifth).mean() < 0.1
