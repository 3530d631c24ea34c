"""Change points against a comparison of all splits; all scores are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random

import numpy as np
import pytest

from postlens.operators.change_points import best_periods, change_points

START = datetime.date(2017, 1, 1)


def cheapest(days, penalty):
    """Starts of the periods, from all possible splits."""
    scores = [x for d in days for x in d]
    spread = np.var(scores)
    best = None
    for k in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), k):
            edges = [0, *cuts, len(days)]
            parts = [[x for d in days[a:b] for x in d] for a, b in zip(edges, edges[1:])]
            cost = sum(np.var(p) * len(p) for p in parts) + penalty * spread * k
            if best is None or cost < best[0] - 1e-9:
                best = cost, edges[:-1]
    return best[1]


def test_splits_equal_brute_force():
    rng = random.Random(4)
    changed = 0
    for trial in range(150):
        level = [rng.choice([-0.5, 0, 0.5]) for _ in range(3)]
        days = [[level[d // 3] + rng.choice([-0.25, 0, 0.25]) for _ in range(rng.randint(1, 4))] for d in range(rng.randint(1, 9))]
        penalty = rng.choice([0.5, 2, 10])
        sums = [np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d))]
        number = best_periods(*sums, penalty)
        got = [i for i in range(len(days)) if i == 0 or number[i] != number[i - 1]]
        assert got == cheapest(days, penalty) and number[-1] == len(got) - 1
        changed += len(got) > 1
    assert changed > 30


def test_planted_shift_and_steady_communities(spark):
    day = lambda i: START + datetime.timedelta(days=i)
    rows = [("shift", day(2 * i), 0.4 if i < 20 else -0.2) for i in range(40) for _ in range(3)]
    rows += [("Steady", day(i), 0.1) for i in range(30)] + [("steady", day(5), 0.3), ("none", None, 0.3), ("none", day(1), None)]
    got = change_points(spark.createDataFrame(rows, "community string, day date, score double"), "community", "day", "score")
    got = [tuple(r) for r in got.orderBy("community", "first_day").collect()]
    assert [g[:4] for g in got] == [("Steady", day(0), day(29), 30), ("shift", day(0), day(38), 60), ("shift", day(40), day(78), 60), ("steady", day(5), day(5), 1)]
    assert [g[4] for g in got] == pytest.approx([0.1, 0.4, -0.2, 0.3])
    assert [g[5] for g in got[:2]] == [None, None] and got[2][5] == pytest.approx(-0.6)


def test_no_rows(spark):
    assert change_points(spark.createDataFrame([], "community string, day date, score double"), "community", "day", "score").collect() == []
