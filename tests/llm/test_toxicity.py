"""Toxicity of texts, learned from rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postlens.llm.toxicity import BUCKETS, grams, score_toxicity, train_toxicity

rng = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a in "abcdefgh" for b in ("ra", "lo", "mi", "tu", "ne")]


def text(toxic: bool, n: int = 60) -> str:
    # "blarg" stands for an insult, and so does "glip" when "snorf" is two words before it; alone both are harmless.
    out = list(rng.choice(WORDS, n))
    at = int(rng.integers(2, n - 3))
    kind = rng.integers(2)
    if toxic:
        out[at:at + 3] = ["snorf", out[at], "glip"] if kind else ["**Blarg**", out[at], out[at + 1]]
    else:
        out[at] = "snorf" if kind else "glip"
    return " ".join(out)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(2400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 1800], "id long, label int")
    model = train_toxicity(docs, labels)
    assert len(model.index) < 2000  # of a million coordinates
    got = {r.id: r.score for r in score_toxicity(docs.where("id >= 1800"), model).collect()}
    right = np.mean([(got[i] >= 0.3) == y for i, _, y in rows[1800:]])
    assert right > 0.95
    # Odd rows: an empty table, null and blank texts, a long text with one insult, and a column that is replaced.
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, " ".join([*WORDS * 5000, "blarg"]), "x"), (None, "blarg", "x")],
                                "id long, text string, score string")
    scored = {r.id: r.score for r in score_toxicity(odd, model).collect()}
    assert scored[1] == scored[2] == scored[3] < 0.3 < scored[None] and 0 <= scored[4] <= 1
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_labels_of_one_kind_or_none_need_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")
    for labels, least, most in (([(1, 0), (2, None)], 0, 0.01), ([(1, 1)], 0.99, 1), ([], 0.5, 0.5)):
        model = train_toxicity(docs, spark.createDataFrame(labels, "id long, label int"))
        assert all(least <= r.score <= most for r in score_toxicity(docs, model).collect())


def test_features_do_not_cross_texts():
    texts = ["one two three", None, "One, two! THREE", "three", "two three one"]
    found = [set(index[a:b]) for _, starts, index in grams(pa.array(texts)) for a, b in zip(starts[:-1], starts[1:])]
    assert [len(f) for f in found] == [6, 0, 6, 1, 6]  # three words, two pairs and one pair with a gap
    assert found[0] == found[2] and found[3] < found[0] and len(found[0] & found[4]) == 4
    assert all(0 <= i < BUCKETS for f in found for i in f)
