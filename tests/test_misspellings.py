"""Misspelt names against a comparison with every name; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from fixtures import GAZETTEER_SCHEMA

from postlens.operators.misspellings import _name_ends, _runs, misspelt_entities
from postlens.operators.sentiment import token_rows


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(docs, gazetteer, min_length=5):
    names = {a for a, *_ in gazetteer}
    posts, occurrences = defaultdict(set), defaultdict(int)
    for key, body in docs:
        for sentence in body.split("."):
            toks = sentence.lower().split()
            runs = [(p, n, " ".join(toks[p:p + n])) for p in range(len(toks)) for n in (1, 2, 3) if p + n <= len(toks)]
            named = [r for r in runs if r[2] in names]
            mentions = [x for x in named if not any(y[1] > x[1] and y[0] <= x[0] < y[0] + y[1] for y in named)]
            overlap = lambda x, y: x[0] < y[0] + y[1] and y[0] < x[0] + x[1]
            near = [r for r in runs if r[2] not in names and not any(overlap(r, m) for m in mentions)
                    and any(len(a) >= min_length and one_edit(r[2], a) for a in names)]
            kept = []
            for r in sorted(near, key=lambda r: (-r[1], r[0])):
                if not any(overlap(r, k) for k in kept):
                    kept.append(r)
            for kind, found in ((False, mentions), (True, kept)):
                for r in found:
                    posts[kind, r[2]].add(key)
                    occurrences[kind, r[2]] += 1
    out = set()
    for kind, text in list(posts):
        if kind:
            _, name, alias = min((-prior, name, a) for a, name, prior, _ in gazetteer if len(a) >= min_length and one_edit(text, a))
            if len(posts[True, text]) < len(posts.get((False, alias), ())):
                out.add((text, alias, name, len(posts[True, text]), occurrences[True, text]))
    return out


def test_equal_to_brute_force(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(25)]
    names = sorted({" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(30)})
    gazetteer = [(a, rng.choice("XYZ") + str(len(a)), rng.choice([0.2, 0.5]), {}) for a in names for _ in range(rng.randint(1, 2))]
    docs = []
    for i in range(150):
        text = list(" ".join(rng.choice(names + words) for _ in range(rng.randint(1, 12))))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice(["", "a", "b", "é", ".", "ab", " "])
        docs.append((f"p{i}", "".join(text)))
    want = brute_force(docs, gazetteer)
    assert len(want) > 20 and any(" " in w[0] for w in want)
    got = misspelt_entities(spark.createDataFrame([(i, "en", b) for i, b in docs], "id string, lang string, body string"),
                            spark.createDataFrame(gazetteer, GAZETTEER_SCHEMA))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_case_accents_and_common_words(spark):
    gazetteer = [("globex", "Globex", 0.9, {}), ("café noir", "Café Noir", 0.5, {}), ("acme", "Acme", 1.0, {})]
    docs = [("a", "GLOBEXX and Cafe Noir. Acmee"), ("b", "globex, café noir"), ("c", "Globex! café noir"), ("d", "globe"), ("e", "globe")]
    got = misspelt_entities(spark.createDataFrame([(i, "en", b) for i, b in docs], "id string, lang string, body string"),
                            spark.createDataFrame(gazetteer, GAZETTEER_SCHEMA))
    # "globe" is in as many posts as "globex"; "acme" is too short to be searched for
    assert sorted(tuple(r) for r in got.collect()) == [("cafe noir", "café noir", "Café Noir", 1, 1), ("globexx", "globex", "Globex", 1, 1)]


def test_runs_that_cannot_be_near_a_name_are_not_looked_up(spark):
    names = spark.createDataFrame([("green harbour", "Green Harbour", 0.5, {}), ("newport", "Newport", 0.5, {})], GAZETTEER_SCHEMA)
    docs = spark.createDataFrame([("p", "en", "we saw green harbuor near new port today")], "id string, lang string, body string")
    runs = _runs(token_rows(docs, ["id"]), _name_ends(names, 5))
    assert {r["text"] for r in runs.collect()} == {"green harbuor", "green harbuor near", "new port"}
