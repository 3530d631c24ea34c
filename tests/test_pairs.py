"""Opinion about pairs of entities, against sums over the entities of each post."""

from __future__ import annotations

from collections import defaultdict

import pytest

from postlens.plans.analysis import entity_sentiment
from postlens.plans.reports import entity_pair_sentiment


def test_pairs_equal_means_over_posts(spark, small):
    posts = defaultdict(dict)
    for r in entity_sentiment(spark, small).collect():
        posts[r["id"]][r["name"]] = r["score"] or 0.0
    rows = entity_pair_sentiment(spark, small).collect()
    assert {(r["name"], r["other"]) for r in rows} == {(a, b) for p in posts.values() for a in p for b in p if a != b}
    for r in rows[:300]:
        having = [p for p in posts.values() if r["name"] in p]
        both = [p[r["name"]] for p in having if r["other"] in p]
        alone = [p[r["name"]] for p in having if r["other"] not in p]
        assert (r["posts_with"], r["posts_without"]) == (len(both), len(alone))
        assert r["score_with"] == pytest.approx(sum(both) / len(both), abs=1e-9)
        assert (r["change"] is None) == (not alone)
        if alone:
            assert r["score_without"] == pytest.approx(sum(alone) / len(alone), abs=1e-9)
