"""A caller's model inside the backfill, the batch job and the stream job."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators.messages import encode_messages
from postlens.operators.posts import skip_processed, with_body
from postlens.operators.scored import SENTINEL, score_every_row
from postlens.plans import job_runs
from postlens.plans.common import Tables


def rows(df):
    return Counter((r["id"], r["shard"], round(r["score"], 9), round(r["magnitude"], 9)) for r in df.collect())


def test_backfill_scores_what_the_model_answers(spark, small):
    t = Tables(spark, small)
    left = skip_processed(t.posts, t.scored_ids, t.prior_rejects)
    scored = score_every_row(left, t.lexicon, t.negators, t.stopwords, lang=None, carry=("id", "shard")).where("error is null")
    long = with_body(left).select("_row", (F.char_length("body") > 1000).alias("long"))
    want = scored.join(long, "_row").select("id", "shard", *[
        F.when(F.col("long"), F.lit(SENTINEL)).otherwise(F.col(c)).alias(c) for c in ("score", "magnitude")])
    got = rows(job_runs.backfill_with_model(spark, small))
    assert got == rows(want)
    assert any(k[2] == SENTINEL for k in got) and any(k[2] != SENTINEL for k in got)
    assert rows(job_runs.backfill_with_model(spark, small, attempts=3)) == got
    without = rows(job_runs.backfill_with_model(spark, small, sentinel=False))
    assert without == Counter({k: n for k, n in got.items() if k[2] != SENTINEL})
    few = rows(job_runs.backfill_with_model(spark, small, attempts=2))
    assert {k[2:] for k in few} == {(SENTINEL, SENTINEL)} and few.total() == got.total()


class ShortTitles:
    """Answers with the title's length, but never for a title of five letters."""

    def __call__(self, pid, title, selftext, lang="en"):
        if len(title) == 5:
            raise TimeoutError("busy")
        return {"score": float(len(title)), "magnitude": 1.0}
