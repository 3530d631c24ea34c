"""One annotation job for a query and a stream, with a model for single posts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from postlens.operators.posts import with_body
from postlens.plans import job_runs


def rows(df):
    near = lambda x: round(x, 9) if isinstance(x, float) else x
    return Counter((r["source"], r["id"], near(r["score"]), near(r["magnitude"]), tuple(tuple(map(near, e)) for e in r["entity"]))
                   for r in df.collect())


def test_posts_that_the_model_refuses_are_left_out(spark, small):
    got = job_runs.annotate_any_source(spark, small)
    posts = with_body(job_runs.Tables(spark, small).posts).where(~F.col("empty") & (F.char_length("body") <= 1000))
    assert got.where("source = 'query'").count() == posts.count()
    assert got.where("entity is null").count() == 0
