"""Batch jobs over the stored tables: accounting, convergence and loops."""

from __future__ import annotations

import pytest
from fixtures import lookups
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.posts import newest_first, skip_processed
from postlens.plans import jobs as J
from postlens.plans import job_runs
from postlens.plans.common import Tables
from postlens.plans.upsert import TABLE, current_table, merge_batch, upsert_months
from postlens.sinks import tables as K
from postlens.sources.posts import read_shard


def _sorted(df, cols=("id", "score", "magnitude")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_annotate_accounts_for_every_row(spark, small, fresh):
    t = Tables(spark, small)
    r = J.annotate_posts(spark, t.posts, t.lexicon, t.negators, t.gazetteer, f"{fresh}/o", f"{fresh}/r")
    assert r.counts["accepted"] + r.counts["rejected"] == t.posts.count()
    assert r.rejects.where(F.col("error") != schemas.EMPTY_BODY).count() == 0
    assert r.output.where(F.col("entity").isNull()).count() == 0


def test_capped_backfills_converge_on_one_uncapped_run(spark, small, fresh):
    t = Tables(spark, small)
    args = (spark, t.posts, t.scored_ids, t.prior_rejects, t.lexicon, t.negators, t.stopwords)
    capped = J.backfill_until_done(*args, f"{fresh}/a", f"{fresh}/ar", "2017_04", n=3)
    full = J.backfill_sentiment(*args, f"{fresh}/b", f"{fresh}/br", "2017_04", n=10 ** 6)
    assert _sorted(capped.output) == _sorted(full.output)
    candidates = skip_processed(read_shard(t.posts, "2017_04"), t.scored_ids, t.prior_rejects).count()
    assert capped.counts["runs"] <= -(-candidates // 3) + 1
    written = capped.output.count() + capped.rejects.count()
    assert written == candidates


def test_backfill_skips_what_it_wrote_before(spark, small, fresh):
    t = Tables(spark, small)
    args = (spark, t.posts, t.scored_ids, t.prior_rejects, t.lexicon, t.negators, t.stopwords,
            f"{fresh}/o", f"{fresh}/r", "2017_04")
    first = J.backfill_sentiment(*args, n=10 ** 6)
    second = J.backfill_sentiment(*args, n=10 ** 6)
    assert first.counts["selected"] > 0 and second.counts["selected"] == 0


def test_rebuild_replaces_the_month_only(spark, small, fresh):
    t = Tables(spark, small)
    out, rej = f"{fresh}/o", f"{fresh}/r"
    J.rebuild_shard_sentiment(spark, t.posts, t.lexicon, t.negators, t.stopwords, out, rej, "2017_03")
    r1 = _sorted(J.rebuild_shard_sentiment(spark, t.posts, t.lexicon, t.negators, t.stopwords,
                                           out, rej, "2017_04").output)
    r2 = J.rebuild_shard_sentiment(spark, t.posts, t.lexicon, t.negators, t.stopwords, out, rej, "2017_04")
    assert r1 == _sorted(r2.output)
    table = K.read_output(spark, out, schemas.ANNOTATION, ("shard", "run"))
    assert table.where("shard = '2017_03'").count() > 0
    assert table.where("shard = '2017_04'").select("run").distinct().count() == 1


def test_drain_equals_annotation_of_the_backlog(spark, small):
    t = Tables(spark, small)
    drained = job_runs.drain_backlog(spark, small, n=25)
    backlog = skip_processed(t.posts.where(F.col("shard").startswith("2017")), t.scored_ids)
    ann, _ = J.annotated_rows(backlog, t.lexicon, t.negators, t.gazetteer, "en")
    assert _sorted(drained) == _sorted(ann)


def test_replay_publishes_what_decodes_back(spark, small):
    got = job_runs.replay_backlog(spark, small)
    t = Tables(spark, small)
    backlog = skip_processed(t.posts.where(F.col("shard").startswith("2017")), t.scored_ids)
    assert got.count() == backlog.count()
    parsed = got.select(F.from_json("value", "id string, title string, selftext string").alias("p")).select("p.*")
    assert _sorted(parsed, ("id", "title", "selftext")) == _sorted(backlog, ("id", "title", "selftext"))


def test_newest_backlog_is_read_from_the_topic(spark, small):
    t = Tables(spark, small)
    backlog = skip_processed(t.posts.where(F.col("shard").startswith("2017")), t.scored_ids)
    newest = sorted(((-r["created_utc"], r["id"]) for r in backlog.select("id", "created_utc").collect()))[:40]
    got = job_runs.replay_newest_backlog(spark, small, n=40)
    assert sorted((-r["created_utc"], r["id"]) for r in got.select("created_utc", F.get_json_object("value", "$.id").alias("id")).collect()) == newest


def test_upsert_does_not_depend_on_the_order_of_batches(spark, fresh):
    lexicon, negators, _ = lookups(spark)
    columns = "id string, shard string, retrieved_on long, num_comments long, ups long, title string, selftext string"
    # Made-up versions: more comments, more votes, and the smaller text win at equal crawls, and then the earlier month.
    versions = [("a", 5, 1, 1, "t", "bad"), ("a", 5, 9, 1, "t", "good"), ("b", 5, 1, 1, "t", "great"), ("b", 5, 1, 3, "t", "bad"),
                ("c", 5, 1, 1, "t", "good"), ("c", 5, 1, 1, "t", "bad"), ("d", 6, 0, 0, "t", "good"), ("d", 5, 9, 9, "t", "bad"),
                ("e", 5, 1, 1, "t", "good"), ("e", 5, 1, 1, "t", "good")]
    found = []
    for turn, months in enumerate((("2017_01", "2017_02"), ("2017_02", "2017_01"))):
        rows = [(i, months[k % 2], *rest) for k, (i, *rest) in enumerate(versions)]
        table = upsert_months(spark, spark.createDataFrame(rows, columns), lexicon, negators, f"{fresh}/{turn}")
        found.append({r["id"]: r for r in table.collect()})
        won = {i: found[turn][i]["score"] for i in "abcde"}
        assert won["a"] > 0 > won["b"] and won["c"] < 0 < won["d"] and won["e"] > 0
        assert found[turn]["e"]["shard"] == "2017_01"
    assert {i: r["score"] for i, r in found[0].items()} == {i: r["score"] for i, r in found[1].items()}


@pytest.mark.parametrize("name", ["retry_rejected_posts", "train_polarity_classifier"])
def test_other_jobs_run(spark, small, name):
    df = getattr(job_runs, name)(spark, small)
    assert df.count() >= 0


def test_failed_publish_fails_the_job(spark, small, fresh):
    t = Tables(spark, small)
    blocked = f"{fresh}/file"
    with open(blocked, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        J.replay_backlog(spark, t.posts, t.scored_ids, f"{blocked}/topic", n=5)


def test_replaying_an_upsert_batch_changes_nothing(spark, small, fresh):
    t = Tables(spark, small)
    posts = t.posts.drop("_row")
    log = f"{fresh}/changes"
    for i, month in enumerate(["2016_12", "2017_01"]):
        state = current_table(spark, log, besides=f"batch-{i:06d}")
        K.overwrite_run(merge_batch(state, posts.where(F.col("shard") == month), t.lexicon, t.negators, "en"),
                         log, f"batch-{i:06d}", TABLE)
    before = _sorted(current_table(spark, log), ("id", "shard", "retrieved_on", "score"))
    state = current_table(spark, log, besides="batch-000001")
    K.overwrite_run(merge_batch(state, posts.where(F.col("shard") == "2017_01"), t.lexicon, t.negators, "en"),
                     log, "batch-000001", TABLE)
    assert _sorted(current_table(spark, log), ("id", "shard", "retrieved_on", "score")) == before
    again = merge_batch(current_table(spark, log), posts.where(F.col("shard") == "2017_01"),
                        t.lexicon, t.negators, "en")
    assert again.count() == 0


def repeated_posts(spark):
    """Twelve ids made up for this test, each with one to four rows."""
    rows = [(f"p{i:02d}", "2017_04", 1_490_000_000 + i, f"title {k % 2}", "a good day")
            for i in range(12) for k in range(1 + i % 4)]
    return spark.createDataFrame(rows, "id string, shard string, created_utc long, title string, selftext string")


@pytest.mark.parametrize("n", [7, 100_000])
def test_capped_backfills_lose_no_row_of_a_repeated_id(spark, small, tmp_path, n):
    t = Tables(spark, small)
    posts = repeated_posts(spark)
    none = t.scored_ids.limit(0)
    r = J.backfill_until_done(spark, posts, none, t.prior_rejects.limit(0), t.lexicon, t.negators, t.stopwords,
                                 str(tmp_path / "out"), str(tmp_path / "rejects"), n=n)
    assert r.output.count() == posts.count()
    assert r.counts["runs"] == -(-posts.count() // n) + 1


def test_selections_are_sorted_at_any_cap(spark):
    posts = repeated_posts(spark).repartition(5)
    want = sorted((-r.created_utc, r.id) for r in posts.collect())
    for n in (1, 7, 30, 1000):
        got = [(-r.created_utc, r.id) for r in newest_first(posts.drop("shard"), n).collect()]
        assert got == want[:n]
