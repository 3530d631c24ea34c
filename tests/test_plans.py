"""Physical plans: pushdown, pruning, broadcast lookups and no Python in the scorer."""

from __future__ import annotations

import re

from fixtures import lookups
from postlens.operators.annotate import annotate
from postlens.operators.posts import latest_post_version, spread
from postlens.plans import analysis, reading, reports
from postlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_filter_reaches_the_scan(spark, medium):
    plan = _plan(reading.read_shard(spark, medium))
    assert "PushedFilters: [IsNotNull(shard), EqualTo(shard,2017_04)]" in plan
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    # only the needed columns are read (the row position is generated, not read)
    assert [c.split(":")[0] for c in schema.split(",")] in (
        ["id", "shard", "title", "selftext"], ["id", "shard", "title", "selftext", "_tmp_metadata_row_index"])


def test_scorer_is_jvm_only_with_broadcast_lookups(spark, medium):
    plan = _plan(analysis.document_sentiment(spark, medium))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_entity_pipeline_has_no_python_or_cartesian(spark, medium):
    plan = _plan(analysis.entity_sentiment(spark, medium))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_finds_of_a_post_meet_before_they_are_grouped(spark):
    posts = spark.createDataFrame([("p1", "en", "seen at acme"), ("p2", "en", "good news")], "id string, lang string, body string")
    grouped = posts.groupBy("id", "lang").agg({"body": "min"}).withColumnRenamed("min(body)", "body")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for docs, before in ((posts, 0), (grouped, 1)):
        by_id = re.findall(r"hashpartitioning\(id#\d+[^)]*, (\d+)\), (\w+)", _plan(annotate(docs, ["id"], *lookups(spark))))
        assert by_id[0] == (str(parts), "REPARTITION_BY_NUM") and len(by_id) == 1 + before


def test_spreading_latest_versions_runs_no_job(spark, medium):
    spark.sparkContext.setJobGroup("spread latest versions", "")
    try:
        spread(latest_post_version(read_table(spark, medium, "posts")), "id")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread latest versions")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_words_are_counted_by_language_without_a_count_for_each_post(spark, medium, monkeypatch):
    counted = []
    monkeypatch.setattr(reports, "checkpointed", lambda df: counted.append(df) or df)
    reports.lexicon_coverage(spark, medium)
    plan = _plan(counted[0])
    assert "hashpartitioning(lang" in plan
    assert not re.search(r"hashpartitioning\(_row#\d+[^)]*term#", plan)
