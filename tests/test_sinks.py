"""Output tables: fixed schema, runs, month replacement."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.operators.annotate import empty_entities
from postlens.sinks import tables as K


def _rows(spark, ids):
    return spark.createDataFrame([(i, 0.5, 1.0) for i in ids], "id string, score double, magnitude double") \
        .withColumn("entity", empty_entities())


def test_append_creates_and_keeps_runs(spark, fresh):
    out = f"{fresh}/out"
    assert K.read_output(spark, out, schemas.ANNOTATION).count() == 0
    K.append_run(_rows(spark, ["a", "b"]), out, "r1", schemas.ANNOTATION)
    K.append_run(_rows(spark, ["c"]), out, "r2", schemas.ANNOTATION)
    got = sorted((r["id"], r["run"]) for r in K.read_output(spark, out, schemas.ANNOTATION).collect())
    assert got == [("a", "r1"), ("b", "r1"), ("c", "r2")]


def test_mismatched_schema_is_refused_and_adds_nothing(spark, fresh):
    out = f"{fresh}/out"
    K.append_run(_rows(spark, ["a"]), out, "r1", schemas.ANNOTATION)
    swapped = _rows(spark, ["b"]).select("id", "magnitude", "score", "entity")
    with pytest.raises(K.SchemaMismatch):
        K.append_run(swapped, out, "r2", schemas.ANNOTATION)
    inner = _rows(spark, ["b"]).withColumn("entity", F.array().cast("array<struct<name:string>>"))
    with pytest.raises(K.SchemaMismatch):
        K.append_run(inner, out, "r3", schemas.ANNOTATION)
    assert K.read_output(spark, out, schemas.ANNOTATION).count() == 1


def test_overwrite_run_replaces_only_that_run(spark, fresh):
    out = f"{fresh}/out"
    K.overwrite_run(_rows(spark, ["a"]), out, "s-1", schemas.ANNOTATION)
    K.overwrite_run(_rows(spark, ["b"]), out, "s-2", schemas.ANNOTATION)
    K.overwrite_run(_rows(spark, ["b"]), out, "s-2", schemas.ANNOTATION)
    got = sorted((r["id"], r["run"]) for r in K.read_output(spark, out, schemas.ANNOTATION).collect())
    assert got == [("a", "s-1"), ("b", "s-2")]


def test_replace_month_leaves_other_months(spark, fresh):
    out = f"{fresh}/out"
    K.append_month(_rows(spark, ["a"]), out, "2017_03", "r1", schemas.ANNOTATION)
    K.append_month(_rows(spark, ["b", "c"]), out, "2017_04", "r1", schemas.ANNOTATION)
    K.replace_month(_rows(spark, ["d"]), out, "2017_04", "r2", schemas.ANNOTATION)
    read = K.read_output(spark, out, schemas.ANNOTATION, ("shard", "run"))
    assert sorted((r["id"], r["shard"]) for r in read.collect()) == [("a", "2017_03"), ("d", "2017_04")]
    K.replace_month(_rows(spark, []), out, "2017_04", "r3", schemas.ANNOTATION)
    read = K.read_output(spark, out, schemas.ANNOTATION, ("shard", "run"))
    assert sorted(r["id"] for r in read.collect()) == ["a"]


def test_a_day_is_written_by_one_task_while_it_is_small(spark, fresh):
    schema = T.StructType([T.StructField("n", T.LongType())])
    rows = spark.range(0, 400, 1, 8).select(F.col("id").alias("n"), F.concat(F.lit("2017-04-0"), F.col("id") % 4 + 1).alias("day"))
    K.append_days(rows, f"{fresh}/days", "r1", schema)
    assert len(glob.glob(f"{fresh}/days/day=*/run=r1/*.parquet")) == 4
    assert K.read_output(spark, f"{fresh}/days", schema, ("day", "run")).select("n").distinct().count() == 400
