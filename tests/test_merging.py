"""Merged output files hold every row once, whatever was replayed, appended or stopped in between."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from postlens.sinks import merging
from postlens.sinks import tables as K

SCHEMA = T.StructType().add("id", "string").add("score", "double")


@pytest.fixture
def table(spark, fresh):
    output, merged = f"{fresh}/output", f"{fresh}/merged"

    class Table:
        def write(self, run, *ids, score=0.5):
            rows = spark.createDataFrame([(i, score) for i in ids], SCHEMA).repartition(2)
            K.overwrite_run(rows, output, run, SCHEMA)

        def merge(self, mb=1):
            return merging.merge_files(spark, output, merged, SCHEMA, mb)

        def read(self):
            return merging.read_merged(spark, output, merged, SCHEMA)

        def rows(self):
            return sorted((r["run"], r["id"], r["score"]) for r in self.read().collect())

    return Table()


def test_merge_replay_and_append(table):
    for i in range(4):
        table.write(f"s-{i}", "a", "a", f"b{i}")  # repeated rows are kept
    before = table.rows()
    assert len(before) == 12 and len(table.read().inputFiles()) > 4
    assert table.merge() == 1
    assert table.rows() == before and len(table.read().inputFiles()) == 1
    assert table.merge() == 0

    table.write("s-1", "a", "a", "b1")  # the stream replays a merged batch
    assert table.rows() == before
    table.write("s-1", "a", score=0.1)  # and again, now with another result
    changed = sorted([r for r in before if r[0] != "s-1"] + [("s-1", "a", 0.1)])
    assert table.rows() == changed
    assert table.merge() == 1 and table.rows() == changed

    table.write("s-4", "c")  # the stream goes on
    assert table.rows() == sorted([*changed, ("s-4", "c", 0.5)])
    assert table.merge() == 1 and table.rows() == sorted([*changed, ("s-4", "c", 0.5)])
    assert len(table.read().inputFiles()) == 1


def test_stopped_merge_neither_loses_nor_doubles_rows(table, monkeypatch):
    table.write("s-0", "a", "b")
    table.write("s-1", "c")
    before = table.rows()
    read, calls = K.read_output, []

    def stop(*args):  # the second call comes after the rows are written and before they are noted
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return read(*args)

    with monkeypatch.context() as patched:
        patched.setattr(merging.K, "read_output", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge()
    assert table.rows() == before
    assert table.merge() == 1 and table.rows() == before and table.merge() == 0


def test_number_of_files_follows_the_size(spark, table):
    for i in range(3):
        table.write(f"s-{i}", *[f"{i}-{j * 7919 % 100003}" for j in range(20000)])
    before, mb = table.rows(), 0.05
    table.merge(mb)
    files = table.read().inputFiles()
    size = sum(r["length"] for r in spark.read.format("binaryFile").load(files).select("length").collect())
    assert 1 < len(files) <= 1 + 2 * size / 2**20 / mb
    assert table.rows() == before and table.merge(mb) == 0


def test_nothing_to_merge(table):
    assert table.merge() == 0 and table.rows() == []
