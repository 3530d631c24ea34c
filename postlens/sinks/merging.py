"""Merging the many small files that a stream leaves in its output table.

A stream writes one folder ``run=<batch>`` for each micro-batch.  A merge copies
the rows of new batches into one *segment* of large files below a second
location, and then notes which files of which batches the segment holds.  The
note is a single small file, so a segment counts as a whole or not at all: a
merge that stops halfway leaves nothing that is read, and the next one begins
again.

A batch that the stream replays has other files than the ones noted.  Its own
folder counts again, in place of its rows in the segment, until the next merge.

Nothing is deleted.  Batches and segments that a later segment holds can be
removed by the table's owner; :func:`read_merged` reads the same rows without.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sinks import tables as K
from postlens.sources.tables import path_exists

HELD = T.StructType().add("run", "string").add("files", "string")
FILE_MB = 128


@dataclass
class _State:
    """The parts that make up the table now; everything here is per batch or segment, never per row."""

    batches: DataFrame  # run, files: batches whose own folder counts
    sizes: dict[str, tuple[int, int]]  # segment: number of files and bytes, of the segments that count
    stale: DataFrame  # segment, run: rows of a segment that a later copy replaces
    last: int  # highest segment number in use, finished or not


def _files(spark: SparkSession, root: str, part: str) -> DataFrame:
    """Names and sizes of the parquet files under ``root``, with the value of partition ``part``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{part} string, name string, length long")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(root)
    return listed.select(F.regexp_extract("path", f"/{part}=([^/]+)/", 1).alias(part),
                         F.element_at(F.split("path", "/"), -1).alias("name"), "length")


def _state(spark: SparkSession, output: str, merged: str) -> _State:
    sizes = _files(spark, f"{merged}/rows", "segment").groupBy("segment") \
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect()
    held = K.read_output(spark, f"{merged}/held", HELD, ("segment",))
    newest = held.groupBy("run").agg(F.max_by("files", "segment").alias("files"), F.max("segment").alias("segment"))
    own = _files(spark, output, "run").groupBy("run") \
        .agg(F.sha2(F.concat_ws(",", F.sort_array(F.collect_list("name"))), 256).alias("files"))
    batches = own.join(newest, ["run", "files"], "left_anti")
    live = newest.join(batches, "run", "left_anti")
    in_use = {r["segment"] for r in live.select("segment").distinct().collect()}
    stale = held.where(F.col("segment").isin(sorted(in_use))).join(live, ["run", "segment"], "left_anti")
    return _State(batches, {r["segment"]: (r["files"], r["bytes"]) for r in sizes if r["segment"] in in_use},
                  stale.select("segment", "run"), max([int(r["segment"]) for r in sizes], default=0))


def _folders(spark: SparkSession, root: str, part: str, names: list[str], schema: T.StructType) -> DataFrame:
    """The rows of the named partitions; the folders of others are not listed."""
    full = T.StructType([*schema.fields, T.StructField(part, T.StringType())])
    if not names:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{part}={name}" for name in names])


def _rows(spark: SparkSession, output: str, merged: str, state: _State, batches: list[str], segments: list[str],
          schema: T.StructType) -> DataFrame:
    """Rows with their ``run``, from the given batches' folders and segments."""
    with_run = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    old = _folders(spark, f"{merged}/rows", "segment", segments, with_run)
    if not state.stale.isEmpty():
        old = old.join(state.stale, ["segment", "run"], "left_anti")
    columns = with_run.names
    return old.select(*columns).unionByName(_folders(spark, output, "run", batches, schema).select(*columns))


def _runs(df: DataFrame) -> list[str]:
    return sorted(r["run"] for r in df.select("run").collect())


def merge_files(spark: SparkSession, output: str, merged: str, schema: T.StructType, file_mb: float = FILE_MB) -> int:
    """Merge new batches of ``output`` into ``merged``; returns the number of segments written.

    Afterwards :func:`read_merged` reads at most ``1 + 2 * size / file_mb``
    files.  Besides new batches, only segments with files of less than half of
    ``file_mb`` are written again, so large files are written once.  Rows are
    not shuffled.  One merge may run at a time; the stream may go on meanwhile.
    """
    target, written = max(int(file_mb * 2**20), 1), 0
    while True:
        state = _state(spark, output, merged)
        # The list of files is fixed here: a batch replayed from now on has other files and counts by itself.
        new = [(r["run"], r["files"]) for r in state.batches.select("run", "files").collect()]
        thin = sorted(s for s, (files, size) in state.sizes.items() if 2 * size < files * target)
        if not new and sum(state.sizes[s][0] for s in thin) <= 1:
            return written
        rows = _rows(spark, output, merged, state, [run for run, _ in new], thin, schema)
        own = _files(spark, output, "run").join(state.batches, "run", "left_semi").agg(F.sum("length")).first()[0] or 0
        size = own + sum(state.sizes[s][1] for s in thin)
        segment = f"{state.last + 1:08d}"
        rows.coalesce(max(size // target, 1)).write.mode("errorifexists").parquet(f"{merged}/rows/segment={segment}")
        kept = K.read_output(spark, f"{merged}/held", HELD, ("segment",)).where(F.col("segment").isin(thin)) \
            .join(state.stale, ["segment", "run"], "left_anti").select("run", "files")
        held = kept.unionByName(spark.createDataFrame(new, HELD))
        held.coalesce(1).write.mode("errorifexists").parquet(f"{merged}/held/segment={segment}")
        written += 1


def read_merged(spark: SparkSession, output: str, merged: str, schema: T.StructType) -> DataFrame:
    """Every row of the table once, with its ``run``: from the merged files, and from batches not merged yet."""
    state = _state(spark, output, merged)
    return _rows(spark, output, merged, state, _runs(state.batches), sorted(state.sizes), schema)
