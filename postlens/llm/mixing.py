"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), so ordering a source by key is a weighted random
order.  A source takes as many complete passes as its target holds; the rest of
the target is the leading part of that order, found from prefix sums, and one
further document that best closes the remaining gap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, LongType

from postlens.llm.tables import stored
from postlens.llm.words import text_chunks, word_counts

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SLICES = 16384


@F.arrow_udf(LongType())
def n_words(text: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for a null text."""
    return pa.array(word_counts(text))


@F.arrow_udf(DoubleType())
def letter_share(text: pa.Array) -> pa.Array:
    """Share of letters among the bytes that are no control characters or spaces; 0 without any."""
    out = np.zeros(len(text))
    for rows, data, offsets in text_chunks(text):
        letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
        sums = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (letter, data > 32)]
        out[rows] = np.diff(sums[0]) / np.maximum(np.diff(sums[1]), 1)
    return pa.array(out)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  A target stops at ``most`` times its source's size;
    the excess is shared again by weight until no target is above that.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / open_weight
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("level", level)
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, size: Column, quality: Column, key: str = "doc_id", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size, source_size, target, times``.

    ``times`` says how often the mix takes the document, ``size`` (0 for null)
    what it counts each time.  Reruns take the same documents, because keys
    come from a hash of ``key`` and ``seed``.  Rows that repeat a key share one
    fate.  Documents without a source form a source of their own.  A source
    without any size has the target 0.  A column named ``mix`` is replaced.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 1) * F.lit(2.0**-53)
    draw = F.struct(
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(0.001))).alias("order"),
    )
    docs = docs.withColumn("mix", draw)
    slice_of = lambda order: F.floor((1 - F.exp(-order)) * SLICES)
    rows = stored(docs.select(F.col(source).alias("source"), "mix.*").withColumn("slice", slice_of(F.col("order"))), "draws")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, most)
        .withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")),
        "targets",
    )
    # The slice of the order in which the rest of the target ends, then the first document beyond it.
    upto = Window.partitionBy("source").orderBy("slice")
    ends = (
        rows.groupBy("source", "slice").agg(F.sum("size").alias("sliced"))
        .withColumn("upto", F.sum("sliced").over(upto))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .where("upto >= rest and rest > 0")
        .groupBy("source").agg(F.min(F.struct("slice", (F.col("upto") - F.col("sliced")).alias("before"), "rest")).alias("end"))
        .select(F.col("source").alias("name"), "end.*")
    )
    ends = stored(ends.withColumnRenamed("slice", "end_slice"), "ends")
    within = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    beyond = F.when(F.col("earlier") + F.col("size") > F.col("rest"), F.struct("order", (F.col("rest") - F.col("earlier")).alias("gap")))
    first_out = (
        rows.join(ends, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("end_slice")))
        .withColumn("earlier", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .groupBy("source", "end_slice").agg(F.min(beyond).alias("out"))
        .select(F.col("source").alias("ended"), "end_slice", F.col("out.order").alias("first_out"), "out.gap")
    )
    first_out = stored(first_out, "first-out")
    # One document of those left out closes the gap that the leading documents leave.
    misses = F.abs(F.col("size") - F.col("gap"))
    closing = (
        rows.join(first_out, F.col("source").eqNullSafe(F.col("ended")) & (F.col("order") >= F.col("first_out")))
        .where(misses < F.col("gap"))
        .groupBy("source").agg(F.min(F.struct(misses.alias("miss"), "order"))["order"].alias("closing"))
        .withColumnRenamed("source", "closed")
    )
    plan = stored(
        targets.join(first_out, F.col("source").eqNullSafe(F.col("ended")), "left")
        .join(closing, F.col("source").eqNullSafe(F.col("closed")), "left")
        .select(F.struct("source", "source_size", "target", "passes", "end_slice", "first_out", "closing").alias("plan of the mix")),
        "mix-plan",
    )
    p = F.col("plan of the mix")
    at = slice_of(F.col("mix.order"))
    leads = (at < p["end_slice"]) | ((at == p["end_slice"]) & (p["first_out"].isNull() | (F.col("mix.order") < p["first_out"])))
    taken = leads | F.coalesce(F.col("mix.order") == p["closing"], F.lit(False))
    result = F.struct(
        F.col("mix.size").alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
        (p["passes"] + F.coalesce(taken, F.lit(False)).cast("int")).alias("times"),
    )
    joined = docs.join(plan, docs[source].eqNullSafe(p["source"]))
    return joined.withColumn("mix", result).drop("plan of the mix")


def mixed_documents(docs: DataFrame, size: Column, quality: Column, key: str = "doc_id", source: str = "source",
                    **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document repeated as often as the mix takes it."""
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    mixed = mix_sources(docs.select(held, F.col(key).alias("key"), F.col(source).alias("from"),
                                    size.alias("words"), quality.alias("quality")),
                        F.col("words"), F.col("quality"), "key", "from", **options)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("mix.times")))).select("document.*")
