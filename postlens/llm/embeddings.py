"""Near-duplicate embeddings by random hyperplanes.

The signs of a vector's products with random hyperplanes give its bucket in
each of several tables.  Vectors of one label that share a bucket are compared
by exact cosine similarity inside the task.  Buckets get one more bit whenever
the input doubles, and tables are added so that a pair at the threshold is
missed by all of them with a probability of at most ``miss``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from postlens.llm.blocks import member_blocks
from postlens.llm.components import connected_components
from postlens.llm.tables import stored


def hashing(n: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits of a bucket and number of tables for ``n`` vectors."""
    bits = min(max(math.ceil(math.log2(max(n, 1) / 16)), 8), 31)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _buckets(bits: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            signs = np.zeros((len(batch), tables), np.int32)
            for width in np.unique(sizes):
                at = np.flatnonzero(sizes == width)
                planes = np.random.default_rng([width, bits, tables]).normal(size=(width, bits * tables))
                above = _matrix(batch.column("vector").take(pa.array(at))) @ planes > 0
                signs[at] = above.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * tables, signs.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "buckets"])
    return run


def _compared(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((0, 3), np.int64)]
            members = batch.column("members")
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(members).to_numpy())])
            flat = members.flatten()
            block, ids, copies = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("block", "id", "copies"))
            signs = flat.field("buckets").flatten().to_numpy().reshape(len(flat), -1)
            for row, (table, i, j) in enumerate(zip(*(batch.column(c).to_numpy() for c in ("table", "i", "j")))):
                at = slice(ends[row], ends[row + 1])
                unit = _matrix(flat.field("vector").slice(at.start, at.stop - at.start))
                x, y = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
                # A pair counts in the first table in which it shares a bucket.
                own = ~(signs[at][x, :table] == signs[at][y, :table]).any(axis=1)
                if i != j:
                    own &= block[at][x] != block[at][y]
                x, y = x[own], y[own]
                n, size = len(unit), copies[at]
                found = np.bincount(x, size[y], n) + np.bincount(y, size[x], n)
                root = np.arange(n)
                while True:
                    low = np.minimum(root[x], root[y])
                    new = root.copy()
                    np.minimum.at(new, x, low)
                    np.minimum.at(new, y, low)
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                some = found > 0
                out.append(np.column_stack([ids[at][some], found[some].astype(np.int64), ids[at][root[some]]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names=["id", "links", "other"])
    return run


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98, miss: float = 1e-8) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label link when their cosine similarity reaches
    ``threshold``.  ``component_id`` is the smallest key reachable by links and
    ``kept`` marks that vector.  Null labels, keys and vectors, zero vectors and
    vectors with null or non-finite components link with nothing, and neither
    do vectors of different lengths.  Equal vectors are compared once.
    """
    usable = (
        F.col(key).isNotNull() & F.col(label).isNotNull()
        & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
        & ~F.coalesce(F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True))
    )
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.col(label)).alias("label"),
                          F.when(usable, F.xxhash64(vector)).alias("low"), F.when(usable, F.xxhash64(F.lit(1), vector)).alias("high"),
                          F.when(usable, F.col(vector)).alias("vector"))
    equal = ["label", "low", "high"]
    classes = rows.where("label is not null").groupBy(*equal).agg(
        F.min(F.struct("id", "vector")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.select(*equal, "first.id", "copies", "first.vector"), "vectors")
    bits, tables = hashing(classes.count(), threshold, miss)
    hashed = classes.select("label", "id", "copies", "vector").mapInArrow(
        _buckets(bits, tables), classes.select("label", "id", "copies", "vector").schema.add("buckets", ArrayType(IntegerType())))
    hashed = stored(hashed.withColumn("length", F.size("vector")), "buckets")

    group = ["label", "length", "table", "bucket"]
    entries = hashed.select("label", "length", "id", F.posexplode("buckets").alias("table", "bucket"))
    shared = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = entries.join(shared, group).join(hashed.select("id", "copies", "vector", "buckets"), "id")
    found = stored(member_blocks(members, group, "id", "size").mapInArrow(_compared(threshold), "id long, links long, other long"), "found")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.select(*equal, "id", "copies").join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(*equal, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    out = rows.drop("vector").join(named, equal, "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
