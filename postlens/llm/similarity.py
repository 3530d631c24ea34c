"""Near-duplicate documents: a Jaccard join of word-shingle sets.

Every document keeps its smallest shingle under each of 96 global token orders.
Two documents become candidates where these one-token prefixes agree under
three orders at once, for any of 32 such triples.  A pair at the threshold of
0.75 fails all of them with a probability of 2e-8, and closer pairs with less.
Candidates are verified on whole shingle sets, so no false link remains.

Documents with equal shingle sets count as one.  Large groups are joined up in
two steps, because only the connected groups are asked for.  First every
document is verified against a few leaders of its groups.  Then only documents
that are still in different components are compared with each other, by the
parities of their shingles in 4096 buckets: sets differ in at least as many
shingles as parities, so a pair with too many different parities cannot link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from postlens.llm.blocks import member_blocks
from postlens.llm.components import connected_components
from postlens.llm.tables import stored
from postlens.llm.words import mix, shingles, text_chunks

TOGETHER, TRIPLES = 3, 32
LEADERS = 4
PARITIES = 4096
_rng = np.random.default_rng(11)
_SHIFTS = _rng.integers(0, 2**32, TOGETHER * TRIPLES, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**31, TOGETHER * TRIPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(text: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of rows with their distinct shingle hashes, sorted within each row, and the row starts."""
    for rows, data, offsets in text_chunks(text):
        row, h = shingles(data, offsets)
        ends = np.searchsorted(row, np.arange(rows.stop - rows.start + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            h[a:b].sort()
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        before = np.zeros(len(h) + 1, np.int64)
        np.cumsum(new, out=before[1:])
        yield rows, h[new], before[ends]


def _prefixes(h: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first shingle of each non-empty row under every order, as 32-bit hashes."""
    x = (h >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(_FACTORS), len(starts)), np.uint32)
    v = np.empty_like(x)
    for i, (shift, factor) in enumerate(zip(_SHIFTS, _FACTORS)):
        np.bitwise_xor(x, shift, out=v)
        np.multiply(v, factor, out=v)
        np.minimum.reduceat(v, starts, out=out[i])
    return out


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        size, low, high = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        keys = np.zeros((n, TRIPLES), np.uint64)
        parities = np.zeros((n, PARITIES // 8), np.uint8)
        for rows, h, ends in shingle_sets(batch.column("text")):
            count = np.diff(ends)
            size[rows] = count
            full = np.flatnonzero(count)
            if not len(full):
                continue
            starts = ends[:-1][full]
            at = full + rows.start
            low[at] = np.add.reduceat(h, starts)
            high[at] = np.add.reduceat(mix(h), starts)
            p = _prefixes(h, starts)
            p = p.astype(np.uint64)
            for k, a, b in zip(at, starts, ends[1:][full]):
                odd = np.bincount((h[a:b] & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
                parities[k] = np.packbits(odd.astype(bool))
            for k in range(TRIPLES):
                a, b, c = p[k * TOGETHER:(k + 1) * TOGETHER]
                keys[at, k] = mix(mix((a << np.uint64(32)) | b) + (c << np.uint64(8)) + np.uint64(k))
        lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum((size > 0) * TRIPLES)]).astype(np.int32), keys[size > 0].ravel().view(np.int64))
        fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PARITIES // 8), n, [None, pa.py_buffer(parities)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), lists, fixed.cast(pa.binary())],
            names=["id", "n_shingles", "low", "high", "triples", "parities"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, h, ends in shingle_sets(batch.column("text")):
            blobs = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), rows.stop - rows.start, [None, pa.py_buffer(ends * 8), pa.py_buffer(h)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(rows.start, rows.stop - rows.start), blobs.cast(pa.binary())], names=["id", "shingles"])


def _linked(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def verified_links(pairs: DataFrame, docs: DataFrame, threshold: int = 75) -> DataFrame:
    """The pairs ``a, b`` of documents ``id, text`` whose shingle sets are similar enough."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ends")
    sets = stored(docs.join(ends, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary"), "sets")
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    )
    return both.select("a", "b", "x", "y").mapInArrow(_linked(threshold), "a long, b long")


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one group that are in different components and have few enough different parities.

    A pair that shares several groups is given by the first one only.
    """
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        members = batch.column("members")
        flat, ends = members.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(members).to_numpy())])
        block, ids, component, size = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("block", "id", "component", "n"))
        parities = np.frombuffer(b"".join(flat.field("parities").to_pylist()), np.uint64).reshape(len(flat), -1)
        triples = flat.field("triples").flatten().to_numpy().reshape(len(flat), -1)
        for row, (triple, i, j) in enumerate(zip(*(batch.column(c).to_numpy() for c in ("triple", "i", "j")))):
            lo, hi = ends[row], ends[row + 1]
            for x in range(lo, hi - 1):
                y = np.arange(x + 1, hi)
                y = y[(component[y] != component[x]) & ((block[y] != block[x]) if i != j else True)]
                y = y[4 * np.minimum(size[y], size[x]) >= 3 * np.maximum(size[y], size[x])]
                y = y[7 * np.bitwise_count(parities[y] ^ parities[x]).sum(axis=1, dtype=np.int64) <= size[y] + size[x]]
                y = y[(triples[y] == triples[x]).argmax(axis=1) == triple]
                found.append(np.column_stack([np.full(len(y), ids[x]), ids[y]]))
        a, b = np.concatenate(found).T
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct five-word shingles; a shorter text is
    one shingle, and an empty or null text has none and links with nothing.
    Documents link when their sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest key reachable by links.  Rows that repeat
    a key and a text are reported each.  A null key links with nothing and has
    a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    profiles = stored(docs.mapInArrow(
        _profile, "id long, n_shingles long, low long, high long, triples array<long>, parities binary"), "profiles")
    sets = stored(profiles.where("n_shingles > 0 and id is not null").groupBy("low", "high").agg(F.min("id").alias("first_id")), "sets")
    single = profiles.join(sets, ["low", "high"]).where("id = first_id").dropDuplicates(["id"])
    single = stored(single.select("id", F.col("n_shingles").alias("n"), "triples", "parities"), "single")

    entries = single.select("id", "n", F.posexplode("triples").alias("triple", "group"))
    leaders = [F.min(F.struct(F.xxhash64(F.lit(k), "id").alias("order"), "id", "n")).alias(f"leader{k}") for k in range(LEADERS)]
    groups = entries.groupBy("triple", "group").agg(F.count(F.lit(1)).alias("size"), *leaders).where("size > 1")
    groups = groups.select("triple", "group", "size", F.array_distinct(F.array(*[f"leader{k}" for k in range(LEADERS)])).alias("leaders"))
    shared = stored(entries.join(groups, ["triple", "group"]), "shared")
    pairs = (
        shared.select("id", "n", F.explode("leaders").alias("leader"))
        .where("id <> leader.id and 4 * least(n, leader.n) >= 3 * greatest(n, leader.n)")
        .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()
    )
    links = stored(verified_links(stored(pairs, "pairs"), docs), "links")
    components = connected_components(links)

    known = shared.drop("leaders").join(components.withColumnRenamed("node", "id"), "id", "left")
    known = known.withColumn("component", F.coalesce("component", "id"))
    split = known.groupBy("triple", "group").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    apart = known.join(split.where("lowest <> highest").select("triple", "group"), ["triple", "group"])
    apart = apart.join(single.select("id", "triples", "parities"), "id")
    rest = stored(member_blocks(apart, ["triple", "group"], "id", "size").mapInArrow(_apart, "a long, b long"), "apart")
    more = verified_links(rest, docs)
    merged = stored(more.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))), "links")
    final = connected_components(merged)

    named = sets.join(final.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = named.select("low", "high", F.coalesce("component", "first_id").alias("component_id"))
    out = profiles.select("id", "n_shingles", "low", "high").join(named, ["low", "high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id"))
    return out.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))


def drop_similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that link to a document of a smaller key, directly or over others.

    The first document of each group stays, and so do documents without a key
    or without words.  All columns are unchanged.
    """
    groups = similar_documents(docs, key, text)
    later = stored(groups.where(F.col(key) > F.col("component_id")).select(F.col(key).alias("later id")).distinct(), "later")
    return docs.join(later, docs[key] == later["later id"], "left_anti")
