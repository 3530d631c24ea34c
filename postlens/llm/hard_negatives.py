"""Hard negatives: rows of another label that score close to an anchor's positives.

Vectors are rounded to integers and scored by their inner product.  Before
that, one-bit codes rule out most pairs: a vector is rotated at random and
replaced by the signs of its components, and what this leaves is coded again
by the next rotation (after Gao and Long, 2024).  The stored alignment of a
vector with each of its codes and the length of the rest bound every score
from both sides (Cauchy-Schwarz), so no pair that counts is ever lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from postlens.llm.tables import stored

#: Bits to which an anchor's components are rounded for each code; later codes matter less.
PLANES = (6, 6, 5, 4, 4)
BLOCK = 4096  # anchors compared with all rows at a time
PART, ROWS, PAIRS = 512, 2048, 1 << 16  # anchors, rows and scored pairs in memory at a time

CODED = "id long, label long, anchor boolean, vector array<long>, signs binary, aligned array<double>, rest double, size double"
FOUND = "anchor_id long, target int, id long, score long"


@lru_cache(maxsize=4)
def _rotations(width: int) -> list[np.ndarray]:
    rng = np.random.default_rng(width)
    return [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in PLANES]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    pad = np.zeros((len(bits), -bits.shape[1] % 64), bool)
    return np.packbits(np.concatenate([bits, pad], axis=1), axis=1).view(np.uint64)


def _widths(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector, the rows that have it and their vectors."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(sizes):
        at = np.flatnonzero(sizes == width)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), width)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, vectors in _widths(batch.column("vector")):
            rest = vectors.astype(float)
            signs, aligned = [], []
            for turn in _rotations(vectors.shape[1]):
                turned = rest @ turn
                signs.append(_packed(turned > 0))
                aligned.append(np.abs(turned).mean(axis=1))
                rest = (turned - np.where(turned > 0, 1, -1) * aligned[-1][:, None]) @ turn.T
            lists = np.arange(len(at) + 1, dtype=np.int32) * len(PLANES)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(at)).columns, pa.array([r.tobytes() for r in np.concatenate(signs, axis=1)], pa.binary()),
                 pa.ListArray.from_arrays(lists, np.stack(aligned, axis=1).ravel()), pa.array(np.linalg.norm(rest, axis=1)),
                 pa.array(np.linalg.norm(vectors.astype(float), axis=1))],
                names=[c.split()[0] for c in CODED.split(", ")])


class _Anchors:
    """Anchors of one length, what they look for, and the best rows found so far."""

    def __init__(self, ids, labels, vectors, low, high, same, most):
        self.ids, self.labels, self.vectors, self.low, self.high, self.same, self.most = ids, labels, vectors, low, high, same, most
        self.size = np.linalg.norm(vectors.astype(float), axis=1)
        self.least = low.astype(float)
        self.best = np.zeros((3, 0), np.int64)  # place among the targets, score, row
        self.planes = []
        for turn, bits in zip(_rotations(vectors.shape[1]), PLANES):
            turned = vectors @ turn
            base = turned.min(axis=1, keepdims=True)
            step = np.maximum(turned.max(axis=1, keepdims=True) - base, 1e-9) / (2**bits - 1)
            level = np.rint((turned - base) / step).astype(int)
            wrong = np.abs(base + step * level - turned).sum(axis=1)
            self.planes.append((base[:, 0], step[:, 0], turned.sum(axis=1), wrong, [_packed(level >> k & 1 > 0) for k in range(bits)]))

    def bounds(self, signs: np.ndarray, aligned: np.ndarray, rest: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each row can have with each anchor."""
        count = lambda words, other: sum(np.bitwise_count(words[:, w, None] & other[None, :, w]).astype(np.float32) for w in range(words.shape[1]))
        middle = np.zeros((len(signs), len(self.ids)), np.float32)
        apart = np.outer(rest + 1e-5 * size, self.size).astype(np.float32) + 1e-3
        words = signs.shape[1] // len(PLANES)
        for k, (base, step, total, wrong, planes) in enumerate(self.planes):
            own = signs[:, k * words:(k + 1) * words]
            above = np.bitwise_count(own).sum(axis=1)[:, None] * base.astype(np.float32)
            for bit, plane in enumerate(planes):
                above += count(own, plane) * (step * 2**bit).astype(np.float32)
            middle += (2 * above - total.astype(np.float32)) * aligned[:, k, None].astype(np.float32)
            apart += np.outer(aligned[:, k], wrong).astype(np.float32)
        return middle - apart, middle + apart

    def meet(self, ids, labels, vectors, *codes) -> None:
        """Takes the rows that belong to the best of any target."""
        low, high = self.bounds(*codes)
        open_ = np.zeros(low.shape, bool)
        for t in range(self.low.shape[1]):
            open_ |= (high >= self.least[:, t]) & (low <= self.high[:, t])
        open_ &= ((labels[:, None] == self.labels) == self.same) & (ids[:, None] != self.ids)
        row, anchor = np.nonzero(open_)
        for at in range(0, len(row), PAIRS):
            r, a = row[at:at + PAIRS], anchor[at:at + PAIRS]
            score = np.einsum("ij,ij->i", vectors[r], self.vectors[a])
            fits = (score[:, None] >= self.least[a]) & (score[:, None] <= self.high[a])
            pair, target = np.nonzero(fits)
            self.keep(a[pair] * self.low.shape[1] + target, score[pair], ids[r[pair]])

    def keep(self, place, score, row) -> None:
        place, score, row = np.concatenate([self.best, [place, score, row]], axis=1)
        order = np.lexsort((row, -score, place))
        sorted_ = place[order]
        rank = np.arange(len(order)) - np.searchsorted(sorted_, sorted_)
        self.best = np.stack([place, score, row])[:, order[rank < self.most]]
        full = order[rank == self.most - 1]
        self.least.ravel()[place[full]] = score[full]


def _search(anchors: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, most: int):
    """For each anchor and target, the ``most`` best rows of a task with a score from ``low`` to ``high``."""
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = list(_widths(anchors.column("vector").combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_Anchors(ids[p], labels[p], v[i:i + PART], low[p], high[p], same, most)
                 for at, v in vectors for i in range(0, len(at), PART) for p in [at[i:i + PART]]]
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                for at, v in _widths(rows.column("vector")):
                    own = rows.take(pa.array(at))
                    signs = np.frombuffer(b"".join(own.column("signs").to_pylist()), np.uint64).reshape(len(at), -1)
                    aligned = own.column("aligned").flatten().to_numpy().reshape(len(at), -1)
                    key, label, rest, size = (own.column(c).to_numpy() for c in ("id", "label", "rest", "size"))
                    for part in parts:
                        if part.vectors.shape[1] == v.shape[1]:
                            part.meet(key, label, v, signs, aligned, rest, size)
        for part in parts:
            place, score, row = part.best
            anchor, target = np.divmod(place, low.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(part.ids[anchor]), pa.array(target.astype(np.int32)), pa.array(row), pa.array(score)],
                                             names=[c.split()[0] for c in FOUND.split(", ")])
    return run


def _first(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 3, nearest: int = 95, farthest: int = 50) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives that are not too hard.

    A row's score with an anchor is the inner product of their components
    times ``scale``, rounded down; it must fit 64 bits.  Higher scores come
    first, ties by the smaller key.  An anchor's positives are its first
    ``positives`` other rows of the same label.  Its negatives for a positive
    are the first ``negatives`` rows of other labels that score from
    ``farthest`` to ``nearest`` percent of the positive's score; there are
    none for a negative score.  Returned: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    ``anchor`` marks the rows to search for; each ``BLOCK`` of them is sent to
    the tasks and compared with all rows.  Rows with a null key, label (a whole
    number), vector or component, or a component that is not finite, take no
    part, and vectors of different lengths do not meet.  A row that repeats the
    anchor's key is no other row.  An empty table gives no row.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
                          F.when(sound, whole).alias("vector")).dropna()
    rows = stored(rows.mapInArrow(_coded, CODED), "coded-vectors")
    blocks = math.ceil(rows.where("anchor").count() / BLOCK)
    results = [vectors.sparkSession.createDataFrame([], f"{FOUND}, rank int, positive_id long, positive_score long")]
    for block in range(blocks):
        own = rows.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        anchors = own.select("id", "label", "vector").dropDuplicates(["id"]).toArrow()
        if not anchors.num_rows:
            continue
        any_score = np.full((anchors.num_rows, 1), np.iinfo(np.int64).max)
        near = _first(rows.mapInArrow(_search(anchors, -any_score, any_score, True, positives), FOUND), positives)
        near = stored(near.select("anchor_id", (F.col("rank") - 1).alias("target"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        place = {a: i for i, a in enumerate(anchors.column("id").to_pylist())}
        low = np.full((anchors.num_rows, positives), np.iinfo(np.int64).max)
        high = -low
        for a, t, _, score in near.toLocalIterator():  # some for each anchor of the block
            low[place[a], t], high[place[a], t] = -(-farthest * score // 100), nearest * score // 100
        far = _first(rows.mapInArrow(_search(anchors, low, high, False, negatives), FOUND), negatives)
        results.append(stored(far.join(near, ["anchor_id", "target"]), "negatives"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
