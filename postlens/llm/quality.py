"""Quality of documents, scored by a factorisation machine.

Features are a document's words, hashed and scaled to unit length, statistics
of its structure, and its metadata.  Every pair of features interacts through
low-rank vectors; the sum over all pairs takes linear time, because it is half
the difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postlens.llm.words import text_chunks, words

BUCKETS = 1 << 15
RANK = 8
#: Byte classes whose shares describe a text: upper case, digits, not ASCII, sentence marks, and three kinds of symbols.
CLASSES = (range(65, 91), range(48, 58), range(128, 256), b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
_CLASS = np.full(256, len(CLASSES) + 1, np.uint8)
for _i, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _i
_CLASS[:33] = len(CLASSES)  # control characters and spaces, left out of the shares


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights of hashed words followed by those of statistics and metadata."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def score(self, starts: np.ndarray, index: np.ndarray, value: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        z = self.raw(starts, index, value, np.nan_to_num((stats - self.mean) / self.scale))[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def raw(self, starts, index, value, stats):
        """Log odds and the factor sums of each document."""
        stats = np.clip(stats, -5, 5)
        v, extra = self.factors[index], self.factors[BUCKETS:]
        weighted = np.column_stack([v * value[:, None], (v * value[:, None]) ** 2, self.linear[index] * value])
        total = _row_sums(weighted, starts)
        s = total[:, :RANK] + stats @ extra
        squares = total[:, RANK:2 * RANK] + stats**2 @ extra**2
        return self.bias + total[:, -1] + stats @ self.linear[BUCKETS:] + 0.5 * (s**2 - squares).sum(axis=1), s


def _row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros((len(starts) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[:-1][full], axis=0)
    return out


def features(text: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows with the starts, indices and values of their word features, and their statistics."""
    for rows, data, offsets in text_chunks(text):
        n = rows.stop - rows.start
        row, h = words(data, offsets)
        code, count = np.unique(row.astype(np.uint64) * np.uint64(BUCKETS) + (h >> np.uint64(49)), return_counts=True)
        starts = np.searchsorted(code, np.arange(n + 1, dtype=np.uint64) * np.uint64(BUCKETS))
        norm = np.sqrt(_row_sums(count[:, None].astype(float) ** 2, starts)[:, 0])
        value = count / np.repeat(norm, np.diff(starts))
        number = np.bincount(row, minlength=n)
        size = np.diff(offsets)
        kind = _CLASS[data]
        classes = np.stack([np.diff(np.searchsorted(np.flatnonzero(kind == k), offsets)) for k in range(len(CLASSES) + 1)], axis=1)
        solid = np.maximum(size - classes[:, len(CLASSES)], 1)
        again = np.bincount(row[1:][(h[1:] == h[:-1]) & (row[1:] == row[:-1])], minlength=n)
        lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), offsets))
        shares = np.sqrt(np.column_stack([classes[:, :len(CLASSES)] / solid[:, None], again / np.maximum(number, 1), lines / np.maximum(number, 1)]))
        stats = np.column_stack([shares, np.log1p(number), np.log1p(solid / np.maximum(number, 1)), np.diff(starts) / np.maximum(number, 1)])
        yield rows, starts, (code % np.uint64(BUCKETS)).astype(np.int64), value, stats


def _metadata(batch: pa.RecordBatch, rows: slice) -> np.ndarray:
    """Signed logarithms of the metadata columns; NaN for null."""
    columns = [c.cast(pa.float64()).to_numpy(zero_copy_only=False)[rows] for c in batch.columns[2:]]
    return np.column_stack([np.sign(c) * np.log1p(np.abs(c)) for c in columns]) if columns else np.zeros((rows.stop - rows.start, 0))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, index, value, stats in features(batch.column(1)):
            stats = np.column_stack([stats, _metadata(batch, rows)])
            cut = lambda a, kind: pa.array([a[x:y].astype(kind).tobytes() for x, y in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(stats)), cut(index, np.int32), cut(value, np.float32), pa.array([x.tobytes() for x in stats], pa.binary())],
                names=["label", "index", "value", "stats"])


def train_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = 6000,
                  passes: int = 12, seed: int = 7) -> FactorisationMachine:
    """Fits the machine to at most ``sample`` of the ``labels`` (``id, label``) of ``docs``.

    ``docs`` has ``id, text`` and the metadata columns.  The labels with the
    smallest hash of ``id`` are taken before any text is read; the features of
    their documents, some kilobytes each, are fitted on the driver.  Null labels
    are left out, and of documents that share an id the smallest text counts.
    Without any label, every text scores 0.5.
    """
    known = labels.where("label is not null").select("id", "label").join(docs.select("id"), "id", "left_semi")
    chosen = known.distinct().orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    first = F.min(F.struct("text", *metadata)).alias("first")
    rows = docs.select("id", "text", *metadata).join(F.broadcast(chosen), "id").groupBy("id", "label").agg(first)
    rows = rows.select(F.col("label").cast("double"), "first.*")
    data = rows.mapInArrow(_features_of, "label double, index binary, value binary, stats binary").toArrow().to_pylist()
    width = BUCKETS + len(CLASSES) + 5 + len(metadata)
    rng = np.random.default_rng(seed)
    bias, linear, factors = 0.0, np.zeros(width), rng.normal(0, 0.02, (width, RANK))
    if not data:
        return FactorisationMachine(bias, linear, factors * 0, np.zeros(width - BUCKETS), np.ones(width - BUCKETS))
    data.sort(key=lambda r: (r["stats"], r["index"]))  # tasks may end in any order
    y = np.array([r["label"] for r in data])
    index, value = ([np.frombuffer(r[c], t) for r in data] for c, t in (("index", np.int32), ("value", np.float32)))
    stats = np.array([np.frombuffer(r["stats"]) for r in data])
    known = np.ma.masked_invalid(stats)
    mean, scale = known.mean(axis=0).filled(0), known.std(axis=0).filled(0) + 1e-3
    stats = np.clip(np.nan_to_num((stats - mean) / scale), -5, 5)
    moments = [np.zeros_like(x) for x in (linear, linear, factors, factors)]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(y))
        for at in np.array_split(order, max(1, len(y) // 128)):
            step += 1
            i, x = np.concatenate([index[k] for k in at]), np.concatenate([value[k] for k in at])
            sizes = np.array([len(index[k]) for k in at])
            model = FactorisationMachine(bias, linear, factors, mean, scale)
            z, s = model.raw(np.concatenate([[0], np.cumsum(sizes)]), i, x, stats[at])
            g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[at]) / len(at)
            gx = np.repeat(g, sizes) * x
            slopes = np.zeros_like(linear), np.zeros_like(factors)
            slopes[0][:BUCKETS] = np.bincount(i, gx, BUCKETS)
            part = gx[:, None] * (np.repeat(s, sizes, axis=0) - factors[i] * x[:, None])
            for f in range(RANK):
                slopes[1][:BUCKETS, f] = np.bincount(i, part[:, f], BUCKETS)
            slopes[0][BUCKETS:] = g @ stats[at]
            slopes[1][BUCKETS:] = (stats[at] * g[:, None]).T @ s - factors[BUCKETS:] * (g @ stats[at] ** 2)[:, None]
            bias -= 0.5 * g.sum()
            for k, (weights, slope) in enumerate(zip((linear, factors), slopes)):
                slope += 1e-5 * weights
                m, v = moments[2 * k:2 * k + 2]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                weights -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(bias, linear.astype(np.float32), factors.astype(np.float32), mean, scale)


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = (),
                  name: str = "score") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that each whole text is good.

    Null texts count as empty and null metadata as average; both get a score.
    """
    def score(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([columns[0], *columns], names=[str(i) for i in range(len(columns) + 1)])
        out = np.zeros(len(batch))
        for rows, starts, index, value, stats in features(columns[0]):
            out[rows] = model.score(starts, index, value, np.column_stack([stats, _metadata(batch, rows)]))
        return pa.array(out)

    # The model is broadcast once to the executors with the function.
    return docs.withColumn(name, F.arrow_udf(score, "double")(text, *metadata))
