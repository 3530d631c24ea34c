"""Toxicity of documents by logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word left out of
a text, hashed to ``BUCKETS`` coordinates.  FTRL-proximal training (McMahan et
al., 2013) gives every coordinate its own learning rate, and its L1 penalty
leaves most weights at zero, so that only the few that count are sent to the
executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from postlens.llm.words import mix, text_chunks, words

BUCKETS = 1 << 20
#: Words next to each other, and words with one between them.
GAPS = (1, 2)
# Bytes with ASCII symbols read as blanks, so that "word", "word!" and "**word**" are one word.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(string.punctuation.encode())] = 32


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that are not zero, by coordinate, and the log odds of a text without any."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        """One weight for every coordinate."""
        out = np.zeros(BUCKETS, np.float32)
        out[self.index] = self.weight
        return out


def grams(text: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of rows with the starts and the coordinates of their distinct features."""
    for rows, data, offsets in text_chunks(text):
        row, h = words(_PLAIN[data], offsets)
        found, owner = [h], [row]
        for gap in GAPS:
            near = row[gap:] == row[:-gap]
            found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + mix(h[gap:] + np.uint64(gap)))[near])
            owner.append(row[gap:][near])
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        code = np.unique(np.concatenate(owner).astype(np.uint64) * np.uint64(BUCKETS) + (np.concatenate(found) >> shift))
        starts = np.searchsorted(code, np.arange(len(offsets), dtype=np.uint64) * np.uint64(BUCKETS))
        yield rows, starts, (code % np.uint64(BUCKETS)).astype(np.int32)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, index in grams(batch.column("text")):
            cut = pa.array([index[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(rows.start, len(cut)), cut], names=["label", "grams"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, passes: int = 3, rate: float = 1.0,
                   l1: float = 5.0, seed: int = 7) -> ToxicityModel:
    """Fits the model to at most ``sample`` of the ``labels`` (``id, label`` of 0 or 1) of ``docs`` (``id, text``).

    Half of the sample is kept for each label, so that rare toxic texts are
    seen; the score is then set right for their real share.  The labels with
    the smallest hash of ``id`` are taken before any text is read, and only
    their features come to the driver, some kilobytes each.  Null labels are
    left out, and of documents that share an id the smallest text counts.
    With labels of one kind only, or none, every text gets their share or 0.5.
    """
    known = labels.where("label in (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    known = known.join(docs.select("id"), "id", "left_semi").distinct()
    total = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(total) < 2:
        share = next(iter(total), 0.5)
        return ToxicityModel(float(np.clip(share * 20 - 10, -10, 10)), np.zeros(0, np.int32), np.zeros(0, np.float32))
    first = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample // 2)
    chosen = first(0).unionByName(first(1))
    rows = docs.select("id", "text").join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    data = rows.select("label", "text").mapInArrow(_training_rows, "label int, grams binary").toArrow().to_pylist()
    data.sort(key=lambda r: (r["grams"], r["label"]))  # tasks may end in any order
    examples = [(np.frombuffer(r["grams"], np.int32), r["label"]) for r in data]

    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    bias, bias_n = 0.0, 1.0
    weights = lambda z, n: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / (1 + np.sqrt(n)) * rate, 0)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            at, label = examples[k]
            old = n[at]
            w = weights(z[at], old)
            slope = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            new = old + slope**2
            z[at] += slope - (np.sqrt(new) - np.sqrt(old)) / rate * w
            n[at] = new
            bias_n += slope**2
            bias -= rate * slope / np.sqrt(bias_n)
    w = weights(z, n).astype(np.float32)
    index = np.flatnonzero(w).astype(np.int32)
    taken = [sum(label == k for _, label in examples) for k in (0, 1)]
    return ToxicityModel(float(bias + np.log(total[1] / total[0]) - np.log(taken[1] / taken[0])), index, w[index])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that each whole text is toxic.

    Null and empty texts get the score of a text without known words.  A
    column of that name is replaced; an empty table stays empty.
    """
    @F.arrow_udf(DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = model.dense()
        for column in columns:
            out = np.zeros(len(column))
            for rows, starts, index in grams(column):
                sums = np.concatenate([[0], np.cumsum(weight[index], dtype=np.float64)])
                out[rows] = np.diff(sums[starts])
            yield pa.array(1 / (1 + np.exp(-np.clip(out + model.bias, -30, 30))))

    return docs.withColumn(name, score(text))
