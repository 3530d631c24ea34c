"""Token ids of documents in compact binary files with random access.

A folder holds ``dictionary``, a zstandard dictionary trained on serialised id
arrays, and files ``part-*.tokens`` in ascending key order.  A part file is

    frames       one zstandard frame per document, made with the dictionary
    index        keys, frame ends and token counts, three arrays of int64
    footer       64 hex digits of the dictionary's SHA-256, then the number of
                 documents and the bytes per id, as two int64

All integers are little-endian.  Reading one short document takes the footer,
the index and its own frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from postlens.llm.tables import stored

NO_KEY = -(2**63)
REMEMBERED, LONGEST = 1 << 19, 64  # words, and characters of a word
# The tokenizer lower-cases, and treats tabs and line ends as spaces.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r", b"abcdefghijklmnopqrstuvwxyz   ")
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LETTERS = re.compile(f"([a-z{_ACCENTED}]+)([!-@\\[-`{{-~].*)?", re.DOTALL)


class WordEncoder(dict):
    """Serialised ids of words, by a lower-casing byte-level tokenizer that never joins words across a space.

    Words are encoded when first asked for and remembered, because they repeat far more often than texts.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.bytewise = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _ACCENTED})

    def encode(self, text: str) -> bytes:
        """The serialised ids of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().translate(_LOWER).decode().split(" ")))

    def __missing__(self, word: str) -> bytes:
        letters = _LETTERS.fullmatch(word)
        if letters and letters[2]:  # the tokenizer always cuts between a letter and a following symbol or digit
            coded = self[letters[1]] + self[letters[2]]
        elif letters:  # one piece, which needs no normalising or splitting
            coded = self._serialised([token.id for token in self.merges.tokenize(word.translate(self.bytewise))])
        else:
            coded = self._serialised(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            self[word] = coded
        return coded

    def _serialised(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind.char}", *ids)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def train_dictionary(samples: list[bytes], size: int = 1 << 16) -> bytes:
    """A zstandard dictionary for ``samples``; where they are too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b"\0")


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end: int, key: str = "doc_id",
                      text: str = "text", sample: int = 2000) -> DataFrame:
    """Writes the whole texts of ``docs`` to a new ``folder``; returns one row per part file.

    ``vocabulary`` is the path of a tokenizer file and ``end`` the id appended
    to every document.  The dictionary is trained on the ``sample`` documents
    with the smallest hash of their key.  A null text counts as empty.  Null
    keys come first.  A repeated task writes the same file again, under a name
    of its own until it is whole.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        words = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(words.value)
        last = np.array([end], encoder.kind).tobytes()
        return pa.array([encoder.encode(t or "") + last for t in texts.to_pylist()], pa.binary())

    few = docs.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(sample)
    samples = docs.join(F.broadcast(few), "key", "left_semi").select("key", F.arrow_udf(encode, "binary")("text").alias("ids"))
    content = train_dictionary(sorted(bytes(r.ids) for r in samples.limit(2 * sample).collect()))
    digest = hashlib.sha256(content).hexdigest()
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    with system.open_output_stream(f"{path}/dictionary") as out:
        out.write(content)
    item = _encoder(words.value).kind.itemsize

    def compress(texts: pa.Array) -> pa.Array:
        ids = encode(texts).to_pylist()
        packer = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=True)
        return pa.StructArray.from_arrays(
            [pa.array([packer.compress(i) for i in ids], pa.binary()), pa.array([len(i) // item for i in ids], pa.int64())],
            names=["frame", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = fs.FileSystem.from_uri(folder)
        name = f"{path}/part-{task.partitionId():06d}.tokens"
        own = f"{name}-{task.taskAttemptId()}"
        keys, sizes, tokens = [], [], []
        with system.open_output_stream(own) as out:
            for batch in batches:
                for frame in batch.column("frame"):
                    out.write(frame.as_buffer())
                    sizes.append(len(frame.as_buffer()))
                keys.append(batch.column("key").fill_null(NO_KEY).to_numpy())
                tokens.append(batch.column("tokens").to_numpy())
            none = np.zeros(0, np.int64)  # an untyped empty list would turn large keys into rounded floats
            for part in (np.concatenate([*keys, none]), np.cumsum(sizes), np.concatenate([*tokens, none])):
                out.write(part.astype("<i8").tobytes())
            out.write(digest.encode() + np.array([len(sizes), item], "<i8").tobytes())
        system.move(own, name)
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name.rsplit("/", 1)[1]],
                                          "documents": [len(sizes)], "tokens": [int(sum(map(np.sum, tokens)))]})

    coded = docs.select("key", F.arrow_udf(compress, "frame binary, tokens long")("text").alias("coded")).select("key", "coded.*")
    coded = stored(coded, "frames")  # finding the key ranges would otherwise encode everything once more
    ordered = coded.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "frame")
    return stored(ordered.mapInArrow(write, "part long, file string, documents long, tokens long"), "token-parts")


def _dictionary(system: fs.FileSystem, path: str) -> tuple[str, zstandard.ZstdDecompressor]:
    with system.open_input_file(f"{path}/dictionary") as file:
        content = file.read()
    return hashlib.sha256(content).hexdigest(), zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _index(file: pa.NativeFile, name: str, digest: str) -> tuple[np.ndarray, int]:
    """Keys, ends and numbers of ids of the documents in an open part file, and the bytes of an id."""
    footer = file.read_at(80, file.size() - 80)
    n, item = np.frombuffer(footer[64:], "<i8")
    if footer[:64].decode() != digest:
        raise ValueError(f"{name} was written with another dictionary")
    return np.frombuffer(file.read_at(24 * n, file.size() - 80 - 24 * n), "<i8").reshape(3, n), item


def read_documents(spark: SparkSession, folder: str, parts: DataFrame, keys: list[int]) -> DataFrame:
    """``key, ids`` of the documents with the given ``keys``, from the part files listed in ``parts``.

    Of each file only the index and the frames of these documents are read.
    A key that no document has gives no row; a repeated one gives all its rows.
    """
    wanted = np.array(keys, np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        digest, unpacker = _dictionary(system, path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    (key, ends, _), item = _index(file, name, digest)
                    begins = np.concatenate([[0], ends[:-1]])
                    for at in np.flatnonzero(np.isin(key, wanted)):
                        frame = file.read_at(int(ends[at] - begins[at]), int(begins[at]))
                        ids = np.frombuffer(unpacker.decompress(frame), f"<u{item}").astype("<u4").tobytes()
                        yield pa.RecordBatch.from_pydict({"key": [int(key[at])], "ids": [ids]})

    return parts.select("file").mapInArrow(read, "key long, ids binary")


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """``key, start, ids`` of every document of the part files listed in ``parts``.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("start", F.coalesce(before, F.lit(0)))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        digest, unpacker = _dictionary(system, path)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(f"{path}/{name}") as file:
                    index, item = _index(file, name, digest)
                    n = index.shape[1]
                    ends = np.concatenate([[0], index[1]])
                    begins = start + np.concatenate([[0], np.cumsum(index[2])])
                    for lo in range(0, n, 1000):
                        hi = min(lo + 1000, n)
                        data = file.read_at(int(ends[hi] - ends[lo]), int(ends[lo]))
                        frames = [data[a:b] for a, b in zip(ends[lo:hi] - ends[lo], ends[lo + 1:hi + 1] - ends[lo])]
                        ids = [np.frombuffer(unpacker.decompress(f), f"<u{item}").astype("<u4").tobytes() for f in frames]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(index[0, lo:hi], mask=index[0, lo:hi] == NO_KEY), pa.array(begins[lo:hi]), pa.array(ids, pa.binary())],
                            names=["key", "start", "ids"])

    spread = starts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "key long, start long, ids binary")
