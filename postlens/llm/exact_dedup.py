"""Exact duplicates, with the commonest texts settled by broadcast.

Texts are compared by the SHA-256 digest of their text after lower-casing A-Z.
A Misra-Gries pass finds the digests that may hold more than ``support`` of all
rows.  Their winners, at most ``1 / support`` verified rows, are broadcast, so
the rows of very large groups are settled where they are read; all other
digests go through an ordinary shuffle with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.tables import lower_ascii, stored


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text; a null text counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def mark_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          support: float = 0.001) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest key stays; among rows repeating
    that key exactly one is marked kept.  Null keys lose to any other key; a
    group of null keys keeps one row and has a null ``keep_id``.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = stored(
        docs.select(F.col(key).alias("id"), F.unhex(text_digest(F.col(text))).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("short", F.xxhash64("digest")),
        "digests",
    )
    frequent = rows.freqItems(["short"], support).select(F.explode("short_freqItems").alias("short"))
    best = [F.max(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")]
    winners = stored(rows.join(F.broadcast(frequent), "short", "left_semi").groupBy("digest").agg(*best), "winners")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    settled = rows.join(F.broadcast(winners), "digest").unionByName(
        rest.join(rest.groupBy("digest").agg(*best), "digest")
    )
    return settled.select(
        F.col("id").alias(key),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          support: float = 0.001) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged.

    The row kept is that of ``mark_exact_duplicates``; of rows that repeat its
    key and text one stays.
    """
    marks = mark_exact_duplicates(docs, key, text, support)
    kept = stored(
        marks.groupBy(F.col(key).alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
        .agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
        .where("stays"),
        "kept",
    )
    same = docs[key].eqNullSafe(F.col("kept_id")) & (text_digest(docs[text]) == F.col("kept_digest"))
    out = docs.join(kept.where("rows = 1"), same, "left_semi")
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return out
    digest = "digest of " + " ".join(docs.columns)
    again = docs.join(repeated, same, "left_semi").withColumn(digest, text_digest(docs[text]))
    return out.unionByName(again.dropDuplicates([key, digest]).drop(digest))
