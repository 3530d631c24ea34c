"""Capitalised names that posts mention but the gazetteer lacks.

Within each sentence, tokens whose first character is an upper-case letter
form maximal runs (found with the gaps-and-islands pattern: position minus
row number is constant along a run).  A run is cut into pieces of three tokens
from its start, and each piece is judged by itself: it is a name unless it
opens its sentence or shares a token with a gazetteer mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import raw_tokens
from postlens.operators.sentiment import sentence_rows

MAX_NAME_TOKENS = 3
UPPER_START = r"^\p{Lu}"


def unlinked_name_occurrences(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per name occurrence: (id, sentence, start, name).

    ``docs`` has ``id`` and ``body``; ``mentions`` are the kept gazetteer
    mentions (id, sentence, pos, n) of the same docs.
    """
    s = sentence_rows(docs, ["id"])
    t = s.select("id", "sentence", F.posexplode(raw_tokens("text")).alias("pos", "tok"))
    caps = t.where(F.col("tok").rlike(UPPER_START))
    covered = mentions.select("id", "sentence", F.explode(
        F.sequence(F.col("pos"), F.col("pos") + F.col("n") - 1)).alias("pos")).distinct() \
        .withColumn("covered", F.lit(True))
    caps = caps.join(covered, ["id", "sentence", "pos"], "left")
    w = Window.partitionBy("id", "sentence").orderBy("pos")
    caps = caps.withColumn("run", F.col("pos") - F.row_number().over(w))
    start = F.min("pos").over(Window.partitionBy("id", "sentence", "run"))
    caps = caps.withColumn("piece", F.floor((F.col("pos") - start) / MAX_NAME_TOKENS))
    pieces = caps.groupBy("id", "sentence", "run", "piece").agg(
        F.min("pos").alias("start"), F.max(F.coalesce("covered", F.lit(False))).alias("overlaps"),
        F.sort_array(F.collect_list(F.struct("pos", "tok"))).alias("toks"))
    return pieces.where((F.col("start") > 0) & ~F.col("overlaps")) \
        .select("id", "sentence", "start", F.array_join("toks.tok", " ").alias("name"))
