"""Rendering logged conversations for training, without their earlier snapshots.

A chat service often logs a conversation again after every turn.  A running
hash over its turns identifies a conversation that is the beginning of a longer
one; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postlens.llm.tables import stored

SEGMENT = 256


def render_turn(role: Column, text: Column) -> Column:
    """One turn between start and end marks; the marks' opening is broken up where a role or text holds it."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Conversations that no longer one begins with: key, ``segment``, ``n_turns``, ``copies`` and ``text``.

    A conversation is rendered as one row for every 256 of its turns, so that
    an endless one never has to fit one task, whatever its turn numbers are;
    nearly all have the single segment 0.  ``n_turns`` counts the turns of the
    segment.  Of equal conversations the one with the smallest key is rendered
    and ``copies`` says how many there are.  Repeated rows count once;
    different rows of one turn are kept in the order of role and text, but
    dealt to the segments by hash where they belong to several.  Null turns
    come last, null roles and texts count as empty, and rows without a key
    form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
    hashes = [F.xxhash64(F.lit(k), "turn", "role", "text").alias(f"h{k}") for k in range(2)]
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))

    # Blocks of rows that follow each other in the order of all conversations.
    narrow = stored(rows.select("conversation", "turn", *hashes).distinct(), "turn-hashes")
    order = ["conversation", F.col("turn").asc_nulls_last(), "h0", "h1"]
    ordered = narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("block", F.floor(F.col("at") / SEGMENT)), "ordered-turns")

    # Running hashes and positions: within each block, then over the totals of the conversation's blocks before it.
    part = ["conversation", "block"]
    running = Window.partitionBy(*part).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = ordered.select(*part, "h0", "h1", *[F.bit_xor(f"h{k}").over(running).alias(f"r{k}") for k in range(2)],
                            F.count(F.lit(1)).over(running).alias("position"))
    totals = ordered.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(f"h{k}").alias(f"h{k}") for k in range(2)])
    blocks = Window.partitionBy("conversation").orderBy("block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("conversation").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        *[F.coalesce(F.bit_xor(f"h{k}").over(earlier), F.lit(0)).alias(f"b{k}") for k in range(2)],
        F.when(F.lead("block").over(blocks).isNull(), F.col("n")).alias("last"))
    prefixes = within.join(totals, same("conversation", "c") & (F.col("block") == F.col("b"))).select(
        "conversation", "h0", "h1", *[F.col(f"r{k}").bitwiseXOR(F.col(f"b{k}")).alias(f"r{k}") for k in range(2)],
        (F.col("before") + F.col("position")).alias("position"), F.coalesce(F.col("position") == F.col("last"), F.lit(False)).alias("whole"))
    prefixes = stored(prefixes, "beginnings")

    complete = prefixes.where("whole").groupBy("r0", "r1").agg(
        F.min(F.struct("conversation", "position")).alias("first"), F.count(F.lit(1)).alias("copies"))
    longest = complete.join(prefixes.where("not whole").select("r0", "r1").distinct(), ["r0", "r1"], "left_anti")
    longest = stored(longest.select(F.col("first.conversation").alias("chosen"), F.col("first.position").alias("size"), "copies"), "longest")

    def render(kept: DataFrame) -> DataFrame:
        part = ["conversation", "segment", "copies"]
        ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn"), "role", "text")))
        return kept.select(*part, "turn", "role", "text").distinct().groupBy(*part).agg(ordered.alias("turns")).select(
            F.col("conversation").alias(key), "segment", F.size("turns").cast("long").alias("n_turns"), "copies",
            F.array_join(F.transform("turns", lambda t: render_turn(t["role"], t["text"])), "").alias("text"))

    short = rows.join(longest.where(F.col("size") <= SEGMENT), same("conversation", "chosen")).withColumn("segment", F.lit(0).cast("long"))
    long = stored(longest.where(F.col("size") > SEGMENT), "long-conversations")
    places = prefixes.join(long, same("conversation", "chosen")).select(
        "chosen", "copies", "h0", "h1", F.floor((F.col("position") - 1) / SEGMENT).alias("segment"))
    parts = rows.join(long.select("chosen"), same("conversation", "chosen"), "left_semi").select("*", *hashes)
    parts = parts.join(places, same("conversation", "chosen") & (parts.h0 == places.h0) & (parts.h1 == places.h1))
    return render(short).unionByName(render(parts))
