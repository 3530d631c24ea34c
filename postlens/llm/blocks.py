"""Comparing the members of groups pairwise in bounded tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BLOCK = 512


def member_blocks(rows: DataFrame, group: list[str], member: str, size: str) -> DataFrame:
    """``rows`` dealt so that any two members of a group meet in one bounded block pair.

    A group of ``size`` members is cut into blocks of about ``BLOCK`` members by
    a hash of ``member``.  Blocks meet two at a time: the result gathers, for
    each group and block pair ``i <= j``, the remaining columns in an array
    ``members`` with the member's own ``block``.  A group that fits one block
    is not copied; a larger one is sent once per block it has.
    """
    n = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(3), member), n).cast("int")
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rest = [c for c in rows.columns if c not in group and c != size]
    return (
        rows.withColumn("blocks", n).withColumn("block", own).select("*", pair)
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
        .groupBy(*group, "i", "j").agg(F.collect_list(F.struct("block", *rest)).alias("members"))
    )
