"""Erasing deleted posts from every table that holds something of them.

The tables are kept in parts (a month or a day each).  An erasure looks for the
deleted ids in narrow columns and writes only those parts anew that hold one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import schemas
from postlens.operators.messages import decode_messages
from postlens.operators.posts import latest_post_version
from postlens.session import checkpointed

DELETED = ("[deleted]", "[removed]")
PART = "part"


def _own_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_post", F.col("id"))


def _message_id(rows: DataFrame) -> DataFrame:
    """Messages with the id of their post; null where they cannot be decoded."""
    return decode_messages(rows).withColumnRenamed("id", "_post")


def _day(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd")


@dataclass(frozen=True)
class Holding:
    """A table with posts' ids: its name in the result, its parts, and how to find a row's post."""

    column: str
    schema: T.StructType
    part: Column
    with_post: Callable[[DataFrame], DataFrame] = _own_id


def holdings() -> dict[str, Holding]:
    """The tables that an erasure covers."""
    return {
        "posts": Holding("posts", schemas.POSTS_TABLE, F.col("shard")),
        "post_messages": Holding("messages", schemas.MESSAGES_TABLE, _day("publish_time"), _message_id),
        "scored_ids": Holding("scored", schemas.SCORED_IDS, F.col("shard")),
        "prior_rejects": Holding("rejects", schemas.PRIOR_REJECTS, _day("rejected_at")),
        "post_ratings": Holding("ratings", schemas.RATINGS, _day("rated_at")),
    }


def copy_in_parts(tables: dict[str, DataFrame], location: str) -> None:
    """Copies the tables below ``location`` in the parts that an erasure works on."""
    for name, held in holdings().items():
        rows = tables[name].select(*held.schema.names).withColumn(PART, F.coalesce(held.part, F.lit("none")))
        rows.hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(f"{location}/{name}")


def read_parts(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table copied by :func:`copy_in_parts`, with its ``part``."""
    schema = T.StructType([*holdings()[name].schema.fields, T.StructField(PART, T.StringType())])
    return spark.read.schema(schema).parquet(f"{location}/{name}")


def _erase(spark: SparkSession, location: str, name: str, deleted: DataFrame) -> DataFrame:
    """Erases the rows of ``deleted`` posts from one table; returns ``id, part, rows`` of what was erased."""
    held, rows = holdings()[name], read_parts(spark, location, name)
    found = held.with_post(rows).select(F.col("_post").alias("id"), PART).join(deleted, "id", "left_semi")
    found = checkpointed(found.groupBy("id", PART).agg(F.count(F.lit(1)).alias("rows")))
    parts = [r[PART] for r in found.select(PART).distinct().collect()]
    if parts:
        some = held.with_post(rows.where(F.col(PART).isin(parts)))
        kept = some.join(deleted.select(F.col("id").alias("_post")), "_post", "left_anti").select(*held.schema.names, PART)
        kept = checkpointed(kept)  # read in full before its files are replaced
        left = {r[PART] for r in kept.select(PART).distinct().collect()}
        kept.hint("rebalance", F.col(PART)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(PART).parquet(f"{location}/{name}")
        for part in set(parts) - left:
            kept.drop(PART).limit(0).write.mode("overwrite").parquet(f"{location}/{name}/{PART}={part}")
    return found


def erase_deleted_posts(spark: SparkSession, location: str) -> DataFrame:
    """Erases every post that its latest version shows as deleted.

    Works on the copies at ``location`` and returns, per deleted id, how many
    rows were erased from each table: ``id, posts, messages, scored, rejects,
    ratings``.  All versions of a deleted post go; ids are compared exactly,
    and rows without an id stay.  Fails if a deleted id is left anywhere.
    """
    latest = latest_post_version(read_parts(spark, location, "posts").drop(PART))
    deleted = checkpointed(latest.where(F.col("selftext").isin(*DELETED)).select("id"))
    columns = {name: held.column for name, held in holdings().items()}
    erased = deleted.select("id", F.lit(None).cast("string").alias("table"), F.lit(0).cast("long").alias("rows"))
    # The posts go last: they say what is deleted, should a run stop and be repeated.
    for name in sorted(columns, key=lambda n: n == "posts"):
        erased = erased.unionByName(_erase(spark, location, name, deleted).select("id", F.lit(name).alias("table"), "rows"))
    for name, held in holdings().items():
        left = held.with_post(read_parts(spark, location, name)).select(F.col("_post").alias("id")).join(deleted, "id", "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"deleted posts are left in {name}")
    return erased.groupBy("id").agg(*[
        F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0)).alias(column) for name, column in columns.items()])
