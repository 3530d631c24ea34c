"""Post sources: shards of the post table, caller queries and message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.messages import decode_messages
from postlens.operators.posts import project_posts
from postlens.sources.messages import read_message_stream
from postlens.sources.tables import read_table

ROW_KEY = "_row"


def with_row_key(df: DataFrame, from_scan: bool = False) -> DataFrame:
    """Adds ``_row``, a key unique per input row (kept when already present).

    For a file scan (``from_scan``) it is the file's hash and the row's
    position in the file, which a re-run task recomputes identically after an
    executor is lost.  Other inputs get Spark's partition-wise increasing id,
    which is stable when the input's order is (a sorted, capped selection for
    instance); checkpoint other inputs first.
    """
    if ROW_KEY in df.columns:
        return df
    if from_scan:
        return df.withColumn(ROW_KEY, F.struct(F.xxhash64("_metadata.file_path").alias("f"),
                                               F.col("_metadata.row_index").alias("i")))
    return df.withColumn(ROW_KEY, F.struct(F.lit(0).cast("long").alias("f"),
                                           F.monotonically_increasing_id().alias("i")))


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """The wide post table with a row key."""
    return with_row_key(read_table(spark, root, "posts"), from_scan=True)


def read_shard(posts: DataFrame, shard: str) -> DataFrame:
    """Rows loaded into month ``shard`` (the partition column decides, not
    the creation time).  The equality filter prunes partitions and row groups."""
    return posts.where(F.col("shard") == F.lit(shard))


def read_shard_wildcard(posts: DataFrame, prefix: str) -> DataFrame:
    """Rows of every shard whose name starts with ``prefix`` (case-sensitive),
    repeats kept; an empty prefix selects every row."""
    if not prefix:
        return posts
    return posts.where(F.col("shard").startswith(F.lit(prefix)))


def read_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The posts returned by a caller's SQL query over registered views.

    ``tables`` are registered as temporary views under their names first.
    The result is projected to ``id, title, selftext``; extra columns are
    ignored and fields are looked up by name.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return project_posts(spark.sql(sql))


def read_post_source(spark: SparkSession, query: str | None = None, topic: str | None = None,
                     tables: dict[str, DataFrame] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One post source for batch and streaming jobs.

    A non-empty ``query`` wins and gives a batch DataFrame of posts
    (``id, title, selftext``).  Otherwise ``topic`` gives a streaming
    DataFrame of decoded messages (``msg_id, publish_time, id, title,
    selftext, error, payload``) in which rejected messages are kept with their
    reason for the caller to route.  Callers tell the two apart with
    ``df.isStreaming``.  Naming neither is an error.
    """
    if query and query.strip():
        return read_query(spark, query, tables)
    if topic:
        stream = read_message_stream(spark, topic, max_files_per_trigger)
        return decode_messages(stream).select("msg_id", "publish_time", "id", "title", "selftext",
                                              "error", "payload")
    raise ValueError("name a query or a topic to read posts from")
