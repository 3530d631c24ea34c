"""Reading, projecting and selecting posts; data-quality reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import month_of, month_start_seconds
from postlens.operators import posts as P
from postlens.operators.messages import encode_value
from postlens.plans.common import Tables
from postlens.plans.jobs import decode_and_record
from postlens.session import fresh_dir
from postlens.sources import posts as S
from postlens.sources.messages import read_messages
from postlens.sources.tables import table_path

DEFAULT_SHARD = "2017_04"
DEFAULT_PREFIX = "2017"
DEFAULT_QUERY = "SELECT id, title, selftext FROM posts WHERE shard = '2017_04'"


def read_shard(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD) -> DataFrame:
    """Post fields of every row loaded into one month."""
    return P.project_posts(S.read_shard(Tables(spark, root).posts, shard))


def read_shard_wildcard(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Shard and post fields of every row of the months named ``prefix*``."""
    rows = S.read_shard_wildcard(Tables(spark, root).posts, prefix)
    return rows.select("shard", *P.POST_FIELDS)


def read_query(spark: SparkSession, root: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    """Posts returned by a SQL query over the stored post tables."""
    t = Tables(spark, root)
    views = {"posts": t.posts.drop(S.ROW_KEY), "scored_ids": t.scored_ids,
             "prior_rejects": t.prior_rejects}
    return S.read_query(spark, sql, views)


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    """``id, title, selftext`` of every post row, unchanged."""
    return P.project_posts(Tables(spark, root).posts)


def compose_body(spark: SparkSession, root: str) -> DataFrame:
    """The text to analyse of every post row and whether it is blank."""
    return P.with_body(Tables(spark, root).posts).select("id", "body", "empty")


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    """Post rows whose id is not yet in the record of scored ids."""
    t = Tables(spark, root)
    return P.skip_processed(t.posts, t.scored_ids).select("id", "shard", "title", "selftext")


def limit_batch(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD, n: int = 100000) -> DataFrame:
    """The first ``n`` unscored rows of a month by id: one capped run's input."""
    t = Tables(spark, root)
    rows = P.skip_processed(S.read_shard(t.posts, shard), t.scored_ids)
    return P.limit_batch(P.project_posts(rows), n)


def newest_first(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX, n: int = 1000) -> DataFrame:
    """The ``n`` newest unscored rows of the months named ``prefix*``."""
    t = Tables(spark, root)
    rows = P.skip_processed(S.read_shard_wildcard(t.posts, prefix), t.scored_ids)
    return P.newest_first(rows.select("id", "created_utc", "title", "selftext"), n)


def latest_post_version(spark: SparkSession, root: str) -> DataFrame:
    """One current row per post id, with the number of stored versions."""
    return P.latest_post_version(Tables(spark, root).posts.drop(S.ROW_KEY))


def duplicate_posts_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once and how their copies differ."""
    posts = Tables(spark, root).posts.drop(S.ROW_KEY)
    cols = posts.columns
    deleted = F.col("selftext").isin("[deleted]", "[removed]")
    latest_order = F.struct(F.bitwise_not("retrieved_on"), F.bitwise_not("num_comments"),
                            F.bitwise_not("ups"), F.col("selftext").isNull(), F.col("selftext"))
    agg = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        F.count_distinct("shard").alias("shards"),
        F.count_distinct(F.struct("selftext")).alias("bodies"),
        F.min_by(F.coalesce(deleted, F.lit(False)), latest_order).alias("latest_deleted"),
        F.max(~F.coalesce(deleted, F.lit(False))).alias("some_kept"))
    return agg.where(F.col("rows") >= 2).select(
        "id", "rows", "distinct_rows", "shards",
        (F.col("bodies") > 1).alias("body_changed"),
        (F.col("latest_deleted") & F.col("some_kept")).alias("deleted_later"))


def late_loaded_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded into another month than the one they were created in."""
    posts = Tables(spark, root).posts
    rows = posts.select("shard", month_of("created_utc").alias("created_month"),
                        F.floor((month_start_seconds("shard") - F.col("created_utc")) / F.lit(86400))
                        .alias("delay"))
    return rows.where(F.col("shard") != F.col("created_month")).groupBy("shard", "created_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.max("delay"), F.lit(0)).cast("long").alias("max_delay_days"))


def backlog_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct posts, how many are scored, rejected or still waiting."""
    t = Tables(spark, root)
    ids = t.posts.select("shard", "id").where(F.col("id").isNotNull()).distinct()
    scored = P.done_ids(t.scored_ids).withColumn("is_scored", F.lit(True))
    rejected = P.done_ids(t.prior_rejects).withColumn("is_rejected", F.lit(True))
    j = ids.join(scored, "id", "left").join(rejected, "id", "left")
    s = F.coalesce("is_scored", F.lit(False))
    r = F.coalesce("is_rejected", F.lit(False)) & ~s
    agg = j.groupBy("shard").agg(F.count(F.lit(1)).alias("posts"),
                                 F.count(F.when(s, 1)).alias("scored"),
                                 F.count(F.when(r, 1)).alias("rejected"))
    return agg.withColumn("waiting", F.col("posts") - F.col("scored") - F.col("rejected"))


def audit_scored_ids(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the scored-id record against the posts, per output month."""
    t = Tables(spark, root)
    sc = t.scored_ids.select("id", "shard")
    overall = sc.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_all"))
    post_ids = t.posts.select("id").where(F.col("id").isNotNull()).distinct().withColumn("in_posts", F.lit(True))
    pairs = t.posts.select("id", F.col("shard").alias("pshard")).distinct()
    per = sc.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"))
    same = pairs.select("id", F.col("pshard").alias("shard")).withColumn("same", F.lit(True))
    ids = sc.where(F.col("id").isNotNull()).select("shard", "id").distinct() \
        .join(overall, "id", "left").join(post_ids, "id", "left").join(same, ["id", "shard"], "left")
    flags = ids.groupBy("shard").agg(
        F.count(F.when(F.col("n_all") > 1, 1)).alias("repeated"),
        F.count(F.when(F.col("in_posts").isNull(), 1)).alias("orphans"),
        F.count(F.when(F.col("in_posts") & F.col("same").isNull(), 1)).alias("other_month"))
    out = per.join(flags, "shard", "left")
    return out.select("shard", "rows", "null_ids",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("repeated", "orphans", "other_month")])


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Recorded rejects per run and reason, with the ids failing in other runs too."""
    rej = Tables(spark, root).prior_rejects
    runs = rej.groupBy("id").agg(F.count_distinct("run").alias("runs"))
    j = rej.join(runs, "id", "left")
    return j.groupBy("run", "error").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct(F.when(F.col("runs") > 1, F.col("id"))).alias("repeat_ids"),
        F.min("rejected_at").alias("first_at"), F.max("rejected_at").alias("last_at"))


def gazetteer_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Aliases naming several entities, and the entity each resolves to."""
    g = Tables(spark, root).gazetteer.select("alias", "name", "prior") \
        .where(F.col("alias").isNotNull() & F.col("name").isNotNull())
    pairs = g.groupBy("alias", "name").agg(F.max("prior").alias("prior"))
    agg = pairs.groupBy("alias").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.min_by("name", F.struct((-F.col("prior")).alias("p"), F.col("name"))).alias("chosen"),
        F.max("prior").alias("top"),
        F.collect_list(F.struct("name", "prior")).alias("all"))
    tied = F.size(F.filter("all", lambda x: x["prior"] == F.col("top"))) > 1
    return agg.where(F.col("candidates") >= 2).select("alias", "candidates", "chosen", tied.alias("tied"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored message decoded into a post or rejected with a reason;
    the rejected ones are also recorded in a new rejects table."""
    msgs = read_messages(spark, table_path(root, "post_messages"))
    result = decode_and_record(msgs, fresh_dir(spark, "message-rejects"))
    return result.output


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """The JSON message payload of every post row."""
    return Tables(spark, root).posts.select("id", encode_value().alias("value"))
