"""What became of the posts on the stream, and whether their last message still holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.messages import decode_messages, encode_messages
from postlens.operators.posts import done_ids, version_order
from postlens.session import checkpointed
from postlens.sinks.topic import publish

REPORT = ("id", "messages", "last_published", "outcome", "current")


def _text_digest(title: str, selftext: str) -> Column:
    """Digest of two texts that tells null from empty and where the first one ends."""
    parts = [F.coalesce(F.octet_length(title).cast("string"), F.lit("null")), F.lit(":"), F.coalesce(title, F.lit("")),
             F.when(F.col(selftext).isNull(), F.lit("null")).otherwise(F.lit(":")), F.coalesce(selftext, F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def published_posts(messages: DataFrame) -> DataFrame:
    """Per post id: its distinct ``messages``, when it was last published, and a digest of that text.

    Messages that cannot be decoded are left out and redeliveries count once.
    Only digests are shuffled, not texts.
    """
    ok = decode_messages(messages).where(F.col("error").isNull()) \
        .select("id", "msg_id", "publish_time", _text_digest("title", "selftext").alias("digest"))
    last = F.max(F.struct("publish_time", "msg_id", "digest"))
    return ok.dropDuplicates(["msg_id"]).groupBy("id").agg(F.count(F.lit(1)).alias("messages"), last.alias("last")) \
        .select("id", "messages", F.col("last.publish_time").alias("last_published"), F.col("last.digest").alias("digest"))


def reconcile(messages: DataFrame, posts: DataFrame, scored_ids: DataFrame, rejects: DataFrame, topic: str,
              run: str) -> DataFrame:
    """One row per published post: ``messages, last_published, outcome, current``.

    ``outcome`` is scored, rejected or waiting.  ``current`` tells whether the
    text last published is the stored one, of the version that counts; it is
    null for posts that are not stored.  Posts whose text has changed are
    published to ``topic`` once more, with a publish time after their last
    message, so that the next reconciliation finds them current.  The rows
    show the state before that.
    """
    published = checkpointed(published_posts(messages))
    stored = posts.join(published.select("id"), "id", "left_semi").groupBy("id").agg(F.min(version_order()).alias("v")) \
        .select("id", F.col("v.t").alias("title"), F.col("v.s").alias("selftext"), F.lit(True).alias("stored"))
    done = [done_ids(ids).withColumn(name, F.lit(True)) for name, ids in (("scored", scored_ids), ("rejected", rejects))]
    rows = published.join(stored, "id", "left").join(done[0], "id", "left").join(done[1], "id", "left")
    outcome = F.when(F.col("scored"), "scored").when(F.col("rejected"), "rejected").otherwise("waiting")
    current = F.when(F.col("stored"), F.col("digest") == _text_digest("title", "selftext"))
    changed = F.when(~F.col("current"), F.struct("title", "selftext"))
    state = rows.withColumn("outcome", outcome).withColumn("current", current).withColumn("changed", changed)
    state = checkpointed(state.select(*REPORT, "changed"))
    outdated = state.where(~F.col("current")).select("id", "changed.*", "last_published")
    publish(encode_messages(outdated), topic, run, after="last_published")
    return state.select(*REPORT)
