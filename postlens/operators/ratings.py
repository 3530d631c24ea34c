"""Human polarity ratings: one rating per rater and post, consensus labels
and agreement between raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import version_order


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (id, rater): the latest ``rated_at``; equal times with
    different polarities resolve to the smallest polarity."""
    r = ratings.where(F.col("id").isNotNull() & F.col("rater").isNotNull() & F.col("polarity").isNotNull())
    order = F.struct((-F.unix_micros("rated_at")).alias("t"), F.col("polarity").alias("p"))
    return r.groupBy("id", "rater").agg(F.min_by("polarity", order).alias("polarity"))


def consensus(ratings: DataFrame) -> DataFrame:
    """Per post: ``raters``, the majority ``label`` (null on a tie for most)
    and ``agreement`` (share of raters giving the label)."""
    one = current_ratings(ratings)
    votes = one.groupBy("id", "polarity").agg(F.count(F.lit(1)).alias("n"))
    agg = votes.groupBy("id").agg(
        F.sum("n").alias("raters"), F.max("n").alias("top"),
        F.max_by("polarity", "n").alias("best"),
        F.count(F.lit(1)).alias("kinds"),
        F.collect_list("n").alias("counts"))
    unique = F.size(F.filter("counts", lambda c: c == F.col("top"))) == 1
    label = F.when(unique, F.col("best"))
    return agg.select("id", F.col("raters").cast("long").alias("raters"), label.cast("int").alias("label"),
                      F.when(unique, F.col("top") / F.col("raters")).alias("agreement"))


def rater_agreement(ratings: DataFrame) -> DataFrame:
    """Per rater: ``ratings``, ``compared`` (ratings whose other raters have
    a unique majority) and ``agreement`` with that majority."""
    one = current_ratings(ratings)
    votes = one.groupBy("id", "polarity").agg(F.count(F.lit(1)).alias("n"))
    per_post = votes.groupBy("id").agg(F.collect_list(F.struct("polarity", "n")).alias("votes"))
    j = one.join(per_post, "id")
    others = F.filter(F.transform("votes", lambda v: F.struct(
        v["polarity"].alias("p"),
        (v["n"] - F.when(v["polarity"] == F.col("polarity"), 1).otherwise(0)).alias("n"))),
        lambda v: v["n"] > 0)
    j = j.withColumn("others", others)
    top = F.aggregate("others", F.lit(0).cast("long"), lambda acc, v: F.greatest(acc, v["n"].cast("long")))
    j = j.withColumn("top", top)
    leaders = F.filter("others", lambda v: v["n"] == F.col("top"))
    ref = F.when((F.size("others") > 0) & (F.size(leaders) == 1), F.get(leaders, 0)["p"])
    j = j.withColumn("ref", ref)
    agg = j.groupBy("rater").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("ref").alias("compared"),
        F.count(F.when(F.col("ref") == F.col("polarity"), 1)).alias("agreed"))
    return agg.select("rater", "ratings", "compared",
                      F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")).alias("agreement"))


def versions_when_rated(ratings: DataFrame, posts: DataFrame) -> DataFrame:
    """Every distinct rating with the version of its post that was current then.

    Adds ``retrieved_on, title, selftext`` of that version and ``changed``:
    whether the post's title or text is another one today.  The four are null
    for ratings before the first crawl and for ids without a post.  Only the
    versions of rated posts are joined, and all of a rating's are reduced in
    one aggregation.
    """
    rating = ["id", "rater", "rated_at", "polarity"]
    seen = posts.join(ratings.select("id").distinct(), "id", "left_semi") \
        .select("id", "retrieved_on", "title", "selftext", version_order().alias("place")).distinct()
    text = F.struct("title", "selftext")
    then = F.when(F.col("retrieved_on") <= F.unix_seconds("rated_at"), F.col("place"))
    found = ratings.select(*rating).distinct().join(seen, "id", "left").groupBy(*rating).agg(
        F.min_by(F.struct("retrieved_on", "title", "selftext"), then).alias("then"), F.min_by(text, "place").alias("now"))
    same = F.struct("then.title", "then.selftext").eqNullSafe(F.col("now"))
    return found.select(*rating, "then.retrieved_on", "then.title", "then.selftext",
                        F.when(F.col("then").isNotNull(), ~same).alias("changed"))
