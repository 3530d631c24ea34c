"""Queries over human ratings: consensus, rater quality and scorer accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.ratings import consensus, rater_agreement
from postlens.plans.common import Tables
from postlens.plans.reports import POLARITY_THRESHOLD, scored_posts


def polarity(score) -> F.Column:
    """-1, 0 or 1 from a score and the polarity threshold."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > POLARITY_THRESHOLD, 1).when(s < -POLARITY_THRESHOLD, -1).otherwise(0).cast("int")


def rating_consensus(spark: SparkSession, root: str) -> DataFrame:
    """One consensus label per rated post, with the raters' agreement."""
    return consensus(Tables(spark, root).post_ratings)


def rater_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's agreement with the majority of the other raters of the same posts."""
    return rater_agreement(Tables(spark, root).post_ratings)


def scorer_predictions(t: Tables) -> DataFrame:
    """Consensus labels with the lexicon scorer's polarity: (id, label, predicted)."""
    labels = consensus(t.post_ratings).where(F.col("label").isNotNull()).select("id", "label")
    pred = scored_posts(t).select("id", polarity("score").alias("predicted"))
    return labels.join(pred, "id")


def evaluate_scorer_against_ratings(spark: SparkSession, root: str) -> DataFrame:
    """How often the lexicon scorer's polarity agrees with the consensus label."""
    p = scorer_predictions(Tables(spark, root))
    per = p.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return per.withColumn("share", F.col("posts") / total)
