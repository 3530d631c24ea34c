"""Learning from consensus ratings: new lexicon valences.

For the rated posts of one language, every distinct token of a post that is
neither a lexicon term nor a stop word collects the post's consensus label.
A term's valence is its shrunken mean label (labels summed over
``posts + prior``) scaled to the lexicon's -4..4 range and rounded; terms seen
in fewer than ``min_posts`` posts or rounding to 0 are not proposed.  It is a
counting job: one row per (post, term) is aggregated per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.operators.lookups import bounded_broadcast, lexicon_terms, stopword_terms

MAX_VALENCE = 4


def learn_valences(labelled: DataFrame, lexicon: DataFrame, stopwords: DataFrame, lang: str,
                   min_posts: int = 5, prior: float = 2.0) -> DataFrame:
    """``labelled`` has ``id``, ``lang``, ``body`` and ``label``; returns
    ``(lang, term, valence, posts, mean_label)`` proposals for ``lang``."""
    docs = labelled.where(F.col("lang") == lang)
    terms = docs.select("id", "label", F.explode(F.array_distinct(tokens("body"))).alias("term"))
    known = bounded_broadcast(lexicon_terms(lexicon).where(F.col("lang") == lang).select("term"), lexicon)
    stops = bounded_broadcast(stopword_terms(stopwords).where(F.col("lang") == lang).select("term"), stopwords)
    fresh = terms.join(known, "term", "left_anti").join(stops, "term", "left_anti")
    per = fresh.where(~F.col("term").rlike(r"^\p{N}+$")).groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("label").alias("total"), F.avg("label").alias("mean_label"))
    shrunk = F.col("total") / (F.col("posts") + F.lit(prior))
    valence = F.round(shrunk * F.lit(MAX_VALENCE)).cast("int")
    out = per.where(F.col("posts") >= min_posts).withColumn("valence", valence)
    return out.where(F.col("valence") != 0).select(
        F.lit(lang).alias("lang"), "term", "valence", "posts", "mean_label")
