"""Language of a post by a stop-word vote.

Tokens of the body are looked up in the broadcast stop-word table; a term
listed for several languages counts for each.  The language with most
occurrences wins, ties to the smallest code; a body with no stop word gets the
fallback code.  The vote is an aggregation with map-side partial counts, so
only one row per (post, language) is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.operators.lookups import bounded_broadcast, stopword_terms, supported_languages


def detect_language(docs: DataFrame, keys: Sequence[str], stopwords: DataFrame,
                    fallback: str | None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per key of ``docs`` whose body has a token: ``lang`` by vote.

    ``carry`` names further columns of ``docs`` (constant per key) passed
    through as grouping keys, so callers need no join back to the text rows.
    """
    sw = bounded_broadcast(stopword_terms(stopwords), stopwords)
    t = docs.select(*keys, *carry, F.explode(tokens("body")).alias("term"))
    j = t.join(sw, "term", "left")
    counted = j.groupBy(*keys, *carry, "lang").agg(F.count(F.lit(1)).alias("votes"))
    vote = F.when(F.col("lang").isNotNull(), F.struct((-F.col("votes")).alias("v"), F.col("lang")))
    best = counted.groupBy(*keys, *carry).agg(F.min_by("lang", vote).alias("lang"))
    return best.select(*keys, *carry, F.coalesce("lang", F.lit(fallback)).alias("lang"))


def with_support(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``supported``: true when the lexicon has the row's language."""
    sup = bounded_broadcast(supported_languages(lexicon).withColumn("supported", F.lit(True)), lexicon)
    return df.join(sup, "lang", "left").withColumn("supported", F.coalesce("supported", F.lit(False)))
