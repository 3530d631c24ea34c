"""Lexicon sentiment of sentences and posts.

The body is cut into sentences and tokens with built-in expressions, token
rows are generated in the same task as the scan, and each token is looked up
in the broadcast lexicon.  A lexicon valence changes sign when a negation word
of the language is among the three tokens before it in the sentence.  Per
sentence, ``v`` is the sum of signed valences and
``m = round(1e6 * v / sqrt(v*v + 15))`` (only for sentences with a hit).  Per
post, ``score = sum(m) / (1e6 * count(m))`` and ``magnitude = sum(|m|) / 1e6``,
both 0.0 without hits.  Integer sums make the result independent of row order
and partitioning.

Inputs are keyed by caller-chosen columns that are unique per input row (a
post id after version merging, a message id, or the scan position of a row).
Token rows never leave the task that read the text: the first aggregation is
partial on the map side, so only one compact row per sentence is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import split_sentences, tokens
from postlens.operators.lookups import bounded_broadcast, lexicon_terms, negator_sets

# Constant of the sentence normalisation m = v / sqrt(v*v + ALPHA).
ALPHA = 15.0
# Number of preceding tokens searched for a negation word.
NEGATION_WINDOW = 3


def sentence_rows(docs: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per sentence that holds a token: ``sentence`` (from 0) and ``text``."""
    return docs.select(*keys, *extra,
                       F.posexplode(split_sentences("body")).alias("sentence", "text"))


def token_rows(docs: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``sentence``, the sentence's ``toks``, ``pos`` and ``term``."""
    s = sentence_rows(docs, keys, extra)
    t = s.select(*keys, *extra, "sentence", tokens("text").alias("toks"))
    return t.select(*keys, *extra, "sentence", "toks", F.posexplode("toks").alias("pos", "term"))


def signed_valence(valence: Column, negs: Column) -> Column:
    """The valence, negated when a word of ``negs`` is among the three tokens
    before position ``pos`` of ``toks`` (null when the token has no valence)."""
    pos = F.col("pos")
    before = F.slice("toks", F.greatest(pos - (NEGATION_WINDOW - 1), F.lit(1)),
                     F.least(pos, F.lit(NEGATION_WINDOW)))
    negated = F.coalesce(F.arrays_overlap(before, negs), F.lit(False))
    return F.when(valence.isNull(), F.lit(None).cast("int")).when(negated, -valence).otherwise(valence)


def sentence_m(v: Column) -> Column:
    """``round(1e6 * v / sqrt(v*v + 15))`` as a bigint."""
    vd = v.cast("double")
    return F.round(F.lit(1e6) * vd / F.sqrt(vd * vd + F.lit(ALPHA))).cast("long")


def _finish(agg: DataFrame, cols: Sequence[str]) -> DataFrame:
    hits = F.col("hits")
    return agg.select(*cols, "sentence", hits.cast("int").alias("hits"),
                      F.col("v").cast("int").alias("v"),
                      F.when(hits > 0, sentence_m(F.col("v"))).alias("m"))


def lookup_with_negators(lexicon: DataFrame, negators: DataFrame) -> DataFrame:
    """Lexicon rows carrying the negation words of their language, broadcast."""
    return bounded_broadcast(lexicon_terms(lexicon).join(negator_sets(negators), "lang", "left"), lexicon)


def sentence_scores(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame,
                    negators: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every sentence of every doc in the doc's own language.

    ``docs`` has ``keys``, ``lang`` and ``body``.  Returns
    ``(keys, carry, sentence, hits, v, m)``; ``m`` is null when ``hits`` is 0.
    ``carry`` columns are constant per key and ride along as grouping keys,
    which keeps the aggregation a hash aggregation with fixed-width buffers.
    """
    lex = lookup_with_negators(lexicon, negators)
    d = docs.select(*keys, *carry, "lang", "body")
    j = token_rows(d, keys, [*carry, "lang"]).join(lex, ["lang", "term"], "left")
    rows = j.select(*keys, *carry, "sentence", signed_valence(F.col("valence"), F.col("negs")).alias("signed"))
    agg = rows.groupBy(*keys, *carry, "sentence").agg(
        F.coalesce(F.sum("signed"), F.lit(0)).alias("v"), F.count("signed").alias("hits"))
    return _finish(agg, [*keys, *carry])


def sentence_scores_by_language(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame,
                                negators: DataFrame) -> DataFrame:
    """Sentence scores under every lexicon language at once.

    For docs whose language is decided separately (a stop-word vote): each
    token is looked up by term alone and keeps every language it belongs to,
    so the text is read once and the language is applied later by a join of
    compact rows.  Returns ``(keys, lang, sentence, hits, v, m)`` for
    sentences with at least one hit in ``lang``.
    """
    lex = lookup_with_negators(lexicon, negators)
    j = token_rows(docs.select(*keys, "body"), keys).join(lex, "term")
    rows = j.select(*keys, "lang", "sentence", signed_valence(F.col("valence"), F.col("negs")).alias("signed"))
    agg = rows.groupBy(*keys, "lang", "sentence").agg(
        F.sum("signed").alias("v"), F.count("signed").alias("hits"))
    return _finish(agg, [*keys, "lang"])


def post_measures(m: Column) -> list[Column]:
    """Aggregates turning sentence ``m`` values into ``score`` and ``magnitude``."""
    return [
        F.coalesce(F.sum(m) / (F.lit(1e6) * F.count(m)), F.lit(0.0)).alias("score"),
        F.coalesce(F.sum(F.abs(m)) / F.lit(1e6), F.lit(0.0)).alias("magnitude"),
    ]


def document_scores(sentences: DataFrame, keys: Sequence[str],
                    carry: Sequence[str] = ()) -> DataFrame:
    """Per key: ``score`` and ``magnitude`` from its sentence scores."""
    return sentences.groupBy(*keys, *carry).agg(*post_measures(F.col("m")))


def score_docs(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame,
               negators: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per key of a doc with a token: ``score`` and ``magnitude`` in its ``lang``."""
    return document_scores(sentence_scores(docs, keys, lexicon, negators, carry), keys, carry)


def score_docs_detected(langs: DataFrame, docs: DataFrame, keys: Sequence[str],
                        lexicon: DataFrame, negators: DataFrame) -> DataFrame:
    """Scores of docs whose ``lang`` comes from ``langs`` (keys, lang).

    Every key of ``langs`` gets a row; keys without a hit in their language
    score 0.0 and 0.0.
    """
    s = sentence_scores_by_language(docs, keys, lexicon, negators)
    per = document_scores(s, [*keys, "lang"])
    out = langs.join(per, [*keys, "lang"], "left")
    return out.withColumn("score", F.coalesce("score", F.lit(0.0))) \
        .withColumn("magnitude", F.coalesce("magnitude", F.lit(0.0)))
