"""Per-post analysis queries: sentiment, language, rejects and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.entities import kept_mentions
from postlens.operators.scored import fill_failures
from postlens.operators.report import entity_report as report_of
from postlens.plans.jobs import annotated_rows
from postlens.operators.annotate import entity_table
from postlens.operators.language import detect_language, with_support
from postlens.operators.names import unlinked_name_occurrences
from postlens.operators.posts import current_posts, done_ids, limit_batch, skip_processed, spread, with_body
from postlens.operators.scored import score_every_row
from postlens.operators.sentiment import score_docs, sentence_scores
from postlens.plans.common import Tables
from postlens.sources.posts import ROW_KEY, read_shard, with_row_key

DEFAULT_SHARD = "2017_04"


def document_sentiment(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Score and magnitude of every post row with a letter or digit, repeats kept."""
    t = Tables(spark, root)
    b = with_body(spread(t.posts.select(ROW_KEY, "id", "title", "selftext"), ROW_KEY)).where(~F.col("empty"))
    docs = b.withColumn("lang", F.lit(lang))
    return score_docs(docs, [ROW_KEY], t.lexicon, t.negators, carry=["id"]) \
        .select("id", "score", "magnitude")


def _current_docs(t: Tables, lang: str) -> DataFrame:
    cur = current_posts(t.posts.select("id", "title", "selftext", "retrieved_on", "created_utc"))
    return cur.where(~F.col("empty")).select("id", F.lit(lang).alias("lang"), "body", "created_utc")


def sentence_sentiment(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Hits, signed valence sum and normalised score of every sentence of the
    current version of every post."""
    t = Tables(spark, root)
    s = sentence_scores(_current_docs(t, lang), ["id"], t.lexicon, t.negators)
    return s.select("id", F.col("sentence").cast("int").alias("sentence"), "hits", "v", "m")


def _languages(t: Tables, fallback: str) -> DataFrame:
    b = with_body(spread(t.posts.select(ROW_KEY, "id", "title", "selftext"), ROW_KEY))
    found = detect_language(b.where(~F.col("empty")), [ROW_KEY], t.stopwords, fallback, carry=["id"])
    blank = b.where(F.col("empty")).select(ROW_KEY, "id", F.lit(fallback).alias("lang"))
    return with_support(found.unionByName(blank), t.lexicon)


def resolve_language(spark: SparkSession, root: str, fallback: str = "und") -> DataFrame:
    """Detected language of every post row and whether the scorer supports it."""
    return _languages(Tables(spark, root), fallback).select("id", "lang", "supported")


def filter_supported_language(spark: SparkSession, root: str, fallback: str = "en") -> DataFrame:
    """Every post row with its detected language and whether it is kept."""
    return _languages(Tables(spark, root), fallback) \
        .select("id", "lang", F.col("supported").alias("kept"))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every post row either scored or rejected with a reason."""
    t = Tables(spark, root)
    out = score_every_row(t.posts, t.lexicon, t.negators, t.stopwords, lang=None, fallback="en")
    return out.select("id", "error", "score", "magnitude")


def fill_failure_sentinel(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD) -> DataFrame:
    """One month scored, with the posts whose model failed written as 9999."""
    t = Tables(spark, root)
    rows = read_shard(t.posts, shard)
    out = score_every_row(rows, t.lexicon, t.negators, t.stopwords, lang=None, fallback="en")
    return fill_failures(out.where(F.col("error").isNull()), done_ids(t.prior_rejects))


def _entities(t: Tables, lang: str = "en", scored: bool = True) -> DataFrame:
    """Flat entities of current versions: (id, name, salience, magnitude,
    score, wikipedia, mid, mentions, first)."""
    docs = _current_docs(t, lang)
    if scored:
        return entity_table(docs, ["id"], t.lexicon, t.negators, t.gazetteer)
    return entity_table(docs, ["id"], None, None, t.gazetteer)


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer entities of the current version of every post."""
    return _entities(Tables(spark, root), scored=False).select("id", "name", "mentions", "first")


def entity_salience(spark: SparkSession, root: str) -> DataFrame:
    """Share of each post's mention weight that each of its entities holds."""
    return _entities(Tables(spark, root), scored=False).select("id", "name", "salience")


def entity_sentiment(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Sentiment of each entity over the sentences of its post that mention it."""
    return _entities(Tables(spark, root), lang).select("id", "name", "score", "magnitude")


def link_entities(spark: SparkSession, root: str) -> DataFrame:
    """Knowledge-base links of every found entity."""
    return _entities(Tables(spark, root), scored=False).select("id", "name", "wikipedia", "mid")


def find_unlinked_names(spark: SparkSession, root: str) -> DataFrame:
    """Capitalised names in posts that the gazetteer does not know."""
    t = Tables(spark, root)
    docs = _current_docs(t, "en")
    men = kept_mentions(docs, ["id"], t.gazetteer)
    occ = unlinked_name_occurrences(docs, men)
    return occ.groupBy("name").agg(F.count_distinct("id").alias("posts"),
                                   F.count(F.lit(1)).alias("occurrences"))



def entity_report(spark: SparkSession, root: str) -> DataFrame:
    """The annotation of every post row reshaped into name-keyed maps and a
    JSON report."""
    t = Tables(spark, root)
    ann, _ = annotated_rows(t.posts, t.lexicon, t.negators, t.gazetteer, "en")
    return report_of(ann)


def unscored_month_sentiment(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD,
                             n: int = 100000, lang: str = "en") -> DataFrame:
    """Sentiment of the next capped run of unscored posts of one month, without
    writing it: the month's rows whose id is not yet scored, the first ``n``
    by id, scored in a fixed language; blank bodies are left out."""
    t = Tables(spark, root)
    rows = skip_processed(read_shard(t.posts, shard), t.scored_ids)
    taken = with_row_key(limit_batch(rows.select("id", "title", "selftext"), n))
    b = with_body(spread(taken, ROW_KEY)).where(~F.col("empty")).withColumn("lang", F.lit(lang))
    return score_docs(b, [ROW_KEY], t.lexicon, t.negators, carry=["id"]).select("id", "score", "magnitude")
