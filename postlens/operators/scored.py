"""Posts scored end to end, the common input of the reports and jobs.

Two shapes are offered:

* every input row (repeats kept), keyed by the row key of the scan;
* one current version per post id, keyed by id.

Both detect the language by stop-word vote or take a fixed one, reject blank
bodies as ``empty_body`` and languages without lexicon entries as
``unsupported_language``, and score the rest.  The text is tokenized where it
was read; the language is joined to compact per-sentence rows, never to the
text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.language import detect_language, with_support
from postlens.operators.posts import latest_post_version, spread, with_body
from postlens.operators.sentiment import score_docs, score_docs_detected
from postlens.sources.posts import ROW_KEY, with_row_key


_SUPPORTED: dict = {}


def language_supported(lexicon: DataFrame, lang: str) -> bool:
    """True when the lexicon has at least one row for ``lang`` (remembered per
    lexicon plan for the life of the application)."""
    key = (lexicon.sparkSession.sparkContext.applicationId, lexicon.semanticHash(), lang)
    if key not in _SUPPORTED:
        _SUPPORTED[key] = lexicon.where(F.col("lang") == F.lit(lang)).limit(1).count() > 0
    return _SUPPORTED[key]


def score_rows(rows: DataFrame, keys: Sequence[str], lexicon: DataFrame, negators: DataFrame,
               stopwords: DataFrame | None, lang: str | None = "en", fallback: str = "en",
               carry: Sequence[str] = ()) -> DataFrame:
    """Score rows with unique ``keys`` and ``title``/``selftext``.

    With ``lang`` set the language is fixed; with ``lang=None`` it is the
    stop-word vote (``fallback`` when no stop word).  Returns one row per
    input row: ``keys``, ``carry``, ``lang``, ``error`` (null,
    ``empty_body`` or ``unsupported_language``), ``score`` and ``magnitude``
    (null when rejected).
    """
    b = with_body(spread(rows.select(*keys, *carry, "title", "selftext"), keys[0]))
    ok = b.where(~F.col("empty"))
    empty = b.where(F.col("empty")).select(
        *keys, *carry, F.lit(lang if lang else None).cast("string").alias("lang"),
        F.lit(schemas.EMPTY_BODY).alias("error"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("magnitude"))
    if lang is not None:
        docs = ok.withColumn("lang", F.lit(lang))
        if language_supported(lexicon, lang):
            scored = score_docs(docs, keys, lexicon, negators, carry) \
                .withColumn("lang", F.lit(lang)).withColumn("supported", F.lit(True))
        else:
            scored = docs.select(*keys, *carry, "lang", F.lit(False).alias("supported"),
                                 F.lit(None).cast("double").alias("score"),
                                 F.lit(None).cast("double").alias("magnitude"))
    else:
        langs = with_support(detect_language(ok, keys, stopwords, fallback, carry), lexicon)
        scored = score_docs_detected(langs, ok, keys, lexicon, negators)
    sup = F.col("supported")
    scored = scored.select(
        *keys, *carry, "lang",
        F.when(sup, F.lit(None)).otherwise(F.lit(schemas.UNSUPPORTED_LANGUAGE)).cast("string").alias("error"),
        F.when(sup, F.coalesce("score", F.lit(0.0))).alias("score"),
        F.when(sup, F.coalesce("magnitude", F.lit(0.0))).alias("magnitude"))
    return scored.unionByName(empty)


def score_every_row(posts: DataFrame, lexicon: DataFrame, negators: DataFrame,
                    stopwords: DataFrame | None, lang: str | None = "en", fallback: str = "en",
                    carry: Sequence[str] = ("id",)) -> DataFrame:
    """``score_rows`` over every row of ``posts`` (repeats kept)."""
    rows = with_row_key(posts)
    return score_rows(rows, [ROW_KEY], lexicon, negators, stopwords, lang, fallback, carry)


VERSION_COLUMNS = ("shard", "created_utc", "retrieved_on", "community", "author", "url",
                   "num_comments", "ups", "over_18")


def score_latest_versions(posts: DataFrame, lexicon: DataFrame, negators: DataFrame,
                          stopwords: DataFrame | None, lang: str | None = None,
                          fallback: str = "en", keep_rejected: bool = False) -> DataFrame:
    """One row per post id (its latest version) with ``lang``, ``error``,
    ``score``, ``magnitude`` and the post's descriptive columns.

    Rejected ids are left out unless ``keep_rejected``.
    """
    carry = [c for c in VERSION_COLUMNS if c in posts.columns]
    v = latest_post_version(posts.select("id", *carry, "title", "selftext"))
    out = score_rows(v, ["id"], lexicon, negators, stopwords, lang, fallback, carry)
    return out if keep_rejected else out.where(F.col("error").isNull())


# Score and magnitude written for a post whose model failed, so that later
# backfills, which skip ids already in the output, do not select it again.
SENTINEL = 9999.0


def fill_failures(scored: DataFrame, failed_ids: DataFrame) -> DataFrame:
    """Annotation rows (``id, score, magnitude, entity``) where posts whose id
    is in ``failed_ids`` carry the sentinel 9999 instead of their scores."""
    failed = failed_ids.select("id").distinct().withColumn("failed", F.lit(True))
    j = scored.join(failed, "id", "left")
    f = F.coalesce("failed", F.lit(False))
    return j.select("id", F.when(f, F.lit(SENTINEL)).otherwise(F.col("score")).alias("score"),
                    F.when(f, F.lit(SENTINEL)).otherwise(F.col("magnitude")).alias("magnitude"),
                    F.array().cast("array<struct<name:string,salience:double,magnitude:double,"
                                   "score:double,wikipedia:string,mid:string>>").alias("entity"))
