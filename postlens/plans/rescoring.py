"""Stored sentiment that follows changes of the lexicon.

Beside the scores, the store keeps an index from lexicon terms to the posts
that hold them and the lexicon of the last run.  When the lexicon changes, only
posts that hold a changed term of their own language are read and scored
again.  The scores are a log of changes by run, so a run writes only what
changed, and one that stopped halfway is written anew by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import tokens
from postlens.operators.lookups import bounded_broadcast, lexicon_terms
from postlens.operators.posts import latest_post_version, with_body
from postlens.operators.scored import score_rows
from postlens.operators.sentiment import score_docs
from postlens.schemas import EMPTY_BODY, LEXICON
from postlens.session import checkpointed
from postlens.sinks import tables as K

SCORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("old_score", T.DoubleType()),
    T.StructField("old_magnitude", T.DoubleType()),
    T.StructField("new_score", T.DoubleType()),
    T.StructField("new_magnitude", T.DoubleType()),
])
TERM_POSTS = T.StructType([T.StructField("term", T.StringType()), T.StructField("id", T.StringType())])


def _run(number: int) -> str:
    return f"run-{number:06d}"


def _term_posts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, id`` for every term of ``terms`` that a text (``id, body``) holds."""
    found = texts.select("id", F.explode(F.array_distinct(tokens("body"))).alias("term"))
    return found.join(bounded_broadcast(terms.select("term").distinct(), terms), "term").select("term", "id")


def _texts(posts: DataFrame) -> DataFrame:
    return with_body(latest_post_version(posts).select("id", "title", "selftext"))


def _last(log: DataFrame) -> DataFrame:
    """Every post's last entry: ``id, lang, score, magnitude``, null where its language has no lexicon."""
    last = log.groupBy("id").agg(F.max_by(F.struct("lang", "new_score", "new_magnitude"), "run").alias("row"))
    return last.select("id", "row.lang", F.col("row.new_score").alias("score"), F.col("row.new_magnitude").alias("magnitude"))


def stored_scores(spark: SparkSession, location: str) -> DataFrame:
    """The stored scores as they are now: ``id, lang, score, magnitude``."""
    return _last(K.read_output(spark, f"{location}/scores", SCORES)).where("score is not null")


def store_scores(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, negators: DataFrame, stopwords: DataFrame,
                 location: str) -> None:
    """Scores the latest version of every post into a new store at ``location``."""
    texts = checkpointed(_texts(posts))
    scored = score_rows(texts, ["id"], lexicon, negators, stopwords, lang=None, fallback="en")
    scored = scored.where(F.col("error").isNull() | (F.col("error") != EMPTY_BODY))
    unknown = F.lit(None).cast("double")
    first = scored.select("id", "lang", unknown.alias("old_score"), unknown.alias("old_magnitude"),
                          F.col("score").alias("new_score"), F.col("magnitude").alias("new_magnitude"))
    K.overwrite_run(first, f"{location}/scores", _run(0), SCORES)
    K.overwrite_run(_term_posts(texts, lexicon_terms(lexicon)), f"{location}/terms", _run(0), TERM_POSTS)
    K.overwrite_run(lexicon_terms(lexicon), f"{location}/lexicon", _run(0), LEXICON)


def changed_terms(old: DataFrame, new: DataFrame) -> DataFrame:
    """``lang, term, added`` for every term whose valence differs, is gone or is new."""
    before, after = (lexicon_terms(x).withColumnRenamed("valence", c) for x, c in ((old, "before"), (new, "after")))
    both = before.join(after, ["lang", "term"], "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("lang", "term", F.col("before").isNull().alias("added"))


def rescore_changed_lexicon(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, negators: DataFrame,
                            location: str) -> DataFrame:
    """Brings the store at ``location`` up to date with ``lexicon``.

    Returns the posts whose score or magnitude changed: ``id, old_score,
    old_magnitude, new_score, new_magnitude``.  New values are null for posts
    whose language the lexicon no longer has; old ones for posts whose language
    it did not have before.  A second run with the same lexicon changes nothing.
    """
    lexicons = K.read_output(spark, f"{location}/lexicon", LEXICON)
    last = lexicons.agg(F.max("run")).first()[0]
    if last is None:
        raise ValueError(f"no stored scores at {location}")
    run = _run(int(last.rpartition("-")[2]) + 1)
    old = lexicons.where(F.col("run") == last).drop("run")
    changed = checkpointed(changed_terms(old, lexicon))

    index = K.read_output(spark, f"{location}/terms", TERM_POSTS)
    added = changed.where("added").select("term").distinct() \
        .join(index.where(F.col("run") < run).select("term").distinct(), "term", "left_anti")
    if not added.isEmpty():
        # Only new terms need a look at all texts.
        K.overwrite_run(_term_posts(_texts(posts), checkpointed(added)), f"{location}/terms", run, TERM_POSTS)
        index = K.read_output(spark, f"{location}/terms", TERM_POSTS)

    state = _last(K.read_output(spark, f"{location}/scores", SCORES).where(F.col("run") < run))
    languages = lexicon_terms(lexicon).select("lang").distinct().withColumn("supported", F.lit(True))
    state = state.join(F.broadcast(languages), "lang", "left").withColumn("supported", F.coalesce("supported", F.lit(False)))
    holders = index.join(F.broadcast(changed), "term").select("id", "lang").distinct()
    moved = state.join(holders, ["id", "lang"], "left_semi") \
        .unionByName(state.where(F.col("supported") != F.col("score").isNotNull())).distinct()
    moved = checkpointed(moved)

    docs = _texts(posts.join(moved.where("supported").select("id"), "id", "left_semi")).join(moved.select("id", "lang"), "id")
    new = score_docs(docs, ["id"], lexicon, negators).select("id", F.col("score").alias("new_score"), F.col("magnitude").alias("new_magnitude"))
    rows = moved.join(new, "id", "left").select(
        "id", "lang", F.col("score").alias("old_score"), F.col("magnitude").alias("old_magnitude"), "new_score", "new_magnitude")
    same = F.col("old_score").eqNullSafe(F.col("new_score")) & F.col("old_magnitude").eqNullSafe(F.col("new_magnitude"))
    K.overwrite_run(rows.where(~same), f"{location}/scores", run, SCORES)
    K.overwrite_run(lexicon_terms(lexicon), f"{location}/lexicon", run, LEXICON)
    return K.read_output(spark, f"{location}/scores", SCORES).where(F.col("run") == run).drop("run", "lang")
