"""The batch jobs run end to end over a folder of stored tables.

Each function writes into fresh folders below the session's shared folder
(``spark.checkpoint.dir``) and returns what the job wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.annotate import annotation_columns
from postlens.operators.language import detect_language
from postlens.operators.learning import learn_valences
from postlens.operators.messages import encode_messages
from postlens.operators.models import ModelCalls, annotate_with_model as run_model
from postlens.operators.polarity import PolarityModel, lexicon_model_factory, train_thresholds
from postlens.operators.post_model import annotation_model_factory
from postlens.operators.posts import current_posts, latest_post_version, skip_processed
from postlens.operators.ratings import consensus
from postlens.operators.scored import score_latest_versions
from postlens.plans import jobs as J
from postlens.plans.common import Tables
from postlens.plans.upsert import upsert_months
from postlens.session import checkpointed, fresh_dir
from postlens.sinks import tables as K
from postlens.sinks.topic import publish
from postlens.sources.messages import read_messages
from postlens.sources.posts import ROW_KEY, read_shard, read_shard_wildcard
from postlens.streaming.common import run_to_completion
from postlens.sources.tables import table_path
from postlens.streaming.jobs import annotate_source, start_annotation_stream

LOG = logging.getLogger(__name__)
DEFAULT_SHARD = J.DEFAULT_SHARD
DEFAULT_PREFIX = J.DEFAULT_PREFIX
# Share of rated posts used for training; the rest is held out.
TRAIN_PERCENT = 80


def _out(df: DataFrame) -> DataFrame:
    return annotation_columns(df)


def annotate_posts(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Annotate every post row into a new output table; returns the written rows."""
    t = Tables(spark, root)
    r = J.annotate_posts(spark, t.posts, t.lexicon, t.negators, t.gazetteer,
                         fresh_dir(spark, "annotations"), fresh_dir(spark, "rejects"), lang)
    return _out(r.output)


def write_append_checked(spark: SparkSession, root: str) -> DataFrame:
    """Two runs appended to one new output table, read back with the run names."""
    t = Tables(spark, root)
    output, rejects = fresh_dir(spark, "annotations"), fresh_dir(spark, "rejects")
    for _ in range(2):
        J.annotate_posts(spark, t.posts, t.lexicon, t.negators, t.gazetteer, output, rejects)
    return K.read_output(spark, output, schemas.ANNOTATION)


def backfill_sentiment(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD,
                       n: int = J.BACKFILL_CAP) -> DataFrame:
    """One capped incremental backfill of a month into a new output table."""
    t = Tables(spark, root)
    r = J.backfill_sentiment(spark, t.posts, t.scored_ids, t.prior_rejects, t.lexicon, t.negators,
                             t.stopwords, fresh_dir(spark, "sentiment"), fresh_dir(spark, "rejects"),
                             shard, n)
    return _out(r.output)


def rebuild_shard_sentiment(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD) -> DataFrame:
    """A month's sentiment output rebuilt from scratch."""
    t = Tables(spark, root)
    r = J.rebuild_shard_sentiment(spark, t.posts, t.lexicon, t.negators, t.stopwords,
                                  fresh_dir(spark, "sentiment"), fresh_dir(spark, "rejects"), shard)
    return _out(r.output)


def backfill_until_done(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD,
                        n: int = J.BACKFILL_CAP) -> DataFrame:
    """Capped backfills repeated until the month is fully scored."""
    t = Tables(spark, root)
    r = J.backfill_until_done(spark, t.posts, t.scored_ids, t.prior_rejects, t.lexicon, t.negators,
                              t.stopwords, fresh_dir(spark, "sentiment"), fresh_dir(spark, "rejects"),
                              shard, n)
    return _out(r.output)


def replay_backlog(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX,
                   n: int = J.REPLAY_CAP) -> DataFrame:
    """Unscored posts of the prefix months published to a new topic, read back."""
    t = Tables(spark, root)
    topic = fresh_dir(spark, "topic")
    J.replay_backlog(spark, t.posts, t.scored_ids, topic, prefix, n)
    return read_messages(spark, topic).select(F.col("value").cast("string").alias("value"))


def replay_newest_backlog(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX,
                          n: int = J.REPLAY_CAP) -> DataFrame:
    """The newest unscored posts published to a new topic, read back with the creation time of each."""
    t = Tables(spark, root)
    topic = fresh_dir(spark, "topic")
    J.replay_backlog(spark, t.posts, t.scored_ids, topic, prefix, n, newest=True)
    published = spark.read.schema("value binary, created_utc long").parquet(topic)
    return published.select(F.col("value").cast("string").alias("value"), "created_utc")


def publish_messages(spark: SparkSession, root: str, shard: str = DEFAULT_SHARD) -> DataFrame:
    """A month's posts published as messages to a new topic, read back."""
    t = Tables(spark, root)
    topic = fresh_dir(spark, "topic")
    rows = read_shard(t.posts, shard).select("id", "title", "selftext")
    publish(encode_messages(rows), topic, J.new_run("publish"))
    return read_messages(spark, topic).select(F.col("value").cast("string").alias("value"))


def retry_rejected_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that failed with model_error scored once more."""
    t = Tables(spark, root)
    r = J.retry_rejected(spark, t.posts, t.prior_rejects, t.scored_ids, t.lexicon, t.negators,
                         t.stopwords, fresh_dir(spark, "sentiment"), fresh_dir(spark, "rejects"))
    return r.output


def annotate_with_model(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    """Every post row annotated by a per-task model through the model hook.

    The model here is the per-post lexicon scorer in English, shipped to each
    task once; any other model factory plugs in the same way.
    """
    t = Tables(spark, root)
    factory = lexicon_model_factory(spark, t.lexicon, t.negators, lang="en")
    return run_model(t.posts.select("id", "title", "selftext"), factory, max_attempts=max_attempts)


class UnsteadyModel:
    """Stands in for a remote service: it is busy twice before each answer and
    never answers a long text.  ``attempts`` tells when a caller gives up."""

    def __init__(self, model, attempts: int, longest: int = 1000):
        self.model, self.attempts, self.longest = model, attempts, longest
        self.tries = 0

    def __call__(self, pid, title, selftext, lang):
        self.tries += 1
        busy = self.tries <= 2 or len("\n\n".join(p for p in (title, selftext) if p is not None)) > self.longest
        if not busy or self.tries == self.attempts:
            self.tries = 0
        if busy:
            raise TimeoutError("busy")
        return self.model(pid, title, selftext, lang)


def backfill_with_model(spark: SparkSession, root: str, attempts: int = 40, sentinel: bool = True) -> DataFrame:
    """Unscored posts of all months scored by an unsteady model, with 9999 where it never answers."""
    t = Tables(spark, root)
    scorer = lexicon_model_factory(spark, t.lexicon, t.negators)
    model = ModelCalls(lambda: UnsteadyModel(scorer(), attempts), attempts)
    r = J.backfill_with_model(spark, t.posts, t.scored_ids, t.prior_rejects, t.lexicon, t.stopwords, model,
                              fresh_dir(spark, "sentiment"), fresh_dir(spark, "rejects"), sentinel)
    return r.output.select("id", "shard", "score", "magnitude")


class BoundedModel:
    """A model that fails on texts of more than ``longest`` characters."""

    def __init__(self, model, longest: int | None):
        self.model, self.longest = model, longest

    def __call__(self, pid, title, selftext):
        if self.longest is not None and len("\n\n".join(p for p in (title, selftext) if p is not None)) > self.longest:
            raise ValueError("text too long")
        return self.model(pid, title, selftext)


def annotate_any_source(spark: SparkSession, root: str, longest: int | None = 1000) -> DataFrame:
    """All posts, as a query, and then the message stream annotated by one model into one table."""
    t, work = Tables(spark, root), fresh_dir(spark, "any-source")
    factory = annotation_model_factory(spark, t.lexicon, t.negators, t.gazetteer)
    model = ModelCalls(lambda: BoundedModel(factory(), longest))
    places = f"{work}/output", f"{work}/rejects", f"{work}/checkpoint"
    annotate_source(spark, model, *places, query="SELECT id, title, selftext FROM posts", tables={"posts": t.posts})
    annotate_source(spark, model, *places, topic=table_path(root, "post_messages"))
    out = K.read_output(spark, places[0], schemas.ANNOTATION)
    source = F.when(F.col("run").startswith("stream-"), "stream").otherwise("query")
    return out.select(source.alias("source"), *schemas.ANNOTATION.names)


def _training_set(t: Tables) -> DataFrame:
    """Consensus-labelled current posts: (id, label, score, train)."""
    labels = consensus(t.post_ratings).where(F.col("label").isNotNull()).select("id", "label")
    scored = score_latest_versions(t.posts.drop(ROW_KEY), t.lexicon, t.negators, t.stopwords,
                                   lang=None, fallback="en", keep_rejected=True)
    rows = labels.join(scored.where(F.col("error").isNull()).select("id", "score"), "id")
    split = F.pmod(F.xxhash64(F.lit("polarity-split"), F.col("id")), F.lit(100)) < TRAIN_PERCENT
    return rows.withColumn("train", split)


def save_polarity_model(t: Tables, location: str) -> DataFrame:
    """Train the polarity model on 80% of the rated posts and save it; returns the held-out posts.

    ``PolarityModel.load`` reads it back for the jobs that apply it.
    """
    data = checkpointed(_training_set(t))
    train_thresholds(data.where(F.col("train"))).to_frame(t.spark).write.mode("errorifexists").parquet(location)
    return data.where(~F.col("train"))


def train_polarity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the polarity model on 80% of the rated posts, save it next to the
    session's other outputs, log its held-out accuracy, and return the saved
    model's predictions on the held-out 20%."""
    location = fresh_dir(spark, "polarity-model")
    held_out = save_polarity_model(Tables(spark, root), location)
    model = PolarityModel.load(spark, location)
    test = held_out.select("id", F.col("label").cast("int").alias("label"), model.predict("score").alias("predicted"))
    accuracy = test.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    LOG.info("polarity model saved to %s; thresholds %s/%s; held-out accuracy %s",
             location, model.negative, model.positive, accuracy)
    return test


def score_with_trained_model(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Current posts scored through the model hook, with the polarity of the
    model saved at ``location`` (by default, one trained now)."""
    t = Tables(spark, root)
    if location is None:
        location = fresh_dir(spark, "polarity-model")
        save_polarity_model(t, location)
    model = PolarityModel.load(spark, location)
    factory = lexicon_model_factory(spark, t.lexicon, t.negators, t.stopwords, lang=None, fallback="en")
    current = latest_post_version(t.posts.drop(ROW_KEY))
    out = run_model(current, factory, max_attempts=1)
    return out.select("id", "score", "magnitude",
                      F.when(F.col("error").isNull(), model.predict("score")).alias("polarity"), "error")


def learn_lexicon_valences(spark: SparkSession, root: str, lang: str = "en",
                           min_posts: int = 5) -> DataFrame:
    """Proposed valences for terms the lexicon lacks, learned from ratings."""
    t = Tables(spark, root)
    labels = consensus(t.post_ratings).where(F.col("label").isNotNull()).select("id", "label")
    cur = current_posts(t.posts.select("id", "title", "selftext", "retrieved_on")).where(~F.col("empty")).join(labels, "id")
    langs = detect_language(cur, ["id"], t.stopwords, "und", carry=["label", "body"])
    return learn_valences(langs, t.lexicon, t.stopwords, lang, min_posts)


def upsert_post_sentiment(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Current sentiment per post id, kept by upserting month after month."""
    t = Tables(spark, root)
    return upsert_months(spark, t.posts, t.lexicon, t.negators, fresh_dir(spark, "post-sentiment"), lang)




def drain_backlog(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX,
                  n: int = J.REPLAY_CAP, max_rounds: int | None = None) -> DataFrame:
    """Replay, stream-annotate and repeat until a replay publishes nothing.

    Each round publishes the unscored posts of the prefix months that are
    neither in the output nor in the recorded rejects yet, then drains the
    topic through the annotation stream (its checkpoint persists across
    rounds, so every message is processed once).
    """
    t = Tables(spark, root)
    work = fresh_dir(spark, "drain")
    topic, output, rejects = f"{work}/topic", f"{work}/output", f"{work}/rejects"
    rounds, settled = 0, -1
    while max_rounds is None or rounds < max_rounds:
        done = (t.scored_ids, K.read_output(spark, output, schemas.ANNOTATION),
                K.read_output(spark, rejects, schemas.REJECTS))
        before, settled = settled, sum(d.count() for d in done[1:])
        if settled == before:
            raise RuntimeError("the annotation stream settled none of the published posts")
        taken = J.select_backlog(t.posts.where(F.col("id").isNotNull()), prefix, n, *done, whole_ids=True)
        published = publish(encode_messages(taken), topic, J.new_run("replay"))
        rounds += 1
        if published == 0:
            break
        run_to_completion(start_annotation_stream(spark, topic, output, rejects, f"{work}/checkpoint",
                                                  t.lexicon, t.negators, t.gazetteer, stream="drain"))
    return _out(K.read_output(spark, output, schemas.ANNOTATION))
