"""Batch jobs: annotate, backfill, rebuild, replay and retry.

Each job reads its inputs, writes its results under a new run id (never
rewriting an earlier run), records every rejected row with a reason, and
returns a :class:`JobResult` with the rows it wrote and its counts.  Counts are
gathered with ``DataFrame.observe`` while writing, so no extra pass is needed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.annotate import annotate, annotation_columns, empty_entities
from postlens.operators.language import detect_language, with_support
from postlens.operators.messages import decode_messages, encode_messages
from postlens.operators.models import ModelCalls, annotate_with_model
from postlens.operators.posts import (OrderedRows, done_ids, id_order, limit_batch, newest_first, skip_processed, spread,
                                      with_body)
from postlens.operators.scored import SENTINEL, language_supported, score_latest_versions, score_rows
from postlens.session import checkpointed
from postlens.sinks import tables as K
from postlens.sinks.topic import publish
from postlens.sources.posts import ROW_KEY, read_shard, read_shard_wildcard, with_row_key

DEFAULT_SHARD = "2017_04"
DEFAULT_PREFIX = "2017"
BACKFILL_CAP = 100_000
REPLAY_CAP = 1_000_000


def new_run(label: str) -> str:
    """A fresh run id: label, UTC time and a random suffix."""
    return f"{label}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:6]}"


@dataclass
class JobResult:
    run: str
    output: DataFrame | None
    rejects: DataFrame | None
    counts: dict = field(default_factory=dict)


def _write_counted(df: DataFrame, label: str, write) -> int:
    seen = Observation(label)
    write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return int(seen.get.get("n", 0) or 0)


def _rejects(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("string").alias("id"), F.col("error").cast("string").alias("error"),
                     F.lit(None).cast("binary").alias("payload"))


def annotated_rows(rows: DataFrame, lexicon: DataFrame, negators: DataFrame,
                   gazetteer: DataFrame | None, lang: str,
                   keys: tuple[str, ...] = (ROW_KEY,)) -> tuple[DataFrame, DataFrame]:
    """Annotations (one per accepted row) and rejects of rows with unique ``keys``."""
    b = with_body(spread(rows.select(*keys, "id", "title", "selftext"), keys[0]))
    empty = _rejects(b.where(F.col("empty")).withColumn("error", F.lit(schemas.EMPTY_BODY)))
    ok = b.where(~F.col("empty")).withColumn("lang", F.lit(lang))
    if not language_supported(lexicon, lang):
        unsupported = _rejects(ok.withColumn("error", F.lit(schemas.UNSUPPORTED_LANGUAGE)))
        return annotation_columns(ok.limit(0).select("id", F.lit(0.0).alias("score"),
                                                     F.lit(0.0).alias("magnitude"),
                                                     empty_entities().alias("entity"))), \
            empty.unionByName(unsupported)
    ann = annotate(ok, list(keys), lexicon, negators, gazetteer, carry=["id"])
    return annotation_columns(ann), empty


def annotate_posts(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, negators: DataFrame,
                   gazetteer: DataFrame, output: str, rejects: str, lang: str = "en",
                   run: str | None = None) -> JobResult:
    """Annotate every post row and append the nested rows as a new run.

    One output row per accepted input row; blank bodies go to the rejects
    table as ``empty_body``.  The output schema is checked before writing and
    the table is created when missing.
    """
    run = run or new_run("annotate")
    ann, rej = annotated_rows(with_row_key(posts), lexicon, negators, gazetteer, lang)
    # Annotations come in many small partitions, which would each become a file.
    n_out = _write_counted(ann.hint("rebalance"), f"out-{run}", lambda d: K.append_run(d, output, run, schemas.ANNOTATION))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.append_run(d, rejects, run, schemas.REJECTS))
    out = K.read_output(spark, output, schemas.ANNOTATION).where(F.col("run") == run)
    rj = K.read_output(spark, rejects, schemas.REJECTS).where(F.col("run") == run)
    return JobResult(run, out, rj, {"accepted": n_out, "rejected": n_rej})


def _scored_month_rows(rows: DataFrame, lexicon: DataFrame, negators: DataFrame,
                       stopwords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post-level scores with detected language (fallback en) and rejects."""
    s = score_rows(with_row_key(rows), [ROW_KEY], lexicon, negators, stopwords,
                   lang=None, fallback="en", carry=["id"])
    ok = s.where(F.col("error").isNull()).select("id", "score", "magnitude", empty_entities().alias("entity"))
    return annotation_columns(ok), _rejects(s.where(F.col("error").isNotNull()))


def backfill_sentiment(spark: SparkSession, posts: DataFrame, scored_ids: DataFrame,
                       prior_rejects: DataFrame, lexicon: DataFrame, negators: DataFrame,
                       stopwords: DataFrame, output: str, rejects: str, shard: str = DEFAULT_SHARD,
                       n: int = BACKFILL_CAP, retry_rejects: bool = False,
                       run: str | None = None) -> JobResult:
    """Score up to ``n`` unscored posts of one month and append them to that month.

    Candidates are the month's rows whose id is neither in ``scored_ids``,
    nor already in the output or rejects tables, nor (unless
    ``retry_rejects``) in ``prior_rejects``; the first ``n`` by id are taken.
    A missing output table counts as empty, and the month is never truncated.
    """
    candidates = _backfill_candidates(spark, posts, scored_ids, prior_rejects, output, rejects, shard, retry_rejects)
    return _backfill_rows(spark, limit_batch(candidates, n), lexicon, negators, stopwords, output, rejects, shard, run)


def _backfill_candidates(spark: SparkSession, posts: DataFrame, scored_ids: DataFrame, prior_rejects: DataFrame,
                         output: str, rejects: str, shard: str, retry_rejects: bool = False) -> DataFrame:
    """The month's posts that no output, reject or earlier record has."""
    done = [scored_ids, K.read_output(spark, output, schemas.ANNOTATION, ("shard", "run"))]
    if not retry_rejects:
        done += [prior_rejects, K.read_output(spark, rejects, schemas.REJECTS, ("shard", "run"))]
    return skip_processed(read_shard(posts, shard), *done).select("id", "title", "selftext")


def _backfill_rows(spark: SparkSession, taken: DataFrame, lexicon: DataFrame, negators: DataFrame,
                   stopwords: DataFrame, output: str, rejects: str, shard: str, run: str | None = None) -> JobResult:
    """Scores ``taken`` and appends the results to the month under one run."""
    run = run or new_run(f"backfill-{shard}")
    ok, rej = _scored_month_rows(taken, lexicon, negators, stopwords)
    n_out = _write_counted(ok, f"out-{run}", lambda d: K.append_month(d, output, shard, run, schemas.ANNOTATION))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.append_month(d, rejects, shard, run, schemas.REJECTS))
    out = K.read_output(spark, output, schemas.ANNOTATION, ("shard", "run")).where(F.col("run") == run)
    rj = K.read_output(spark, rejects, schemas.REJECTS, ("shard", "run")).where(F.col("run") == run)
    return JobResult(run, out, rj, {"selected": n_out + n_rej, "scored": n_out, "rejected": n_rej})


def backfill_until_done(spark: SparkSession, posts: DataFrame, scored_ids: DataFrame,
                        prior_rejects: DataFrame, lexicon: DataFrame, negators: DataFrame,
                        stopwords: DataFrame, output: str, rejects: str, shard: str = DEFAULT_SHARD,
                        n: int = BACKFILL_CAP, max_runs: int | None = None) -> JobResult:
    """Repeat the capped backfill until a run selects nothing.

    The candidates are put in order once and each run takes the next ``n``, so
    an id whose rows fall into two runs loses none, and the result does not
    depend on ``n``.  There are ``ceil(candidates / n)`` runs and a last empty
    one; ``max_runs`` stops earlier.
    """
    candidates = _backfill_candidates(spark, posts, scored_ids, prior_rejects, output, rejects, shard)
    ordered = OrderedRows(candidates, id_order(candidates))
    n, runs = max(int(n), 1), []
    while max_runs is None or len(runs) < max_runs:
        taken = ordered.take(len(runs) * n, (len(runs) + 1) * n)
        r = _backfill_rows(spark, taken, lexicon, negators, stopwords, output, rejects, shard)
        runs.append(r.run)
        if r.counts["selected"] == 0:
            break
    out = K.read_output(spark, output, schemas.ANNOTATION, ("shard", "run")).where(F.col("run").isin(runs))
    rj = K.read_output(spark, rejects, schemas.REJECTS, ("shard", "run")).where(F.col("run").isin(runs))
    return JobResult(",".join(runs), out, rj, {"runs": len(runs)})


def rebuild_shard_sentiment(spark: SparkSession, posts: DataFrame, lexicon: DataFrame,
                            negators: DataFrame, stopwords: DataFrame, output: str, rejects: str,
                            shard: str = DEFAULT_SHARD, run: str | None = None) -> JobResult:
    """Rebuild one month's output from every row of the month.

    The month's folder is replaced as a whole (an empty month empties it);
    other months are not touched and the output is never read.
    """
    run = run or new_run(f"rebuild-{shard}")
    ok, rej = _scored_month_rows(read_shard(posts, shard), lexicon, negators, stopwords)
    n_out = _write_counted(ok, f"out-{run}", lambda d: K.replace_month(d, output, shard, run, schemas.ANNOTATION))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.replace_month(d, rejects, shard, run, schemas.REJECTS))
    out = K.read_output(spark, output, schemas.ANNOTATION, ("shard", "run")).where(F.col("shard") == shard)
    rj = K.read_output(spark, rejects, schemas.REJECTS, ("shard", "run")).where(F.col("shard") == shard)
    return JobResult(run, out, rj, {"scored": n_out, "rejected": n_rej})


def select_backlog(posts: DataFrame, prefix: str, n: int, *done: DataFrame, newest: bool = False,
                   whole_ids: bool = False) -> DataFrame:
    """The rows to replay: prefix shards, ids in none of ``done``, capped at ``n``.

    With ``whole_ids`` the cap never splits the rows of one id between two
    replays: an id cut by the cap waits for the next replay (or, when it is
    the only id, is taken whole), so excluding replayed ids later loses no row.
    """
    rows = skip_processed(read_shard_wildcard(posts, prefix), *done)
    if newest:
        return newest_first(rows.select("id", "created_utc", "title", "selftext"), n)
    taken = limit_batch(rows.select("id", "title", "selftext"), n + 1 if whole_ids else n)
    if not whole_ids:
        return taken
    edge = taken.orderBy(F.col("id").desc()).limit(1).collect()
    total = taken.count()
    if total <= n or not edge:
        return taken
    last = edge[0]["id"]
    kept = taken.where(F.col("id") != last)
    if kept.limit(1).count() == 0:
        return rows.select("id", "title", "selftext").where(F.col("id") == last)
    return kept


def decode_and_record(messages: DataFrame, rejects: str, run: str | None = None) -> JobResult:
    """Decode stored messages, record the rejected ones (with raw bytes) as a
    new run of ``rejects`` and count valid and rejected messages while
    writing."""
    run = run or new_run("decode")
    decoded = decode_messages(messages).select("msg_id", "id", "title", "selftext", "error", "payload")
    seen = Observation(f"decode-{run}")
    counted = decoded.observe(seen, F.count(F.lit(1)).alias("messages"),
                              F.count(F.col("error")).alias("rejected"))
    bad = counted.where(F.col("error").isNotNull()).select("id", "error", "payload")
    K.append_run(bad, rejects, run, schemas.REJECTS)
    stats = seen.get
    n, n_bad = int(stats.get("messages") or 0), int(stats.get("rejected") or 0)
    return JobResult(run, decoded, None, {"valid": n - n_bad, "rejected": n_bad})


def replay_backlog(spark: SparkSession, posts: DataFrame, scored_ids: DataFrame, topic: str,
                   prefix: str = DEFAULT_PREFIX, n: int = REPLAY_CAP, newest: bool = False,
                   extra_done: tuple[DataFrame, ...] = (), run: str | None = None) -> JobResult:
    """Publish up to ``n`` unscored posts of the prefix shards as JSON messages."""
    run = run or new_run("replay")
    taken = select_backlog(posts, prefix, n, scored_ids, *extra_done, newest=newest)
    published = publish(encode_messages(taken), topic, run, ("created_utc",) if newest else ())
    return JobResult(run, None, None, {"published": published})


def retry_rejected(spark: SparkSession, posts: DataFrame, prior_rejects: DataFrame,
                   scored_ids: DataFrame, lexicon: DataFrame, negators: DataFrame,
                   stopwords: DataFrame, output: str, rejects: str,
                   run: str | None = None) -> JobResult:
    """Re-score once the posts whose scoring failed with ``model_error``.

    Candidates are distinct ids with a ``model_error`` reject that are not
    among the scored ids; each is scored from its latest version.  Results
    are appended to the output and new rejects recorded under the new run.
    """
    run = run or new_run("retry")
    cands = prior_rejects.where(F.col("error") == schemas.MODEL_ERROR)
    cands = skip_processed(done_ids(cands), scored_ids)
    rows = posts.join(cands, "id", "left_semi")
    s = score_latest_versions(rows.drop(ROW_KEY), lexicon, negators, stopwords,
                              lang=None, fallback="en", keep_rejected=True)
    ok = annotation_columns(s.where(F.col("error").isNull())
                            .select("id", "score", "magnitude", empty_entities().alias("entity")))
    n_out = _write_counted(ok, f"out-{run}", lambda d: K.append_run(d, output, run, schemas.ANNOTATION))
    rej = _rejects(s.where(F.col("error").isNotNull()))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.append_run(d, rejects, run, schemas.REJECTS))
    written = K.read_output(spark, output, schemas.ANNOTATION).where(F.col("run") == run) \
        .select("id", F.lit(None).cast("string").alias("error"), "score", "magnitude")
    failed = K.read_output(spark, rejects, schemas.REJECTS).where(F.col("run") == run) \
        .select("id", "error", F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("magnitude"))
    return JobResult(run, written.unionByName(failed), None, {"scored": n_out, "rejected": n_rej})


def modelled_rows(rows: DataFrame, model: ModelCalls) -> tuple[DataFrame, DataFrame]:
    """Annotations by a caller's model, and rejects: blank bodies and failures.

    The answers are checkpointed to the shared folder before they are split,
    so writing two tables from them asks the model once.
    """
    b = with_body(rows.select("id", "title", "selftext"))
    empty = _rejects(b.where(F.col("empty")).withColumn("error", F.lit(schemas.EMPTY_BODY)))
    answers = checkpointed(annotate_with_model(b.where(~F.col("empty")), model.factory, model.attempts, model.delay,
                                               model.retry_on))
    failed = _rejects(answers.where(F.col("error").isNotNull()))
    return annotation_columns(answers.where(F.col("error").isNull())), empty.unionByName(failed)


def annotate_posts_with_model(spark: SparkSession, posts: DataFrame, model: ModelCalls, output: str,
                              rejects: str, run: str | None = None) -> JobResult:
    """Annotate posts with a caller's model and append results and rejects."""
    run = run or new_run("model")
    ok, rej = modelled_rows(posts, model)
    n_out = _write_counted(ok, f"out-{run}", lambda d: K.append_run(d, output, run, schemas.ANNOTATION))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.append_run(d, rejects, run, schemas.REJECTS))
    out = K.read_output(spark, output, schemas.ANNOTATION).where(F.col("run") == run)
    rj = K.read_output(spark, rejects, schemas.REJECTS).where(F.col("run") == run)
    return JobResult(run, out, rj, {"annotated": n_out, "rejected": n_rej})


def backfill_with_model(spark: SparkSession, posts: DataFrame, scored_ids: DataFrame, prior_rejects: DataFrame,
                        lexicon: DataFrame, stopwords: DataFrame, model: ModelCalls, output: str, rejects: str,
                        sentinel: bool = False, run: str | None = None) -> JobResult:
    """Score the unscored posts of all months with a caller's model.

    Candidates are the rows whose id is in no earlier output, reject or
    record.  The model gets the id, title, body and detected language; blank
    bodies and languages that the lexicon lacks are rejected without asking.
    A post that the model never answers is rejected as ``model_error`` or,
    with ``sentinel``, written with score and magnitude 9999.  Either way
    later runs skip it.  Every row is appended to its own month.
    """
    run = run or new_run("backfill-model")
    months = ("shard", "run")
    done = [scored_ids, prior_rejects, K.read_output(spark, output, schemas.ANNOTATION, months),
            K.read_output(spark, rejects, schemas.REJECTS, months)]
    b = with_body(skip_processed(with_row_key(posts), *done).select(ROW_KEY, "id", "shard", "title", "selftext"))
    ok = b.where(~F.col("empty"))
    # The text moves once, by row: a model's answer costs far more than that, and its calls are spread evenly.
    ok = ok.join(with_support(detect_language(ok, [ROW_KEY], stopwords, "en"), lexicon), ROW_KEY)
    answers = checkpointed(annotate_with_model(ok.where("supported"), model.factory, model.attempts, model.delay,
                                               model.retry_on, extra=["lang"], carry=["shard"]))
    failed = F.col("error").isNotNull()
    if sentinel:
        missed = failed & (F.col("error") == schemas.MODEL_ERROR)
        answers = answers.withColumns({c: F.when(missed, F.lit(SENTINEL)).otherwise(F.col(c)) for c in ("score", "magnitude")})
        answers = answers.withColumn("error", F.when(~missed, F.col("error")))
    unasked = b.where(F.col("empty")).select("id", "shard", F.lit(schemas.EMPTY_BODY).alias("error")).unionByName(
        ok.where("not supported").select("id", "shard", F.lit(schemas.UNSUPPORTED_LANGUAGE).alias("error")))
    rej = unasked.unionByName(answers.where(failed).select("id", "shard", "error"))
    rej = rej.select("id", "error", F.lit(None).cast("binary").alias("payload"), "shard")
    out = answers.where(~failed).select("id", "score", "magnitude", "entity", "shard")
    n_out = _write_counted(out, f"out-{run}", lambda d: K.append_months(d, output, run, schemas.ANNOTATION))
    n_rej = _write_counted(rej, f"rej-{run}", lambda d: K.append_months(d, rejects, run, schemas.REJECTS))
    written = K.read_output(spark, output, schemas.ANNOTATION, months).where(F.col("run") == run)
    rj = K.read_output(spark, rejects, schemas.REJECTS, months).where(F.col("run") == run)
    return JobResult(run, written, rj, {"scored": n_out, "rejected": n_rej})
