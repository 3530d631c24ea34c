"""A keyed table of current sentiment per post id, maintained by upserts.

Months are merged in name order, each as one batch.  Within a batch an id
takes the version that counts; the batch inserts new ids and replaces a stored
id when its own version comes first in the same order, so the order of the
batches does not matter.  Only inserted or replaced posts are scored.

The table is kept as a log of changes partitioned by batch: a batch writes
only its own changed rows, into its own partition (so a replayed batch
overwrites exactly what it wrote before and changes nothing), and the
current table is each id's first change in the order of versions.  No batch rewrites the rows
of another, and nothing overwrites what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.posts import version_order, with_body
from postlens.operators.sentiment import score_docs
from postlens.sinks import tables as K
from postlens.sources.posts import ROW_KEY

TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
])


def _first_version(rows: DataFrame) -> DataFrame:
    """One row per id: the version that counts."""
    best = rows.groupBy("id").agg(F.min_by(F.struct(*rows.columns), version_order()).alias("row"))
    return best.select("row.*")


def current_table(spark: SparkSession, log: str, besides: str | None = None) -> DataFrame:
    """The keyed table over all batches written so far (or all but ``besides``)."""
    changes = K.read_output(spark, log, TABLE)
    if besides is not None:
        changes = changes.where(F.col("run") != F.lit(besides))
    return _first_version(changes.drop("run"))


def merge_batch(table: DataFrame, batch: DataFrame, lexicon: DataFrame, negators: DataFrame,
                lang: str) -> DataFrame:
    """The rows a batch inserts or replaces in the keyed table, scored."""
    stored = table.select("id", version_order().alias("old"))
    versions = _first_version(batch.where(F.col("id").isNotNull())).withColumn("new", version_order())
    changed = with_body(versions.join(stored, "id", "left").where("old is null or new < old"))
    docs = changed.where(~F.col("empty")).select("id", F.lit(lang).alias("lang"), "body")
    scores = score_docs(docs, ["id"], lexicon, negators)
    return changed.join(scores, "id", "left").select(*TABLE.fieldNames())


def upsert_months(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, negators: DataFrame,
                  location: str, lang: str = "en") -> DataFrame:
    """Merge every month of ``posts`` in name order into the keyed table at
    ``location``; returns the final table (id, shard, retrieved_on, score,
    magnitude)."""
    posts = posts.drop(ROW_KEY)
    months = [r["shard"] for r in posts.select("shard").distinct().orderBy("shard").collect()]
    log = f"{location}/changes"
    for i, month in enumerate(months):
        run = f"batch-{i:06d}"
        state = current_table(spark, log, besides=run)
        changes = merge_batch(state, posts.where(F.col("shard") == month), lexicon, negators, lang)
        K.overwrite_run(changes, log, run, TABLE)
    return current_table(spark, log).select("id", "shard", "retrieved_on", "score", "magnitude")
