"""Operators over post rows: projection, body, versions, exclusion and caps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import compose_body, has_text
from postlens.session import checkpointed

POST_FIELDS = ("id", "title", "selftext")


def project_posts(df: DataFrame) -> DataFrame:
    """Keep ``id, title, selftext`` from a wider row, cast to strings."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in POST_FIELDS])


def with_body(df: DataFrame) -> DataFrame:
    """Adds ``body`` (title and selftext joined by a blank line) and ``empty``
    (true when the body holds no letter or digit)."""
    return df.withColumn("body", compose_body("title", "selftext")) \
        .withColumn("empty", ~has_text("body"))


def _latest_order(*extra: Column) -> Column:
    """Ordering struct whose minimum is the newest crawl (``~x`` reverses a
    bigint's order without overflow)."""
    return F.struct(F.bitwise_not(F.col("retrieved_on")).alias("r"), *extra)


def version_order() -> Column:
    """Ordering struct whose minimum is the version of a post that counts:
    the newest crawl, then more comments, more votes, the smallest selftext
    (nulls last), the smallest month and the smallest title (nulls last)."""
    return _latest_order(F.bitwise_not("num_comments").alias("c"), F.bitwise_not("ups").alias("u"),
                         F.col("selftext").isNull().alias("sn"), F.col("selftext").alias("s"),
                         F.col("shard").alias("m"), F.col("title").isNull().alias("tn"), F.col("title").alias("t"))


def latest_post_version(posts: DataFrame) -> DataFrame:
    """One row per id: the newest crawl, with ``versions`` counting its rows.

    Ties on ``retrieved_on`` go to more comments, then more votes, then the
    smallest selftext (nulls last).  This is one aggregation with map-side
    partial results, so an id crawled very many times never gathers all its
    rows in one task.
    """
    order = _latest_order(F.bitwise_not(F.col("num_comments")).alias("c"),
                          F.bitwise_not(F.col("ups")).alias("u"), F.col("selftext").isNull().alias("sn"))
    return _first_rows_by_id(posts, order, "selftext", F.count(F.lit(1)).alias("versions"))


def _first_rows_by_id(rows: DataFrame, order: Column, text: str, *counts: Column) -> DataFrame:
    """Each id's first row by ``order``, then by ``text`` and the other columns.

    The smallest struct of order and row is taken, so that a row is shuffled
    with one copy of its text.
    """
    rest = [c for c in rows.columns if c not in ("id", text)]
    whole = F.struct(order.alias("order"), F.col(text), *rest)
    first = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(whole).alias("row"), *counts)
    return first.select(*[F.col(c) if c == "id" else F.col("row." + c).alias(c) for c in rows.columns],
                        *first.columns[2:])


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per id for text analysis: the newest crawl, ties to the
    smallest body; ``body`` is title and selftext joined and replaces them,
    ``empty`` tells a blank one."""
    b = posts.withColumn("body", compose_body("title", "selftext")).drop("title", "selftext")
    first = _first_rows_by_id(b, _latest_order(F.col("body").isNull().alias("bn")), "body")
    return first.withColumn("empty", ~has_text("body"))


def done_ids(done: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct non-null ids of a record of processed posts."""
    return done.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()


def skip_processed(posts: DataFrame, *done: DataFrame) -> DataFrame:
    """Posts whose id is in none of the ``done`` tables (null ids there exclude
    nothing).  Written as an anti join, never ``NOT IN``, so a null id cannot
    empty the result and the join may shuffle instead of broadcasting."""
    out = posts
    for d in done:
        out = out.join(done_ids(d), "id", "left_anti")
    return out


# Sort keys sampled to place the cut of a large capped selection.
CUT_SAMPLE_ROWS = 200_000


def _row_digest(df: DataFrame, exclude: Sequence[str]) -> Column:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0001")) for c in df.columns if c not in exclude]
    return F.sha2(F.concat_ws("\u0000", *cols), 256) if cols else F.lit("")


class OrderedRows:
    """Rows in ascending order of a struct key, written once to the shared folder.

    Any run of positions can be taken from them in order without gathering it
    in one task: partitions hold consecutive ranges, so a position is found
    from the partitions' row counts.
    """

    def __init__(self, df: DataFrame, key: Column):
        self.columns = df.columns
        placed = df.withColumn("_key", key).orderBy("_key").drop("_key")
        self.rows = checkpointed(placed.withColumn("_at", F.monotonically_increasing_id()))
        counts = self.rows.groupBy(F.shiftright("_at", 33).alias("part")).count().orderBy("part").collect()
        self.parts = [(r["part"], r["count"]) for r in counts]
        self.total = sum(c for _, c in self.parts)

    def _place(self, position: int) -> int:
        """Smallest ``_at`` of the rows from ``position`` on."""
        for part, count in self.parts:
            if position < count:
                return (part << 33) + position
            position -= count
        return (1 << 63) - 1

    def take(self, start: int, stop: int) -> DataFrame:
        """The rows at positions ``start`` to ``stop - 1``, in order."""
        inside = (F.col("_at") >= self._place(start)) & (F.col("_at") < self._place(stop))
        return self.rows.where(inside).select(*self.columns)


def first_rows(df: DataFrame, n: int, order: Sequence[Column], tie: Column) -> DataFrame:
    """The first ``n`` rows of ``df`` in ascending order of the columns ``order``, then ``tie``, sorted.

    The order of all candidates is computed and stored once, without the
    columns that it doesn't need, such as texts.  When there are many more
    candidates than ``n``, a sample of it places a cut a little past the
    ``n``-th row, and only rows before the cut are read whole and sorted.
    """
    n, key = int(n), F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    keys = checkpointed(df.select(key.alias("key")))
    total = keys.count()
    if total > 2 * n:
        fraction = min(1.0, CUT_SAMPLE_ROWS / total)
        rank = int(n * fraction * 1.05) + 20
        cut = keys.sample(fraction=fraction, seed=17).orderBy("key").limit(rank).agg(F.max("key").alias("key"), F.count("key").alias("n"))
        last = cut.first()
        if last["n"] >= rank:
            bound = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                               for v, f in zip(last["key"], keys.schema["key"].dataType.fields)])
            if keys.where(F.col("key") <= bound).count() >= n:
                # The first column by itself can be compared in the scan.
                df = df.where((order[0].isNull() | (order[0] <= bound["k0"])) & (key <= bound))
    return OrderedRows(df, F.struct(key.alias("key"), tie.alias("tie"))).take(0, n)


def id_order(df: DataFrame) -> Column:
    """Sort key by id (binary order); a digest of the other columns only
    breaks ties between different rows of one id, so that runs repeat exactly."""
    return F.struct(F.col("id").alias("id"), _row_digest(df, ["id"]).alias("d"))


def limit_batch(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by id ascending, sorted."""
    return first_rows(df, n, [F.col("id")], _row_digest(df, ["id"]))


def newest_first(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows by ``created_utc``, then id ascending."""
    return first_rows(df, n, [F.bitwise_not("created_utc"), F.col("id")], _row_digest(df, ["id", "created_utc"]))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition scanned rows by ``key`` when they are fewer partitions
    than the cluster has cores.

    A large table scans into many more partitions than cores and is left
    alone (no shuffle), as is anything that holds a shuffle or broadcast:
    adaptive execution plans those at run time, and asking for their partitions
    would run them.  A small table, such as a single row group, would otherwise
    be analysed by one task; spreading it by its row key also lets the later
    per-key aggregations reuse that partitioning.
    """
    if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
