"""Reports over scored posts and their entities.

All of them start from one current version per post id.  Aggregations are
partial on the map side, so a community, author or entity holding a large
share of the posts never gathers its rows in one task; top-k rankings use a
row-number filter, which Spark evaluates with a partial per-group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.functions.time import day_of, month_of
from postlens.operators.annotate import entity_table
from postlens.operators.language import detect_language, with_support
from postlens.operators.lookups import bounded_broadcast, lexicon_terms, stopword_terms
from postlens.operators.posts import current_posts, latest_post_version, spread, with_body
from postlens.operators.scored import score_latest_versions
from postlens.plans.common import Tables
from postlens.session import checkpointed
from postlens.sources.posts import ROW_KEY

# Score above which a post counts as positive, and below minus which negative.
POLARITY_THRESHOLD = 0.05


def scored_posts(t: Tables) -> DataFrame:
    """Current versions scored with their detected language (fallback en); rejects left out."""
    return score_latest_versions(t.posts.drop(ROW_KEY), t.lexicon, t.negators, t.stopwords,
                                 lang=None, fallback="en")


def post_entities(t: Tables, lang: str = "en", sentiment: bool = False) -> DataFrame:
    """Entities of current versions with ``month`` of the post:
    (id, month, name, mentions, first, salience, score, magnitude, wikipedia, mid).
    Without ``sentiment`` the word lists are not read and scores stay 0."""
    cur = current_posts(t.posts.select("id", "title", "selftext", "retrieved_on", "created_utc"))
    docs = cur.where(~F.col("empty")).select("id", F.lit(lang).alias("lang"), "body",
                                             month_of("created_utc").alias("month"))
    lists = (t.lexicon, t.negators) if sentiment else (None, None)
    return entity_table(docs, ["id"], *lists, t.gazetteer, carry=["month"])


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def community_sentiment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean score and magnitude, and polarity shares per community and month."""
    s = scored_posts(Tables(spark, root)).withColumn("month", month_of("created_utc"))
    return s.groupBy("community", "month").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
        F.avg("magnitude").alias("mean_magnitude"),
        _share(F.col("score") > POLARITY_THRESHOLD).alias("positive"),
        _share(F.col("score") < -POLARITY_THRESHOLD).alias("negative"))


def daily_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily posts and mean score, every day from the first to the last, with a
    seven-day moving average over the posts of the day and the six before."""
    s = scored_posts(Tables(spark, root)).withColumn("day", day_of("created_utc"))
    # Used three times below: a row per day, stored so that the posts are scored once.
    daily = checkpointed(s.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total")))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(daily, "day", "left").select(
        "day", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), F.col("total"))
    # Each day's totals also count towards the six following days.
    carried = daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "day", "posts", "total") \
        .select(F.date_add("day", F.col("k")).alias("day"), "posts", "total") \
        .groupBy("day").agg(F.sum("posts").alias("n7"), F.sum("total").alias("t7"))
    return full.join(carried, "day", "left").select(
        "day", "posts", F.try_divide("total", "posts").alias("mean_score"),
        (F.col("t7") / F.col("n7")).alias("avg7"))


def top_entities_by_month(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` entities of each month mentioned by most posts."""
    e = post_entities(Tables(spark, root))
    per = e.groupBy("month", "name").agg(F.count(F.lit(1)).alias("posts"),
                                         F.sum("mentions").cast("long").alias("mentions"))
    w = Window.partitionBy("month").orderBy(F.desc("posts"), F.desc("mentions"), F.asc("name"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "name", "posts", "mentions")


def entity_sentiment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Salience-weighted opinion of each entity per month."""
    e = post_entities(Tables(spark, root), sentiment=True)
    return e.groupBy("name", "month").agg(
        F.count(F.lit(1)).alias("posts"),
        (F.sum(F.col("salience") * F.col("score")) / F.sum("salience")).alias("weighted_score"),
        F.avg("magnitude").alias("mean_magnitude"))


def entity_cooccurrence(spark: SparkSession, root: str, min_posts: int = 3) -> DataFrame:
    """Pairs of entities found together in at least ``min_posts`` posts.

    An entity in fewer than ``min_posts`` posts cannot be in such a pair, so
    mentions are pruned to frequent entities before pairing; the pairs of a
    post are then produced by a join on the post id, counted with map-side
    partial aggregation.  A post's pairs are bounded by the entities its own
    text names, so no group grows with the size of the data.
    """
    e = checkpointed(post_entities(Tables(spark, root)).select("id", "name"))
    counts = e.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    frequent = e.join(counts.where(F.col("n") >= min_posts), "name")
    a = frequent.select("id", F.col("name").alias("a"), F.col("n").alias("a_posts"))
    b = frequent.select("id", F.col("name").alias("b"), F.col("n").alias("b_posts"))
    pairs = a.join(b, "id").where(F.col("a") < F.col("b"))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"),
                                           F.first("a_posts").alias("a_posts"),
                                           F.first("b_posts").alias("b_posts"))
    out = together.where(F.col("together") >= min_posts)
    return out.select("a", "b", "together", "a_posts", "b_posts",
                      (F.col("together") / (F.col("a_posts") + F.col("b_posts") - F.col("together")))
                      .alias("jaccard"))


def entity_pair_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """How opinion about an entity changes when another is mentioned in the same post.

    One row per ordered pair found together; what holds for the posts without
    the other entity follows from the entity's totals, so they are not joined.
    """
    e = post_entities(Tables(spark, root), sentiment=True).select("id", "name", "score")
    e = checkpointed(e)
    total = e.groupBy("name").agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("sum"))
    pairs = e.join(e.select("id", F.col("name").alias("other")), "id").where(F.col("name") != F.col("other"))
    both = pairs.groupBy("name", "other").agg(F.count(F.lit(1)).alias("posts_with"), F.sum("score").alias("sum_with"))
    rest = F.col("posts") - F.col("posts_with")
    out = both.join(total, "name").select(
        "name", "other", "posts_with", rest.alias("posts_without"),
        (F.col("sum_with") / F.col("posts_with")).alias("score_with"),
        F.when(rest > 0, (F.col("sum") - F.col("sum_with")) / rest).alias("score_without"))
    return out.withColumn("change", F.col("score_with") - F.col("score_without"))


def most_negative_posts_per_community(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most negative posts of each community."""
    s = scored_posts(Tables(spark, root)).where(F.col("score") < 0)
    w = Window.partitionBy("community").orderBy(F.asc("score"), F.desc("magnitude"), F.asc("id"))
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("community", F.col("rank").cast("int").alias("rank"), "id", "score", "magnitude")


def controversial_posts(spark: SparkSession, root: str, min_magnitude: float = 2.0,
                        max_abs_score: float = 0.1) -> DataFrame:
    """Posts with strong but mixed sentiment."""
    s = scored_posts(Tables(spark, root))
    return s.where((F.col("magnitude") >= min_magnitude) & (F.abs("score") <= max_abs_score)) \
        .select("id", "community", "score", "magnitude", "num_comments")


def author_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author: posts, communities reached, mean score, negative share, first post."""
    s = scored_posts(Tables(spark, root)).where(F.col("author") != "[deleted]")
    return s.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("community").alias("communities"),
        F.avg("score").alias("mean_score"),
        _share(F.col("score") < -POLARITY_THRESHOLD).alias("negative_share"),
        F.min("created_utc").alias("first_post"))


def row_languages(t: Tables, fallback: str, carry=("id",)) -> DataFrame:
    """Detected language of every post row (repeats kept), blank bodies at ``fallback``."""
    b = with_body(spread(t.posts.select(ROW_KEY, *carry, "title", "selftext"), ROW_KEY))
    found = detect_language(b.where(~F.col("empty")), [ROW_KEY], t.stopwords, fallback, carry=list(carry))
    blank = b.where(F.col("empty")).select(ROW_KEY, *carry, F.lit(fallback).alias("lang"))
    return found.unionByName(blank)


def language_mix_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Share of each detected language among the rows of each month."""
    t = Tables(spark, root)
    langs = row_languages(t, "und", carry=("shard",))
    per = langs.groupBy("shard", "lang").agg(F.count(F.lit(1)).alias("rows"))
    per = per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("shard")))
    return with_support(per, t.lexicon).select("shard", "lang", "rows", "share", "supported")


def exact_median(values: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Lower median of an integer column per group, exactly, from a histogram.

    Values are first counted per (group, value) with map-side partial
    aggregation, so no group's values are ever gathered; the median is the
    smallest value whose running count reaches ``ceil(n / 2)``.
    """
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*group).orderBy(value)
    hist = hist.withColumn("run", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n", F.sum("c").over(Window.partitionBy(*group)))
    hit = hist.where(F.col("run") >= F.ceil(F.col("n") / 2))
    return hit.groupBy(*group).agg(F.min(value).alias(name))


def sentiment_vs_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median comments and mean votes per sentiment band and adult flag."""
    s = scored_posts(Tables(spark, root))
    band = F.when(F.col("magnitude") == 0, "none") \
        .when(F.col("score") < -POLARITY_THRESHOLD, "negative") \
        .when(F.col("score") > POLARITY_THRESHOLD, "positive").otherwise("neutral")
    s = s.withColumn("band", band)
    agg = s.groupBy("band", "over_18").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("num_comments").alias("mean_comments"),
        F.avg("ups").alias("mean_ups"))
    med = exact_median(s, ["band", "over_18"], "num_comments", "median_comments")
    return agg.join(med, ["band", "over_18"], "left") \
        .select("band", "over_18", "posts", "mean_comments", "mean_ups",
                F.col("median_comments").cast("long").alias("median_comments"))


def approx_distinct_authors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per community and month (HyperLogLog++)."""
    p = Tables(spark, root).posts.where(F.col("author") != "[deleted]")
    p = p.withColumn("month", month_of("created_utc"))
    return p.groupBy("community", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("author", rsd).alias("authors"))


def approx_score_quantiles(spark: SparkSession, root: str, min_posts: int = 100,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of post score per community."""
    s = scored_posts(Tables(spark, root))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = s.groupBy("community").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return agg.where(F.col("posts") >= min_posts).select(
        "community", "posts", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])])


def approx_heavy_entities(spark: SparkSession, root: str, phi: float = 0.005) -> DataFrame:
    """Entities mentioned in at least a share ``phi`` of all current posts.

    Entity names come from the gazetteer, so their number is bounded and an
    exact count per name (partial on the map side) is cheaper than a sketch
    and meets any error bound.
    """
    t = Tables(spark, root)
    n_posts = t.posts.where(F.col("id").isNotNull()).select("id").distinct().count()
    e = post_entities(t).groupBy("name").agg(F.count(F.lit(1)).alias("posts"))
    return e.where(F.col("posts") >= F.lit(phi * n_posts)).select("name", "posts")


def sample_posts_for_rating(spark: SparkSession, root: str, fraction: float = 0.02,
                            seed: int = 7) -> DataFrame:
    """A random sample of current posts, drawn independently per post id.

    The draw hashes ``(seed, id)``, so the same seed picks the same posts
    whatever the partitioning, and every (community, language) stratum is
    sampled at the same rate.
    """
    t = Tables(spark, root)
    latest = with_body(latest_post_version(t.posts.drop(ROW_KEY))).where(~F.col("empty"))
    langs = detect_language(latest, ["id"], t.stopwords, "und", carry=["community"])
    u = F.xxhash64(F.lit(int(seed)), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return langs.where(u < F.lit(float(fraction))).select("id", "community", "lang")


def lexicon_coverage(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Per language: the share of tokens the lexicon covers and the ``k``
    commonest tokens that are neither lexicon terms nor stop words."""
    t = Tables(spark, root)
    b = with_body(spread(t.posts.select(ROW_KEY, "title", "selftext"), ROW_KEY)).where(~F.col("empty")).select(ROW_KEY, "body")
    langs = detect_language(b, [ROW_KEY], t.stopwords, "und")
    # The language joins the text, which is smaller than its tokens, and the tokens are counted where they meet.
    # The counts are used twice below: a row per word, stored so that the text is read once.
    words = b.join(langs, ROW_KEY).select("lang", F.explode(tokens("body")).alias("term"))
    per_lang = checkpointed(words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    lex = bounded_broadcast(lexicon_terms(t.lexicon).select("lang", "term", F.lit(True).alias("in_lex")), t.lexicon)
    sw = bounded_broadcast(stopword_terms(t.stopwords).withColumn("in_sw", F.lit(True)), t.stopwords)
    j = per_lang.join(lex, ["lang", "term"], "left").join(sw, ["lang", "term"], "left")
    covered = F.coalesce("in_lex", F.lit(False))
    shares = j.groupBy("lang").agg(
        (F.sum(F.when(covered, F.col("occurrences")).otherwise(F.lit(0))) / F.sum("occurrences")).alias("share"))
    gaps = j.where(~covered & F.col("in_sw").isNull())
    w = Window.partitionBy("lang").orderBy(F.desc("occurrences"), F.asc("term"))
    top = gaps.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).join(shares, "lang")
    return top.select("lang", "term", F.col("occurrences").cast("long").alias("occurrences"), "share")
