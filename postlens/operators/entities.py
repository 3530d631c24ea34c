"""Gazetteer entities: mentions, salience, per-entity sentiment and links.

A mention is a run of one to three tokens of one sentence that equals a
gazetteer alias (compared in lower case; accents must match).  In the same
pass over the text that scores sentences, each token is looked up in the
broadcast set of alias head words; only head tokens fan out into n-grams,
which meet the broadcast alias table (carrying each entity's links), and the
candidates of a sentence are gathered into its row.

Then, on compact rows:

* a candidate inside a longer one, or overlapping a longer one that starts
  earlier in the same sentence, is dropped (an array filter within the
  sentence's row, bounded by the sentence's length);
* an entity's weight is 2 per mention in sentence 0 (normally the title) and
  1 elsewhere, and its salience is its share of the post's weight;
* its score and magnitude follow the post rule over the distinct sentences
  that mention it.

The finds of a post meet once, by post key, before anything is grouped; all
grouping reuses that partitioning, so the whole annotation needs one shuffle of
compact rows and sorts them in partitions that fit in memory, however many posts
a task reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.lookups import alias_table, bounded_broadcast
from postlens.operators.sentiment import lookup_with_negators, sentence_m, signed_valence, token_rows

MAX_ALIAS_TOKENS = 3
# Mention weight in the first sentence (normally the title) and elsewhere.
TITLE_WEIGHT = 2
BODY_WEIGHT = 1


def unnested(cands: Column) -> Column:
    """Candidates of one sentence that lie in no longer candidate and overlap
    no longer candidate starting earlier."""
    return F.filter(cands, lambda x: ~F.exists(
        cands, lambda y: (y["n"] > x["n"]) & (y["pos"] <= x["pos"]) & (y["pos"] + y["n"] > x["pos"])))


def together(finds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``finds`` with the rows of a key in one partition, where all later grouping by key happens.

    There are twice as many partitions as the session shuffles into.  The
    number is fixed because these rows take many times more memory than in a
    shuffle file, by whose size adaptive execution would merge them.  With
    just the session's number, Spark would leave this shuffle out for texts
    that are grouped by the same key, and go on in their merged partitions.
    """
    parts = int(finds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return finds.repartition(2 * parts, *keys)


def _weight(sentence: Column) -> Column:
    return F.when(sentence == 0, F.lit(TITLE_WEIGHT)).otherwise(F.lit(BODY_WEIGHT))


def kept_mentions(docs: DataFrame, keys: Sequence[str], gazetteer: DataFrame) -> DataFrame:
    """Kept mentions as rows: (keys, sentence, pos, n, name)."""
    c = analysed_sentences(docs, keys, None, None, gazetteer)
    return c.select(*keys, "sentence", F.explode(unnested(F.col("cands"))).alias("x")) \
        .select(*keys, "sentence", "x.pos", "x.n", "x.name")


def analysed_sentences(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame | None,
                       negators: DataFrame | None, gazetteer: DataFrame,
                       carry: Sequence[str] = ()) -> DataFrame:
    """Sentiment and alias candidates of sentences in one pass over the text.

    Each token is looked up in the broadcast lexicon (with its language's
    negation words) and in the broadcast set of alias head words; only head
    tokens fan out into their 1-3-token n-grams, which meet the broadcast
    alias table.  One aggregation per (key, sentence) then yields ``hits``,
    ``v``, ``m`` and ``cands`` (struct(pos, n, name, wikipedia, mid)).
    Without a lexicon every sentence has 0 hits.

    Most tokens are neither in the lexicon nor part of a name.  They are
    dropped before the aggregation, which would otherwise sort every token of
    the text, so only sentences with a find have a row, and the first of each
    key, which stands for texts without any.
    """
    at = alias_table(gazetteer)
    heads = bounded_broadcast(at.select(F.col("head").alias("term")).distinct()
                              .withColumn("is_head", F.lit(True)), gazetteer)
    aliases = bounded_broadcast(at.select(
        F.col("alias").alias("gram"), "name",
        F.try_element_at("metadata", F.lit("wikipedia_url")).alias("wikipedia"),
        F.try_element_at("metadata", F.lit("mid")).alias("mid")), gazetteer)
    tok = token_rows(docs.select(*keys, *carry, "lang", "body"), keys, [*carry, "lang"])
    if lexicon is not None:
        tok = tok.join(lookup_with_negators(lexicon, negators), ["lang", "term"], "left")
        signed = signed_valence(F.col("valence"), F.col("negs"))
        hit = F.col("valence").isNotNull()
    else:
        signed, hit = F.lit(None).cast("int"), F.lit(False)
    pos = F.col("pos")
    opening = (F.col("sentence") == 0) & (pos == 0)
    tok = tok.join(heads, "term", "left").where(hit | F.col("is_head").isNotNull() | opening)
    longest = F.least(F.lit(MAX_ALIAS_TOKENS), F.size("toks") - pos)
    grams = F.when(F.col("is_head"), F.transform(F.sequence(F.lit(1), longest), lambda n: F.struct(
        n.alias("n"), F.array_join(F.slice("toks", pos + 1, n), " ").alias("gram"))))
    g = tok.select(*keys, *carry, "sentence", "pos", signed.alias("signed"), F.explode_outer(grams).alias("c"))
    g = g.select(*keys, *carry, "sentence", "pos", "signed", F.col("c.n").alias("n"), F.col("c.gram").alias("gram"))
    once = F.col("n").isNull() | (F.col("n") == 1)
    m = g.join(aliases, "gram", "left") \
        .where(F.col("name").isNotNull() | (once & (F.col("signed").isNotNull() | opening)))
    m = together(m.select(*keys, *carry, "sentence", "pos", "signed", "n", "name", "wikipedia", "mid"), keys)
    agg = m.groupBy(*keys, *carry, "sentence").agg(
        F.coalesce(F.sum(F.when(once, F.col("signed"))), F.lit(0)).alias("v"),
        F.count(F.when(once, F.col("signed"))).cast("int").alias("hits"),
        F.collect_list(F.when(F.col("name").isNotNull(),
                              F.struct("pos", "n", "name", "wikipedia", "mid"))).alias("cands"))
    return agg.select(*keys, *carry, "sentence", "hits", F.col("v").cast("int").alias("v"),
                      F.when(F.col("hits") > 0, sentence_m(F.col("v"))).alias("m"), "cands")


def post_analysis(sentences: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Per key: ``score``, ``magnitude`` and ``entities`` (sorted by salience
    descending, then name; each with salience, magnitude, score, wikipedia,
    mid, mentions and first) from :func:`analysed_sentences` rows.

    The sentences of a post are brought together once (by key); the entity
    grouping and the post's totals are then computed without another
    shuffle.
    """
    kept = unnested(F.col("cands"))
    names = F.array_distinct(F.transform(kept, lambda x: F.struct(
        x["name"].alias("name"), x["wikipedia"].alias("wikipedia"), x["mid"].alias("mid"))))
    per_name = F.transform(names, lambda e: F.struct(
        e["name"].alias("name"), e["wikipedia"].alias("wikipedia"), e["mid"].alias("mid"),
        F.size(F.filter(kept, lambda x: x["name"] == e["name"])).alias("k")))
    rows = sentences.select(*keys, *carry, "sentence", "hits", "m",
                            F.posexplode_outer(per_name).alias("i", "e"))
    # Each sentence counts once towards the post, whatever its mentions.
    m_doc = F.when(F.col("i").isNull() | (F.col("i") == 0), F.col("m"))
    weight = F.col("e.k") * _weight(F.col("sentence"))
    w = Window.partitionBy(*keys)
    rows = rows.select("*", F.sum(m_doc).over(w).alias("doc_sum"), F.count(m_doc).over(w).alias("doc_n"),
                       F.sum(F.abs(m_doc)).over(w).alias("doc_abs"), F.sum(weight).over(w).alias("total_w"),
                       weight.alias("weight"))
    m = F.when(F.col("hits") > 0, F.col("m"))
    doc_cols = ["doc_sum", "doc_n", "doc_abs", "total_w"]
    per = rows.groupBy(*keys, *carry, *doc_cols, F.col("e.name").alias("name"),
                       F.col("e.wikipedia").alias("wikipedia"), F.col("e.mid").alias("mid")).agg(
        F.sum("e.k").cast("int").alias("mentions"),
        F.min("sentence").cast("int").alias("first"),
        F.sum("weight").alias("weight"),
        F.coalesce(F.sum(m) / (F.lit(1e6) * F.count(m)), F.lit(0.0)).alias("escore"),
        F.coalesce(F.sum(F.abs(m)) / F.lit(1e6), F.lit(0.0)).alias("emagnitude"))
    entity = F.struct(F.col("name"), (F.col("weight") / F.col("total_w")).alias("salience"),
                      F.col("emagnitude").alias("magnitude"), F.col("escore").alias("score"),
                      "wikipedia", "mid", "mentions", "first")
    order = F.struct((-(F.col("weight") / F.col("total_w"))).alias("k"), F.col("name").alias("n"),
                     entity.alias("e"))
    out = per.groupBy(*keys, *carry, *doc_cols).agg(
        F.collect_list(F.when(F.col("name").isNotNull(), order)).alias("ents"))
    return out.select(
        *keys, *carry,
        F.coalesce(F.col("doc_sum") / (F.lit(1e6) * F.col("doc_n")), F.lit(0.0)).alias("score"),
        F.coalesce(F.col("doc_abs") / F.lit(1e6), F.lit(0.0)).alias("magnitude"),
        F.transform(F.sort_array("ents"), lambda x: x["e"]).alias("entities"))
