"""Small lookup tables (lexicon, negators, stop words, gazetteer).

Every lookup is joined to large token streams with a broadcast hash join, so
the token rows never shuffle.  A lookup is only broadcast after its row count
has been checked against ``postlens.broadcast.maxRows`` (default one million);
a larger one is joined by shuffle instead, which is slower but still correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("postlens.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_MAX_BROADCAST_ROWS


_COUNTS: dict = {}


def _bounded_rows(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, capped at ``limit + 1`` and remembered per plan."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), limit)
    if key not in _COUNTS:
        _COUNTS[key] = df.limit(limit + 1).count()
    return _COUNTS[key]


def bounded_broadcast(df: DataFrame, bound: DataFrame | None = None,
                      max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``bound`` is a table with at least as many rows as ``df`` (the stored
    table a lookup is derived from); counting it is a metadata-only scan,
    cheaper than evaluating the lookup itself.  Counts are remembered per
    plan for the life of the application, and a lookup within the bound is
    cached so that repeated queries build it once.
    """
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    n = _bounded_rows(bound if bound is not None else df, limit)
    if n > limit:
        return df
    # A small lookup is kept in memory once built: later queries of the
    # session that derive the same lookup read it from the cache.
    return F.broadcast(df.cache())


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct ``(lang, term, valence)`` rows; repeated rows are copies."""
    return lexicon.select("lang", "term", F.col("valence").cast("int").alias("valence")) \
        .where(F.col("lang").isNotNull() & F.col("term").isNotNull() & F.col("valence").isNotNull()) \
        .dropDuplicates(["lang", "term"])


def negator_sets(negators: DataFrame) -> DataFrame:
    """One row per language with the array of its negation words."""
    return negators.where(F.col("lang").isNotNull() & F.col("term").isNotNull()) \
        .groupBy("lang").agg(F.array_sort(F.collect_set("term")).alias("negs"))


def stopword_terms(stopwords: DataFrame) -> DataFrame:
    """Distinct ``(lang, term)`` stop words; a term may belong to several languages."""
    return stopwords.select("lang", "term") \
        .where(F.col("lang").isNotNull() & F.col("term").isNotNull()).distinct()


def supported_languages(lexicon: DataFrame) -> DataFrame:
    """Languages the scorer supports: those with at least one lexicon row."""
    return lexicon.where(F.col("lang").isNotNull()).select("lang").distinct()


def alias_table(gazetteer: DataFrame) -> DataFrame:
    """One row per alias: the entity it resolves to and that entity's links.

    An alias shared by several names resolves to the highest prior, then the
    smallest name.  Aliases are compared in lower case.
    """
    g = gazetteer.where(F.col("alias").isNotNull() & F.col("name").isNotNull()) \
        .select(F.lower("alias").alias("alias"), "name", "prior", "metadata")
    best = g.groupBy("alias").agg(
        F.min_by(F.struct("name", "metadata"),
                 F.struct((-F.coalesce("prior", F.lit(0.0))).alias("p"), F.col("name"))).alias("e"))
    return best.select("alias", F.col("e.name").alias("name"), F.col("e.metadata").alias("metadata"),
                       F.element_at(F.split("alias", " "), 1).alias("head"),
                       F.size(F.split("alias", " ")).alias("n"))


def entity_links(gazetteer: DataFrame) -> DataFrame:
    """One row per entity name with its ``wikipedia`` and ``mid`` links."""
    g = gazetteer.where(F.col("name").isNotNull())
    w = g.groupBy("name").agg(F.first("metadata", ignorenulls=True).alias("metadata"))
    return w.select("name",
                    F.try_element_at("metadata", F.lit("wikipedia_url")).alias("wikipedia"),
                    F.try_element_at("metadata", F.lit("mid")).alias("mid"))


__all__ = ["bounded_broadcast", "lexicon_terms", "negator_sets", "stopword_terms",
           "supported_languages", "alias_table", "entity_links"]
